"""Streaming jobs keep exactly-once results across stops and restarts.

Deliveries are files of the extract's own rows split into parts and copied
into a landing folder made for the test.
"""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cohortspark.operators import repair
from cohortspark.sources.sinks import delivery_state_dir, read_batches, read_snapshot
from cohortspark.sources.tables import read_table
from cohortspark.streaming import jobs as stream_jobs
from cohortspark.streaming import streams


def _deliver(df, folder: str, name: str, part: int) -> None:
    df.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/_parts/{name}{part}")
    src = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_parts/{name}{part}")
    fs = src.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration())
    for status in fs.listStatus(src):
        if status.getPath().getName().endswith(".parquet"):
            fs.rename(status.getPath(), df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(
                f"{folder}/landing/{name}{part}.parquet"))


@pytest.fixture(scope="module")
def small_extract(data_dir):
    return str(data_dir / "sf0.001")


def test_obs_ingest_survives_restart_and_late_copies(spark, small_extract, scratch_dir):
    obs = read_table(spark, small_extract, "obs")
    cut = obs.approxQuantile("obs_id", [0.5], 0.0)[0]
    first = obs.filter(F.col("obs_id") <= cut)
    # The second delivery repeats part of the first one: copies arriving later.
    second = obs.filter(F.col("obs_id") > cut).unionByName(first.limit(50))
    landing, table, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/table", f"{scratch_dir}/ckpt"
    _deliver(first, scratch_dir, "obs", 1)
    streams.ingest_obs(streams.table_stream(spark, landing, "obs"), table, ckpt).awaitTermination()
    after_first = spark.read.parquet(table).count()
    _deliver(second, scratch_dir, "obs", 2)
    streams.ingest_obs(streams.table_stream(spark, landing, "obs"), table, ckpt).awaitTermination()
    # A third run with nothing new adds nothing.
    streams.ingest_obs(streams.table_stream(spark, landing, "obs"), table, ckpt).awaitTermination()
    landed = spark.read.parquet(table)
    expected = repair.dedupe_obs(obs)
    assert after_first == first.select("obs_id").distinct().count()
    assert sorted(map(tuple, landed.collect())) == sorted(map(tuple, expected.collect()))


def test_duplicate_alerts_across_deliveries(spark, small_extract, scratch_dir):
    enc = read_table(spark, small_extract, "encounter")
    cut = enc.approxQuantile("encounter_id", [0.5], 0.0)[0]
    landing, table, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/table", f"{scratch_dir}/ckpt"
    _deliver(enc.filter(F.col("encounter_id") <= cut), scratch_dir, "encounter", 1)
    streams.alert_duplicate_pickups(streams.table_stream(spark, landing, "encounter"), table, ckpt).awaitTermination()
    _deliver(enc.filter(F.col("encounter_id") > cut), scratch_dir, "encounter", 2)
    streams.alert_duplicate_pickups(streams.table_stream(spark, landing, "encounter"), table, ckpt).awaitTermination()
    stored = read_batches(spark, table, streams.ALERT_SCHEMA)
    alerts = {(r["encounter_id"], r["first_encounter_id"]) for r in stored.collect()}
    assert stored.count() == len(alerts)
    pickups = enc.filter("voided = 0 and encounter_type = 18 and patient_id is not null and encounter_datetime is not null")
    firsts = pickups.groupBy("patient_id", "encounter_datetime").agg(F.min("encounter_id").alias("first"))
    expected = {
        (r["encounter_id"], r["first"])
        for r in pickups.join(firsts, ["patient_id", "encounter_datetime"]).filter("encounter_id <> first").collect()
    }
    assert alerts == expected and expected


def test_daily_counts_update_across_deliveries(spark, small_extract, scratch_dir):
    enc = read_table(spark, small_extract, "encounter")
    landing, table, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/table", f"{scratch_dir}/ckpt"
    cut = enc.approxQuantile("encounter_id", [0.7], 0.0)[0]
    _deliver(enc.filter(F.col("encounter_id") <= cut), scratch_dir, "encounter", 1)
    streams.maintain_daily_counts(streams.table_stream(spark, landing, "encounter"), table, ckpt).awaitTermination()
    _deliver(enc.filter(F.col("encounter_id") > cut), scratch_dir, "encounter", 2)
    streams.maintain_daily_counts(streams.table_stream(spark, landing, "encounter"), table, ckpt).awaitTermination()
    got = read_snapshot(spark, table)
    expected = (
        enc.filter("voided = 0 and encounter_datetime is not null and location_id is not null")
        .groupBy("location_id", F.to_date("encounter_datetime").alias("visit_date"), "encounter_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_daily_counts_need_no_state_and_count_a_replayed_delivery_once(spark, small_extract, scratch_dir):
    enc = read_table(spark, small_extract, "encounter")
    landing, table, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/table", f"{scratch_dir}/ckpt"

    def run():
        source = streams.table_stream(spark, landing, "encounter", batch_bytes=1)
        query = streams.maintain_daily_counts(source, table, ckpt)
        query.awaitTermination()
        return query

    for i in range(3):
        _deliver(enc.filter(F.col("encounter_id") % 3 == i), scratch_dir, "encounter", i)
    # There may be as many counts as visits, too many for the memory that a stream's state takes.
    assert not any(p["stateOperators"] for p in run().recentProgress)
    # Without its last commit, the query runs its last micro-batch again.
    last = max(Path(ckpt, "commits").glob("[0-9]*"), key=lambda f: int(f.name))
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
    run()
    assert len(list(Path(table).glob("run=*"))) == 4
    expected = streams.daily_visit_counts(enc)
    assert sorted(map(tuple, read_snapshot(spark, table).collect())) == sorted(map(tuple, expected.collect()))


def test_late_older_entry_takes_over_as_first(spark, scratch_dir):
    from cohortspark.sources.tables import SCHEMAS

    # Made-up pickups of one visit: ids 7 and 9 arrive first, the older id 5 later.
    def rows(ids):
        return [(i, 1, 18, datetime(2018, 1, 1), 418, None, 0, datetime(2018, 1, 1)) for i in ids]

    landing, table, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/table", f"{scratch_dir}/ckpt"
    for part, ids in ((1, [7, 9]), (2, [5])):
        _deliver(spark.createDataFrame(rows(ids), SCHEMAS["encounter"]), scratch_dir, "encounter", part)
        streams.alert_duplicate_pickups(streams.table_stream(spark, landing, "encounter"), table, ckpt).awaitTermination()
    alerts = sorted((r["encounter_id"], r["first_encounter_id"])
                    for r in streams.duplicate_pickup_alerts(spark, table).collect())
    assert alerts == [(7, 5), (9, 5)]


def _pickups(spark, visits):
    """Made-up live pickups (encounter, patient, day, due day or None), and their due dates."""
    at = datetime.fromisoformat
    pickups = spark.createDataFrame(
        [(e, p, at(d), min(at(d), datetime(2018, 12, 31))) for e, p, d, _ in visits],
        "encounter_id long, patient_id long, encounter_datetime timestamp_ntz, date_created timestamp_ntz")
    due = spark.createDataFrame([(e, at(d)) for e, _, _, d in visits if d], "encounter_id long, due_date timestamp_ntz")
    return pickups, due


def _missed(spark, visits, exited=()):
    pickups, due = _pickups(spark, visits)
    left = spark.createDataFrame([(p,) for p in exited], "patient_id long")
    return sorted((r["patient_id"], str(r["last_pickup"].date()), str(r["overdue_from"].date()))
                  for r in streams.missed_pickups(pickups, due, left).collect())


def test_missed_pickups(spark):
    # Patient 1 comes back inside the grace period, then misses twice; patient 2's pickup sets the
    # present to late 2018; patient 3 left ART.
    visits = [(1, 1, "2018-01-01", "2018-02-01"), (2, 1, "2018-02-03", "2018-03-03"),
              (3, 1, "2018-04-01", "2018-05-01"), (4, 2, "2018-12-31", "2019-01-31"),
              (5, 3, "2018-01-01", "2018-02-01")]
    assert _missed(spark, visits, [3]) == [(1, "2018-02-03", "2018-03-07"), (1, "2018-04-01", "2018-05-05")]


def test_each_pickup_sets_its_own_date(spark):
    now = (9, 9, "2018-12-31", None)
    # A longer supply handed out before does not put off the newer pickup's due date.
    assert _missed(spark, [(1, 1, "2018-01-01", "2018-06-01"), (2, 1, "2018-01-15", "2018-02-15"), now]) == [
        (1, "2018-01-15", "2018-02-19")]
    # A pickup without a due date is a return all the same.
    assert _missed(spark, [(1, 1, "2018-01-01", "2018-02-01"), (2, 1, "2018-02-01", None), now]) == []
    # A visit date mistyped as 2108 makes nobody overdue: patient 1 has drugs until the end of the year.
    assert _missed(spark, [(1, 1, "2018-12-01", "2018-12-31"), (2, 2, "2108-01-01", None), now]) == []
    # A due date mistyped as 2108 silences nobody: drugs usually last 30 days.
    assert _missed(spark, [(1, 1, "2018-01-01", "2108-02-01"), now]) == [(1, "2018-01-01", "2018-02-04")]
    assert _missed(spark, [(1, 1, "2018-01-01", "2108-02-01"), (2, 1, "2018-02-01", "2018-03-01"), now]) == [
        (1, "2018-02-01", "2018-03-05")]


def test_missed_pickups_do_not_depend_on_deliveries(spark, small_extract, scratch_dir):
    obs = read_table(spark, small_extract, "obs").filter("voided = 0 and concept_id = 5096 and value_datetime is not null")
    due = obs.select("encounter_id", F.col("value_datetime").alias("due_date"))
    exited = spark.createDataFrame([], "patient_id long")
    enc = read_table(spark, small_extract, "encounter")
    thirds = [enc.filter(F.col("encounter_id") % 3 == i) for i in (2, 0, 1)]

    def run(folder, parts):
        for i, part in enumerate(parts, 1):
            _deliver(part, folder, "encounter", i)
            source = streams.table_stream(spark, f"{folder}/landing", "encounter")
            streams.land_pickups(source, f"{folder}/table", f"{folder}/ckpt").awaitTermination()
        return sorted(map(tuple, streams.missed_pickups(spark.read.parquet(f"{folder}/table"), due, exited).collect()))

    whole = run(f"{scratch_dir}/whole", [enc])
    assert whole and run(f"{scratch_dir}/split", thirds) == whole


STREAMS = [stream_jobs.stream_obs_ingest, stream_jobs.stream_encounter_daily_counts,
           stream_jobs.stream_duplicate_pickup_alerts, stream_jobs.stream_missed_pickup_monitor]


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_folders_of_part_files_and_replaced_files_are_read(spark, small_extract, scratch_dir, job):
    names = ["encounter", "obs", "patient", "patient_program", "patient_state"]
    for name in names:
        read_table(spark, small_extract, name).repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    rows = lambda df: sorted(map(str, df.collect()))
    whole = rows(job(spark, small_extract))
    assert whole and rows(job(spark, scratch_dir)) == whole
    # The next extract comes under the old names, with fewer rows.
    for name in ("encounter", "obs"):
        kept = read_table(spark, small_extract, name).filter(F.col(f"{name}_id") % 3 > 0)
        kept.coalesce(1).write.parquet(f"{scratch_dir}/next/{name}.parquet")
        part, old = (sorted(Path(f"{scratch_dir}/{at}{name}.parquet").glob("part-*")) for at in ("next/", ""))
        for file in old:
            file.write_bytes(part[0].read_bytes())
            file.with_name(f".{file.name}.crc").unlink()
    again = rows(job(spark, scratch_dir))
    assert again and again != whole


MICRO_BATCHES = [
    (stream_jobs.stream_obs_ingest, "landed_obs", "obs", 1),
    (stream_jobs.stream_answered_visits, "paired_visits", "{encounter,obs}", 2),
    (stream_jobs.stream_duplicate_pickup_alerts, "duplicate_pickup_alerts", "encounter", 1),
    (stream_jobs.stream_encounter_daily_counts, "encounter_daily_counts", "encounter", 1),
]


@pytest.mark.parametrize("job, state, names, queries", MICRO_BATCHES, ids=lambda v: getattr(v, "__name__", ""))
def test_waiting_files_share_a_micro_batch(spark, small_extract, scratch_dir, job, state, names, queries):
    for name in ("encounter", "obs"):
        read_table(spark, small_extract, name).repartition(5).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert job(spark, scratch_dir).count()
    root = delivery_state_dir(spark, state, scratch_dir, streams.delivered(scratch_dir, names))
    assert len(list(Path(root).glob("*checkpoint/commits/[0-9]*"))) == queries


def test_replayed_and_late_deliveries_are_paired_once(spark, small_extract, scratch_dir):
    enc, obs = (read_table(spark, small_extract, name) for name in ("encounter", "obs"))
    landing, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/ckpt"

    def run():
        sources = [streams.table_stream(spark, landing, name, batch_bytes=1) for name in ("encounter", "obs")]
        streams.pair_visits_with_answers(*sources, f"{scratch_dir}/pairs", ckpt).awaitTermination()
        streams.ingest_obs(sources[1], f"{scratch_dir}/obs", f"{ckpt}_obs").awaitTermination()

    # Half of the answers come before their visits and half after; the last delivery repeats some.
    for i in (0, 1):
        _deliver(obs.filter(F.col("obs_id") % 2 == i), scratch_dir, "obs", i)
        _deliver(enc.filter(F.col("encounter_id") % 2 == i), scratch_dir, "encounter", i)
        run()
    _deliver(obs.filter(F.col("obs_id") % 7 == 0), scratch_dir, "obs", 2)
    run()
    # Without its last commits, each query runs its last micro-batch again.
    for folder in (ckpt, f"{ckpt}_obs"):
        last = max(Path(folder, "commits").glob("[0-9]*"), key=lambda f: int(f.name))
        last.unlink()
        last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
    run()
    expected = enc.filter("voided = 0").join(
        obs.filter("voided = 0").select("encounter_id", "obs_id").distinct(), "encounter_id").select("encounter_id", "obs_id")
    pairs = spark.read.parquet(f"{scratch_dir}/pairs").select("encounter_id", "obs_id")
    assert sorted(map(tuple, pairs.collect())) == sorted(map(tuple, expected.collect()))
    landed = spark.read.parquet(f"{scratch_dir}/obs")
    assert sorted(map(str, landed.collect())) == sorted(map(str, repair.dedupe_obs(obs).collect()))
