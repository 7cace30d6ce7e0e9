"""Structured Streaming over arriving extract deliveries.

Every query writes through a checkpoint folder, so a stopped or failed query
restarts where it left off. A micro-batch that is replayed adds nothing twice: Parquet
file sinks commit it once through their metadata log, and the other tables are compared
with it or take its output by its number.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortspark.config import CODES, Codes
from cohortspark.operators.timeline import successor
from cohortspark.sources.sinks import committed_batches, exists, read_batches, write_batch, write_snapshot
from cohortspark.sources.tables import SCHEMAS

# Size of the files that one micro-batch takes. Each micro-batch has a fixed cost for its log, state and outputs.
BATCH_BYTES = 1 << 30


def delivered(folder: str, name: str) -> str:
    """The pattern of a table's deliveries in a folder."""
    return f"{folder.rstrip('/')}/{name}*.parquet"


def table_stream(spark: SparkSession, folder: str, name: str, batch_bytes: int | None = BATCH_BYTES) -> DataFrame:
    """A stream of the files of one table arriving in ``folder``.

    ``<name>*.parquet`` may be files or folders of part files. They are read with the table's declared
    schema. A micro-batch takes waiting files up to ``batch_bytes`` together, and one file at least, so that
    the number of micro-batches follows the amount of data and not the number of files. With None it takes all of them.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(delivered(folder, name))


def _start(writer, checkpoint_dir: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# Observation ingest ----------------------------------------------------------------


def landed_rows(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """The rows that a stream has appended to a table so far; none before its first delivery."""
    return spark.read.schema(schema).parquet(table_dir) if exists(spark, table_dir) else spark.createDataFrame([], schema)


def _span(rows: DataFrame, column: str) -> Column | None:
    """A condition for the range of a column's values; stored rows outside of it are skipped by their files' statistics."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    return None if low is None else F.col(column).between(low, high)


def _append_new(rows: DataFrame, table_dir: str, key: str, near: Column | None) -> None:
    """Append one row for each ``key`` that the table at ``table_dir`` doesn't have yet.

    Rows with the same key in the table fulfil the condition ``near``. A batch that is replayed after a failure
    adds what is missing and nothing twice.
    """
    spark, rows = rows.sparkSession, rows.repartition(key)
    if near is not None and exists(spark, table_dir):
        landed = spark.read.schema(rows.schema).parquet(table_dir).filter(near).select(key)
        rows = rows.join(landed, key, "left_anti")
    # Copies are numbered after the shuffle, with one sort; dropDuplicates would sort rows with texts before it too.
    copy = F.row_number().over(Window.partitionBy(key).orderBy(key))
    rows.withColumn("_copy", copy).filter(F.col("_copy") == 1).drop("_copy").write.mode("append").parquet(table_dir)


def ingest_obs(
    obs_stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append each observation id once to the observation table at ``table_dir``.

    Each micro-batch is compared in bulk with the ids that have landed, so a copy that
    arrives later, however late, adds nothing. Rows are never altered.
    """

    def process(batch: DataFrame, _batch_id: int) -> None:
        near = _span(batch, "obs_id") if exists(batch.sparkSession, table_dir) else None
        _append_new(batch, table_dir, "obs_id", near)

    return _start(obs_stream.writeStream.foreachBatch(process), checkpoint_dir, available_now, processing_time)


# Daily visit counts ---------------------------------------------------------------------


DAY_KEY = ["location_id", "visit_date", "encounter_type"]


def daily_visit_counts(encounters: DataFrame) -> DataFrame:
    """Counts of live, dated, located encounters per facility, day and type."""
    visits = encounters.filter(
        (F.col("voided") == 0) & F.col("encounter_datetime").isNotNull() & F.col("location_id").isNotNull()
    )
    return visits.withColumn("visit_date", F.to_date("encounter_datetime")).groupBy(*DAY_KEY).agg(F.count(F.lit(1)).alias("n"))


def maintain_daily_counts(
    encounter_stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the counts table at ``table_dir`` current: each micro-batch writes the
    complete counts as a new snapshot, which readers see once it is committed.

    An entry typed in long after its visit still counts on the visit's day, so no count is ever final. There
    can be nearly as many counts as visits. They are therefore added to those of the snapshot before, which Spark can
    do on disk, and not held in memory as a stream's state. A note beside the checkpoint tells which
    snapshot each micro-batch wrote, so that one that is replayed starts from the same counts again.
    """
    notes_dir = f"{checkpoint_dir.rstrip('/')}/snapshots"

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        spark, counts = batch.sparkSession, daily_visit_counts(batch)
        earlier = {b: note for b, note in committed_batches(spark, notes_dir).items() if b < batch_id}
        if earlier:
            snapshot = spark.read.parquet(earlier[max(earlier)]).first()["snapshot"]
            counts = counts.unionByName(spark.read.parquet(snapshot)).groupBy(*DAY_KEY).agg(F.sum("n").alias("n"))
        written = write_snapshot(counts, table_dir)
        write_batch(spark.createDataFrame([(written,)], "snapshot string"), notes_dir, batch_id)

    return _start(encounter_stream.writeStream.foreachBatch(publish_batch), checkpoint_dir, available_now, processing_time)


# Duplicate pickup alerts -----------------------------------------------------------------

ALERT_SCHEMA = "encounter_id long, patient_id long, encounter_datetime timestamp_ntz, first_encounter_id long"
FIRST_ENTRY_SCHEMA = "patient_id long, encounter_datetime timestamp_ntz, first_encounter_id long, visit_month date"
VISIT_KEY = ["visit_month", "patient_id", "encounter_datetime"]


def _live_pickups(encounter_stream: DataFrame, codes: Codes, *more: str) -> DataFrame:
    return encounter_stream.filter(
        (F.col("voided") == 0)
        & (F.col("encounter_type") == codes.pickup)
        & F.col("patient_id").isNotNull()
        & F.col("encounter_datetime").isNotNull()
    ).select("encounter_id", "patient_id", "encounter_datetime", *more)


def resolve_repeats(batch: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Alerts for one batch of pickups, and the first entries it adds.

    ``known`` holds the first entry id of every (patient, time) seen in earlier
    batches. A pickup is a repeat unless it is the lowest id of its visit so
    far. If a batch brings an id lower than the remembered first entry (a
    late, older entry), that older entry becomes the first and the one
    remembered before is flagged.
    """
    dated = batch.withColumn("visit_month", F.trunc(F.to_date("encounter_datetime"), "month"))
    keys = dated.groupBy(*VISIT_KEY).agg(F.min("encounter_id").alias("batch_first"))
    earlier = known.groupBy(*VISIT_KEY).agg(F.min("first_encounter_id").alias("known_first"))
    firsts = keys.join(earlier, VISIT_KEY, "left").withColumn(
        "first_encounter_id", F.least("batch_first", "known_first")
    )
    repeats = dated.join(firsts, VISIT_KEY).filter(F.col("encounter_id") != F.col("first_encounter_id"))
    displaced = firsts.filter(F.col("batch_first") < F.col("known_first")).select(
        F.col("known_first").alias("encounter_id"), "patient_id", "encounter_datetime", "first_encounter_id"
    )
    alerts = repeats.select("encounter_id", "patient_id", "encounter_datetime", "first_encounter_id").unionByName(
        displaced
    )
    added = firsts.filter(F.col("known_first").isNull() | (F.col("batch_first") < F.col("known_first"))).select(
        "patient_id", "encounter_datetime", "first_encounter_id", "visit_month"
    )
    return alerts, added


def alert_duplicate_pickups(
    encounter_stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    codes: Codes = CODES,
) -> StreamingQuery:
    """Append alerts for pickups that repeat an earlier entry of the same patient and time.

    Each micro-batch is resolved in bulk against a table of first entries kept
    with the checkpoint and partitioned by visit month, so a batch reads only
    the months it touches. Both outputs are committed per batch id: a batch
    replayed after a failure replaces its own output instead of adding to it.
    Read the alerts with :func:`duplicate_pickup_alerts`.
    """
    entries_dir = f"{checkpoint_dir.rstrip('/')}/first_entries"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            months = [
                r[0] for r in rows.select(F.trunc(F.to_date("encounter_datetime"), "month")).distinct().collect()
            ]
            known = read_batches(spark, entries_dir, FIRST_ENTRY_SCHEMA, before=batch_id).filter(
                F.col("visit_month").isin(months)
            )
            alerts, added = resolve_repeats(rows, known)
            # A month's entries go to few tasks, since each task writes a file for every month that it has.
            write_batch(added.hint("rebalance", "visit_month"), entries_dir, batch_id, ["visit_month"])
            write_batch(alerts, table_dir, batch_id)
        finally:
            rows.unpersist()

    writer = _live_pickups(encounter_stream, codes).writeStream.foreachBatch(process)
    return _start(writer, checkpoint_dir, available_now, processing_time)


def duplicate_pickup_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """All alerts so far. An older entry that came late is the first one in its visit's earlier alerts too."""
    same_visit = Window.partitionBy("patient_id", "encounter_datetime")
    alerts = read_batches(spark, table_dir, ALERT_SCHEMA)
    return alerts.withColumn("first_encounter_id", F.min("first_encounter_id").over(same_visit))


# Missed pickup monitor -------------------------------------------------------------------


def land_pickups(
    encounter_stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    codes: Codes = CODES,
) -> StreamingQuery:
    """Append every live, dated pickup to the table at ``table_dir`` as it arrives, however late."""
    writer = _live_pickups(encounter_stream, codes, "date_created").writeStream.format("parquet").option("path", table_dir)
    return _start(writer.outputMode("append"), checkpoint_dir, available_now, processing_time)


def missed_pickups(
    pickups: DataFrame, due_dates: DataFrame, exited: DataFrame, grace_days: int = 4, longest_supply_days: int = 366,
    usual_supply_days: int = 30,
) -> DataFrame:
    """Pickups whose due date passed ``grace_days`` ago without a newer pickup.

    ``pickups`` are all that have arrived so far, with the time they were entered (``date_created``). The newest
    entry is the present, and a visit dated after its own entry took place when it was entered: one
    mistyped visit date makes nobody overdue. Since every pickup is compared with the patient's next one, the order
    of arrival makes no difference, and an entry typed in late takes back the
    alert it disproves. ``due_dates`` (encounter_id, due_date) may arrive later than their pickups. A due date that isn't
    after its own pickup, or lies more than ``longest_supply_days`` after it, is a typing error; the patient is
    then taken to have drugs for ``usual_supply_days``. A pickup without any due date gives no alert.
    Patients in ``exited`` have left the programme.
    """
    day = F.expr("interval 1 day")
    taken = F.least("encounter_datetime", "date_created")
    plausible = (F.col("due_date") > F.col("encounter_datetime")) & (
        F.col("due_date") <= F.col("encounter_datetime") + day * longest_supply_days
    )
    visits = pickups.withColumn("encounter_datetime", taken).join(due_dates, "encounter_id", "left").groupBy(
        "patient_id", "encounter_datetime"
    ).agg(
        F.max(F.when(plausible, F.col("due_date"))).alias("due_date"), F.max("due_date").isNotNull().alias("has_date")
    ).withColumn("due_date", F.coalesce(
        "due_date", F.when(F.col("has_date"), F.col("encounter_datetime") + day * usual_supply_days)
    )).drop("has_date")
    now = pickups.agg(F.max("date_created")).first()[0]
    followed = successor(
        visits, ["patient_id"], F.to_date("encounter_datetime"), ["encounter_datetime"], ["encounter_datetime"]
    ).withColumn("overdue_from", F.col("due_date") + day * grace_days)
    missed = followed.filter(
        (F.col("overdue_from") <= F.lit(now).cast("timestamp_ntz"))
        & (F.col("next_encounter_datetime").isNull() | (F.col("next_encounter_datetime") >= F.col("overdue_from")))
    )
    return missed.join(exited, "patient_id", "left_anti").select(
        "patient_id", F.col("encounter_datetime").alias("last_pickup"), "due_date", "overdue_from"
    )


# Visits with their answers ---------------------------------------------------------------

VISIT_COLUMNS = ("encounter_id", "patient_id", "encounter_type", "encounter_datetime")
VISIT_SCHEMA = "encounter_id long, patient_id long, encounter_type int, encounter_datetime timestamp_ntz"
PAIR_SCHEMA = f"{VISIT_SCHEMA}, obs_id long, concept_id int"


def _live_visits(encounter_stream: DataFrame) -> DataFrame:
    return encounter_stream.filter(F.col("voided") == 0).select(*VISIT_COLUMNS)


def land_visits(
    encounter_stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append every live visit to the table at ``table_dir`` as it arrives."""
    writer = _live_visits(encounter_stream).writeStream.format("parquet").option("path", table_dir)
    return _start(writer.outputMode("append"), checkpoint_dir, available_now, processing_time)


def pair_visits_with_answers(
    encounter_stream: DataFrame,
    obs_stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append each live answer with its live visit to the table at ``table_dir``, once both have arrived.

    Answers may follow their visit, or come before it, by any time. So the few columns of the result are kept
    for all that has arrived, beside the checkpoint, and each micro-batch is joined in bulk with
    the visits and answers in its range of ids. Copies of an answer or a visit that arrive later add nothing.
    """
    arrived_dir = f"{checkpoint_dir.rstrip('/')}/arrived"
    answers = obs_stream.filter((F.col("voided") == 0) & F.col("encounter_id").isNotNull()).select(
        "encounter_id", "obs_id", "concept_id", F.lit("answer").alias("kind")
    )
    both = _live_visits(encounter_stream).withColumn("kind", F.lit("visit")).unionByName(answers, allowMissingColumns=True)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        added = write_batch(batch, arrived_dir, batch_id, ["kind"])
        near = _span(spark.read.schema(VISIT_SCHEMA).parquet(added), "encounter_id")
        if near is None:
            return
        arrived = read_batches(spark, arrived_dir, f"{PAIR_SCHEMA}, kind string").filter(near)
        visits = arrived.filter(F.col("kind") == "visit").select(*VISIT_COLUMNS)
        known = arrived.filter(F.col("kind") == "answer").select("encounter_id", "obs_id", "concept_id")
        _append_new(visits.join(known, "encounter_id"), table_dir, "obs_id", near)

    return _start(both.writeStream.foreachBatch(process), checkpoint_dir, available_now, processing_time)


def answered_visits(visits: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every visit that has arrived with its answers, or one row without an answer if none has arrived.

    An outer join in the stream would have to give up waiting at some time and write a row that a late answer
    disproves. Here visits without answers are found when the table is read, so that such a row can't remain.
    """
    waiting = visits.dropDuplicates(["encounter_id"]).join(pairs.select("encounter_id"), "encounter_id", "left_anti")
    return pairs.select(*VISIT_COLUMNS, "obs_id", "concept_id").unionByName(waiting, allowMissingColumns=True)
