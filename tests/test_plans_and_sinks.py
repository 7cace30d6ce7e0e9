"""Plan shape, approximate results against exact ones, snapshots and schema checks."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cohortspark.__main__ import run_parameters
from cohortspark.config import CONTACT_LIST_PERIOD, Period
from cohortspark.operators import analytics
from cohortspark.plans import export, jobs, reports
from cohortspark.sources.sinks import latest_snapshot, read_snapshot, write_snapshot
from cohortspark.sources.tables import SchemaMismatchError, Tables, read_table

BATCH_JOBS = [
    "art_start_cohort", "missed_pickups", "pregnancy_evidence", "last_pickup", "pre_art_start_cohort",
    "priority_state", "program_state_summary", "pickup_adherence", "assign_visit_types", "overlapping_states",
    "program_state_transitions", "validate_obs", "patient_timeline", "monthly_art_starts", "first_address",
]


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.fixture(scope="module")
def sf(data_dir):
    return str(data_dir / "sf0.01")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plans_have_no_cartesian_product_python_or_single_partition(spark, sf, name):
    plan = _plan(getattr(jobs, name)(spark, sf))
    # A window or sort without partitioning would funnel every row through one task.
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "SinglePartition"):
        assert bad not in plan, f"{name}: {bad}"


def test_filters_and_columns_reach_the_scan(spark, sf):
    plan = _plan(jobs.first_pickup(spark, sf))
    scans = [block for block in plan.split("Scan parquet")[1:] if "encounter_type" in block]
    assert scans, plan
    encounter_scan = scans[0].split("\n\n")[0]
    for pushed in ("EqualTo(voided,0)", "EqualTo(location_id,418)", "EqualTo(encounter_type,18)",
                   "LessThanOrEqual(encounter_datetime,2018-06-20T00:00)"):
        assert pushed in encounter_scan
    assert "ReadSchema: struct<patient_id:bigint,encounter_type:int,encounter_datetime:timestamp_ntz," in encounter_scan
    assert "date_created" not in encounter_scan and "visit_id" not in encounter_scan


def test_line_lists_are_unique_per_patient(spark, sf):
    t = Tables(spark, sf)
    for df in (
        reports.new_art_line_list(t, CONTACT_LIST_PERIOD),
        reports.missed_pickup_line_list(t, CONTACT_LIST_PERIOD),
        reports.pre_art_register(t, CONTACT_LIST_PERIOD),
    ):
        assert df.count() == df.select("patient_id").distinct().count()


def test_results_do_not_depend_on_partitioning(spark, sf):
    t = Tables(spark, sf)
    shuffled = t.replace(encounter=t.encounter.repartition(13, "encounter_type"), obs=t.obs.repartition(5))
    a = reports.contact_list(t, CONTACT_LIST_PERIOD)
    b = reports.contact_list(shuffled, CONTACT_LIST_PERIOD)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_all_locations_agrees_with_each_facility(spark, sf):
    t = Tables(spark, sf)
    every = reports.contact_list_all_locations(t, CONTACT_LIST_PERIOD)
    for location in (418, 212):
        one = reports.contact_list(t, CONTACT_LIST_PERIOD.at(location))
        subset = every.filter(F.col("location_id") == location)
        assert sorted(map(tuple, one.collect())) == sorted(map(tuple, subset.select(one.columns).collect()))


def test_approximate_counts_and_quantiles_are_close(spark, sf):
    t = Tables(spark, sf)
    approx = analytics.approx_distinct_patients_by_month(t)
    enc = t.encounter.filter("voided = 0 and encounter_datetime is not null and location_id is not null")
    exact = enc.groupBy("location_id", F.trunc(F.to_date("encounter_datetime"), "month").alias("month")).agg(
        F.countDistinct("patient_id").alias("exact")
    )
    joined = approx.join(exact, ["location_id", "month"], "full").collect()
    assert all(r["patients"] is not None and r["exact"] is not None for r in joined)
    assert all(abs(r["patients"] - r["exact"]) <= 0.05 * r["exact"] for r in joined)

    lags = enc.select("location_id", F.datediff(F.to_date("date_created"), F.to_date("encounter_datetime")).alias("lag"))
    by_loc: dict[int, list[int]] = {}
    for r in lags.collect():
        by_loc.setdefault(r["location_id"], []).append(r["lag"])
    for r in analytics.approx_entry_lag_quantiles(t).collect():
        values = sorted(by_loc[r["location_id"]])
        n = len(values)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"])):
            lo = values[max(0, math.floor(q * n - 0.01 * n) - 1)]
            hi = values[min(n - 1, math.ceil(q * n + 0.01 * n))]
            assert lo <= got <= hi


def test_sample_is_a_bernoulli_share_of_each_facility(spark, sf):
    t = Tables(spark, sf)
    sample = analytics.chart_audit_sample(t, 0.01, seed=1)
    assert sample.count() == sample.select("encounter_id").distinct().count()
    sizes = {r["location_id"]: r["count"] for r in sample.groupBy("location_id").count().collect()}
    totals = t.encounter.filter("voided = 0 and location_id is not null").groupBy("location_id").count().collect()
    for r in totals:
        n = r["count"]
        assert abs(sizes.get(r["location_id"], 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
    other = analytics.chart_audit_sample(t, 0.01, seed=2)
    assert sorted(r[0] for r in sample.select("encounter_id").collect()) != sorted(
        r[0] for r in other.select("encounter_id").collect()
    )


def test_snapshots_replace_without_overwriting(spark, scratch_dir):
    table = f"{scratch_dir}/t"
    assert latest_snapshot(spark, table) is None
    first = write_snapshot(spark.range(3), table)
    second = write_snapshot(spark.range(5), table)
    assert first != second and latest_snapshot(spark, table).endswith(second.rsplit("/", 1)[1])
    assert read_snapshot(spark, table).count() == 5
    assert spark.read.parquet(first).count() == 3


def test_schema_mismatch_fails_that_table_only(spark, sf, scratch_dir):
    source = f"{scratch_dir}/extract"
    read_table(spark, sf, "patient").write.parquet(f"{source}/patient.parquet")
    # A person table whose id is stored as text: a wrong type made up for the test.
    read_table(spark, sf, "person").withColumn("person_id", F.col("person_id").cast("string")).write.parquet(
        f"{source}/person.parquet"
    )
    with pytest.raises(SchemaMismatchError):
        read_table(spark, source, "person")
    summary, errors = export.load_extract(spark, source, f"{scratch_dir}/landed", ("patient", "person"))
    assert [tuple(r) for r in summary.collect()] == [("patient", read_table(spark, sf, "patient").count())]
    assert set(errors) == {"person"}


def test_export_leaves_only_undatable_duplicates(spark, sf, scratch_dir):
    t = Tables(spark, sf)
    properties = export.current_properties(spark, sf, f"{scratch_dir}/kept")
    prepared = export.prepare_export(t, 200693, 410, "2018-12-20", properties)
    result = export.write_export(prepared, f"{scratch_dir}/export")
    assert result.remaining_duplicates.filter(
        F.col("patient_id").isNotNull() & F.col("encounter_datetime").isNotNull()
    ).count() == 0
    assert {r[0] for r in result.encounter.select("location_id").distinct().collect()} == {410}
    assert result.encounter.count() == t.encounter.count()
    visits, moved = (sorted(map(str, v.drop("location_id").collect())) for v in (t.visit, result.visit))
    assert visits and moved == visits
    assert {r[0] for r in result.visit.select("location_id").distinct().collect()} == {410}
    assert result.global_property.count() == properties.count() + 2


def test_stamped_properties_are_kept_for_the_next_export(spark, sf):
    first = sorted(map(tuple, jobs.stamp_export_properties(spark, sf).collect()))
    jobs.prepare_export(spark, sf)
    assert sorted(map(tuple, jobs.stamp_export_properties(spark, sf).collect())) == first


def test_run_parameters(spark, sf):
    given = run_parameters(jobs.current_on_art, None, "2018-01-31", 212)["period"]
    assert given == Period.of(CONTACT_LIST_PERIOD.start, "2018-01-31", 212)
    assert run_parameters(jobs.validate_obs, None, None, None) == {}
    with pytest.raises(ValueError):
        run_parameters(jobs.validate_obs, None, "2018-01-31", None)


def test_reports_read_the_landed_copy_alike(spark, sf, scratch_dir):
    landed_root = f"{scratch_dir}/landed"
    summary, errors = export.load_extract(spark, sf, landed_root)
    assert not errors and summary.count() == 12
    raw = reports.contact_list(Tables(spark, sf), CONTACT_LIST_PERIOD)
    landed = reports.contact_list(Tables.from_landed(spark, landed_root), CONTACT_LIST_PERIOD)
    assert sorted(map(tuple, raw.collect())) == sorted(map(tuple, landed.collect()))
    # The landed observations are ordered by concept within each file.
    first_file = Tables.from_landed(spark, landed_root).obs.limit(50).collect()
    concepts = [r["concept_id"] for r in first_file]
    assert concepts == sorted(concepts)


def test_all_locations_job_agrees_with_the_facility_job(spark, sf):
    every = jobs.contact_list_all_locations(spark, sf).filter(F.col("location_id") == 418)
    one = jobs.contact_list(spark, sf)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, every.select(one.columns).collect()))


def test_reads_see_new_files_and_reject_a_wrong_one(spark, scratch_dir):
    def add(patient, kind):
        path = f"{scratch_dir}/patient.parquet"
        spark.sql(f"select cast({patient} as {kind}) patient_id, 0 voided, timestamp_ntz'2018-01-01' date_created").write.mode(
            "append").parquet(path)

    add(1, "bigint")
    assert read_table(spark, scratch_dir, "patient").count() == 1
    add(2, "bigint")
    assert read_table(spark, scratch_dir, "patient").count() == 2
    add(3, "int")
    with pytest.raises(SchemaMismatchError):
        read_table(spark, scratch_dir, "patient")
