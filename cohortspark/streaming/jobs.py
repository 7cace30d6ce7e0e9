"""Runnable streaming jobs over an extract folder, taking ``(spark, tables_dir)``.

Each job treats the table files under ``tables_dir`` as deliveries, runs its
streaming query until everything available has been processed, and returns
the resulting table. Sinks and checkpoints stay in one folder for each job and
source under the session's output root, so the next run resumes where the last
one stopped and reads only new deliveries. If a delivered file was replaced, it starts over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.config import CODES, Period
from cohortspark.operators import cohorts
from cohortspark.sources.sinks import delivery_state_dir, publish, read_snapshot
from cohortspark.sources.tables import SCHEMAS, Tables, live
from cohortspark.streaming import streams

# Exits still open at any time, at any facility.
OPEN_EXITS = Period.of(None, "9999-12-31 00:00:00", None)


def _run(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def stream_obs_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land observation deliveries once per id; returns the observation table."""
    root = delivery_state_dir(spark, "landed_obs", tables_dir, streams.delivered(tables_dir, "obs"))
    source = streams.table_stream(spark, tables_dir, "obs")
    _run(streams.ingest_obs(source, f"{root}/table", f"{root}/checkpoint"))
    return streams.landed_rows(spark, f"{root}/table", SCHEMAS["obs"])


def stream_encounter_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running visit counts per facility, day and type; returns the current counts."""
    root = delivery_state_dir(spark, "encounter_daily_counts", tables_dir, streams.delivered(tables_dir, "encounter"))
    # Every micro-batch writes the complete counts, so one takes all that is waiting.
    source = streams.table_stream(spark, tables_dir, "encounter", batch_bytes=None)
    _run(streams.maintain_daily_counts(source, f"{root}/table", f"{root}/counts_checkpoint"))
    return read_snapshot(spark, f"{root}/table")


def stream_duplicate_pickup_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for repeated pickup entries as encounters arrive; returns the alerts table."""
    root = delivery_state_dir(spark, "duplicate_pickup_alerts", tables_dir, streams.delivered(tables_dir, "encounter"))
    source = streams.table_stream(spark, tables_dir, "encounter")
    _run(streams.alert_duplicate_pickups(source, f"{root}/table", f"{root}/checkpoint"))
    return streams.duplicate_pickup_alerts(spark, f"{root}/table")


def stream_missed_pickup_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for patients whose next pickup date passed without a new pickup.

    Pickups are landed as they arrive; the alerts are then derived from all that have arrived.
    """
    root = delivery_state_dir(spark, "missed_pickup_monitor", tables_dir, streams.delivered(tables_dir, "encounter"))
    source = streams.table_stream(spark, tables_dir, "encounter")
    _run(streams.land_pickups(source, f"{root}/pickups", f"{root}/checkpoint"))
    t = Tables(spark, tables_dir)
    due_dates = live(t.obs).filter(
        (F.col("concept_id") == CODES.next_pickup_date) & F.col("value_datetime").isNotNull()
    ).select("encounter_id", F.col("value_datetime").alias("due_date"))
    exited = cohorts.exited_art_program(t, OPEN_EXITS).select("patient_id").distinct()
    return publish(streams.missed_pickups(spark.read.parquet(f"{root}/pickups"), due_dates, exited), f"{root}/alerts")


def stream_answered_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits joined with their answers as both arrive; visits still without answers have one row without."""
    root = delivery_state_dir(
        spark, "paired_visits", tables_dir, streams.delivered(tables_dir, "{encounter,obs}")
    )
    source = streams.table_stream(spark, tables_dir, "encounter")
    answers = streams.table_stream(spark, tables_dir, "obs")
    _run(streams.pair_visits_with_answers(source, answers, f"{root}/pairs", f"{root}/pairs_checkpoint"))
    _run(streams.land_visits(source, f"{root}/visits", f"{root}/visits_checkpoint"))
    visits = spark.read.schema(streams.VISIT_SCHEMA).parquet(f"{root}/visits")
    pairs = streams.landed_rows(spark, f"{root}/pairs", streams.PAIR_SCHEMA)
    return publish(streams.answered_visits(visits, pairs), f"{root}/table")
