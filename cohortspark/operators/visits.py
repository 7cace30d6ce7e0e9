"""Visit types of encounters from the encounter-type lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions import month_start
from cohortspark.operators.timeline import first_per_key
from cohortspark.sources.visit_mapping import (
    FIRST_FOLLOWUP_VISIT_TYPE,
    LATER_FOLLOWUP_VISIT_TYPE,
)

FOLLOWUP_TYPES = (6, 9)


def assign_visit_types(encounter: DataFrame, mapping: DataFrame) -> DataFrame:
    """Give every encounter (voided included) its visit type.

    Follow-up types map to two visit types: a patient's first live follow-up,
    by time (NULLs last) then id, is the first-follow-up type; every other
    follow-up is the later one. Types without a mapping get NULL. The
    first-follow-up id per patient is found by a partial aggregate.
    """
    single = (
        mapping.filter(~F.col("encounter_type").isin(list(FOLLOWUP_TYPES)))
        .groupBy("encounter_type")
        .agg(F.min("visit_type").alias("visit_type"))
    )
    followups = encounter.filter(
        (F.col("voided") == 0) & F.col("encounter_type").isin(list(FOLLOWUP_TYPES))
    ).withColumn("_no_time", F.col("encounter_datetime").isNull())
    firsts = first_per_key(
        followups, ["patient_id"], ["_no_time", "encounter_datetime", "encounter_id"]
    ).select("encounter_id", F.lit(True).alias("_first"))
    typed = (
        encounter.select("encounter_id", "patient_id", "encounter_type", "encounter_datetime", "location_id", "voided")
        .join(F.broadcast(single), "encounter_type", "left")  # the lookup has one row per form type
        .join(firsts, "encounter_id", "left")
    )
    visit_type = (
        F.when(
            F.col("encounter_type").isin(list(FOLLOWUP_TYPES)),
            F.when(F.col("_first"), F.lit(FIRST_FOLLOWUP_VISIT_TYPE)).otherwise(F.lit(LATER_FOLLOWUP_VISIT_TYPE)),
        )
        .otherwise(F.col("visit_type"))
        .cast("int")
    )
    return typed.withColumn("visit_type", visit_type).drop("_first")


def visit_type_monthly_counts(encounter: DataFrame, mapping: DataFrame) -> DataFrame:
    """Live, dated, located encounters per facility, month and visit type (NULL type included)."""
    typed = assign_visit_types(encounter, mapping).filter(
        (F.col("voided") == 0) & F.col("encounter_datetime").isNotNull() & F.col("location_id").isNotNull()
    )
    return typed.groupBy(
        "location_id", month_start(F.col("encounter_datetime")).alias("month"), "visit_type"
    ).agg(F.count(F.lit(1)).alias("n"))


def visits_for_encounters(encounter: DataFrame, visit: DataFrame) -> DataFrame:
    """A visit for every live, dated encounter whose visit is missing or unknown.

    The encounter joins the patient's live visit of that day with the lowest id. Without one, it shares a new visit
    (``created``) with the patient's other such encounters of that day. A new visit starts with the earliest of them, at its
    facility. Its id is the highest visit id in use plus the lowest encounter id of the group, counted from 1: no two
    groups share an encounter, so no two visits share an id, and a repeated run gives the same ones.
    """
    dated = encounter.filter((F.col("voided") == 0) & F.col("encounter_datetime").isNotNull())
    # Encounters without any visit id don't take part in the join, where they would all meet in one task.
    unknown = dated.filter(F.col("visit_id").isNotNull()).join(visit.select("visit_id"), "visit_id", "left_anti")
    open_rows = dated.filter(F.col("visit_id").isNull()).unionByName(unknown).select(
        "encounter_id", "patient_id", F.to_date("encounter_datetime").alias("day"), "encounter_datetime", "location_id"
    )
    known = visit.filter(F.col("voided") == 0).groupBy("patient_id", F.to_date("date_started").alias("day")).agg(
        F.min(F.struct("visit_id", "date_started")).alias("known")
    )
    used = visit.select("visit_id").unionByName(encounter.select("visit_id")).agg(F.max("visit_id")).first()[0] or 0
    lowest = encounter.agg(F.min("encounter_id")).first()[0] or 0
    days = open_rows.groupBy("patient_id", "day").agg(
        F.min("encounter_id").alias("first_id"),
        F.min(F.struct("encounter_datetime", "encounter_id", "location_id")).alias("earliest"),
    ).join(known, ["patient_id", "day"], "left").select(
        "patient_id", "day",
        F.coalesce("known.visit_id", F.col("first_id") + F.lit(max(used, 0) + 1 - lowest)).alias("visit_id"),
        F.col("known").isNull().alias("created"),
        F.coalesce("known.date_started", "earliest.encounter_datetime").alias("date_started"),
        F.when(F.col("known").isNull(), F.col("earliest.location_id")).alias("location_id"),
    )
    return open_rows.select("encounter_id", "patient_id", "day").join(days, ["patient_id", "day"]).select(
        "encounter_id", "visit_id", "created", "date_started", "patient_id", "location_id"
    )


def with_backfilled_visits(encounter: DataFrame, visit: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The encounter table with the visit ids of :func:`visits_for_encounters`, and the visit table with the new visits."""
    assigned = found.select("encounter_id", F.col("visit_id").alias("_found"))
    encounters = encounter.join(assigned, "encounter_id", "left").withColumn("visit_id", F.coalesce("_found", "visit_id"))
    new = found.filter("created").select("visit_id", "patient_id", "date_started", "location_id").distinct().select(
        "*", F.lit(0).alias("voided"), F.localtimestamp().cast("timestamp_ntz").alias("date_created")
    )
    return encounters.select(*encounter.columns), visit.unionByName(new, allowMissingColumns=True)
