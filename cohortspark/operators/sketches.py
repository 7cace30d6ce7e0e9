"""Mergeable summaries of the patients seen, for distinct counts over any months and facilities.

A summary is a theta sketch: the smallest hashes of the patient ids. Two of them can be merged and intersected, so
the visits are read once and every later question is answered from the summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions import month_start
from cohortspark.sources.tables import Tables, live

# Binary logarithm of the hashes kept: at most 128 KB a summary, with a standard error of 0.8%.
SIZE = 14


def patient_sketches(t: Tables, size: int = SIZE) -> DataFrame:
    """One summary (``patients``) of the patients with live visits for each facility and month."""
    visits = live(t.encounter).filter(F.col("encounter_datetime").isNotNull() & F.col("location_id").isNotNull())
    return visits.groupBy("location_id", month_start(F.col("encounter_datetime")).alias("month")).agg(
        F.theta_sketch_agg("patient_id", size).alias("patients")
    )


def merged(sketches: DataFrame, *by: Column | str, size: int = SIZE) -> DataFrame:
    """One summary for each value of ``by``, or one for all; a patient in several of them counts once.

    Filter ``sketches`` first to ask about some months or facilities.
    """
    return sketches.groupBy(*by).agg(F.theta_union_agg("patients", size).alias("patients"))


def estimate(patients: Column | str) -> Column:
    """The number of patients in a summary."""
    return F.theta_sketch_estimate(patients).cast("double")


def shared_patients(sketches: DataFrame, size: int = SIZE, parts: int = 16) -> DataFrame:
    """For each year and pair of facilities with visits in it: patients seen at either and at both.

    A year's pairs are split into ``parts`` by their first facility, so that a year with many facilities keeps
    several tasks busy.
    """
    yearly = merged(sketches, F.year("month").alias("year"), "location_id", size=size)
    part = F.pmod(F.xxhash64("location_id"), F.lit(parts)).cast("int")
    one = yearly.select("year", part.alias("part"), F.col("location_id").alias("location_a"), F.col("patients").alias("a"))
    other = yearly.select(
        "year", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.col("location_id").alias("location_b"),
        F.col("patients").alias("b"),
    )
    return one.join(other, ["year", "part"]).filter("location_a < location_b").select(
        "year", "location_a", "location_b",
        estimate(F.theta_union("a", "b", size)).alias("either"), estimate(F.theta_intersection("a", "b")).alias("both"),
    )
