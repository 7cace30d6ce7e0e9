"""Row-level quality checks that quarantine what the reports cannot use as stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.sources.tables import Tables

DATE_ANSWER_CONCEPTS = (5096, 1410, 1190, 1600)
CODED_ANSWER_CONCEPTS = (1255, 1982, 6263, 6309)
NUMERIC_ANSWER_CONCEPTS = (5573, 5089, 1279)
EARLIEST_PLAUSIBLE = "1901-01-01"
LATEST_PLAUSIBLE = "2100-12-31"


def _reasons(df: DataFrame, key: str, checks: list[tuple[str, object]]) -> DataFrame:
    """One row per (key, reason) whose check is true."""
    tagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return df.select(key, F.explode(F.array_compact(tagged)).alias("reason"))


def validate_encounters(t: Tables) -> DataFrame:
    """(encounter_id, reason) for every failed check, voided rows included."""
    # One row per patient already; without another aggregation, Spark can split a hot patient's join.
    patients = t.patient.select("patient_id", F.lit(True).alias("_known"))
    enc = t.encounter.join(patients, "patient_id", "left")
    return _reasons(
        enc,
        "encounter_id",
        [
            ("null_time", F.col("encounter_datetime").isNull()),
            ("null_location", F.col("location_id").isNull()),
            ("unknown_patient", F.col("_known").isNull()),
            ("entered_before_visit", F.to_date("date_created") < F.to_date("encounter_datetime")),
        ],
    )


def validate_obs(t: Tables) -> DataFrame:
    """(obs_id, reason) for missing or implausible answers and detached observations.

    Repeated deliveries of one observation are reported once.
    """
    enc = t.encounter.select("encounter_id", F.col("patient_id").alias("_enc_patient"), F.lit(True).alias("_found"))
    attached = t.obs.filter(F.col("encounter_id").isNotNull()).join(enc, "encounter_id", "left")
    loose = (
        t.obs.filter(F.col("encounter_id").isNull())
        .withColumn("_enc_patient", F.lit(None).cast("bigint"))
        .withColumn("_found", F.lit(None).cast("boolean"))
    )
    obs = attached.unionByName(loose)
    concept = F.col("concept_id")
    no_answer = (
        (concept.isin(list(DATE_ANSWER_CONCEPTS)) & F.col("value_datetime").isNull())
        | (concept.isin(list(CODED_ANSWER_CONCEPTS)) & F.col("value_coded").isNull())
        | (concept.isin(list(NUMERIC_ANSWER_CONCEPTS)) & F.col("value_numeric").isNull())
    )
    out_of_range = (F.to_date("value_datetime") < F.lit(EARLIEST_PLAUSIBLE).cast("date")) | (
        F.to_date("value_datetime") > F.lit(LATEST_PLAUSIBLE).cast("date")
    )
    checks = [
        ("no_answer", no_answer),
        ("date_out_of_range", out_of_range),
        ("orphan", F.col("encounter_id").isNotNull() & F.col("_found").isNull()),
        ("person_mismatch", F.col("_found") & (F.col("_enc_patient") != F.col("person_id"))),
    ]
    return _reasons(obs, "obs_id", checks).distinct()


def obs_on_voided_encounters(t: Tables) -> DataFrame:
    """Live observations still attached to a voided encounter, one row per obs id."""
    voided = t.encounter.filter(F.col("voided") == 1).select("encounter_id")
    obs = t.obs.filter((F.col("voided") == 0) & F.col("encounter_id").isNotNull())
    hits = obs.join(voided, "encounter_id", "left_semi")
    return hits.select("obs_id", "encounter_id", "person_id", "concept_id").dropDuplicates(["obs_id"])
