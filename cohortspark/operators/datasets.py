"""Tables for analysis outside the reports: one wide row per visit, and a de-identified extract."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions import days_between
from cohortspark.operators.timeline import latest_answer
from cohortspark.sources.tables import Tables, live

# Column of the wide table: the question's concept and where its answer is stored.
ANSWER_COLUMNS = {
    "next_pickup": (5096, "value_datetime"),
    "next_consultation": (1410, "value_datetime"),
    "art_start_date": (1190, "value_datetime"),
    "delivery_date": (1600, "value_datetime"),
    "art_plan": (1255, "value_coded"),
    "pregnant": (1982, "value_coded"),
    "register_book": (6263, "value_coded"),
    "contact_consent": (6309, "value_coded"),
    "regimen": (1088, "value_coded"),
    "clinical_stage": (5356, "value_coded"),
    "visit_reason": (2016, "value_coded"),
    "patient_found": (2017, "value_coded"),
    "children": (5573, "value_numeric"),
    "weeks_pregnant": (1279, "value_numeric"),
    "weight": (5089, "value_numeric"),
    "viral_load": (856, "value_numeric"),
    "cd4": (5497, "value_numeric"),
    "days_of_drugs": (1715, "value_numeric"),
    "notes": (1390, "value_text"),
}


def flat_encounters(t: Tables, columns: dict[str, tuple[int, str]] | None = None) -> DataFrame:
    """One row per live encounter with a column per question, null where it has no answer.

    Of several answers to one question the one with the highest ``obs_id`` stands.
    """
    columns = columns or ANSWER_COLUMNS
    concepts = [concept for concept, _ in columns.values()]
    answers = live(t.obs).filter(F.col("encounter_id").isNotNull() & F.col("concept_id").isin(concepts))
    wide = answers.groupBy("encounter_id").agg(
        *[latest_answer(concept, value).alias(name) for name, (concept, value) in columns.items()]
    )
    visits = live(t.encounter).select("encounter_id", "patient_id", "encounter_type", "encounter_datetime", "location_id")
    return visits.join(wide, "encounter_id", "left")


def hash_keys(spark: SparkSession, secret: str) -> tuple[Column, Column]:
    """The two padded HMAC keys of ``secret``, as columns.

    They are read as data: a literal would appear in plans, and so in event logs.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    pads = [bytearray(b ^ pad for b in key) for pad in (0x36, 0x5C)]
    keys = spark.createDataFrame([tuple(pads)], "_inner binary, _outer binary")
    return keys.select("_inner").scalar(), keys.select("_outer").scalar()


def keyed_hash(value: Column, keys: tuple[Column, Column]) -> Column:
    """HMAC-SHA256 of the value's text, as lowercase hex, with the keys from :func:`hash_keys`."""
    inner, outer = keys
    digest = F.unhex(F.sha2(F.concat(inner, value.cast("string").cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def research_extract(t: Tables, secret: str) -> DataFrame:
    """Every live answer of every live patient under a pseudonym, with days counted from the first visit.

    Equal secrets give equal pseudonyms. Names, places, dates and free text are left out,
    and rows are placed and ordered by a keyed hash of their ids, so that their order tells nothing either.
    """
    keys = hash_keys(t.spark, secret)
    answers = live(t.obs).select(
        "obs_id", "encounter_id", F.col("person_id").alias("patient_id"), "concept_id",
        F.to_date("obs_datetime").alias("answered"), "value_coded", "value_numeric", F.to_date("value_datetime").alias("value_date"),
    )
    day_zero = live(t.encounter).groupBy("patient_id").agg(F.min("encounter_datetime").alias("day_zero"))
    patients = live(t.patient).select("patient_id").join(day_zero, "patient_id", "left")
    forms = t.encounter.select("encounter_id", "encounter_type")
    rows = answers.join(forms, "encounter_id", "left").join(patients, "patient_id").select(
        F.unhex(F.substring(keyed_hash(F.concat(F.lit("order of "), "obs_id"), keys), 1, 16)).alias("place"),
        "obs_id",
        "patient_id",
        days_between(F.col("answered"), F.col("day_zero")).alias("day"),
        "encounter_type",
        "concept_id",
        "value_coded",
        "value_numeric",
        days_between(F.col("value_date"), F.col("day_zero")).alias("value_day"),
    )
    # Copies of an answer have the same place, so they meet without a shuffle of their own. The long pseudonyms come last.
    placed = rows.repartition("place").dropDuplicates(["place", "obs_id"]).sortWithinPartitions("place")
    return placed.select(
        keyed_hash(F.col("patient_id"), keys).alias("patient_key"), "day", "encounter_type", "concept_id", "value_coded",
        "value_numeric", "value_day",
    )
