"""Data repair and audits: duplicate visits, cascaded voids, relocation, properties.

Repairs never change data in place. Each returns new DataFrames, and the
export job writes them as new snapshots.

Why one pass suffices for duplicate visits: an iterative repair that voids,
per patient, the lowest id among all duplicated rows, and repeats until no
group has two live rows, removes every group's ids in ascending order and so
keeps each group's highest id. Keeping the highest id per group directly
gives the same result with one aggregation and one join.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.config import CODES, Codes
from cohortspark.sources.tables import SCHEMAS

DUP_KEY = ["encounter_type", "patient_id", "encounter_datetime"]


@dataclass(frozen=True)
class VoidResult:
    """Encounters with their new ``voided`` flag, and the ids voided by this run."""

    encounter: DataFrame
    newly_voided: DataFrame


def void_duplicate_visits(encounter: DataFrame, types: Sequence[int]) -> VoidResult:
    """Void all but the highest id of each group of live visits of one type with
    equal patient and equal non-NULL time. Location is not part of the key.

    Several types are repaired in one pass; visits of other types are never
    voided, even when they share patient and time with a repaired one. Rerunning
    on the output changes nothing. The ids to void are found once, from visits of these types alone, and
    checkpointed; every repaired table derives from them.
    """
    candidates = encounter.filter(
        (F.col("voided") == 0)
        & F.col("encounter_type").isin(list(types))
        & F.col("patient_id").isNotNull()
        & F.col("encounter_datetime").isNotNull()
    )
    keep = (
        candidates.groupBy(*DUP_KEY)
        .agg(F.max("encounter_id").alias("_keep"), F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") >= 2)
        .drop("_n")
    )
    surplus = candidates.join(keep, DUP_KEY).filter(F.col("encounter_id") < F.col("_keep"))
    newly_voided = surplus.select("encounter_id").distinct().checkpoint()
    marked = encounter.join(newly_voided.withColumn("_new", F.lit(1)), "encounter_id", "left")
    return VoidResult(
        encounter=marked.withColumn("voided", F.coalesce("_new", "voided")).select(encounter.columns),
        newly_voided=newly_voided,
    )


def void_duplicate_pickups(encounter: DataFrame, codes: Codes = CODES) -> VoidResult:
    """Void repeated drug pickups, keeping the newest entry of each visit."""
    return void_duplicate_visits(encounter, [codes.pickup])


def void_duplicate_home_visits(encounter: DataFrame, codes: Codes = CODES) -> VoidResult:
    """Void repeated home-tracing visits, keeping the newest entry of each visit."""
    return void_duplicate_visits(encounter, [codes.home_visit])


def dedupe_obs(obs: DataFrame) -> DataFrame:
    """One row per ``obs_id``. Rows sharing an id are exact copies of one delivery."""
    return obs.dropDuplicates(["obs_id"])


def cascade_void(obs: DataFrame, voided_encounters: DataFrame) -> DataFrame:
    """Void every observation of the given encounters; leave all others as they are.

    Observations are not moved to the surviving encounter. Rows without an
    encounter cannot match, so they bypass the join instead of crowding the
    NULL key's partition.
    """
    ids = voided_encounters.select("encounter_id").distinct().withColumn("_hit", F.lit(True))
    attached = obs.filter(F.col("encounter_id").isNotNull()).join(ids, "encounter_id", "left")
    attached = attached.withColumn(
        "voided", F.when(F.col("_hit"), F.lit(1)).otherwise(F.col("voided"))
    ).select(obs.columns)
    return attached.unionByName(obs.filter(F.col("encounter_id").isNull()))


def normalize_location(df: DataFrame, location: int) -> DataFrame:
    """Set ``location_id`` to ``location`` on every row, voided rows included.

    Meant for a single facility's extract; never write the result over the input.
    """
    return df.withColumn("location_id", F.lit(location).cast("int"))


def duplicate_visit_groups(encounter: DataFrame, visit_type: int) -> DataFrame:
    """(patient, time, n) for groups of two or more live visits of one type.

    NULL patients or times group together like any value; location is ignored.
    """
    live_typed = encounter.filter((F.col("voided") == 0) & (F.col("encounter_type") == visit_type))
    return (
        live_typed.groupBy("patient_id", "encounter_datetime")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= 2)
    )


def duplicate_encounter_summary(encounter: DataFrame) -> DataFrame:
    """Per encounter type: groups of repeated live visits and the surplus rows they make."""
    groups = (
        encounter.filter(
            (F.col("voided") == 0) & F.col("patient_id").isNotNull() & F.col("encounter_datetime").isNotNull()
        )
        .groupBy(*DUP_KEY)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= 2)
    )
    return groups.groupBy("encounter_type").agg(
        F.count(F.lit(1)).alias("groups"), F.sum(F.col("n") - 1).alias("surplus")
    )


def duplicate_identifiers(patient_identifier: DataFrame, identifier_type: int = 2) -> DataFrame:
    """Identifiers of one type on two or more live rows, compared exactly.

    Rows are counted, so one patient holding an id twice is reported too.
    """
    return (
        patient_identifier.filter((F.col("voided") == 0) & (F.col("identifier_type") == identifier_type))
        .groupBy("identifier")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= 2)
    )


def encounters_by_location(encounter: DataFrame) -> DataFrame:
    """Encounter rows per location, NULL and voided included."""
    return encounter.groupBy("location_id").agg(F.count(F.lit(1)).alias("n"))


EXPORT_FACILITY_PROPERTY = "esaudemetadata.hfc"
EXPORT_CUTOFF_PROPERTY = "esaudemetadata.dateToImportTo"


def stamp_export_properties(
    props: DataFrame, facility_code: int | str, cutoff: date | datetime | str
) -> DataFrame:
    """Set the export's facility code and cut-off date in the property table.

    An existing property only gets the new value; a missing one is added with an
    unused id and a new UUID. Stamping the result again with the same values changes nothing.
    """
    cutoff_text = cutoff if isinstance(cutoff, str) else cutoff.strftime("%Y-%m-%d")
    stamps = {
        EXPORT_FACILITY_PROPERTY: (str(facility_code), "health facility code"),
        EXPORT_CUTOFF_PROPERTY: (cutoff_text, "Date when data should be fetched to provide it"),
    }
    value = F.col("property_value")
    for name, (text, _) in stamps.items():
        value = F.when(F.col("property") == name, F.lit(text)).otherwise(value)
    present = {r[0] for r in props.filter(F.col("property").isin(list(stamps))).select("property").distinct().collect()}
    highest = props.agg(F.max("global_property_id")).first()[0] or 0
    missing = [name for name in stamps if name not in present]
    added = props.sparkSession.createDataFrame(
        [(highest + i, name, *stamps[name], str(uuid.uuid4())) for i, name in enumerate(missing, 1)],
        SCHEMAS["global_property"],
    )
    return props.withColumn("property_value", value).unionByName(added)
