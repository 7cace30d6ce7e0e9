"""Landing an extract and preparing one facility's extract for export."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.config import CODES, Codes
from cohortspark.operators import repair
from cohortspark.sources.sinks import exists, latest_snapshot, publish
from cohortspark.sources.tables import SCHEMAS, TABLE_NAMES, SchemaMismatchError, Tables, read_table, table_path


# Columns the reports filter on, by table. Landed files are sorted by them
# within each partition, so Parquet row-group statistics let later scans skip
# whole row groups for a concept, visit type or facility.
CLUSTER_COLUMNS = {
    "obs": ["concept_id", "location_id", "person_id"],
    "encounter": ["encounter_type", "location_id", "patient_id"],
    "patient_program": ["program_id", "location_id"],
    "person_attribute": ["person_attribute_type_id", "person_id"],
    "patient_identifier": ["identifier_type", "patient_id"],
}


def load_extract(
    spark: SparkSession,
    source_root: str,
    target_root: str,
    tables: tuple[str, ...] = TABLE_NAMES,
    cluster_columns: dict[str, list[str]] | None = None,
) -> tuple[DataFrame, dict[str, str]]:
    """Read each table with its declared schema and store it as a new snapshot.

    A table whose stored types differ from the declared ones is not loaded;
    its error is returned instead of a row. Nothing is dropped, deduplicated
    or altered; rows are only ordered within each partition by
    ``cluster_columns`` (no shuffle), which makes filtered scans of the landed
    copy cheaper. Returns (table, rows) for the tables stored, and the errors
    by table. :func:`cohortspark.sources.landed_tables` reads the landed copy.
    """
    clustering = CLUSTER_COLUMNS if cluster_columns is None else cluster_columns
    errors: dict[str, str] = {}
    readable: dict[str, DataFrame] = {}
    for name in tables:
        try:
            readable[name] = read_table(spark, source_root, name)
        except SchemaMismatchError as err:
            errors[name] = str(err)

    def land(name: str) -> tuple[str, int]:
        rows = readable[name]
        if clustering.get(name):
            rows = rows.sortWithinPartitions(*clustering[name])
        stored = publish(rows, f"{target_root.rstrip('/')}/{name}")
        return name, stored.count()

    counts = concurrently(land, list(readable))
    summary = spark.createDataFrame(counts, "table STRING, rows BIGINT")
    return summary, errors


def concurrently(fn, items: list, workers: int = 4) -> list:
    """Run independent Spark jobs (one per item) from a few driver threads.

    Each job is still distributed; the threads only keep the cluster busy
    while a small table's job leaves most executors idle.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(items)))) as pool:
        return list(pool.map(fn, items))


def current_properties(spark: SparkSession, source_root: str, kept_dir: str) -> DataFrame:
    """The property table as the last export left it in ``kept_dir``, or else the extract's own, which may be missing."""
    kept = latest_snapshot(spark, kept_dir)
    if kept is not None:
        return spark.read.schema(SCHEMAS["global_property"]).parquet(kept)
    if exists(spark, table_path(source_root, "global_property")):
        return read_table(spark, source_root, "global_property")
    return spark.createDataFrame([], SCHEMAS["global_property"])


@dataclass(frozen=True)
class ExportResult:
    """Repaired snapshots and the audits delivered with them."""

    encounter: DataFrame
    obs: DataFrame
    visit: DataFrame
    patient_program: DataFrame
    global_property: DataFrame
    newly_voided: DataFrame
    duplicate_identifiers: DataFrame
    remaining_duplicates: DataFrame


def prepare_export(
    t: Tables,
    facility_code: int | str,
    location: int,
    cutoff: date | datetime | str,
    properties: DataFrame,
    codes: Codes = CODES,
) -> ExportResult:
    """Stamp export properties, relocate rows, void duplicate pickups and home
    visits with their observations, and audit shared NIDs.

    Duplicates are found on the input, before relocation (which does not
    change them); both visit types are repaired in one pass. Nothing is written
    here: see :func:`write_export`.
    """
    voids = repair.void_duplicate_visits(t.encounter, [codes.pickup, codes.home_visit])
    encounter = repair.normalize_location(voids.encounter, location)
    obs = repair.normalize_location(repair.cascade_void(t.obs, voids.newly_voided), location)
    visit = repair.normalize_location(t.visit, location)
    programme = repair.normalize_location(t.patient_program, location)
    props = repair.stamp_export_properties(properties, facility_code, cutoff)
    remaining = repair.duplicate_visit_groups(encounter, codes.pickup).withColumn(
        "encounter_type", F.lit(codes.pickup)
    ).unionByName(
        repair.duplicate_visit_groups(encounter, codes.home_visit).withColumn("encounter_type", F.lit(codes.home_visit))
    )
    return ExportResult(
        encounter=encounter,
        obs=obs,
        visit=visit,
        patient_program=programme,
        global_property=props,
        newly_voided=voids.newly_voided,
        duplicate_identifiers=repair.duplicate_identifiers(t.patient_identifier, codes.nid_identifier),
        remaining_duplicates=remaining,
    )


def write_export(result: ExportResult, target_root: str) -> ExportResult:
    """Write every repaired table and audit as a new snapshot under ``target_root``.

    The input is never written over. The returned result reads the stored
    snapshots, so later steps start from the files rather than recomputing.
    """
    root = target_root.rstrip("/")
    names = [
        "encounter",
        "obs",
        "visit",
        "patient_program",
        "global_property",
        "newly_voided",
        "duplicate_identifiers",
        "remaining_duplicates",
    ]
    stored = concurrently(lambda name: publish(getattr(result, name), f"{root}/{name}"), names)
    return ExportResult(**dict(zip(names, stored)))
