"""Declared schemas of the clinical extract and a lazily loaded table bundle.

Every table is read with its declared schema. The file's own schema is checked
first: a column of another type fails the read instead of being cast silently.
The check reads the footers of all files, in a small job of its own.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cohortspark.sources.sinks import exists, latest_snapshot

LONG, INT, STR, DATE, TS, DBL = LongType(), IntegerType(), StringType(), DateType(), TimestampNTZType(), DoubleType()


def _schema(*columns: tuple[str, DataType]) -> StructType:
    """A schema of nullable columns."""
    return StructType([StructField(name, kind, True) for name, kind in columns])


SCHEMAS: dict[str, StructType] = {
    "person": _schema(
        ("person_id", LONG), ("gender", STR), ("birthdate", DATE), ("birthdate_estimated", INT), ("dead", INT),
        ("death_date", DATE), ("voided", INT), ("date_created", TS),
    ),
    "patient": _schema(
        ("patient_id", LONG), ("voided", INT), ("date_created", TS),
    ),
    "person_name": _schema(
        ("person_name_id", LONG), ("person_id", LONG), ("given_name", STR), ("middle_name", STR),
        ("family_name", STR), ("preferred", INT), ("voided", INT),
    ),
    "person_address": _schema(
        ("person_address_id", LONG), ("person_id", LONG), ("state_province", STR), ("county_district", STR),
        ("address1", STR), ("address2", STR), ("address5", STR), ("address6", STR), ("voided", INT),
    ),
    "person_attribute": _schema(
        ("person_attribute_id", LONG), ("person_id", LONG), ("person_attribute_type_id", INT), ("value", STR),
        ("voided", INT),
    ),
    "patient_identifier": _schema(
        ("patient_identifier_id", LONG), ("patient_id", LONG), ("identifier", STR), ("identifier_type", INT),
        ("preferred", INT), ("location_id", INT), ("voided", INT),
    ),
    "encounter": _schema(
        ("encounter_id", LONG), ("patient_id", LONG), ("encounter_type", INT), ("encounter_datetime", TS),
        ("location_id", INT), ("visit_id", LONG), ("voided", INT), ("date_created", TS),
    ),
    "obs": _schema(
        ("obs_id", LONG), ("encounter_id", LONG), ("person_id", LONG), ("concept_id", INT),
        ("obs_datetime", TS), ("value_coded", INT), ("value_datetime", TS), ("value_numeric", DBL),
        ("value_text", STR), ("location_id", INT), ("voided", INT), ("date_created", TS),
    ),
    "patient_program": _schema(
        ("patient_program_id", LONG), ("patient_id", LONG), ("program_id", INT), ("date_enrolled", TS),
        ("date_completed", TS), ("location_id", INT), ("voided", INT),
    ),
    "patient_state": _schema(
        ("patient_state_id", LONG), ("patient_program_id", LONG), ("state", INT), ("start_date", DATE),
        ("end_date", DATE), ("voided", INT),
    ),
    "workflow_state": _schema(
        ("program_workflow_state_id", INT), ("program_workflow_id", INT), ("program_id", INT),
        ("concept_id", INT), ("initial", INT), ("terminal", INT),
    ),
    "concept_name": _schema(
        ("concept_name_id", LONG), ("concept_id", INT), ("name", STR), ("locale", STR),
        ("locale_preferred", INT),
    ),
}

# The clinical tables that a load lands.
TABLE_NAMES = tuple(SCHEMAS)

# Stays at a facility that encounters belong to. Only exports need them; an extract may come without.
SCHEMAS["visit"] = _schema(
    ("visit_id", LONG), ("patient_id", LONG), ("date_started", TS), ("date_stopped", TS), ("location_id", INT),
    ("voided", INT), ("date_created", TS),
)

# People registered at another facility. Their attributes come with them.
SCHEMAS["incoming_person"] = StructType([
    *SCHEMAS["person"].fields,
    StructField("attributes", ArrayType(_schema(
        ("person_attribute_id", LONG), ("person_attribute_type_id", INT), ("value", STR), ("voided", INT),
    )), True),
])
SCHEMAS["incoming_person_name"] = SCHEMAS["person_name"]
OPTIONAL = ("visit", "incoming_person", "incoming_person_name")

# Settings of the facility's system. Exports stamp them and keep their own copy.
SCHEMAS["global_property"] = _schema(
    ("global_property_id", LONG), ("property", STR), ("property_value", STR), ("description", STR), ("uuid", STR),
)


class SchemaMismatchError(ValueError):
    """A stored column's type differs from the declared schema."""


def table_path(root: str, name: str) -> str:
    """Location of one table under an extract folder: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(name: str, found: StructType, declared: StructType) -> None:
    """Raise unless every declared column is stored with exactly its declared type."""
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"{field.name}: missing")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"{field.name}: stored {stored[field.name].simpleString()},"
                f" declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"table {name}: " + "; ".join(problems))


def stored_schema(spark: SparkSession, name: str, path: str) -> StructType:
    """The schema that all files of a stored table agree on."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(path).schema
    except (PySparkException, Py4JJavaError) as err:
        if "CANNOT_MERGE" not in str(err):
            raise
        raise SchemaMismatchError(f"table {name}: its files store different types") from err


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one table with its declared schema after checking every file's stored one."""
    declared = schema or SCHEMAS[name]
    path = table_path(root, name)
    check_schema(name, stored_schema(spark, name, path), declared)
    return spark.read.schema(declared).parquet(path)


def read_landed_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest complete landed snapshot of one table, with its declared schema checked."""
    path = latest_snapshot(spark, f"{root.rstrip('/')}/{name}")
    if path is None:
        raise FileNotFoundError(f"no landed snapshot of {name} under {root}")
    check_schema(name, stored_schema(spark, name, path), SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Tables:
    """The extract as DataFrames, read on first use and then reused.

    ``Tables(spark, root)`` reads ``<root>/<table>.parquet``; ``Tables.of(spark,
    encounter=df, ...)`` wraps DataFrames built elsewhere (tests, streams,
    repaired snapshots). Reading is lazy, so a job touches only its tables.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, landed: bool = False, **frames: DataFrame):
        self.spark = spark
        self.root = root
        self.landed = landed
        self._frames: dict[str, DataFrame] = dict(frames)
        self._held: list[DataFrame] = []
        self._whole: dict[str, DataFrame] = {}
        self._managed = False

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, **frames)

    @classmethod
    def from_landed(cls, spark: SparkSession, root: str) -> "Tables":
        """The newest landed snapshot of each table under ``root`` (see ``load_extract``)."""
        return cls(spark, root, landed=True)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                self._frames[name] = self.spark.createDataFrame([], SCHEMAS[name])
            elif name in OPTIONAL and not self.landed and not exists(self.spark, table_path(self.root, name)):
                self._frames[name] = self.spark.createDataFrame([], SCHEMAS[name])
            elif self.landed:
                self._frames[name] = read_landed_table(self.spark, self.root, name)
            else:
                self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A bundle that shares this one's tables except the ones given."""
        out = Tables(self.spark, self.root, self.landed, **self._frames)
        out._frames.update(frames)
        out._held = list(self._held)
        out._whole = dict(self._whole)
        out._managed = self._managed
        return out

    def narrowed(self, **subsets: Column | DataFrame) -> "Tables":
        """A bundle whose named tables keep only a subset of their rows (a
        condition, or a DataFrame derived from the table), read once and kept
        (spilling to disk when needed) for the operators that scan them
        repeatedly. Call :meth:`release` when the job is done.
        """
        frames = {}
        for name, subset in subsets.items():
            rows = subset if isinstance(subset, DataFrame) else self.table(name).filter(subset)
            frames[name] = rows.persist(StorageLevel.MEMORY_AND_DISK)
        out = self.replace(**frames)
        out._managed = True
        for name in subsets:
            out._whole.setdefault(name, self.table(name))
        out._held = list(self._held) + list(frames.values())
        return out

    def keep(self, df: DataFrame) -> DataFrame:
        """Persist an intermediate result that several branches of a job read.

        Only a bundle made by :meth:`narrowed` keeps anything, since its owner
        calls :meth:`release` at the end; elsewhere ``df`` is returned as is,
        so calling an operator directly never leaves data behind.
        """
        if not self._managed:
            return df
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._held.append(kept)
        return kept

    def whole(self, name: str) -> DataFrame:
        """A table with every row, even in a narrowed bundle."""
        return self._whole[name] if name in self._whole else self.table(name)

    def release(self) -> None:
        """Drop the rows kept by :meth:`narrowed`."""
        for frame in self._held:
            frame.unpersist()
        self._held = []

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def live(df: DataFrame) -> DataFrame:
    """Rows that are not soft-deleted."""
    return df.filter(F.col("voided") == 0)


def live_patients(t: Tables) -> DataFrame:
    """``patient_id`` of every live patient row (one row per patient)."""
    return live(t.patient).select("patient_id")
