"""Readers for the clinical extract and the visit-type lookup, and snapshot writers."""

from cohortspark.sources.sinks import output_root, publish, read_snapshot, write_snapshot
from cohortspark.sources.tables import (
    SCHEMAS,
    TABLE_NAMES,
    SchemaMismatchError,
    Tables,
    live,
    live_patients,
    read_landed_table,
    read_table,
)
from cohortspark.sources.visit_mapping import read_visit_mapping, standard_visit_mapping

__all__ = [
    "SCHEMAS",
    "TABLE_NAMES",
    "SchemaMismatchError",
    "Tables",
    "live",
    "live_patients",
    "output_root",
    "publish",
    "read_landed_table",
    "read_snapshot",
    "read_table",
    "read_visit_mapping",
    "standard_visit_mapping",
    "write_snapshot",
]
