"""The encounter-type to visit-type lookup.

The lookup is kept as text, one pair per line::

    encounterTypeId:visitTypeId
     71:4, CLINIC: EYES: FOLLOW-UP
    72:9 , CLINIC:TEETH :FIRST VISIT

Each line holds ``encounter type:visit type,`` and then ``encounter label:visit
label``, where labels may themselves contain colons (the visit label follows
the last one). Spacing is uneven and some lines end in ``----``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# (encounter_type, visit_type) pairs of the standard lookup, in file order.
# Types 6 and 9 appear twice: visit type 5 is a patient's first follow-up and
# visit type 3 every later one.
VISIT_TYPE_PAIRS = (
    (12, 1), (26, 2), (6, 3), (9, 3), (10, 4), (6, 5), (9, 5), (13, 7), (18, 8),
    (23, 9), (11, 9), (19, 10), (24, 10), (29, 10), (8, 11), (5, 12), (7, 12),
    (1, 12), (3, 12), (27, 13), (32, 14), (33, 14), (30, 10), (21, 15), (34, 10),
    (25, 13), (28, 1),
)
FIRST_FOLLOWUP_VISIT_TYPE = 5
LATER_FOLLOWUP_VISIT_TYPE = 3

MAPPING_SCHEMA = "encounter_type INT, visit_type INT, encounter_label STRING, visit_label STRING"

_PAIR = r"^\s*(\d+)\s*:\s*(\d+)\s*,(.*)$"


def standard_visit_mapping(spark: SparkSession) -> DataFrame:
    """The standard lookup as a DataFrame (labels are not carried)."""
    rows = [(e, v, None, None) for e, v in VISIT_TYPE_PAIRS]
    return spark.createDataFrame(rows, MAPPING_SCHEMA)


def read_visit_mapping(spark: SparkSession, path: str) -> DataFrame:
    """Parse a lookup file into typed rows; the header and blank lines are skipped."""
    lines = spark.read.text(path)
    pair = lines.filter(F.col("value").rlike(_PAIR))
    rest = F.trim(F.regexp_replace(F.regexp_extract("value", _PAIR, 3), r"\s*-+\s*$", ""))
    return pair.select(
        F.regexp_extract("value", _PAIR, 1).cast("int").alias("encounter_type"),
        F.regexp_extract("value", _PAIR, 2).cast("int").alias("visit_type"),
        F.trim(F.regexp_extract(rest, r"^(.*):([^:]*)$", 1)).alias("encounter_label"),
        F.trim(F.regexp_extract(rest, r"^(.*):([^:]*)$", 2)).alias("visit_label"),
    )
