"""Merging patient records that belong to one person."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.sources.tables import Tables, live, live_patients

# Tables whose rows move to the surviving record, and the column that names the record.
OWNED = {
    "person_name": "person_id", "person_address": "person_id", "person_attribute": "person_id",
    "patient_identifier": "patient_id", "encounter": "patient_id", "visit": "patient_id", "obs": "person_id",
    "patient_program": "patient_id",
}
RECORDS = {"patient": "patient_id", "person": "person_id"}


def absorbed_records(t: Tables, clusters: DataFrame) -> DataFrame:
    """``(old_id, new_id)`` for every record that another one takes over.

    ``clusters`` (patient_id, cluster_id) are groups of records confirmed to be one person. The lowest id with a
    live patient and a live person row survives; a cluster without one is left as it is.
    """
    people = live(t.person).select(F.col("person_id").alias("patient_id"))
    members = clusters.select("patient_id", "cluster_id").distinct()
    survivors = members.join(live_patients(t), "patient_id").join(people, "patient_id").groupBy("cluster_id").agg(
        F.min("patient_id").alias("new_id")
    )
    return members.join(survivors, "cluster_id").filter("patient_id != new_id").select(
        F.col("patient_id").alias("old_id"), "new_id"
    )


def merge_records(t: Tables, absorbed: DataFrame) -> dict[str, DataFrame]:
    """The ten tables after the merge, with the same rows in each.

    Everything recorded under an absorbed id, voided or not, gets the survivor's id. The absorbed patient and person
    rows keep their id and are voided.
    """
    merged = {}
    for name, key in (OWNED | RECORDS).items():
        rows = t.table(name)
        joined = rows.join(absorbed, F.col(key) == F.col("old_id"), "left")
        if name in OWNED:
            joined = joined.withColumn(key, F.coalesce("new_id", key))
        else:
            joined = joined.withColumn("voided", F.when(F.col("old_id").isNotNull(), F.lit(1)).otherwise(F.col("voided")))
        merged[name] = joined.select(*rows.columns)
    return merged


def moved_rows(t: Tables, absorbed: DataFrame) -> DataFrame:
    """Rows that move, per table and absorbed id; copies of an observation count once."""
    counts = []
    for name, key in OWNED.items():
        n = F.count_distinct("obs_id") if name == "obs" else F.count(F.lit(1))
        rows = t.table(name).join(absorbed, F.col(key) == F.col("old_id"))
        counts.append(rows.groupBy("old_id", "new_id").agg(n.alias("rows")).select(F.lit(name).alias("table"), "*"))
    return reduce(DataFrame.unionByName, counts)
