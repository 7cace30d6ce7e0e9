"""Joins that stay balanced when a few keys hold a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOT_SHARE = 200  # a key with more than one row in 200 is hot, so there are fewer than 200 of them


def join_per_key(rows: DataFrame, per_key: DataFrame, keys: Sequence[str], count: str) -> DataFrame:
    """Add to every row the columns of ``per_key``, which has one row for each key of ``rows``.

    ``count`` is a column of ``per_key`` with the number of rows of its key; it is dropped.
    Keys that hold more than a 200th of all rows are joined by broadcast, which their share
    limits to 200 rows; the others are left to Spark. NULL keys match each other. ``per_key``
    is read three times, so pass a stored result.
    """
    total = per_key.agg(F.sum(count)).first()[0] or 0
    values = [c for c in per_key.columns if c not in (*keys, count)]
    renamed = per_key.select(
        *[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)], *values, F.col(count).alias("_rows")
    )
    hot = F.broadcast(renamed.filter(F.col("_rows") * HOT_SHARE > total).drop("_rows"))
    others = renamed.filter(F.col("_rows") * HOT_SHARE <= total).drop("_rows")
    same: Column = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(F.col(f"_key_{i}")) for i, k in enumerate(keys)])
    columns = [*rows.columns, *values]
    return rows.join(hot, same).select(*columns).unionByName(
        rows.join(hot, same, "left_anti").join(others, same).select(*columns)
    )


def ranked_in_groups(rows: DataFrame, groups: Sequence[str], order: Sequence[str], rank: str) -> DataFrame:
    """Number the rows of each group from 0 in the order of ``order``, however large a group is.

    Rows are sorted over all partitions at once, so a large group spans several, and each partition adds how many rows of
    its groups lie in earlier ones. The sorted rows go to the checkpoint folder, because range boundaries are sampled anew
    whenever the plan runs again. NULL is a group of its own.
    """
    keys = [*groups, *order]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_place")
    ).checkpoint()
    # One row for each group in a partition. Only a group that spans partitions has several.
    pieces = placed.groupBy(*groups, "_part").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).checkpoint()
    return join_per_key(placed, pieces, [*groups, "_part"], "_n").withColumn(
        rank, F.col("_before") + F.col("_place") - F.col("_first")
    ).drop("_part", "_place", "_first", "_before")
