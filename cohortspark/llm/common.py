"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MERGERS = 8         # tasks that add up what all others have computed
POSITION_BITS = 33  # monotonically_increasing_id keeps the row's position in its low 33 bits


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of an extract folder: ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def unused(rows: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``rows`` has it."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_or_empty(text: str = "text") -> Column:
    """A text column with NULL read as the empty text."""
    return F.coalesce(F.col(text), F.lit(""))


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def spans(lengths: Sequence[int], most: int) -> Iterator[tuple[int, int]]:
    """Cut a list of items into consecutive (start, end) runs of about ``most`` in total length.

    An item longer than ``most`` gets a run of its own; no item is cut.
    """
    start = total = 0
    for i, n in enumerate(lengths):
        if i > start and total + n > most:
            yield start, i
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield start, len(lengths)


def with_row_number(rows: DataFrame, order: Sequence[str], column: str = "row") -> DataFrame:
    """Number all rows from 0 in the order of ``order``, without one task seeing them all.

    The rows are range-partitioned, sorted and numbered within partitions; each
    partition then adds the row count of those before it. The numbered rows go
    to the session's checkpoint folder, because range boundaries are sampled
    anew whenever the plan runs again: pass only the columns that are needed.
    """
    rows = rows.drop(column)
    part, place, before = (unused(rows, c) for c in ("_part", "_place", "_before"))
    local = (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(part, F.spark_partition_id())
        .withColumn(place, F.monotonically_increasing_id().bitwiseAND((1 << POSITION_BITS) - 1))
        .checkpoint()
    )
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = local.groupBy(part).agg(F.count(F.lit(1)).alias("n")).select(
        part, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(before)
    )
    # One row for each partition, so always small.
    return local.join(F.broadcast(offsets), part).withColumn(column, F.col(before) + F.col(place)).drop(
        part, place, before
    )


def unite(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of linked items: ``labels`` holds each item's smallest group member."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        np.minimum.at(labels, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(shorter := labels[labels], labels):
            labels = shorter


def finite_vector(vector: str, most: float = float("inf")) -> Column:
    """Whether a vector has components and all of them are numbers below ``most`` in size."""
    # NaN is greater than any number for Spark, so it fails the bound.
    small = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < most, F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & small, F.lit(False))


def commonest_length(vectors: DataFrame, vector: str) -> int:
    """The length that most vectors have, the smallest if several do; 0 without any vector."""
    lengths = vectors.groupBy(F.size(vector).alias("length")).count()
    first = lengths.orderBy(F.desc("count"), "length").first()
    return first["length"] if first else 0


def summed_arrays(rows: DataFrame, partial, size: int, kind: type = np.float64) -> np.ndarray:
    """The sum over all rows of an array of ``size`` numbers that ``partial`` computes for each batch.

    Every task makes one array. MERGERS tasks add them up, and the driver receives one from each of these.
    """

    def per_task(batches: Iterator[pd.DataFrame], add=partial) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                part = np.asarray(add(batch), kind).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"total": [total.tobytes()]})

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return per_task(batches, lambda batch: sum(np.frombuffer(b, kind) for b in batch["total"]))

    found = rows.mapInPandas(per_task, "total binary").repartition(MERGERS).mapInPandas(merged, "total binary").collect()
    return sum((np.frombuffer(r["total"], kind) for r in found), np.zeros(size, kind))


def stored(rows: DataFrame) -> DataFrame:
    """The rows, computed now and kept in the session's checkpoint folder.

    Spark deletes the shuffle files behind them at once, so that a later step has the disk for its own.
    """
    conf = rows.sparkSession.conf
    before = conf.get(FREE_SHUFFLES)
    conf.set(FREE_SHUFFLES, "true")
    try:
        # A new DataFrame, since each one keeps the setting it was made under.
        return rows.select("*").checkpoint()
    finally:
        conf.set(FREE_SHUFFLES, before)
