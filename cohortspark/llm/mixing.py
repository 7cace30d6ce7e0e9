"""Mixing sources to target weights, with DataFrame operations only.

Every document gets a hash-random key. Within a source, documents are taken in
key order until their sizes fill the source's budget; a budget above the
source's size repeats whole epochs first. The position of the cut comes from
distributed prefix sums: sizes are summed for slices of the key range, a
running total over the slices finds the slice in which the budget ends, and
only that slice is sorted document by document. What remains for each source
is one key to compare with, so texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.common import unused

SLICE_BITS = 12            # 4096 slices of the key range per source
BROADCAST_SOURCES = 10_000  # join larger tables of sources by shuffling


def random_key(*identity: str | Column, seed: int = 0) -> Column:
    """A 64-bit key that looks random but depends only on the given columns and the seed."""
    return F.xxhash64(F.lit(seed), *identity)


def weighted_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most_epochs: float = 2
) -> DataFrame:
    """``(source, source_size, target)`` from ``sizes`` (source, source_size).

    The sources in code-point order (NULL last) take the weights in turn and
    divide ``share`` times the total size. No target exceeds ``most_epochs``
    times its source's size; what is cut off goes to the other sources by
    weight. Sorted by the water level at which each source is full, the first
    sources are full and the rest share what they leave.
    """
    if share > most_epochs:
        raise ValueError("share cannot exceed most_epochs: the targets could not be met")
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    full = F.col("source_size") * F.lit(float(most_epochs))
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (
        F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    ) / F.sum("weight").over(later)
    return (
        sizes.withColumn("weight", weight).withColumn("cap", full).withColumn("level", level)
        # A source is full if the level over it and all later ones reaches its cap;
        # the first that isn't full sets the level for itself and all later ones.
        .withColumn("open_level", F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level")))
        .withColumn("final", F.first("open_level", ignorenulls=True).over(
            by_level.rowsBetween(Window.unboundedPreceding, 0)))
        .select("source", "source_size",
                F.when(F.col("final").isNull(), F.col("cap")).otherwise(F.col("final") * F.col("weight")).alias("target"))
    )


def _slice(key: str) -> Column:
    return F.shiftrightunsigned(F.col(key), 64 - SLICE_BITS).cast("int")


def budget_cuts(keyed: DataFrame, targets: DataFrame) -> DataFrame:
    """Where each source's budget ends: ``(source, source_size, target, epochs, cut_slice, cut_key)``.

    ``keyed`` has (source, size, key). A document is taken ``epochs`` times, and
    once more if its slice lies before ``cut_slice``, or in it with a key up to
    ``cut_key``. The cut falls between two documents, at the one nearest to the budget.
    """
    same = lambda a, b: F.col(a).eqNullSafe(F.col(b))
    goals = targets.select(
        F.col("source").alias("_s"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
        .cast("int").alias("epochs"),
    ).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    running = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    slices = (
        keyed.groupBy("source", _slice("key").alias("slice")).agg(F.sum("size").alias("slice_size"))
        .withColumn("before", F.sum("slice_size").over(running) - F.col("slice_size"))
        .join(goals, same("source", "_s"))
        .filter((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("slice_size")))
        .select("_s", F.col("slice").alias("cut_slice"), "before", "rest")
    )
    within = Window.partitionBy("_s").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (
        keyed.withColumn("slice", _slice("key"))
        .join(slices, same("source", "_s") & (F.col("slice") == F.col("cut_slice")))
        .withColumn("middle", F.col("before") + F.sum("size").over(within) - F.col("size") / 2)
        .groupBy("_s", "cut_slice")
        .agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("key"))).alias("cut_key"))
        .withColumnRenamed("_s", "_c")
    )
    return goals.join(cuts, same("_s", "_c"), "left").select(
        F.col("_s").alias("source"), "source_size", "target", "epochs", "cut_slice", "cut_key"
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    identity: Sequence[str | Column],
    source: str = "source",
    seed: int = 0,
    copies: str = "copies",
    **targets,
) -> DataFrame:
    """Add how often the mix takes each document (``copies``), and its source's size and target.

    ``size`` is a document's weight in the budget (such as its word count),
    ``identity`` the columns that tell documents apart; rows alike in all of
    them are taken together. A NULL source is a source of its own, and a source
    without any size is never taken. An empty table gives an empty table.
    Existing columns named ``copies``, ``source_size`` or ``target`` are replaced.
    """
    key = random_key(*identity, seed=seed)
    keyed = docs.select(F.col(source).alias("source"), size.alias("size"), key.alias("key")).checkpoint()
    sizes = keyed.groupBy("source").agg(F.sum("size").alias("source_size"))
    docs = docs.drop(copies, "source_size", "target")
    cut, own = unused(docs, "_cut"), unused(docs, "_key")
    cuts = budget_cuts(keyed, weighted_targets(sizes, **targets)).select(F.struct("*").alias(cut)).checkpoint()
    if cuts.count() <= BROADCAST_SOURCES:
        cuts = F.broadcast(cuts)
    in_last_epoch = (_slice(own) < F.col(f"{cut}.cut_slice")) | (
        (_slice(own) == F.col(f"{cut}.cut_slice")) & (F.col(own) <= F.col(f"{cut}.cut_key"))
    )
    return (
        docs.withColumn(own, key)
        .join(cuts, F.col(source).eqNullSafe(F.col(f"{cut}.source")))
        .withColumn(copies, F.col(f"{cut}.epochs") + F.coalesce(in_last_epoch, F.lit(False)).cast("int"))
        .withColumn("source_size", F.col(f"{cut}.source_size"))
        .withColumn("target", F.col(f"{cut}.target"))
        .drop(cut, own)
    )


def repeat_rows(mixed: DataFrame, copies: str = "copies") -> DataFrame:
    """The mix itself: every row as often as ``copies`` says, without that column."""
    return mixed.filter(F.col(copies) > 0).withColumn(
        copies, F.explode(F.sequence(F.lit(1), F.col(copies)))
    ).drop(copies)
