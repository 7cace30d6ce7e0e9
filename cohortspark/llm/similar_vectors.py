"""All pairs of similar embeddings, by an epsilon grid order join.

Vectors are scaled to length 1, so a cosine of at least c means a distance of at
most epsilon = sqrt(2 - 2c). They are sorted by the cells of a grid of that width
laid over their leading principal dimensions, and the sorted sequence is cut into
blocks. The join starts with the whole sequence against itself and splits
intervals into smaller ones, dropping pairs of intervals whose bounding boxes are
further apart than epsilon. The block pairs that are left are split in the same way
where they are compared, in double precision.

Equal vectors are compared once. A block pair reports how many links each vector
has, and a spanning forest of the links, so a dense cluster yields no list of
all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.common import commonest_length, finite_vector, summed_arrays, unite, with_row_number
from cohortspark.operators.components import connected_components
from cohortspark.operators.skew import join_per_key

BLOCK = 8192        # vectors in a block
TILE = 256          # rows of a block compared at once
DIMENSIONS = 6      # leading principal dimensions of the grid
FANOUT = 8          # smaller intervals in an interval


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def principal_dimensions(vectors: DataFrame, size: int, most: int = DIMENSIONS) -> np.ndarray:
    """The leading eigenvectors of the second moments of the unit vectors with ``size`` components."""

    def moments(rows: pd.DataFrame) -> np.ndarray:
        unit = _unit(np.stack(rows["vector"].tolist()).astype(np.float64))
        return unit.T @ unit

    total = summed_arrays(vectors.filter(F.size("vector") == size).select("vector"), moments, size * size)
    return np.linalg.eigh(total.reshape(size, size))[1][:, ::-1][:, :most]


def _places(unit: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Where unit vectors of one length lie in the grid's dimensions.

    Other lengths than the basis's are cut or read as ending in zeros. That brings no two vectors further apart.
    """
    shared = min(unit.shape[1], len(basis))
    return unit[:, :shared] @ basis[:shared]


def _blocks(vectors: DataFrame, basis: np.ndarray, epsilon: float, block: int) -> DataFrame:
    """Numbered blocks of the grid order, each with its bounding box and packed vectors.

    Vectors are ordered by their length first, which is also a dimension of the boxes.
    """

    @F.pandas_udf("array<double>")
    def place(rows: pd.Series) -> pd.Series:
        return pd.Series([_places(_unit(np.asarray(v, np.float64)[None]), basis)[0] for v in rows], dtype=object)

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row")
        at = np.column_stack([rows["size"] * 2.0, np.stack(rows["at"].tolist())])
        return pd.DataFrame({
            "block": rows["block"].iloc[:1].to_numpy(), "low": [at.min(0)], "high": [at.max(0)],
            **{c: [rows[c].to_numpy()] for c in ("key", "id", "copies", "size")},
            "vectors": [np.concatenate(rows["vector"].tolist()).tobytes()],
        })

    cells = {f"cell_{d}": F.floor(F.col("at")[d] / epsilon) for d in range(basis.shape[1])}
    placed = vectors.withColumn("size", F.size("vector")).withColumn("at", place("vector")).withColumns(cells)
    numbered = with_row_number(placed, ["size", *cells, "id"]).withColumn("block", F.floor(F.col("row") / block))
    return numbered.select("block", "row", "key", "id", "copies", "size", "at", "vector").groupBy("block").applyInPandas(
        pack, "block long, low array<double>, high array<double>, key array<long>, id array<long>,"
              " copies array<long>, size array<int>, vectors binary"
    )


def _near(a: str, b: str, epsilon: float) -> Column:
    """Whether two bounding boxes may hold vectors within epsilon; a little slack covers rounding."""
    gaps = F.zip_with(
        F.zip_with(f"{a}.low", f"{b}.high", lambda x, y: x - y),
        F.zip_with(f"{b}.low", f"{a}.high", lambda x, y: x - y),
        lambda x, y: F.greatest(x, y, F.lit(0.0)),
    )
    return F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap) <= epsilon * epsilon + 1e-9


def _block_pairs(boxes: DataFrame, epsilon: float) -> DataFrame:
    """Pairs (a, b), a <= b, of blocks that may hold similar vectors, by splitting intervals of blocks."""
    count = boxes.count()
    levels = 0
    while FANOUT**levels < count:
        levels += 1
    size = len(boxes.first()["low"])

    def corner(column: str, pick) -> Column:
        return F.array(*[pick(F.col(column)[d]) for d in range(size)]).alias(column)

    pairs = boxes.sparkSession.range(1).select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))

    def parts_of(interval: str) -> Column:
        first = F.col(interval) * FANOUT
        return F.explode(F.sequence(first, first + FANOUT - 1))

    for level in range(levels - 1, -1, -1):
        intervals = boxes.groupBy(F.floor(F.col("block") / FANOUT**level).alias("id")).agg(
            corner("low", F.min), corner("high", F.max)
        ).select("id", F.struct("low", "high").alias("box"))
        parts = pairs.select(parts_of("a").alias("a"), "b").select("a", parts_of("b").alias("b")).filter("a <= b")
        pairs = (
            parts.join(intervals.select(F.col("id").alias("a"), F.col("box").alias("x")), "a")
            .join(intervals.select(F.col("id").alias("b"), F.col("box").alias("y")), "b")
            .filter(_near("x", "y", epsilon)).select("a", "b").checkpoint()
        )
    return pairs


def _boxes(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest coordinates of each tile."""
    starts = np.arange(0, len(at), TILE)
    return np.minimum.reduceat(at, starts), np.maximum.reduceat(at, starts)


def _compare(threshold: float, epsilon: float, basis: np.ndarray, kind: str):
    """Compare the two blocks of each row; a block with itself counts every pair once from either side."""

    def by_length(vectors: bytes, sizes: np.ndarray) -> dict[int, tuple[int, np.ndarray]]:
        """For each length, the place of its first vector in the block and its unit vectors."""
        flat, ends = np.frombuffer(vectors, kind), np.cumsum(sizes)
        found = {}
        for size in np.unique(sizes):
            first, last = np.searchsorted(sizes, size), np.searchsorted(sizes, size, "right")
            rows = flat[ends[first] - size:ends[last - 1]].reshape(-1, size)
            found[int(size)] = first, _unit(rows.astype(np.float64))
        return found

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for r in rows.itertuples():
                same, n = r.a == r.b, len(r.left_key)
                copies = np.concatenate([r.left_copies, r.right_copies]).astype(np.float64)
                links, labels = np.zeros(len(copies)), np.arange(len(copies))
                lefts, rights = by_length(r.left_vectors, r.left_size), by_length(r.right_vectors, r.right_size)
                for size in lefts.keys() & rights.keys():
                    (at, left), (other, right) = lefts[size], rights[size]
                    (low, high), (right_low, right_high) = _boxes(_places(left, basis)), _boxes(_places(right, basis))
                    for tile, i in enumerate(range(0, len(left), TILE)):
                        gap = np.maximum(np.maximum(low[tile] - right_high, right_low - high[tile]), 0)
                        near = np.repeat((gap * gap).sum(1) <= epsilon * epsilon + 1e-9, TILE)[:len(right)]
                        columns = np.flatnonzero(near)
                        x, y = np.nonzero(left[i:i + TILE] @ right[columns].T >= threshold)
                        x, y = x + at + i, columns[y] + other
                        if same:
                            x, y = x[x != y], y[x != y]
                        else:
                            y = y + n
                            links += np.bincount(y, copies[x], len(links))
                        links += np.bincount(x, copies[y], len(links))
                        labels = unite(labels, x, y)
                linked = np.flatnonzero((links > 0) | (labels != np.arange(len(labels))))
                keys, ids = np.concatenate([r.left_key, r.right_key]), np.concatenate([r.left_id, r.right_id])
                yield pd.DataFrame({
                    "key": keys[linked], "id": ids[linked], "other_key": keys[labels[linked]],
                    "other_id": ids[labels[linked]], "links": links[linked].astype(np.int64),
                })

    return compare


def similar_vectors(
    rows: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.9, block: int = BLOCK
) -> DataFrame:
    """``(key, n_links, component_id)`` for every row.

    ``n_links`` counts the other vectors with a cosine of at least ``threshold``;
    ``component_id`` is the smallest key reachable over such links, the row's own if
    there are none. Vectors that are NULL, empty, zero, or hold NULL or
    non-finite components link with nothing, and neither do rows with a NULL key or
    vectors of different lengths. Keys must be whole numbers. Rows that share a key are
    rows of their own: each has the links of its own vector.
    """
    epsilon = float(np.sqrt(2 - 2 * threshold))
    stored_as = rows.schema[vector].dataType.elementType.typeName()
    element, kind = ("float", "<f4") if stored_as == "float" else ("double", "<f8")
    all_rows = rows.select(F.col(key).cast("long").alias("key"), F.col(vector).cast(f"array<{element}>").alias("vector"))
    some = F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False))
    usable = F.col("key").isNotNull() & finite_vector("vector") & some
    alone = [F.col("key").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id")]
    valid = all_rows.filter(usable)
    distinct = valid.groupBy("vector").agg(F.min("key").alias("key"), F.count(F.lit(1)).alias("copies")).withColumn(
        "id", F.monotonically_increasing_id()
    ).checkpoint()
    size = commonest_length(distinct, "vector")
    if not size:
        return all_rows.select(*alone)

    basis = principal_dimensions(distinct, size)
    blocks = _blocks(distinct, basis, epsilon, block).checkpoint()
    pairs = _block_pairs(blocks.select("block", "low", "high"), epsilon)
    columns = ("key", "id", "copies", "size", "vectors")
    left, right = (
        blocks.select(F.col("block").alias(side), *[F.col(c).alias(f"{name}_{c}") for c in columns])
        for side, name in (("a", "left"), ("b", "right"))
    )
    # Pairs are few and short, but each is much work: deal them out evenly.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pairs.repartitionById(tasks, F.pmod(F.col("a") * (F.col("a") + 1) / 2 + F.col("b"), F.lit(tasks)).cast("int"))
    found = dealt.join(left, "a").join(right, "b").mapInPandas(
        _compare(threshold, epsilon, basis, kind), "key long, id long, other_key long, other_id long, links long"
    ).checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    # The key comes first, so the smallest node of a group has its smallest key.
    edges = found.filter("id != other_id").select(
        F.struct("key", "id").alias("node"), F.struct(F.col("other_key").alias("key"), F.col("other_id").alias("id")).alias("other")
    )
    groups = connected_components(edges, "node", "other").select("node.id", F.col("component.key").alias("component"))
    per_vector = distinct.join(links, "id", "left").join(groups, "id", "left").select(
        "vector", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "key").alias("component_id"),
    ).checkpoint()
    return join_per_key(valid, per_vector, ["vector"], "copies").select(
        F.col("key").alias(key), "n_links", "component_id"
    ).unionByName(all_rows.filter(~usable).select(*alone))
