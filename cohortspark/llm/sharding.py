"""A reproducible shuffle into shards that needs no table of assignments.

A Feistel network permutes the numbers below a power of four; walking the
cycle until the result falls below the row count makes it a permutation of
the global row numbers. The permuted number alone gives shard and slot, so
anyone who knows row number, row count and seed can compute where a row is,
and which row lies in a given slot.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.common import with_row_number

ROUNDS = 6


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    """The splitmix64 finaliser, which spreads every input bit over all output bits."""
    x = x + np.uint64(key)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _round_keys(seed: int) -> list[int]:
    return [int(k) for k in _mix(np.arange(1, ROUNDS + 1, dtype=np.uint64), seed % (1 << 64))]


def permute(rows: np.ndarray, n: int, seed: int = 0, inverse: bool = False) -> np.ndarray:
    """Where a seeded permutation of 0 .. n-1 puts each of ``rows`` (or, inverted, where each came from)."""
    half = np.uint64(max(1, ((max(n, 2) - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = _round_keys(seed)
    out = np.asarray(rows, dtype=np.uint64).copy()
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        if inverse:
            for k in reversed(keys):
                left, right = right ^ (_mix(left, k) & mask), left
        else:
            for k in keys:
                left, right = right, left ^ (_mix(right, k) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= np.uint64(n)]
    return out.astype(np.int64)


def row_at(shard: int, slot: int, shards: int, n: int, seed: int = 0) -> int:
    """The global row number of the row in one slot of one shard."""
    return int(permute(np.array([slot * shards + shard]), n, seed, inverse=True)[0])


def shuffle_into_shards(rows: DataFrame, order: Sequence[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``row`` (global row number by ``order``), ``shard`` and ``slot`` to every row.

    Shards differ by one row at most, and slots run from 0 without gaps. The
    result depends on the rows, the order and the seed, not on partitioning;
    rows alike in all order columns share their numbers in any order. NULLs
    sort first. An empty table gives an empty table.
    """
    numbered = with_row_number(rows.drop("shard", "slot"), order)
    n = numbered.count()

    @F.pandas_udf("long")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for row in batches:
            yield pd.Series(permute(row.to_numpy(), n, seed))

    return (
        numbered.withColumn("slot", place("row"))
        .withColumn("shard", (F.col("slot") % shards).cast("int"))
        .withColumn("slot", F.expr(f"slot div {int(shards)}"))
    )
