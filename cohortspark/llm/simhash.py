"""SimHash fingerprints of word shingles, linked through anchor points.

Fingerprints that differ in few bits are found without comparing all pairs. The
64 bits are cut into pieces so that two linked fingerprints differ by one bit
at most in some piece. On each piece, the codewords of a Hamming code serve as
anchors: every value lies within one bit (the covering radius) of an anchor.
Each fingerprint goes to all anchors within that radius plus one bit, so two
linked fingerprints always meet at the anchor closest to either of them, and
only fingerprints at the same anchor are compared.

Equal fingerprints are one node. At an anchor with very many different
fingerprints, blocks of them are compared pair by pair of blocks in separate
tasks. What is passed on is a spanning forest of the links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.common import unite
from cohortspark.operators.components import connected_components

BITS = 64
HASH_SEED = 42
BLOCK = 1024  # fingerprints of one anchor that are compared at once


def simhash(text: str | None, words: int = 3) -> int:
    """Fingerprint of a text's word shingles, as a signed 64-bit number.

    A-Z are lower-cased and words end at ASCII white space. Repeated shingles
    count each time; a text shorter than a shingle is one shingle, and a text
    without words has fingerprint 0.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    if len(found) <= words:
        shingles = [b" ".join(found)]
    else:
        shingles = map(b" ".join, zip(*(found[i:] for i in range(words))))
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(s, HASH_SEED) for s in shingles])
    count = len(hashes) // 8
    ones = np.zeros(BITS, np.int64)
    for a in range(0, len(hashes), 1 << 20):
        ones += np.unpackbits(np.frombuffer(hashes[a:a + (1 << 20)], np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > count).tobytes(), "big", signed=True)


def with_simhash(docs: DataFrame, text: str = "text", column: str = "simhash", words: int = 3) -> DataFrame:
    """Add each whole text's fingerprint; an existing column of that name is replaced."""

    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, words) for t in texts], dtype="int64")

    return docs.withColumn(column, fingerprint(F.col(text)))


def _flips(width: int, reach: int) -> tuple[list[int], list[list[int]]]:
    """Parity masks of the anchors' code on ``width`` bits, and for each syndrome
    the bit flips, up to ``reach`` bits, that lead from a value to an anchor.

    The code is the longest Hamming code that fits; bits beyond it are free.
    """
    checks = (width + 1).bit_length() - 1
    coded = (1 << checks) - 1
    parities = [sum(1 << i for i in range(coded) if (i + 1) >> c & 1) for c in range(checks)]
    flips: list[list[int]] = [[] for _ in range(coded + 1)]
    for n in range(reach + 1):
        for bits in combinations(range(width), n):
            syndrome = 0
            for i in bits:
                syndrome ^= i + 1 if i < coded else 0
            mask = sum(1 << i for i in bits)
            flips[syndrome].append(mask - (1 << 64) if mask >> 63 else mask)
    return parities, flips


def _flipped(value: Column, masks: Column, piece: int) -> Column:
    return F.transform(masks, lambda m: F.struct(F.lit(piece).alias("piece"), value.bitwiseXOR(m).alias("anchor")))


def anchors(fingerprint: Column, distance: int) -> Column:
    """All (piece, anchor) a fingerprint is replicated to, for links of up to ``distance`` bits."""
    pieces = distance // 2 + 1
    reach = 1 + distance // pieces
    out, low = [], 0
    for p in range(pieces):
        width = BITS // pieces + (p < BITS % pieces)
        parities, flips = _flips(width, reach)
        value = F.shiftrightunsigned(fingerprint, low)
        if width < BITS:
            value = value.bitwiseAND(F.lit((1 << width) - 1))
        syndrome = sum(
            ((F.bit_count(value.bitwiseAND(F.lit(m))) % 2) * (1 << c) for c, m in enumerate(parities)), F.lit(0)
        )
        table = F.array(*[F.array(*[F.lit(m).cast("long") for m in row]) for row in flips])
        out.append(_flipped(value, F.element_at(table, (syndrome + 1).cast("int")), p))
        low += width
    return F.concat(*out)


def _forest(group: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between close fingerprints of equal ``group`` (sorted), reduced to a spanning forest."""
    ends = np.searchsorted(group, group, side="right")
    labels, at, gap = np.arange(len(group)), np.arange(len(group)), 1
    bits = prints.astype(np.uint64)  # of signed numbers, numpy would count the bits of the absolute value
    while len(at := at[at + gap < ends[at]]):
        close = np.bitwise_count(bits[at] ^ bits[at + gap]) <= distance
        labels = unite(labels, at[close], at[close] + gap)
        gap += 1
    linked = np.flatnonzero(labels != np.arange(len(labels)))
    return prints[linked], prints[labels[linked]]


def _at_anchors(distance: int, block: int):
    """Compare rows sorted by anchor; rows of anchors with over ``block`` fingerprints are
    passed on with a block number instead, without holding them in memory."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        large, blocks = None, 0  # the large anchor being passed on, and its blocks so far

        def deferred(rows: pd.DataFrame, number: int) -> pd.DataFrame:
            return rows.assign(other=np.int64(0), block=np.int32(number))

        def finished(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
            group = np.cumsum((rows["piece"].diff() != 0) | (rows["anchor"].diff() != 0)).to_numpy()
            a, b = _forest(group, rows["print"].to_numpy(), distance)
            yield pd.DataFrame({"piece": np.int32(-1), "anchor": np.int64(0), "print": a, "other": b, "block": np.int32(-1)})

        for rows in batches:
            rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
            while len(rows):
                last = (rows["piece"] == rows["piece"].iat[-1]) & (rows["anchor"] == rows["anchor"].iat[-1])
                if large is not None:
                    same = (rows["piece"] == large[0]) & (rows["anchor"] == large[1])
                    if same.any():
                        take = min(int(same.sum()), block)
                        yield deferred(rows.iloc[:take], blocks)
                        rows, blocks = rows.iloc[take:], blocks + 1
                        continue
                    large = None
                sizes = rows.groupby(["piece", "anchor"], sort=False)["print"].transform("size")
                over = np.flatnonzero((sizes > block).to_numpy())
                stop = int(over[0]) if len(over) else int(len(rows) - last.sum())
                if stop:
                    yield from finished(rows.iloc[:stop])
                    rows = rows.iloc[stop:]
                if not len(over):
                    break
                large, blocks = (rows["piece"].iat[0], rows["anchor"].iat[0]), 0
            held = rows
        if held is not None and len(held):
            yield from finished(held)

    return compare


def similar_fingerprints(prints: DataFrame, column: str, distance: int = 3, block: int = BLOCK) -> DataFrame:
    """A spanning forest ``(print, other)`` of all links between distinct fingerprints."""
    spread = prints.select(F.col(column).alias("print")).dropna().distinct().select(
        F.explode(anchors(F.col("print"), distance)).alias("_at"), "print"
    ).select("_at.piece", "_at.anchor", "print")
    found = spread.repartition("piece", "anchor").sortWithinPartitions("piece", "anchor", "print").mapInPandas(
        _at_anchors(distance, block), "piece int, anchor long, print long, other long, block int"
    ).checkpoint()
    links = found.filter("block < 0").select("print", "other")
    large = found.filter("block >= 0").select("piece", "anchor", "print", "block")
    pairs = large.join(large.groupBy("piece", "anchor").agg(F.max("block").alias("most")), ["piece", "anchor"]).select(
        "piece", "anchor", "print", "block", F.explode(F.sequence(F.lit(0), "most")).alias("with")
    ).select("piece", "anchor", F.least("block", "with").alias("a"), F.greatest("block", "with").alias("b"), "print")

    def compare_blocks(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = _forest(np.zeros(len(rows), np.int64), rows["print"].to_numpy(), distance)
        return pd.DataFrame({"print": a, "other": b})

    return links.unionByName(
        pairs.groupBy("piece", "anchor", "a", "b").applyInPandas(compare_blocks, "print long, other long")
    )


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, distance: int = 3
) -> DataFrame:
    """``(key, simhash, component_id)`` for every document.

    ``component_id`` is the smallest key reachable over links between
    fingerprints that differ in up to ``distance`` bits. NULL texts count as
    empty; rows with a NULL key are grouped but never name a group, unless all
    of a group's keys are NULL. An empty table gives an empty table.
    """
    prints = with_simhash(docs.select(F.col(key), F.col(text).alias("_text")), "_text", "simhash", words).select(
        key, "simhash"
    ).checkpoint()
    firsts = prints.groupBy("simhash").agg(F.min(key).alias("_first"))
    groups = connected_components(similar_fingerprints(prints, "simhash", distance), "print", "other")
    named = firsts.join(groups, F.col("simhash") == F.col("node"), "left").select(
        "simhash", "_first", F.coalesce("component", "simhash").alias("_group")
    )
    smallest = named.groupBy("_group").agg(F.min("_first").alias("component_id"))
    return prints.join(named.join(smallest, "_group").select("simhash", "component_id"), "simhash").select(
        key, "simhash", "component_id"
    )


def keep_one_per_group(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, distance: int = 3
) -> DataFrame:
    """The documents without near copies: of each group, the one with the smallest key stays.

    Rows that share a key count as one document. Rows with a NULL key stay.
    """
    copies = near_duplicate_groups(docs, key, text, words, distance).filter(
        F.col(key) != F.col("component_id")
    ).select(key)
    return docs.join(copies, key, "left_anti")
