"""Similarity digests of texts from their least probable byte windows.

The entropy of every short byte window is put in relation to how often windows of
that entropy occur in the corpus. Among neighbouring windows, the rarest kind wins;
windows that win often enough are a text's features. They are entered in a chain
of Bloom filters, which is the text's fingerprint. Two fingerprints are as alike as
their filters' common bits, beyond what chance gives, relative to all bits
of the shorter one.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.common import spans

WINDOW = 16             # bytes of a feature
NEIGHBOURS = 8          # windows that compete
LEAST_WINS = 3
LEVELS = 1000           # steps of entropy
LEAST_ENTROPY = 0.35    # share of the largest entropy below which a window is mere repetition
FILTER_BITS = 2048
FILTER_FEATURES = 160
CHUNK_BYTES = 1 << 20

# n log2 n in whole numbers, so that sums are exact in any order.
_WEIGHT = np.round(np.arange(WINDOW + 1) * np.log2(np.maximum(np.arange(WINDOW + 1), 1)) * 2**16).astype(np.int64)
_STEP = np.diff(_WEIGHT, prepend=0)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Entropy of the window at every byte, from 0 to LEVELS - 1."""
    n = len(data) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    # How often a byte occurs again in the next, and occurred in the last, WINDOW - 1 bytes.
    ahead, behind = np.ones(len(data), np.uint8), np.ones(len(data), np.uint8)
    for d in range(1, WINDOW):
        same = (data[:-d] == data[d:]).view(np.uint8)
        ahead[:-d] += same
        behind[d:] += same
    total = np.empty(n, np.int64)
    total[0] = _WEIGHT[np.bincount(data[:WINDOW], minlength=256)].sum()
    total[1:] = total[0] + np.cumsum(_STEP[behind[WINDOW:]] - _STEP[ahead[:n - 1]])
    return (_WEIGHT[WINDOW] - total) * (LEVELS - 1) // _WEIGHT[WINDOW]


def _joined(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of some texts, and where each text starts and ends."""
    ends = np.cumsum([len(t) for t in texts])
    return np.frombuffer(b"".join(texts), np.uint8), ends - [len(t) for t in texts], ends


def level_counts(texts: Sequence[bytes]) -> np.ndarray:
    """How many windows of some texts have each entropy level."""
    counts = np.zeros(LEVELS, np.int64)
    for a, b in spans([len(t) for t in texts], CHUNK_BYTES):
        data, starts, ends = _joined(texts[a:b])
        left = np.repeat(ends, ends - starts) - np.arange(len(data))
        levels = entropy_levels(data)
        counts += np.bincount(levels[left[:len(levels)] >= WINDOW], minlength=LEVELS)
    return counts


def rarity_ranks(counts: np.ndarray) -> np.ndarray:
    """Rank of every entropy level, the rarest first; mere repetition comes last."""
    order = np.lexsort((np.arange(LEVELS), counts, np.arange(LEVELS) < LEAST_ENTROPY * LEVELS))
    ranks = np.empty(LEVELS, np.int64)
    ranks[order] = np.arange(LEVELS)
    return ranks


def _features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Places of the features of all texts, in order."""
    if len(data) < WINDOW:
        return np.zeros(0, np.int64)
    # The first windows first, at equal rank: their place fills the low bits.
    best = ranks[entropy_levels(data)] << 32 | np.arange(len(data) - WINDOW + 1)
    reach = 1
    while reach < NEIGHBOURS:
        best = np.minimum(best[:-reach], best[reach:]) if len(best) > reach else best[:0]
        reach *= 2
    left = np.repeat(ends, ends - starts)[:len(best)] - np.arange(len(best))
    won = best[left >= WINDOW + NEIGHBOURS - 1] & 0xFFFFFFFF
    place, wins = np.unique(won, return_counts=True)
    runs = np.maximum(ends - starts - WINDOW - NEIGHBOURS + 2, 0)
    owner = np.searchsorted(ends, place, side="right")
    return place[wins >= np.minimum(LEAST_WINS, -(-runs[owner] // 4))]


def _hash(words: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each row of 64-bit words."""
    out = np.full(len(words), 0x9E3779B97F4A7C15, np.uint64)
    for column in words.T:
        out = (out ^ column) * np.uint64(0xBF58476D1CE4E5B9)
        out ^= out >> np.uint64(29)
    return out


def fingerprints(texts: Sequence[bytes], ranks: np.ndarray) -> list[np.ndarray]:
    """The chain of Bloom filters of each text, a row of bytes for each filter.

    A text too short for neighbouring windows is a single feature; an empty one has no filter.
    """
    out: list[np.ndarray] = []
    for a, b in spans([len(t) for t in texts], CHUNK_BYTES):
        part = texts[a:b]
        data, starts, ends = _joined(part)
        place = _features(data, starts, ends, ranks)
        owner = np.searchsorted(ends, place, side="right")
        windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[place] if len(place) else np.zeros((0, WINDOW), np.uint8)
        hashes = _hash(np.ascontiguousarray(windows).view("<u8"))
        short = np.flatnonzero((ends > starts) & (np.bincount(owner, minlength=len(part)) == 0))
        whole = [int.from_bytes(hashlib.blake2b(part[i], digest_size=8).digest(), "little") for i in short]
        owner, hashes = np.concatenate([owner, short]), np.concatenate([hashes, np.array(whole, np.uint64)])
        order = np.argsort(owner, kind="stable")
        owner, hashes = owner[order], hashes[order]
        count = np.bincount(owner, minlength=len(part))
        filters = -(-count // FILTER_FEATURES)
        first = np.cumsum(filters) - filters
        nth = np.arange(len(owner)) - (np.cumsum(count) - count)[owner]
        row = first[owner] + nth // FILTER_FEATURES
        bits = np.zeros((int(filters.sum()), FILTER_BITS), bool)
        for k in range(5):
            bits[row, (hashes >> np.uint64(11 * k)).astype(np.int64) % FILTER_BITS] = True
        packed = np.packbits(bits, axis=1)
        out += [packed[f:f + n] for f, n in zip(first, filters)]
    return out


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """How alike two fingerprints are, from 0 to 1; equal ones give 1."""
    if len(one) == len(other) and np.array_equal(one, other):
        return 1.0
    if len(one) > len(other):
        one, other = other, one
    if not len(one):
        return 0.0
    sizes = np.bitwise_count(other).sum(1, dtype=np.int64)
    scores, weights = [], []
    for f in one:
        size = int(np.bitwise_count(f).sum())
        common = np.bitwise_count(other & f).sum(1, dtype=np.int64)
        chance = sizes * size / FILTER_BITS
        scores.append(((common - chance) / np.maximum(size - chance, 1)).max())
        weights.append(size)
    return float(np.clip(np.average(scores, weights=weights), 0, 1))


# Documents and their neighbours -----------------------------------------------------


def _bytes(texts: Sequence[str]) -> list[bytes]:
    return [t.encode("utf-8", "replace") for t in texts]


def corpus_ranks(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Rarity ranks from the windows of all whole texts; one number for each level reaches the driver."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(LEVELS, np.int64)
        for rows in batches:
            total += level_counts(_bytes(rows["text"].tolist()))
        yield pd.DataFrame({"level": np.arange(LEVELS), "n": total})

    counted = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text")).mapInPandas(count, "level int, n long")
    sums = counted.groupBy("level").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(LEVELS, np.int64)
    counts[sums["level"]] = sums["n"]
    return rarity_ranks(counts)


def _in_key_ranges(docs: DataFrame, parts: int) -> DataFrame:
    """Deal (key, text) into ``part`` by descending key, so that each part also has the next row.

    The limits are keys that occur. Rows with such a key start a part, and go
    to the part before as well, marked ``next``; the very first rows also follow the last part.
    """
    shares = [i / parts for i in range(1, parts)] or [0.5]
    limits, top = docs.agg(F.percentile_approx("key", shares, 10_000), F.max("key")).first()
    limits = sorted(set(limits or []) - {top}, reverse=True)
    known = F.array(*[F.lit(b).cast("long") for b in limits])
    part = F.size(F.filter(known, lambda b: F.col("key") <= b))
    also = F.when(F.col("key") == F.lit(top), F.lit(len(limits))).when(F.array_contains(known, F.col("key")), part - 1)

    def place(p: Column, is_next: bool) -> Column:
        return F.struct(p.alias("part"), F.lit(is_next).alias("next"))

    both = F.array(place(part, False), place(also, True))
    return docs.withColumn("at", F.explode(F.filter(both, lambda a: a["part"].isNotNull()))).select("at.*", "key", "text")


def compare_with_next(docs: DataFrame, key: str = "doc_id", text: str = "text", parts: int | None = None) -> DataFrame:
    """Fingerprint every text and an edited copy of it, and compare them.

    The edited copy has the last third of the text's characters replaced by as many
    from the start of the next document, in descending order of the key; the first
    document follows the last. NULL texts count as empty. NULL keys come last,
    and equal keys are ordered by text. Returns ``key``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint`` (filters in base64), ``near_edited`` and ``near_next``.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lowest = -(1 << 63)
    plain = docs.select(
        F.coalesce(F.col(key).cast("long"), F.lit(lowest)).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    ranks = corpus_ranks(plain)

    def compared(keys: list[int], texts: list[str]) -> pd.DataFrame:
        """All but the last of some consecutive documents."""
        edited = [t[:len(t) - len(t) // 3] + after[:len(t) // 3] for t, after in zip(texts, texts[1:])]
        own, changed = fingerprints(_bytes(texts), ranks), fingerprints(_bytes(edited), ranks)
        encode = lambda f: base64.b64encode(f.tobytes()).decode()
        return pd.DataFrame({
            "key": keys[:-1], "n_chars": [len(t) for t in texts[:-1]],
            "edited_sha256": [hashlib.sha256(t).hexdigest() for t in _bytes(edited)],
            "fingerprint": [encode(f) for f in own[:-1]], "edited_fingerprint": [encode(f) for f in changed],
            "near_edited": [likeness(a, b) for a, b in zip(own, changed)],
            "near_next": [likeness(a, b) for a, b in zip(own, own[1:])],
        })

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, texts, size, part, closed = [], [], 0, None, False
        for rows in batches:
            for p, is_next, k, t in zip(rows["part"], rows["next"], rows["key"], rows["text"]):
                if p != part:
                    keys, texts, size, part, closed = [], [], 0, p, False
                if closed:
                    continue  # further rows with the next document's key
                keys.append(k)
                texts.append(t)
                size += len(t)
                if (is_next or size > CHUNK_BYTES) and len(texts) > 1:
                    yield compared(keys, texts)
                    keys, texts, size, closed = keys[-1:], texts[-1:], len(t), bool(is_next)

    dealt = _in_key_ranges(plain, parts).repartition(parts, "part").sortWithinPartitions(
        "part", "next", F.col("key").desc(), "text"
    )
    return dealt.mapInPandas(
        run, "key long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
             " near_edited double, near_next double"
    ).withColumn("key", F.nullif("key", F.lit(lowest))).withColumnRenamed("key", key)
