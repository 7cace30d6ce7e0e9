"""Compression of vectors to one small code for each of their parts.

Every part has a codebook, trained on all vectors by repeated assignment to the nearest entry.
Finding that entry is made cheaper with a grid: for each cell that a part falls into,
the entries that can be nearest to some point of the cell are worked out once, by the
smallest and largest distance from the cell's box, and remembered. Only these are then
compared exactly. All arithmetic is in whole numbers, so results do not depend on
how the vectors are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.common import commonest_length, finite_vector, summed_arrays, unused
from cohortspark.operators.skew import join_per_key

STEPS = 4096            # whole steps in one unit of a component
REMEMBERED = 1 << 17    # cells of one part that a task remembers
LARGEST = 2.0**15       # size of the largest component; squared distances then fit into 64 bits


class NearestEntry:
    """Finds the nearest entry of one codebook, the first if several are equally near."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        # About as wide as the entries spread, so that many parts share a cell.
        self.width = max(1, int(entries.std(axis=0).mean())) if entries.size else 1
        self.cells: dict[bytes, int] = {}
        self.candidates = np.zeros((0, len(entries)), bool)

    def _not_dominated(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, the entries whose smallest distance does not exceed another one's largest."""
        low = cells[:, None, :] * self.width
        below, above = low - self.entries, self.entries - (low + self.width - 1)
        smallest = np.maximum(np.maximum(below, above), 0)
        largest = np.maximum(np.abs(below), np.abs(above))
        return (smallest**2).sum(2) <= (largest**2).sum(2).min(1, keepdims=True)

    def _allowed(self, rows: np.ndarray) -> np.ndarray:
        cells = np.ascontiguousarray(rows // self.width)
        distinct, at = np.unique(cells.view(f"V{cells.itemsize * cells.shape[1]}").ravel(), return_inverse=True)
        keys = [c.tobytes() for c in distinct]
        if len(self.cells) + len(keys) > REMEMBERED:
            self.cells, self.candidates = {}, self.candidates[:0]
        new = [k for k in keys if k not in self.cells]
        if new:
            self.cells.update(zip(new, range(len(self.cells), len(self.cells) + len(new))))
            found = self._not_dominated(np.frombuffer(b"".join(new), np.int64).reshape(len(new), -1))
            self.candidates = np.concatenate([self.candidates, found])
        return self.candidates[np.array([self.cells[k] for k in keys])[at]]

    def __call__(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each row's nearest entry, and the squared distance to it."""
        row, entry = np.nonzero(self._allowed(rows))
        apart = rows[row] - self.entries[entry]
        distance = (apart * apart).sum(1)
        begins = np.flatnonzero(np.diff(row, prepend=-1))
        smallest = np.minimum.reduceat(distance, begins)
        nearest = np.flatnonzero(distance == smallest[row])
        first = nearest[np.flatnonzero(np.diff(row[nearest], prepend=-1))]
        return entry[first], smallest


class Codebooks:
    """One table of entries for each part of a vector, in steps of 1/4096."""

    def __init__(self, entries: list[np.ndarray]):
        self.entries = entries
        self.ends = np.cumsum([e.shape[1] for e in entries]).tolist()

    @property
    def size(self) -> int:
        """Length of the vectors that these codebooks are for."""
        return self.ends[-1] if self.ends else 0

    def parts(self, vectors: np.ndarray) -> list[np.ndarray]:
        return np.split(vectors, self.ends[:-1], axis=1)

    def sha256(self) -> str:
        """Digest of all entries' decimal components by part, entry and place, joined by commas."""
        flat = [str(x) for entries in self.entries for x in entries.ravel().tolist()]
        return hashlib.sha256(",".join(flat).encode()).hexdigest()


def _in_steps(vectors: pd.Series) -> np.ndarray:
    return np.floor(np.stack(vectors.tolist()).astype(np.float64) * STEPS).astype(np.int64)


def usable(rows: DataFrame, size: int, vector: str = "embedding") -> DataFrame:
    """Rows whose vector has ``size`` components, all of them numbers below 32,768 in size."""
    return rows.filter(finite_vector(vector, LARGEST) & (F.size(vector) == size))


def train(
    rows: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 8, entries: int = 16, rounds: int = 6
) -> Codebooks:
    """Codebooks that represent all vectors closely, fitted in ``rounds`` rounds.

    They start as the parts of the vectors with the smallest keys. Each round assigns every
    part to its nearest entry, and moves each entry to the mean of its parts, rounded down;
    entries without parts stay. Only these means reach the driver. Vectors that
    :func:`usable` leaves out, and those of another length than most, are not used. Shorter
    vectors than ``parts`` have one part for each component, and fewer vectors
    than ``entries`` give fewer entries. There are at most 256 entries.
    """
    size = commonest_length(rows.filter(finite_vector(vector, LARGEST)), vector)
    vectors = usable(rows, size, vector).select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    first = vectors.orderBy(F.asc_nulls_last("key"), "vector").limit(min(entries, 256)).toPandas()
    if not len(first):
        return Codebooks([])
    books = Codebooks(np.array_split(_in_steps(first["vector"]), min(parts, size), axis=1))
    stored = vectors.select("vector").checkpoint()
    for _ in range(rounds):
        found = summed_arrays(stored, _sums(books), len(first) * (size + len(books.entries)), np.int64)
        counts, sums = np.split(found, [len(first) * len(books.entries)])
        moved = []
        for entries_, count, total in zip(
            books.entries, counts.reshape(-1, len(first)), books.parts(sums.reshape(len(first), size))
        ):
            moved.append(np.where(count[:, None] > 0, total // np.maximum(count, 1)[:, None], entries_))
        books = Codebooks(moved)
    return books


def _sums(books: Codebooks):
    """For a batch: how many parts each entry is nearest to, and their sum."""
    nearest = [NearestEntry(entries) for entries in books.entries]

    def sums(batch: pd.DataFrame) -> np.ndarray:
        counts, totals = [], []
        for find, part in zip(nearest, books.parts(_in_steps(batch["vector"]))):
            entry, _ = find(part)
            counts.append(np.bincount(entry, minlength=len(find.entries)))
            total = np.zeros(find.entries.shape, np.int64)
            np.add.at(total, entry, part)
            totals.append(total)
        return np.concatenate([np.concatenate(counts), np.hstack(totals).ravel()])

    return sums


def with_codes(rows: DataFrame, books: Codebooks, vector: str = "embedding") -> DataFrame:
    """Add ``code``, two hex digits for each part's entry, and ``error``, the squared distance in steps.

    Rows whose vector the codebooks can't represent are left out, see :func:`usable`. Existing
    columns of these names are replaced.
    """
    nearest = [NearestEntry(entries) for entries in books.entries]

    @F.pandas_udf("code string, error long")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for vectors in batches:
            if not len(vectors):
                continue
            found = [find(part) for find, part in zip(nearest, books.parts(_in_steps(vectors)))]
            digits = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            width = 2 * len(found)
            yield pd.DataFrame({
                "code": [digits[i:i + width] for i in range(0, len(digits), width)],
                "error": np.sum([distance for _, distance in found], axis=0),
            })

    rows = rows.drop("code", "error")
    both = unused(rows, "_coded")
    return usable(rows, books.size, vector).withColumn(both, encode(F.col(vector))).select("*", f"{both}.*").drop(both)


def total_per_group(rows: DataFrame, group: str, value: str, column: str) -> DataFrame:
    """Add the sum of ``value`` over all rows with the same ``group``; NULL groups count as one.

    Pass stored rows: they are read more than once.
    """
    sums = rows.groupBy(group).agg(F.sum(value).alias(column), F.count(F.lit(1)).alias("_copies")).checkpoint()
    return join_per_key(rows, sums, [group], "_copies")
