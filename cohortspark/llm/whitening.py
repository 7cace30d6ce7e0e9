"""Whitening of embeddings: uncorrelated components of variance one.

Components are first scaled to whole numbers, so equal vectors are found exactly and
sums have no rounding. Equal vectors are grouped; the covariance is a weighted, centred
matrix product over the groups, with a weight of one or the number of copies. Each
distinct vector is whitened once and joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.common import commonest_length, finite_vector, summed_arrays
from cohortspark.operators.skew import join_per_key

STEPS = 64          # whole steps in one unit of a component
OFFSET = 1_000_000
LARGEST = 2.0**40   # size of the largest component that is scaled without loss


def _centred(vectors: pd.Series, sums: np.ndarray, total: int) -> np.ndarray:
    """Vectors less their weighted mean. Nearly all digits cancel, so this is done in whole numbers."""
    rows = np.stack(vectors.tolist())
    shift = sums // total
    return (rows - shift) - (sums - shift * total) / total


def _covariance(rows: DataFrame, size: int, centre, total: int) -> np.ndarray:
    def product(batch: pd.DataFrame) -> np.ndarray:
        centred = centre(batch["vector"])
        return (centred * batch["weight"].to_numpy(np.float64)[:, None]).T @ centred

    return summed_arrays(rows.select("vector", "weight"), product, size * size).reshape(size, size) / total


def _deviation(vectors: pd.Series, sums: np.ndarray, total: int) -> list[Decimal]:
    """Sum over dimensions of (total * x - sum)^2, exact however large it is."""
    rows = np.stack(vectors.tolist())
    largest = total * int(np.abs(rows - sums // total).max() + 1)
    exact = np.int64 if largest**2 * rows.shape[1] < 2**63 else object
    shift = sums // total
    apart = (rows - shift).astype(exact) * total - (sums - shift * total).astype(exact)
    return [Decimal(int(d)) for d in (apart * apart).sum(axis=1)]


def whiten(
    rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 16, count_copies: bool = False
) -> DataFrame:
    """``(key, component, n, deviation, whitened, explained, identity_error)`` for each row and component.

    A component c of a vector becomes x = floor(64 c) + 1,000,000. The covariance of x is taken
    over the distinct vectors, each weighted with one, or with its copies if ``count_copies``; ``n`` is
    the sum of these weights. Components are the covariance's unit eigenvectors by falling
    eigenvalue, numbered from 1. ``whitened`` is the centred vector's projection divided by the
    eigenvalue's root, ``explained`` the eigenvalue's share of the variance, ``deviation`` the sum
    over dimensions of (n x - sum of x)^2, and ``identity_error`` the largest difference
    between the whitened vectors' covariance and the identity.

    Vectors that are NULL, empty, or hold NULL, non-finite or components of 2^40 and more have no rows,
    and neither have those of another length than most. Where the vectors do not vary,
    ``whitened`` is NULL. Rows sharing a key are treated one by one.
    """
    wide = rows.select(F.col(key).alias("key"), F.col(vector).alias("vector")).filter(finite_vector("vector", LARGEST))
    size = commonest_length(wide, "vector")
    scaled = wide.filter(F.size("vector") == size).select(
        "key", F.transform("vector", lambda c: F.floor(c.cast("double") * STEPS) + OFFSET).alias("vector")
    )
    distinct = scaled.groupBy("vector").agg(F.count(F.lit(1)).alias("copies")).withColumn(
        "weight", F.col("copies") if count_copies else F.lit(1).cast("long")
    ).checkpoint()
    total = distinct.agg(F.sum("weight")).first()[0] or 0
    kept = min(components, size)

    def weighted_sum(batch: pd.DataFrame) -> np.ndarray:
        return batch["weight"].to_numpy() @ np.stack(batch["vector"].tolist())

    sums = summed_arrays(distinct.select("vector", "weight"), weighted_sum, size, np.int64)
    covariance = _covariance(distinct, size, lambda v: _centred(v, sums, total), total) if total else np.zeros((size, size))
    values, vectors = np.linalg.eigh(covariance)
    values, basis = values[::-1][:kept], vectors[:, ::-1][:, :kept]
    varies = values > size * np.finfo(float).eps * max(np.trace(covariance), 0)
    basis = basis / np.sqrt(np.where(varies, values, 1))
    explained = np.where(varies, values, 0) / (np.trace(covariance) or 1)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(
                    whitened=list(_centred(batch["vector"], sums, total) @ basis),
                    deviation=_deviation(batch["vector"], sums, total),
                )

    whitened = distinct.mapInPandas(
        project, "vector array<long>, copies long, weight long, whitened array<double>, deviation decimal(38,0)"
    ).checkpoint()
    found = whitened.select(F.col("whitened").alias("vector"), "weight")
    mean = summed_arrays(found, weighted_sum, kept) / max(total, 1)
    again = _covariance(found, kept, lambda v: np.stack(v.tolist()) - mean, max(total, 1))
    error = float(np.abs(again - np.eye(kept))[np.ix_(varies, varies)].max(initial=0))

    places = F.array(*[
        F.struct(F.lit(i + 1).alias("component"), F.when(F.lit(bool(varies[i])), F.col("whitened")[i]).alias("whitened"),
                 F.lit(float(explained[i])).alias("explained"))
        for i in range(kept)
    ]) if kept else F.expr("cast(array() as array<struct<component: int, whitened: double, explained: double>>)")
    return join_per_key(scaled, whitened.drop("weight"), ["vector"], "copies").select(
        F.col("key").alias(key), "deviation", F.explode(places).alias("_at")
    ).select(
        key, "_at.component", F.lit(total).cast("long").alias("n"), "deviation", "_at.whitened", "_at.explained",
        F.lit(error).alias("identity_error"),
    )
