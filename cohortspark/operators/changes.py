"""What a new extract changes against the one before it.

Unchanged rows are most of both extracts, so rows are first compared by id and a 64-bit hash
of their columns. Only rows whose hashes differ are then compared column by column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.sources.tables import Tables

COMPARED = ("encounter", "visit", "obs", "patient_program")


def _hashed(rows: DataFrame, key: str, side: str) -> DataFrame:
    """One hash for each id; copies of a row have equal ones."""
    others = [c for c in rows.columns if c != key]
    # A NULL leaves the hash as it was, so which columns are NULL is hashed as well.
    hashed = F.xxhash64(*others, *[F.col(c).isNull() for c in others])
    return rows.groupBy(key).agg(F.min(hashed).alias(side))


def changed_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row for each id that differs: ``change``, ``columns`` and, in ``old`` and ``new``, the rows themselves.

    ``change`` is ``added``, ``removed``, ``voided`` (from 0 to 1, whatever else changed) or ``changed``; ``columns``
    names the columns that differ, in alphabetical order, and is NULL for added and removed rows.
    Two NULLs are equal. Rows with equal ids must be copies and count once.
    """
    names = [c for c in new.columns if c != key]
    ids = _hashed(old, key, "was").join(_hashed(new, key, "is"), key, "full").filter(~F.col("was").eqNullSafe(F.col("is")))
    ids = ids.select(key).checkpoint()

    def packed(rows: DataFrame, side: str) -> DataFrame:
        return rows.join(ids, key, "left_semi").dropDuplicates([key]).select(key, F.struct(*names).alias(side))

    both = packed(old, "old").join(packed(new, "new"), key, "full")
    differs: list[Column] = [
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in sorted(names)
    ]
    kept = F.col("old").isNotNull() & F.col("new").isNotNull()
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
        .when((F.col("old.voided") == 0) & (F.col("new.voided") == 1), "voided").otherwise("changed")
    )
    return both.select(
        key, change.alias("change"), F.when(kept, F.array_compact(F.array(*differs))).alias("columns"), "old", "new"
    )


def extract_changes(old: Tables, new: Tables, tables: Sequence[str] = COMPARED) -> dict[str, DataFrame]:
    """For each table, the rows that differ between two extracts, see :func:`changed_rows`."""
    return {
        name: changed_rows(old.table(name), new.table(name), new.table(name).columns[0]) for name in tables
    }
