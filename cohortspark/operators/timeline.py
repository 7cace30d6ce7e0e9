"""Per-key first/latest and successor helpers that stay safe under key skew.

One patient (a facility's test account) can hold a large share of all
encounters. Windows partitioned by patient would send that whole history to
one task, so these helpers use aggregations, which combine map-side before the
shuffle, and joins on composite keys, which spread a hot patient's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str] = ()
) -> DataFrame:
    """The row with the smallest ``order`` values per key, with ``cols`` carried.

    Computed as ``min(struct(order..., cols...))``: a partial aggregate, so a
    hot key is reduced map-side instead of being sorted in one task.
    """
    carried = [c for c in cols if c not in order and c not in keys]
    packed = F.struct(*[F.col(c) for c in [*order, *carried]])
    agg = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return agg.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [*order, *carried]])


def with_answer(encounters: DataFrame, obs: DataFrame, concept: int, answers: Sequence[int] | None) -> DataFrame:
    """Encounters having at least one live obs of ``concept`` (coded in ``answers``).

    Matched on ``encounter_id`` only: the obs' own time and location are ignored.
    """
    cond = (F.col("voided") == 0) & (F.col("concept_id") == F.lit(concept))
    if answers is not None:
        cond = cond & F.col("value_coded").isin(list(answers))
    hits = obs.filter(cond).select("encounter_id")
    return encounters.join(hits, "encounter_id", "left_semi")


def successor(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[str],
    carry: Sequence[str],
    prefix: str = "next_",
) -> DataFrame:
    """Attach the next row's ``carry`` columns within each key, in ``(bucket, order)`` order.

    ``bucket`` is a coarse, non-null sort key (for example a day). The row order
    inside a key is ``(bucket, *order)``, with ``order`` unique inside a key.
    Rows are first ordered inside ``(key, bucket)``, which spreads a hot key
    over many tasks; the last row of a bucket then takes the first row of the
    key's next bucket from a per-bucket summary, whose size is bounded by the
    number of buckets rather than by the data.
    """
    b = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    step = b
    for c in carry:
        step = step.withColumn(f"_in_{c}", F.lead(c).over(inner))
    step = step.withColumn("_is_last", F.lead(F.lit(1)).over(inner).isNull())

    heads = first_per_key(b, [*keys, "_bucket"], list(order), list(carry))
    later = Window.partitionBy(*keys).orderBy("_bucket")
    heads = heads.select(
        *keys,
        F.col("_bucket"),
        *[F.lead(c).over(later).alias(f"_nb_{c}") for c in carry],
    )
    joined = step.join(heads, [*keys, "_bucket"], "left")
    out = joined
    for c in carry:
        out = out.withColumn(
            f"{prefix}{c}",
            F.when(F.col("_is_last"), F.col(f"_nb_{c}")).otherwise(F.col(f"_in_{c}")),
        )
    drop = ["_bucket", "_is_last", *[f"_in_{c}" for c in carry], *[f"_nb_{c}" for c in carry]]
    return out.drop(*drop)


def latest_answer(concept: int, value: str) -> Column:
    """Aggregate: the non-null answer to ``concept`` with the highest ``obs_id``."""
    given = (F.col("concept_id") == concept) & F.col(value).isNotNull()
    return F.max_by(F.col(value), F.when(given, F.col("obs_id")))


def neighbours(
    points: DataFrame, events: DataFrame, keys: Sequence[str], at: str, before: str = "before", after: str = "after"
) -> DataFrame:
    """Attach to each point the time of its key's last event at or before it, and of the first one after it.

    Both tables have ``keys`` and the time column ``at``. Other days are looked up in a
    summary with one row per key and day; only events of the point's own day are compared
    with it one by one. So no task holds a key's whole history.
    """
    by_day = [*keys, "_day"]
    times = events.select(*keys, F.to_date(at).alias("_day"), F.col(at).alias("_event")).distinct()
    asked = points.select(*keys, at).distinct().withColumn("_day", F.to_date(at))
    days = times.unionByName(asked.select(*by_day, F.lit(None).cast("timestamp_ntz").alias("_event"))).groupBy(*by_day).agg(
        F.min("_event").alias("_first"), F.max("_event").alias("_last")
    )
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*keys).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    others = days.select(*by_day, F.max("_last").over(earlier).alias("_earlier"), F.min("_first").over(later).alias("_later"))
    found = asked.join(times, by_day, "left").groupBy(*by_day, at).agg(
        F.max(F.when(F.col("_event") <= F.col(at), F.col("_event"))).alias("_same_before"),
        F.min(F.when(F.col("_event") > F.col(at), F.col("_event"))).alias("_same_after"),
    ).join(others, by_day).select(
        *keys, at, F.coalesce("_same_before", "_earlier").alias(before), F.coalesce("_same_after", "_later").alias(after)
    )
    return points.join(found, [*keys, at], "left").select(*points.columns, before, after)
