"""Months in which a facility's data entry changed abruptly and for good, by change-point detection."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions import month_start
from cohortspark.sources.tables import Tables


def monthly_entries(t: Tables) -> DataFrame:
    """Visits typed in per facility and month (``n``), voided ones included."""
    return t.encounter.filter(F.col("location_id").isNotNull()).groupBy(
        "location_id", month_start(F.col("date_created")).alias("month")
    ).agg(F.count(F.lit(1)).alias("n"))


def level_changes(counts: np.ndarray, least_months: int, least_change: float) -> Iterator[tuple[int, float, float]]:
    """Where a series of monthly counts jumps: position of the new level's first month, and the median counts
    of the ``least_months`` months before it and from it on.

    The series is cut into stretches with a straight trend each, so that steady growth is no break. The cuts
    minimise the squared distance from the trends plus a penalty for each cut; dynamic programming finds the
    best ones. Square roots make the scatter of small and large counts alike. At a cut, both the trends
    and the medians have to differ by ``least_change``: the first rules out a mere bend, the second a short gap.
    """
    n = len(counts)
    if n < 2 * least_months:
        return
    x, y = np.arange(n, dtype=float), 2 * np.sqrt(counts + 3 / 8)
    bends = np.abs(y[2:] - 2 * y[1:-1] + y[:-2])
    noise = max(1.0, (np.median(bends) / 0.6745) ** 2 / 6)  # 1 is the variance of purely random arrivals
    penalty = 6 * noise * np.log(n)
    sums = np.zeros((6, n + 1))
    sums[:, 1:] = np.cumsum([np.ones(n), x, x * x, y, x * y, y * y], axis=1)

    def trend(start, end):
        """Slope, mean month, mean value and squared distance of the best line through months start .. end - 1."""
        m, sx, sxx, sy, sxy, syy = sums[:, end, None] - sums[:, start]
        slope = (sxy - sx * sy / m) / (sxx - sx * sx / m)
        return slope, sx / m, sy / m, syy - sy * sy / m - slope * (sxy - sx * sy / m)

    cost, cut = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
    cost[0] = -penalty
    for end in range(least_months, n + 1):
        starts = np.arange(end - least_months + 1)
        totals = cost[starts] + trend(starts, end)[3] + penalty
        cut[end] = np.argmin(totals)
        cost[end] = totals[cut[end]]
    cuts = [n]
    while cuts[-1]:
        cuts.append(int(cut[cuts[-1]]))
    cuts.reverse()
    for begin, at, end in zip(cuts, cuts[1:], cuts[2:]):
        trends = []
        for start, stop in ((begin, at), (at, end)):
            slope, mid, mean, _ = (float(v[0]) for v in trend(np.array([start]), stop))
            trends.append((max(0.0, mean + slope * (at - mid)) / 2) ** 2)
        before, after = (float(np.median(part)) for part in (counts[at - least_months:at], counts[at:at + least_months]))
        if all(abs(new - old) >= least_change * max(old, new) for old, new in (trends, (before, after))):
            yield at, before, after


def reporting_breaks(t: Tables, least_months: int = 6, least_change: float = 0.3) -> DataFrame:
    """One row for each month in which a facility's data entry jumped to another level.

    A level has to last ``least_months`` months, and to differ from the one before by ``least_change`` of the higher one.
    ``before`` and ``after`` are the median visits a month in ``least_months`` months on each side, so a gap
    shorter than half of them is no break. Months without entries count as 0 from the facility's first entry to the
    newest entry of any facility, so a facility that fell silent has a break too.
    Python gets one row a facility and month, never the visits.
    """
    months = monthly_entries(t).checkpoint()
    newest = months.agg(F.max("month")).first()[0]

    def find(series: pd.DataFrame) -> pd.DataFrame:
        first = pd.Period(series["month"].min(), "M")
        counts = np.zeros((pd.Period(newest, "M") - first).n + 1)
        counts[[(pd.Period(m, "M") - first).n for m in series["month"]]] = series["n"]
        found = [
            (series["location_id"].iloc[0], (first + at).start_time.date(), before, after)
            for at, before, after in level_changes(counts, least_months, least_change)
        ]
        return pd.DataFrame(found, columns=["location_id", "month", "before", "after"])

    return months.groupBy("location_id").applyInPandas(find, "location_id int, month date, before double, after double")
