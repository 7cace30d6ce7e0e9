"""Tables of people in which no combination of attributes is rare (k-anonymity).

Groups are found by Mondrian partitioning: all people are one group, and a group is cut in two between
two successive values of one attribute as long as both parts keep at least k people. Only how often each
combination of values occurs matters, so the cuts work on one row for each combination. While a group has
more combinations than one task should hold, Spark cuts all such groups at once; the rest of
the work is done group by group in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.config import CODES, Codes
from cohortspark.functions import blank_if_null
from cohortspark.operators.demographics import first_address, patient_age
from cohortspark.operators.skew import join_per_key
from cohortspark.operators.timeline import latest_answer
from cohortspark.sources.tables import Tables, live, live_patients

MOST_COMBINATIONS = 50_000  # cut up in one task


def _most_even_cut(values: np.ndarray, counts: np.ndarray, k: int) -> tuple[int, object] | None:
    """The value after which a cut leaves the two parts most equal, with the smaller part's size; None if it is below k."""
    kinds, at = np.unique(values, return_inverse=True)
    below = np.cumsum(np.bincount(at, counts))[:-1]
    smaller = np.minimum(below, counts.sum() - below)
    if not len(smaller) or smaller.max() < k:
        return None
    return int(smaller.max()), kinds[smaller.argmax()]


def _cut_up(rows: pd.DataFrame, columns: Sequence[str], k: int) -> list[np.ndarray]:
    """Row numbers of the final groups of some combinations."""
    values = [rows[c].to_numpy() for c in columns]
    # Numbers that keep the order of the values, which for texts is that of their code points.
    codes = [np.unique(v, return_inverse=True)[1] for v in values]
    counts, done, todo = rows["n"].to_numpy(), [], [np.arange(len(rows))]
    while todo:
        part = todo.pop()
        cuts = [(cut, i) for i, c in enumerate(codes) if (cut := _most_even_cut(c[part], counts[part], k))]
        if not cuts:
            done.append(part)
            continue
        (_, last), i = max(cuts, key=lambda c: (c[0][0], -c[1]))
        todo += [part[codes[i][part] <= last], part[codes[i][part] > last]]
    return done


def _cut_large_groups(combinations: DataFrame, columns: Sequence[str], k: int, most: int) -> DataFrame:
    """Cut groups in Spark, all at once in each round, until each has at most ``most`` combinations or can't be cut."""
    rows = combinations.withColumn("group", F.lit(0).cast("long")).withColumn("final", F.lit(False)).checkpoint()
    while True:
        large = rows.filter("not final").groupBy("group").agg(
            F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("people")
        ).filter(F.col("kinds") > most).select("group", "people")
        if large.isEmpty():
            return rows.drop("final")
        cuts = large.select("group")
        for i, column in enumerate(columns):
            below = F.sum("n").over(Window.partitionBy("group").orderBy("value"))
            values = rows.join(large, "group").groupBy("group", "people", F.col(column).alias("value")).agg(F.sum("n").alias("n"))
            cut = values.withColumn("smaller", F.least(below, F.col("people") - below)).groupBy("group").agg(
                F.max_by("value", "smaller").alias(f"last_{i}"), F.max("smaller").alias(f"smaller_{i}")
            )
            cuts = cuts.join(cut, "group")
        best = F.array_max(F.array(*[
            F.struct(F.col(f"smaller_{i}").alias("smaller"), F.lit(-i).alias("column")) for i in range(len(columns))
        ]))
        above: Column = F.lit(None).cast("boolean")
        for i, column in enumerate(columns):
            above = F.when(F.col("best.column") == -i, F.col(column) > F.col(f"last_{i}")).otherwise(above)
        cut_here = F.col("best.smaller") >= k
        # Group g becomes 2g + 1 and, beyond the cut, 2g + 2.
        rows = rows.join(cuts.withColumn("best", best), "group", "left").select(
            *columns, "n", (F.col("group") * 2 + 1 + F.coalesce(cut_here & above, F.lit(False)).cast("int")).alias("group"),
            (F.col("final") | F.coalesce(~cut_here, F.lit(False))).alias("final"),
        ).checkpoint()


def anonymous_groups(
    people: DataFrame, columns: Sequence[str], k: int, most_combinations: int = MOST_COMBINATIONS
) -> DataFrame:
    """One row for each combination of ``columns`` in ``people``, with the values its whole group has.

    The groups' values are sorted arrays in columns of the same names with ``_in_group`` added, and ``n`` counts the
    combination's rows. Every group has at least k rows, and none could be cut in two such groups between
    two successive values of a column. With fewer than k rows there is no result. Columns must not hold NULL.
    """
    counted = people.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = counted.agg(F.sum("n")).first()[0] or 0
    kinds = {f.name: f.dataType.simpleString() for f in counted.schema.fields}
    schema = ", ".join([f"`{c}` {kinds[c]}" for c in columns] + ["n long"] + [f"`{c}_in_group` array<{kinds[c]}>" for c in columns])

    def label(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for part in _cut_up(rows, columns, k):
            group = rows.iloc[part]
            found = {f"{c}_in_group": [sorted(set(group[c]))] * len(group) for c in columns}
            out.append(group[[*columns, "n"]].assign(**found))
        return pd.concat(out)

    groups = _cut_large_groups(counted if total >= k else counted.limit(0), columns, k, most_combinations)
    return groups.groupBy("group").applyInPandas(label, schema)


def anonymous_patient_table(t: Tables, at: date, k: int = 10, codes: Codes = CODES) -> DataFrame:
    """All live patients without ids: the ages, sexes and districts of their group, and their own latest CD4 count.

    Ages are in years at ``at``, -1 if unknown. Sex and district are trimmed and in upper case, '' if unknown.
    """
    patients = live_patients(t).withColumnRenamed("patient_id", "person_id")
    cd4 = live(t.obs).filter(F.col("concept_id") == codes.cd4_count).groupBy("person_id").agg(
        latest_answer(codes.cd4_count, "value_numeric").alias("cd4")
    )

    def tidy(column: str) -> Column:
        return blank_if_null(F.upper(F.trim(F.col(column))))

    people = (
        patients.join(patient_age(t, at), "person_id", "left")
        .join(t.person.select("person_id", "gender"), "person_id", "left")
        .join(first_address(t).select("person_id", "county_district"), "person_id", "left")
        .join(cd4, "person_id", "left")
        .select(
            F.greatest(F.coalesce("idade_actual", F.lit(-1)), F.lit(-1)).cast("int").alias("age"),
            tidy("gender").alias("sex"), tidy("county_district").alias("district"), "cd4",
        )
    ).checkpoint()
    columns = ["age", "sex", "district"]
    groups = anonymous_groups(people.select(*columns), columns, k).checkpoint()
    if groups.isEmpty():
        people = people.limit(0)
    return join_per_key(people, groups, columns, "n").select(
        F.array_min("age_in_group").alias("age_from"), F.array_max("age_in_group").alias("age_to"),
        F.col("sex_in_group").alias("sexes"), F.col("district_in_group").alias("districts"), "cd4",
    )
