"""Comparable groups of patients who left ART and patients who stayed.

Leavers differ from others before they leave, so the two groups can't be compared as they are. A logistic regression
estimates each patient's probability of leaving from what was known when they started (the propensity score). Every
leaver is then paired with a patient who stayed, from the same facility, of the same sex, who started in the same year and
had nearly the same score.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.config import CODES, Codes, Period
from cohortspark.functions import days_between, ts
from cohortspark.operators import cohorts
from cohortspark.operators.demographics import first_address
from cohortspark.operators.skew import ranked_in_groups
from cohortspark.sources.tables import Tables, live, live_patients

FEATURES = ["age_years", "age_squared", "age_known", "start_day", "cd4_root", "cd4_known", "lives_near"]
STRATUM = ["location_id", "sex", "start_year"]
CD4_DAYS = 30       # a count up to this many days after the start still describes it
MOST_CD4 = 5000     # higher counts are typing errors
OLDEST = 110


def leavers_and_stayers(t: Tables, at: datetime, grace_days: int = 28, codes: Codes = CODES) -> DataFrame:
    """One row per facility and patient who had left ART there by ``at`` or was on ART there, with what was known at the start.

    ``left`` is true with an exit state that is still open (transfer out, suspension, abandonment or death), and ``left_date``
    is the earliest one's. Those who merely stopped coming are in neither group. A patient's start is the
    earliest evidence of ART at the facility.
    """
    key, p = cohorts.KEY, Period(None, at, None)
    exits = cohorts.open_exits(t, p, codes).groupBy(*key).agg(F.min("start_date").alias("left_date")).join(
        live_patients(t), "patient_id"
    ).withColumn("left", F.lit(True))
    staying = cohorts.current_on_art(t, p, grace_days, codes).select(
        *key, F.lit(None).cast("date").alias("left_date"), F.lit(False).alias("left")
    )
    started = cohorts.art_start_evidence(t, p, codes).select(*key, F.to_date("data_inicio").alias("start_date"))
    people = exits.unionByName(staying).join(started, key, "left").checkpoint()

    born = F.when(F.col("birthdate") > F.lit("1900-01-01").cast("date"), F.col("birthdate"))
    persons = live(t.person).select(
        F.col("person_id").alias("patient_id"), F.upper(F.trim("gender")).alias("sex"), born.alias("birthdate")
    )
    homes = first_address(t).select(F.col("person_id").alias("patient_id"), F.upper(F.trim("county_district")).alias("district"))
    counts = live(t.obs).filter(
        (F.col("concept_id") == codes.cd4_count) & F.col("value_numeric").between(0, MOST_CD4) & (F.col("obs_datetime") <= ts(at))
    ).select(F.col("person_id").alias("patient_id"), F.to_date("obs_datetime").alias("day"), "obs_id", "value_numeric")
    first_cd4 = people.select(*key, "start_date").join(counts, "patient_id").filter(
        F.col("day") <= F.date_add("start_date", CD4_DAYS)
    ).groupBy(*key).agg(F.max(F.struct("day", "obs_id", "value_numeric"))["value_numeric"].alias("cd4"))
    described = people.join(persons, "patient_id", "left").join(homes, "patient_id", "left").join(first_cd4, key, "left")
    usual = described.filter("district is not null").groupBy("location_id", "district").count().groupBy("location_id").agg(
        F.max(F.struct("count", "district"))["district"].alias("_usual")
    )
    age = days_between(F.col("start_date"), F.col("birthdate")) / F.lit(365.25)
    return described.join(usual, "location_id", "left").select(
        *key, "left", "start_date", "left_date", F.year("start_date").alias("start_year"),
        F.when(F.col("sex").isin("F", "M"), F.col("sex")).alias("sex"),
        F.when(age.between(0, OLDEST), age).alias("age"), "cd4",
        F.coalesce(F.col("district") == F.col("_usual"), F.lit(False)).alias("lives_near"),
    )


def with_propensity(people: DataFrame, max_iter: int = 30) -> DataFrame:
    """Add ``score``, the log-odds of leaving that a regression over all rows estimates from FEATURES.

    With only leavers or only stayers there is nothing to learn, and every score is 0.
    """
    age, cd4 = F.coalesce("age", F.lit(35.0)), F.coalesce("cd4", F.lit(400.0))
    values = people.withColumns({
        "age_years": age, "age_squared": age * age, "age_known": F.col("age").isNotNull().cast("double"),
        "start_day": F.coalesce(F.dayofyear("start_date"), F.lit(0)).cast("double"), "cd4_root": F.sqrt(cd4),
        "cd4_known": F.col("cd4").isNotNull().cast("double"), "lives_near": F.col("lives_near").cast("double"),
        "_label": F.col("left").cast("double"),
    }).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if values.select("left").distinct().count() < 2:
            return people.withColumn("score", F.lit(0.0))
        model = Pipeline(stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_features"),
            LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=max_iter, regParam=0.001, rawPredictionCol="_raw"),
        ]).fit(values)
        scored = model.transform(values).withColumn("score", vector_to_array("_raw")[1])
        return scored.select(*people.columns, "score").checkpoint()
    finally:
        values.unpersist()


def _pair_in_buckets(free: DataFrame, bucket: Column) -> DataFrame:
    """Pair the first leaver of each bucket with its first stayer by score, the second with the second, and so on."""
    ranked = ranked_in_groups(free.withColumn("_bucket", bucket), [*STRATUM, "_bucket", "left"], ["score", "patient_id"], "_rank")
    place = [*STRATUM, "_bucket", "_rank"]
    leavers = ranked.filter("left").select(*place, "patient_id", "score")
    stayers = ranked.filter("not left").select(*place, F.col("patient_id").alias("match_id"), F.col("score").alias("match_score"))
    return leavers.join(stayers, place).select("location_id", "patient_id", "match_id", "score", "match_score")


def matched_pairs(people: DataFrame, caliper: float = 0.2) -> DataFrame:
    """Pairs ``location_id, patient_id, match_id, score, match_score`` of a leaver and a stayer; nobody is in two at a facility.

    Scores of a pair differ by less than ``caliper`` standard deviations of all scores. Buckets of the score, narrow ones
    first, are paired by rank, and those left over go on to wider and shifted ones. In the end a leaver has no partner only
    if no free stayer of the same facility, sex and start year is within half the caliper. Rows without one of
    these three stay alone.
    """
    spread = people.agg(F.stddev_pop("score")).first()[0] or 1.0
    free = people.dropna(subset=STRATUM).select(*STRATUM, "patient_id", "left", "score")
    found = None
    for width, shift in ((caliper / 8, 0.0), (caliper / 2, 0.0), (caliper, 0.0), (caliper, 0.5)):
        pairs = _pair_in_buckets(free, F.floor(F.col("score") / (width * spread) + shift)).checkpoint()
        found = pairs if found is None else found.unionByName(pairs)
        taken = pairs.select("location_id", F.explode(F.array("patient_id", "match_id")).alias("patient_id"))
        free = free.join(taken, ["location_id", "patient_id"], "left_anti").checkpoint()
    return found


def matched_cohorts(t: Tables, at: datetime, caliper: float = 0.2, codes: Codes = CODES) -> DataFrame:
    """Every patient who left ART up to ``at``, per facility, with a similar one who stayed (``match_id``, NULL if there is none).

    See :func:`leavers_and_stayers` for the two groups and :func:`matched_pairs` for what similar means.
    """
    people = with_propensity(leavers_and_stayers(t, at, codes=codes))
    key = cohorts.KEY
    about = [F.col(c).alias(f"match_{c}") for c in ("start_date", "age", "cd4")]
    stayers = people.filter("not left").select("location_id", F.col("patient_id").alias("match_id"), *about)
    pairs = matched_pairs(people, caliper).drop("score")
    return people.filter("left").join(pairs, key, "left").join(stayers, ["location_id", "match_id"], "left").select(
        *key, "sex", "start_date", "left_date", "age", "cd4", "score", "match_id",
        "match_start_date", "match_age", "match_cd4", "match_score",
    )


def balance(people: DataFrame, pairs: DataFrame, columns: list[str]) -> DataFrame:
    """How far leavers and stayers differ in each of ``columns``, before and after matching.

    The difference of the means is given in standard deviations of all ``people``; below 0.1 the groups count as balanced.
    """
    chosen = pairs.select("location_id", F.explode(F.array("patient_id", "match_id")).alias("patient_id"))
    marked = people.join(chosen.withColumn("_chosen", F.lit(True)), cohorts.KEY, "left")

    def difference(column: str, rows: Column) -> Column:
        value = F.col(column).cast("double")
        means = [F.avg(F.when(rows & side, value)) for side in (F.col("left"), ~F.col("left"))]
        return (means[0] - means[1]) / F.stddev_pop(value)

    everyone, matched = F.lit(True), F.coalesce("_chosen", F.lit(False))
    return marked.agg(F.array(*[
        F.struct(F.lit(c).alias("feature"), difference(c, everyone).alias("before"), difference(c, matched).alias("after"))
        for c in columns
    ]).alias("found")).select(F.inline("found"))
