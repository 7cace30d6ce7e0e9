"""Facility dashboards and workload figures over whole extracts.

Approximate operators use Spark's mergeable sketches (HyperLogLog++ for
distinct counts, Greenwald-Khanna summaries for quantiles), so they combine
map-side and never gather a facility's rows in one place.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.config import CODES, Codes, Period
from cohortspark.functions import days_between, month_start, ts
from cohortspark.operators import cohorts
from cohortspark.operators.timeline import successor
from cohortspark.sources.tables import Tables, live

NO_BIRTHDATE = date(1900, 1, 1)  # typed in where it isn't known


def _dated_live_visits(t: Tables) -> DataFrame:
    return live(t.encounter).filter(F.col("encounter_datetime").isNotNull() & F.col("location_id").isNotNull())


def late_entry_summary(t: Tables, late_after_days: int = 30) -> DataFrame:
    """Per facility and year: visits, and visits typed in more than ``late_after_days`` days later."""
    enc = _dated_live_visits(t)
    lag = days_between(F.col("date_created"), F.col("encounter_datetime"))
    return enc.groupBy("location_id", F.year("encounter_datetime").alias("year")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(lag > late_after_days, True)).alias("late"),
    )


def approx_distinct_patients_by_month(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct patients per facility and month (HyperLogLog++, relative error ``rsd``)."""
    enc = _dated_live_visits(t)
    return enc.groupBy("location_id", month_start(F.col("encounter_datetime")).alias("month")).agg(
        F.approx_count_distinct("patient_id", rsd).alias("patients")
    )


def _quantiles(df: DataFrame, key: str, value: str, probs: dict[str, float], accuracy: int) -> DataFrame:
    q = F.percentile_approx(value, list(probs.values()), accuracy)
    agg = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(key, "n", *[F.col("_q")[i].cast("int").alias(name) for i, name in enumerate(probs)])


def approx_entry_lag_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile of days from visit to data entry, per facility."""
    enc = _dated_live_visits(t).select(
        "location_id", days_between(F.col("date_created"), F.col("encounter_datetime")).alias("lag")
    )
    return _quantiles(enc, "location_id", "lag", {"p50": 0.5, "p95": 0.95}, accuracy)


def pickup_adherence(t: Tables, codes: Codes = CODES) -> DataFrame:
    """For each dated live pickup with a due date: the next pickup and the days late.

    ``next_pickup`` is the patient's earliest live pickup strictly later, at any
    facility. Distinct pickup times are ordered per (patient, day) and linked
    across days through a per-day summary, so a patient with a very long
    history is spread over many tasks.
    """
    pickups = live(t.encounter).filter(
        (F.col("encounter_type") == codes.pickup) & F.col("encounter_datetime").isNotNull()
    )
    answers = live(t.obs).filter(
        (F.col("concept_id") == codes.next_pickup_date) & F.col("value_datetime").isNotNull()
    ).select("encounter_id", "value_datetime")
    due = (
        pickups.select("encounter_id", "patient_id", "encounter_datetime")
        .join(answers, "encounter_id")
        .groupBy("encounter_id", "patient_id", "encounter_datetime")
        .agg(F.max("value_datetime").alias("due_date"))
    )
    times = pickups.select("patient_id", "encounter_datetime").distinct()
    following = successor(
        times, ["patient_id"], F.to_date("encounter_datetime"), ["encounter_datetime"], ["encounter_datetime"]
    ).withColumnRenamed("next_encounter_datetime", "next_pickup")
    out = due.join(following, ["patient_id", "encounter_datetime"], "left")
    return out.select(
        "encounter_id",
        "patient_id",
        "encounter_datetime",
        "due_date",
        "next_pickup",
        days_between(F.col("next_pickup"), F.col("due_date")).alias("days_late"),
    )


def approx_pickup_delay_quantiles(t: Tables, accuracy: int = 10000, codes: Codes = CODES) -> DataFrame:
    """Median and 90th percentile of days late for pickups, per facility of the pickup."""
    adherence = pickup_adherence(t, codes).filter(F.col("days_late").isNotNull())
    located = adherence.join(
        t.encounter.filter(F.col("location_id").isNotNull()).select("encounter_id", "location_id"), "encounter_id"
    )
    return _quantiles(located, "location_id", "days_late", {"p50": 0.5, "p90": 0.9}, accuracy)


def chart_audit_sample(t: Tables, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """A Bernoulli sample of live, located encounters: each kept independently with ``fraction``."""
    enc = live(t.encounter).filter(F.col("location_id").isNotNull())
    return enc.sample(withReplacement=False, fraction=fraction, seed=seed).select(
        "encounter_id", "patient_id", "encounter_type", "encounter_datetime", "location_id"
    )


def top_patients_by_encounters(t: Tables, k: int = 100) -> DataFrame:
    """The ``k`` patients with most live encounters, ranked 1..k (ties by patient id)."""
    counts = (
        live(t.encounter)
        .filter(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = counts.orderBy(F.desc("n"), "patient_id").limit(k)
    # The ranking window runs over the k rows the limit kept, not over the data.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), "patient_id")))
    return ranked.select(F.col("rank").cast("int"), "patient_id", "n")


EVENT_FIELDS = ["encounter_datetime", "encounter_type", "location_id", "encounter_id"]


def patient_timeline(t: Tables) -> DataFrame:
    """Per patient, all live encounters as an ordered list of (time, type, location, id).

    The list is built by a partial aggregate and sorted once per patient: its
    size is that patient's history, which the output row has to hold anyway.
    """
    enc = live(t.encounter).select("patient_id", *EVENT_FIELDS)
    sort_key = F.struct(
        F.col("encounter_datetime").isNull().alias("no_time"),
        F.col("encounter_datetime").alias("at"),
        F.col("encounter_id").alias("id"),
        F.struct(*EVENT_FIELDS).alias("event"),
    )
    grouped = enc.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n_encounters"),
        F.min("encounter_datetime").alias("first_visit"),
        F.max("encounter_datetime").alias("last_visit"),
        F.array_sort(F.collect_list(sort_key)).alias("_events"),
    )
    return grouped.select(
        "patient_id",
        "n_encounters",
        "first_visit",
        "last_visit",
        F.transform("_events", lambda e: e["event"]).alias("events"),
    )


def monthly_art_starts(t: Tables, p: Period, codes: Codes = CODES) -> DataFrame:
    """ART starters per facility and calendar month, every facility in one pass."""
    cohort = cohorts.art_start_cohort(t, p.at(None), codes).join(
        t.encounter.select("location_id").distinct(), "location_id", "left_semi"
    )
    return cohort.groupBy("location_id", month_start(F.col("data_inicio")).alias("month")).agg(
        F.count(F.lit(1)).alias("n")
    )


def overdue_pickups_by_days(
    t: Tables, p: Period, min_days: int = 1, max_days: int = 60, codes: Codes = CODES
) -> DataFrame:
    """Patients per facility by days overdue for their pickup at ``end``."""
    late = cohorts.missed_pickups(t, p.at(None), min_days, max_days, codes)
    days = days_between(ts(p.end), F.col("due_date")).alias("days_overdue")
    return late.groupBy("location_id", days).agg(F.count(F.lit(1)).alias("n"))


def indicator_cube(t: Tables, at: datetime, codes: Codes = CODES) -> DataFrame:
    """Patients on ART at ``at`` by facility, sex and age band, with all subtotals; NULL stands for all values.

    Someone on ART at two facilities counts once where the facility is left out, so rows are first reduced to one
    per patient there. Subtotals over sex and age are then plain counts, without a distinct count of all combinations.
    """
    on_art = cohorts.current_on_art(t, Period(None, at, None), codes=codes).select("location_id", "patient_id")
    born, report = F.col("birthdate"), F.lit(at.date())
    had_birthday = F.date_format(born, "MMdd") <= F.lit(at.strftime("%m%d"))
    age = F.year(report) - F.year(born) - F.when(had_birthday, 0).otherwise(1)
    band = F.when(born.isNull() | (born == F.lit(NO_BIRTHDATE)) | (born > report), "unknown").when(
        age >= 65, "65+"
    ).otherwise(F.concat_ws("-", F.floor(age / 5) * 5, F.floor(age / 5) * 5 + 4))
    sex = F.upper("gender")
    people = t.person.select(
        F.col("person_id").alias("patient_id"), F.when(sex.isin("F", "M"), sex).alias("sex"), band.alias("age_band")
    )
    described = on_art.join(people, "patient_id", "left").fillna({"sex": "U", "age_band": "unknown"})

    def subtotals(rows: DataFrame, *keys: str) -> DataFrame:
        ways = [(*keys, *rest) for rest in (("sex", "age_band"), ("sex",), ("age_band",), ())]
        counted = rows.groupingSets(ways, *keys, "sex", "age_band").agg(F.count(F.lit(1)).alias("patients"))
        return counted if keys else counted.withColumn("location_id", F.lit(None).cast("int"))

    everywhere = subtotals(described.drop("location_id").distinct())
    return subtotals(described, "location_id").unionByName(everywhere).filter("patients > 0").select(
        "location_id", "sex", "age_band", "patients"
    )
