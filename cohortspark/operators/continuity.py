"""Continuity of treatment: ART episodes, the monthly balance of patients on ART, and tracing visits.

A patient's pickups are reduced to one row per day or month by partial
aggregates before they are put in order, so a window over one patient holds
at most the days or months of the record, however many pickups the patient has.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.config import CODES, Codes, Period
from cohortspark.functions import days_between, month_start, ts
from cohortspark.operators import cohorts
from cohortspark.operators.timeline import latest_answer, neighbours
from cohortspark.sources.tables import Tables, live, live_patients


def treatment_episodes(
    t: Tables, grace_days: int = 28, codes: Codes = CODES, before: datetime | None = None
) -> DataFrame:
    """Per patient, the stretches of ART without an interruption, numbered from 1; only pickups ``before`` a time, if given.

    A pickup more than ``grace_days`` days after the previous pickup's due date
    starts a new episode. Due dates before their own pickup's day are ignored, and
    after a pickup without a due date the episode goes on. Since a due date is never
    before its pickup's day, an episode always starts with the first pickup of a day.
    """
    pickups = live(t.encounter).filter(
        (F.col("encounter_type") == codes.pickup) & F.col("encounter_datetime").isNotNull()
    ).select("encounter_id", "patient_id", "encounter_datetime")
    if before is not None:
        pickups = pickups.filter(F.col("encounter_datetime") < ts(before))
    dates = live(t.obs).filter(
        (F.col("concept_id") == codes.next_pickup_date) & F.col("value_datetime").isNotNull()
    ).select("encounter_id", "value_datetime")
    plausible = F.to_date("value_datetime") >= F.to_date("encounter_datetime")
    visits = pickups.join(dates, "encounter_id", "left").groupBy("patient_id", "encounter_datetime").agg(
        F.max(F.when(plausible, F.col("value_datetime"))).alias("due_date")
    )
    days = visits.groupBy("patient_id", F.to_date("encounter_datetime").alias("day")).agg(
        F.min("encounter_datetime").alias("first_pickup"),
        F.max(F.struct("encounter_datetime", "due_date")).alias("last"),
        F.count(F.lit(1)).alias("n"),
    ).join(live_patients(t), "patient_id")
    in_order = Window.partitionBy("patient_id").orderBy("day")
    gap = days_between(F.col("day"), F.lag("last.due_date").over(in_order))
    starts = F.lag("day").over(in_order).isNull() | F.coalesce(gap > grace_days, F.lit(False))
    numbered = days.withColumn("gap", gap).withColumn("starts", starts).withColumn(
        "episode", F.sum(F.col("starts").cast("int")).over(in_order).cast("int")
    )
    return numbered.groupBy("patient_id", "episode").agg(
        F.min("first_pickup").alias("first_pickup"),
        F.max("last").alias("last"),
        F.sum("n").alias("n_pickups"),
        F.max(F.when(F.col("starts"), F.col("gap"))).alias("gap_days"),
    ).select(
        "patient_id", "episode", "first_pickup", F.col("last.encounter_datetime").alias("last_pickup"), "n_pickups",
        F.col("last.due_date").alias("due_date"), "gap_days",
    )


def drug_supply_balance(t: Tables, at: datetime, longest_days: int = 366, codes: Codes = CODES) -> DataFrame:
    """Per patient, days with and without drugs from the first pickup to the day before ``at``.

    Every day uses one day of drugs if there is any; what is left over is kept. A pickup day brings the
    days of drugs recorded at it (the largest whole number up to ``longest_days``), otherwise
    the days until the next pickup date set at it, otherwise none.

    The days without drugs up to some day are the largest shortfall so far: days gone by less all drugs brought
    before. A shortfall can only peak just before a pickup or at the end, so a running sum and a maximum over a patient's
    pickup days replace a walk through all days. A patient has at most one row a day in the window.
    """
    pickups = live(t.encounter).filter(
        (F.col("encounter_type") == codes.pickup) & (F.col("encounter_datetime") < ts(at))
    ).select("encounter_id", "patient_id", F.to_date("encounter_datetime").alias("day"))
    answers = live(t.obs).filter(F.col("concept_id").isin(codes.days_of_drugs, codes.next_pickup_date)).select(
        "encounter_id", "concept_id", "value_numeric", "value_datetime"
    )
    amount, until = F.col("value_numeric"), days_between(F.col("value_datetime"), F.col("day"))
    days = pickups.join(answers, "encounter_id", "left").groupBy("patient_id", "day").agg(
        F.max(F.when(
            (F.col("concept_id") == codes.days_of_drugs) & amount.between(1, longest_days) & (amount == F.floor(amount)),
            amount,
        )).alias("recorded"),
        F.max(F.when((F.col("concept_id") == codes.next_pickup_date) & until.between(1, longest_days), until)).alias("planned"),
    ).withColumn("brought", F.coalesce("recorded", "planned", F.lit(0)).cast("long")).join(live_patients(t), "patient_id")
    so_far = Window.partitionBy("patient_id").orderBy("day")
    first = F.min("day").over(so_far)
    gone_by = F.datediff("day", first) - (F.sum("brought").over(so_far) - F.col("brought"))
    at_end = F.datediff(F.lit(at.date()), F.col("first_pickup")).cast("long")
    return days.withColumn("short", gone_by).groupBy("patient_id").agg(
        F.min("day").alias("first_pickup"), F.sum("brought").alias("days_supplied"), F.max("short").alias("short")
    ).withColumn("days_without", F.greatest("short", at_end - F.col("days_supplied"), F.lit(0)).cast("long")).select(
        "patient_id", "first_pickup", "days_supplied", "days_without",
        (F.col("days_supplied") + F.col("days_without") - at_end).alias("days_left"),
    )


def time_to_loss_curves(t: Tables, at: datetime, grace_days: int = 28, codes: Codes = CODES) -> DataFrame:
    """Kaplan-Meier estimate, per start year, of the share of patients still in care by days since their first pickup.

    A patient is lost on the due date of the last treatment episode if that is more than ``grace_days`` before ``at``.
    Everyone else counts as at risk until ``at``, or until the last pickup if it set no due date.
    There is one row for each day with a loss. The window of a start year holds one row a day, not one a patient.
    """
    histories = treatment_episodes(t, grace_days, codes, before=at).groupBy("patient_id").agg(
        F.min("first_pickup").alias("begin"), F.max(F.struct("episode", "due_date", "last_pickup")).alias("last")
    )
    end = ts(at)
    lost = F.coalesce(days_between(end, F.col("last.due_date")) > grace_days, F.lit(False))
    finish = F.when(lost, F.col("last.due_date")).when(F.col("last.due_date").isNull(), F.col("last.last_pickup")).otherwise(end)
    by_day = histories.select(
        F.year("begin").alias("start_year"), days_between(finish, F.col("begin")).alias("day"), lost.alias("is_lost")
    ).groupBy("start_year", "day").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_lost").alias("lost"))
    year = Window.partitionBy("start_year")
    at_risk = F.sum("n").over(year.orderBy(F.desc("day")))
    stay = by_day.withColumn("at_risk", at_risk).filter("lost > 0")
    return stay.select(
        "start_year", "day", "at_risk", "lost",
        F.product(1 - F.col("lost") / F.col("at_risk")).over(year.orderBy("day")).alias("in_care"),
    )


def tracing_outcomes(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Per home-tracing visit: its reason, whether the patient was found, and the pickups around it.

    Repeated entries of one visit (same patient and time) are one row.
    """
    dated = live(t.encounter).filter(F.col("encounter_datetime").isNotNull())
    entries = dated.filter(F.col("encounter_type") == codes.home_visit).select(
        "encounter_id", "patient_id", "encounter_datetime"
    )
    answers = live(t.obs).filter(
        F.col("concept_id").isin(codes.visit_reason, codes.patient_found) & F.col("value_coded").isNotNull()
    ).select("encounter_id", "concept_id", "obs_id", "value_coded")
    visits = entries.join(answers, "encounter_id", "left").groupBy("patient_id", "encounter_datetime").agg(
        latest_answer(codes.visit_reason, "value_coded").alias("reason"),
        latest_answer(codes.patient_found, "value_coded").alias("found"),
    )
    pickups = dated.filter(F.col("encounter_type") == codes.pickup)
    return neighbours(
        visits, pickups, ["patient_id"], "encounter_datetime", before="last_pickup", after="next_pickup"
    ).withColumn("days_to_return", days_between(F.col("next_pickup"), F.col("encounter_datetime")))


def _month_end(month: Column) -> Column:
    """23:59:59 on the month's last day, when the month is counted."""
    return F.add_months(month, 1).cast("timestamp_ntz") - F.expr("interval 1 second")


def _counted_in(at: Column) -> Column:
    """The first month whose count, at 23:59:59 on its last day, sees the time ``at``."""
    month = month_start(at)
    return F.when(at <= _month_end(month), month).otherwise(F.add_months(month, 1))


def monthly_art_report(
    t: Tables, first_month: date, last_month: date, grace_days: int = 28, codes: Codes = CODES
) -> DataFrame:
    """Per facility and month: patients on ART at its end, gained and lost since the month before, and why.

    A patient is on ART as in :func:`cohortspark.operators.cohorts.current_on_art`, evaluated at the end of every
    month. Only a patient's last pickup of a month can count at its end, and it counts until
    the month of the next one, until its supply runs out, or until an exit. So one pass
    finds each patient's months on ART, without a separate run for every month.
    """
    key = cohorts.KEY
    first, last = F.lit(first_month), F.lit(last_month)
    end = datetime.combine((last_month.replace(day=1) + timedelta(days=32)).replace(day=1), time()) - timedelta(seconds=1)
    record = Period(None, end, None)

    pickups = t.encounter.filter(
        (F.col("encounter_type") == codes.pickup)
        & F.col("encounter_datetime").isNotNull()
        & F.col("location_id").isNotNull()
    ).select("encounter_id", *key, "encounter_datetime", "voided")
    latest = live(pickups).groupBy(*key, _counted_in(F.col("encounter_datetime")).alias("month")).agg(
        F.max("encounter_datetime").alias("encounter_datetime")
    ).join(live_patients(t), "patient_id")
    latest = latest.withColumn("until", F.lead("month").over(Window.partitionBy(*key).orderBy("month")))
    answers = live(t.obs).filter(
        (F.col("concept_id") == codes.next_pickup_date) & F.col("value_datetime").isNotNull()
    ).select("encounter_id", "value_datetime")
    supplied = (
        latest.join(pickups.drop("voided"), [*key, "encounter_datetime"])
        .join(answers, "encounter_id")
        .groupBy(*key, "month", "until")
        .agg(F.max("value_datetime").alias("due_date"))
    )
    exits = cohorts.open_exits(t, record, codes).groupBy(*key).agg(F.min("start_date").alias("exit_date"))
    started = cohorts.art_start_evidence(t, record, codes)
    people = supplied.join(exits, key, "left").join(started, key, "left").withColumn(
        "exit_month", month_start(F.col("exit_date"))
    )

    # The last month that ends within the grace period after the due date.
    runs_out = F.add_months(month_start(F.date_add(F.to_date("due_date"), grace_days + 1)), -1)
    begin = F.greatest(F.col("month"), F.add_months(first, -1))
    finish = F.least(F.add_months("until", -1), runs_out, F.add_months("exit_month", -1), last)
    months = F.when(begin <= finish, F.sequence(begin, finish, F.expr("interval 1 month")))
    on_art = people.select(*key, "exit_month", "data_inicio", F.explode(months).alias("month"))

    in_order = Window.partitionBy(*key).orderBy("month")
    following = F.add_months("month", 1)
    turns = on_art.withColumn(
        "gained", ~F.lag("month").over(in_order).eqNullSafe(F.add_months("month", -1))
    ).withColumn("lost", ~F.lead("month").over(in_order).eqNullSafe(following))
    new = F.col("data_inicio").between(F.col("month").cast("timestamp_ntz"), _month_end(F.col("month")))
    no = F.lit(False)
    present = turns.filter(F.col("month") >= first).select(
        "location_id", "month", F.lit(True).alias("on_art"), "gained", (F.col("gained") & new).alias("new"),
        no.alias("lost"), no.alias("exited"),
    )
    gone = turns.filter(F.col("lost") & (following <= last)).select(
        "location_id", following.alias("month"), no.alias("on_art"), no.alias("gained"), no.alias("new"),
        F.lit(True).alias("lost"), (F.col("exit_month") <= following).alias("exited"),
    )
    return present.unionByName(gone).groupBy("location_id", "month").agg(
        *[F.count_if(F.col(name)).alias(f"n_{name}") for name in ("on_art", "gained", "new", "lost", "exited")]
    )


def treatment_outcomes(t: Tables, at: datetime, codes: Codes = CODES) -> DataFrame:
    """What became of everyone who picked up drugs at a facility up to ``at``: one outcome per facility and patient.

    The first that applies: ``died`` (by the person row or an exit state), ``on_art`` here, on ART ``elsewhere``, ``transferred``,
    ``suspended`` or ``abandoned`` by an exit state at the facility, else ``lost``.
    """
    key, p = cohorts.KEY, Period(None, at, None)
    transferred, suspended, abandoned, died = codes.art_exit_states
    here = cohorts.current_on_art(t, p, codes=codes).select(*key)
    # The only facility where a patient is on ART, or any two: enough to tell whether there is another one.
    anywhere = here.groupBy("patient_id").agg(F.min("location_id").alias("_one"), F.max("location_id").alias("_other"))
    exits = cohorts.open_exits(t, p, codes).groupBy(*key).agg(
        *[F.max(F.col("state") == state).alias(name) for name, state in (
            ("_transferred", transferred), ("_suspended", suspended), ("_abandoned", abandoned), ("_died", died))]
    )
    deaths = t.person.filter((F.col("dead") == 1) & (F.col("death_date").cast("timestamp_ntz") <= ts(at))).select(
        F.col("person_id").alias("patient_id"), F.lit(True).alias("_dead")
    )
    people = (
        cohorts.first_pickup(t, p, codes).select(*key)
        .join(here.withColumn("_here", F.lit(True)), key, "left")
        .join(anywhere, "patient_id", "left").join(exits, key, "left").join(deaths, "patient_id", "left")
    )
    elsewhere = (F.col("_one") != F.col("location_id")) | (F.col("_other") != F.col("location_id"))
    outcome = (
        F.when(F.col("_dead") | F.col("_died"), "died").when(F.col("_here"), "on_art").when(elsewhere, "elsewhere")
        .when(F.col("_transferred"), "transferred").when(F.col("_suspended"), "suspended")
        .when(F.col("_abandoned"), "abandoned").otherwise("lost")
    )
    return people.select(*key, outcome.alias("outcome"))
