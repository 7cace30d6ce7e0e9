"""Cohort and timeline operators over encounters, observations and enrolments.

Conventions shared by every operator here:

* "live" rows have ``voided = 0``; a live patient has a live ``patient`` row;
* location-bound operators read rows at ``p.location`` (a NULL location never
  matches) and return ``location_id`` as part of their key. With
  ``p.location = None`` they run for every facility in one pass;
* results are one row per ``(location_id, patient_id)`` unless stated.

Per-patient results are aggregated before they are joined to anything, and the
live-patient check is applied to the aggregate, so the hot test patient is
collapsed map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.config import CODES, Codes, Period, minus_years
from cohortspark.functions import at_location, days_between, ts
from cohortspark.operators.timeline import neighbours, with_answer
from cohortspark.sources.tables import Tables, live, live_patients

KEY = ["location_id", "patient_id"]


def _live_patient(df: DataFrame, t: Tables) -> DataFrame:
    return df.join(live_patients(t), "patient_id").select(df.columns)


def _visits(t: Tables, p: Period, types: Sequence[int], until: datetime | None = None) -> DataFrame:
    enc = at_location(live(t.encounter), p.location).filter(F.col("encounter_type").isin(list(types)))
    if until is not None:
        enc = enc.filter(F.col("encounter_datetime") <= ts(until))
    return enc


def first_coded_event(
    t: Tables,
    p: Period,
    types: Sequence[int],
    concept: int,
    answers: Sequence[int] | None,
    name: str = "data_inicio",
    check_patient: bool = True,
) -> DataFrame:
    """Earliest visit ``<= end`` of the given types that has a coded answer."""
    visits = with_answer(_visits(t, p, types, p.end), t.obs, concept, answers)
    out = visits.groupBy(*KEY).agg(F.min("encounter_datetime").alias(name))
    return _live_patient(out, t) if check_patient else out


def first_art_coded_event(t: Tables, p: Period, codes: Codes = CODES, check_patient: bool = True) -> DataFrame:
    """First pickup or follow-up where the ART plan was recorded as 'start'."""
    return first_coded_event(
        t, p, codes.art_evidence_types, codes.art_plan, [codes.art_plan_start], check_patient=check_patient
    )


def first_recorded_date(
    t: Tables, p: Period, types: Sequence[int], concept: int, name: str = "data_inicio", check_patient: bool = True
) -> DataFrame:
    """Earliest date answer (``<= end``) to ``concept`` on live visits of the given types.

    The visit's own date is not bounded.
    """
    answers = live(t.obs).filter(
        (F.col("concept_id") == concept)
        & F.col("value_datetime").isNotNull()
        & (F.col("value_datetime") <= ts(p.end))
    ).select("encounter_id", "value_datetime")
    visits = _visits(t, p, types).select("encounter_id", *KEY)
    out = answers.join(visits, "encounter_id").groupBy(*KEY).agg(F.min("value_datetime").alias(name))
    return _live_patient(out, t) if check_patient else out


def first_recorded_art_date(t: Tables, p: Period, codes: Codes = CODES, check_patient: bool = True) -> DataFrame:
    """Earliest ART start date written on a pickup or follow-up form."""
    return first_recorded_date(
        t, p, codes.art_evidence_types, codes.art_start_date, check_patient=check_patient
    )


def program_enrolments(
    t: Tables, p: Period, program: int, check_patient: bool = True
) -> DataFrame:
    """Live enrolments in a programme at the facility dated ``<= end``. Completion is ignored."""
    pp = at_location(live(t.patient_program), p.location).filter(
        (F.col("program_id") == program) & (F.col("date_enrolled") <= ts(p.end))
    ).select("patient_program_id", *KEY, "date_enrolled")
    return _live_patient(pp, t) if check_patient else pp


def art_program_enrolments(t: Tables, p: Period, codes: Codes = CODES) -> DataFrame:
    """Live ART enrolments at the facility dated on or before the end, of live patients."""
    return program_enrolments(t, p, codes.art_program)


def first_encounter(
    t: Tables, p: Period, types: Sequence[int], name: str = "data_inicio", check_patient: bool = True
) -> DataFrame:
    """Earliest live visit of the given types at the facility ``<= end``."""
    out = _visits(t, p, types, p.end).groupBy(*KEY).agg(F.min("encounter_datetime").alias(name))
    return _live_patient(out, t) if check_patient else out


def first_pickup(t: Tables, p: Period, codes: Codes = CODES, check_patient: bool = True) -> DataFrame:
    """Earliest drug pickup at the facility ``<= end``."""
    return first_encounter(t, p, [codes.pickup], check_patient=check_patient)


def art_start_evidence(t: Tables, p: Period, codes: Codes = CODES) -> DataFrame:
    """Earliest of the four kinds of ART start evidence, per patient, untested against the period."""
    sources = [
        first_art_coded_event(t, p, codes, check_patient=False),
        first_recorded_art_date(t, p, codes, check_patient=False),
        program_enrolments(t, p, codes.art_program, check_patient=False).select(*KEY, "date_enrolled")
        .withColumnRenamed("date_enrolled", "data_inicio"),
        first_pickup(t, p, codes, check_patient=False),
    ]
    union = sources[0]
    for s in sources[1:]:
        union = union.unionByName(s)
    earliest = union.groupBy(*KEY).agg(F.min("data_inicio").alias("data_inicio"))
    return _live_patient(earliest, t)


def art_start_cohort(t: Tables, p: Period, codes: Codes = CODES) -> DataFrame:
    """Patients whose earliest ART evidence lies in ``[start, end]``.

    The minimum is taken first and only then tested, so earlier evidence
    before the period excludes a patient even if later evidence falls inside.
    """
    return art_start_evidence(t, p, codes).filter(
        F.col("data_inicio").between(ts(p.start), ts(p.end))
    )


def _states_of_enrolments(t: Tables, p: Period, program: int) -> DataFrame:
    pp = at_location(live(t.patient_program), p.location).filter(F.col("program_id") == program)
    ps = live(t.patient_state)
    return pp.select("patient_program_id", *KEY, "date_enrolled").join(
        ps.select("patient_program_id", "state", "start_date", "end_date"), "patient_program_id"
    )


def transferred_in(t: Tables, p: Period, codes: Codes = CODES) -> DataFrame:
    """ART enrolments that began as a transfer in during the period.

    The state's start date at midnight must equal the enrolment timestamp, so
    an enrolment with a time of day never matches.
    """
    start = F.col("start_date").cast("timestamp_ntz")
    s = _states_of_enrolments(t, p, codes.art_program).filter(
        (F.col("state") == codes.transferred_in_state)
        & (start == F.col("date_enrolled"))
        & start.between(ts(p.start), ts(p.end))
    )
    return _live_patient(s.select(*KEY).distinct(), t)


def open_exits(t: Tables, p: Period, codes: Codes = CODES) -> DataFrame:
    """Exit states of ART enrolments that began ``<= end`` and are still open now (not at ``end``)."""
    return _states_of_enrolments(t, p, codes.art_program).filter(
        F.col("state").isin(list(codes.art_exit_states))
        & F.col("end_date").isNull()
        & (F.col("start_date").cast("timestamp_ntz") <= ts(p.end))
    )


def exited_art_program(t: Tables, p: Period, codes: Codes = CODES) -> DataFrame:
    """Patients with an exit state still open now (not at ``end``) that began ``<= end``."""
    return _live_patient(open_exits(t, p, codes).select(*KEY).distinct(), t)


def max_numeric_obs(t: Tables, p: Period, concept: int, name: str) -> DataFrame:
    """Largest (not latest) numeric answer to ``concept`` recorded at the facility
    strictly before ``end``, per person. Reads only ``obs``."""
    o = at_location(live(t.obs), p.location).filter(
        (F.col("concept_id") == concept) & (F.col("obs_datetime") < ts(p.end))
    )
    return o.groupBy("location_id", "person_id").agg(F.max("value_numeric").alias(name))


def max_children_count(t: Tables, p: Period, codes: Codes = CODES) -> DataFrame:
    """Largest number of children recorded before ``end``; encounters and patients are not checked."""
    return max_numeric_obs(t, p, codes.children_count, "filhos")


def pregnancy_evidence(t: Tables, p: Period, codes: Codes = CODES) -> DataFrame:
    """Latest sign of pregnancy: a pregnancy answer or a delivery date within the
    year before ``end``, or a pregnancy-programme enrolment in the period."""
    lo, hi = ts(minus_years(p.end, 1)), ts(p.end)
    visits = _visits(t, p, codes.pregnancy_visit_types).select("encounter_id", *KEY, "encounter_datetime")
    answer = live(t.obs).filter(
        (
            ((F.col("concept_id") == codes.pregnant) & (F.col("value_coded") == codes.pregnant_yes))
            | (F.col("concept_id") == codes.weeks_pregnant)
        )
        & F.col("obs_datetime").between(lo, hi)
    ).select("encounter_id", F.col("obs_datetime").alias("data_gravida"))
    by_answer = answer.join(visits, "encounter_id").select(*KEY, "data_gravida")
    by_delivery = with_answer(
        visits.filter(F.col("encounter_datetime").between(lo, hi)), t.obs, codes.delivery_date, None
    ).select(*KEY, F.col("encounter_datetime").alias("data_gravida"))
    checked = _live_patient(
        by_answer.unionByName(by_delivery).groupBy(*KEY).agg(F.max("data_gravida").alias("data_gravida")), t
    )
    by_programme = at_location(live(t.patient_program), p.location).filter(
        (F.col("program_id") == codes.pregnancy_program)
        & F.col("date_enrolled").between(ts(p.start), ts(p.end))
    ).select(*KEY, F.col("date_enrolled").alias("data_gravida"))
    return checked.unionByName(by_programme).groupBy(*KEY).agg(F.max("data_gravida").alias("data_gravida"))


def latest_visit_obs(
    t: Tables,
    p: Period,
    types: Sequence[int],
    concept: int,
    until: datetime | None,
) -> DataFrame:
    """Latest live visit of the given types (``<= until`` if given) and the latest
    ``concept`` date recorded on any visit of those types at that same instant.

    The join back is on (facility, patient, time) over all visits, voided ones
    included, so a live answer on a voided twin counts. A patient whose latest
    visit carries no such answer has no row: earlier visits are never used.
    """
    typed = at_location(t.encounter, p.location).filter(F.col("encounter_type").isin(list(types)))
    latest = live(typed)
    if until is not None:
        latest = latest.filter(F.col("encounter_datetime") <= ts(until))
    latest = _live_patient(
        latest.groupBy(*KEY).agg(F.max("encounter_datetime").alias("encounter_datetime")), t
    )
    twins = typed.select("encounter_id", *KEY, "encounter_datetime").join(
        latest, [*KEY, "encounter_datetime"], "left_semi"
    )
    answers = live(t.obs).filter(F.col("concept_id") == concept).select("encounter_id", "value_datetime")
    return (
        twins.join(answers, "encounter_id")
        .groupBy(*KEY, "encounter_datetime")
        .agg(F.max("value_datetime").alias("value_datetime"))
    )


def last_pickup(t: Tables, p: Period, codes: Codes = CODES, until: datetime | None = None) -> DataFrame:
    """Latest drug pickup (no end bound unless ``until``) and its next pickup date."""
    return latest_visit_obs(t, p, [codes.pickup], codes.next_pickup_date, until)


def last_consultation(t: Tables, p: Period, codes: Codes = CODES) -> DataFrame:
    """Latest follow-up ``<= end`` and the next consultation date set at it."""
    return latest_visit_obs(t, p, codes.followup, codes.next_consultation_date, p.end)


def first_followup_in_period(t: Tables, p: Period, codes: Codes = CODES) -> DataFrame:
    """Earliest live follow-up in ``[start, end]`` at any facility, with no patient check."""
    enc = live(t.encounter).filter(
        F.col("encounter_type").isin(list(codes.followup))
        & F.col("encounter_datetime").between(ts(p.start), ts(p.end))
    )
    return enc.groupBy("patient_id").agg(F.min("encounter_datetime").alias("data_seguimento"))


def contact_consent(t: Tables, p: Period, codes: Codes = CODES) -> DataFrame:
    """First counselling visit ``<= end`` where the patient accepted being contacted."""
    return first_coded_event(
        t, p, codes.counselling, codes.contact_consent, [codes.contact_accepts], name="data_aceita"
    )


def latest_pickup_until(t: Tables, p: Period, codes: Codes = CODES) -> DataFrame:
    """Time of the latest live pickup ``<= end`` of each live patient."""
    out = _visits(t, p, [codes.pickup], p.end).groupBy(*KEY).agg(
        F.max("encounter_datetime").alias("encounter_datetime")
    )
    return _live_patient(out, t)


def missed_pickups(
    t: Tables, p: Period, min_days: int = 4, max_days: int = 11, codes: Codes = CODES
) -> DataFrame:
    """Patients whose latest pickup ``<= end`` set a due date ``min_days..max_days``
    days before ``end``, and who have no open ART exit.

    The due-date answer is matched to the pickup by person and exact time, not
    by encounter, and must itself be recorded at the facility.
    """
    latest = latest_pickup_until(t, p, codes)
    answers = at_location(live(t.obs), p.location).filter(F.col("concept_id") == codes.next_pickup_date).select(
        "location_id",
        F.col("person_id").alias("patient_id"),
        F.col("obs_datetime").alias("encounter_datetime"),
        "value_datetime",
    )
    late = days_between(ts(p.end), F.col("value_datetime"))
    due = (
        latest.join(answers, [*KEY, "encounter_datetime"])
        .filter(late.between(min_days, max_days))
        .groupBy(*KEY, "encounter_datetime")
        .agg(F.max("value_datetime").alias("due_date"))
    )
    return due.join(exited_art_program(t, p, codes), KEY, "left_anti")


def pre_art_start_cohort(t: Tables, p: Period, codes: Codes = CODES) -> DataFrame:
    """Patients first entered in pre-ART register book 1 or 2 within ``[start, end]``."""
    first = first_coded_event(t, p, [codes.pre_art_book], codes.register_book, codes.register_books)
    return first.filter(F.col("data_inicio").between(ts(p.start), ts(p.end)))


def enrolled_in_care(t: Tables, p: Period, codes: Codes = CODES) -> DataFrame:
    """Patients with an intake visit or a pre-ART enrolment at the facility ``<= end``."""
    intake = _visits(t, p, codes.intake, p.end).select(*KEY)
    enrolled = program_enrolments(t, p, codes.pre_art_program, check_patient=False).select(*KEY)
    return _live_patient(intake.unionByName(enrolled).distinct(), t)


def membership_flags(cohort: DataFrame, t: Tables, p: Period, codes: Codes = CODES) -> DataFrame:
    """'SIM'/'NAO' flags for pre-ART enrolment, ART enrolment and a recorded ART start date."""

    def flag(keys: DataFrame, name: str) -> DataFrame:
        return keys.select(*KEY).distinct().withColumn(name, F.lit("SIM"))

    out = cohort.select(*KEY)
    for keys, name in [
        (program_enrolments(t, p, codes.pre_art_program), "registado_progr_pre_tarv"),
        (program_enrolments(t, p, codes.art_program), "registado_progr_tarv"),
        (first_recorded_art_date(t, p, codes), "iniciou_tarv"),
    ]:
        out = out.join(flag(keys, name), KEY, "left").withColumn(name, F.coalesce(F.col(name), F.lit("NAO")))
    return out


def current_on_art(t: Tables, p: Period, grace_days: int = 28, codes: Codes = CODES) -> DataFrame:
    """Patients whose drugs have not run out more than ``grace_days`` before ``end``
    and who have not left ART."""
    last = last_pickup(t, p, codes, until=p.end).filter(
        F.col("value_datetime").isNotNull() & (days_between(ts(p.end), F.col("value_datetime")) <= grace_days)
    )
    kept = last.join(exited_art_program(t, p, codes), KEY, "left_anti")
    return kept.select(
        *KEY, F.col("encounter_datetime").alias("last_pickup"), F.col("value_datetime").alias("due_date")
    )


def care_entry(t: Tables, p: Period, codes: Codes = CODES) -> DataFrame:
    """Earliest intake visit or pre-ART enrolment at the facility ``<= end``."""
    intake = _visits(t, p, codes.intake, p.end).select(*KEY, F.col("encounter_datetime").alias("care_date"))
    enrolled = program_enrolments(t, p, codes.pre_art_program, check_patient=False).select(
        *KEY, F.col("date_enrolled").alias("care_date")
    )
    first = intake.unionByName(enrolled).groupBy(*KEY).agg(F.min("care_date").alias("care_date"))
    return _live_patient(first, t)


def time_to_art_start(t: Tables, p: Period, codes: Codes = CODES) -> DataFrame:
    """Days from entering care to the earliest ART evidence (possibly negative)."""
    art = art_start_evidence(t, p, codes).withColumnRenamed("data_inicio", "art_date")
    both = care_entry(t, p, codes).join(art, KEY)
    return both.withColumn("days", days_between(F.col("art_date"), F.col("care_date")))


def latest_numeric_result(
    t: Tables, p: Period, concept: int, since: datetime, value: str = "value", at: str = "result_date"
) -> DataFrame:
    """Latest live numeric answer to ``concept`` recorded at the facility in ``[since, end]``.

    One row per (facility, person), keyed as ``patient_id``; ties in time go to
    the highest observation id. Found with a partial ``max`` aggregate.
    """
    o = at_location(live(t.obs), p.location).filter(
        (F.col("concept_id") == concept)
        & F.col("value_numeric").isNotNull()
        & F.col("obs_datetime").between(ts(since), ts(p.end))
    )
    latest = o.groupBy("location_id", "person_id").agg(
        F.max(F.struct("obs_datetime", "obs_id", "value_numeric")).alias("_last")
    )
    return latest.select(
        "location_id",
        F.col("person_id").alias("patient_id"),
        F.col("_last.obs_datetime").alias(at),
        F.col("_last.value_numeric").alias(value),
    )


def latest_cd4(t: Tables, p: Period, codes: Codes = CODES) -> DataFrame:
    """Latest visit ``<= end`` with a CD4 count, and that count; of several at that time, the last one entered."""
    visits = at_location(live(t.encounter), p.location).filter(F.col("encounter_datetime") <= ts(p.end))
    counts = live(t.obs).filter((F.col("concept_id") == codes.cd4_count) & F.col("value_numeric").isNotNull())
    last = (
        counts.select("encounter_id", "obs_id", "value_numeric")
        .join(visits.select("encounter_id", *KEY, "encounter_datetime"), "encounter_id")
        .groupBy(*KEY)
        .agg(F.max(F.struct("encounter_datetime", "obs_id", "value_numeric")).alias("last"))
    )
    return _live_patient(last, t).select(
        *KEY, F.col("last.encounter_datetime").alias("cd4_date"), F.col("last.value_numeric").alias("cd4")
    )


def viral_load_suppression(
    t: Tables, p: Period, threshold: float = 1000.0, lookback_years: int = 1, grace_days: int = 28,
    codes: Codes = CODES,
) -> DataFrame:
    """Patients currently on ART with their latest viral load of the past ``lookback_years``
    and whether it is below ``threshold`` copies/ml (NULL when there is no result)."""
    on_art = current_on_art(t, p, grace_days, codes).select(*KEY)
    results = latest_numeric_result(
        t, p, codes.viral_load, minus_years(p.end, lookback_years), value="viral_load", at="viral_load_date"
    )
    return on_art.join(results, KEY, "left").withColumn(
        "suppressed", F.when(F.col("viral_load").isNotNull(), F.col("viral_load") < F.lit(threshold))
    )


def on_art_at(t: Tables, p: Period, points: DataFrame, at: str, grace_days: int = 28, codes: Codes = CODES) -> DataFrame:
    """Whether each (facility, patient, ``at``) row was on ART at its own date ``at``.

    On ART means: the latest live pickup at the facility on or before ``at``
    set a next-pickup date at most ``grace_days`` before ``at`` (read from any
    pickup of the patient at that instant, as for the last pickup), and no exit
    state of an ART enrolment at the facility was in force on that date.
    """
    rows = points.select(*KEY, at).distinct()
    pickups = at_location(t.encounter, p.location).filter(
        (F.col("encounter_type") == codes.pickup) & F.col("encounter_datetime").isNotNull()
    ).select("encounter_id", *KEY, "encounter_datetime", "voided")
    live_times = live(pickups).select(*KEY, F.col("encounter_datetime").alias(at))
    latest = neighbours(rows, live_times, KEY, at, before="encounter_datetime").drop("after")
    answers = live(t.obs).filter(F.col("concept_id") == codes.next_pickup_date).select("encounter_id", "value_datetime")
    due = (
        latest.join(pickups.select("encounter_id", *KEY, "encounter_datetime"), [*KEY, "encounter_datetime"])
        .join(answers, "encounter_id")
        .groupBy(*KEY, at)
        .agg(F.max("value_datetime").alias("due_date"))
    )
    supplied = due.filter(days_between(F.col(at), F.col("due_date")) <= grace_days).select(*KEY, at)
    exits = _states_of_enrolments(t, p, codes.art_program).filter(
        F.col("state").isin(list(codes.art_exit_states)) & F.col("start_date").isNotNull()
    )
    in_force = (
        exits.join(rows, KEY)
        .filter(
            (F.col("start_date").cast("timestamp_ntz") <= F.col(at))
            & (F.col("end_date").isNull() | (F.col("end_date").cast("timestamp_ntz") > F.col(at)))
        )
        .select(*KEY, at)
    )
    on_art = supplied.join(in_force, [*KEY, at], "left_anti").withColumn("on_art", F.lit(True))
    return rows.join(on_art, [*KEY, at], "left").withColumn("on_art", F.coalesce(F.col("on_art"), F.lit(False)))


def retention_on_art(
    t: Tables, p: Period, months: int = 12, grace_days: int = 28, codes: Codes = CODES
) -> DataFrame:
    """ART starters per facility and start month, and how many were still on ART
    ``months`` months after their own start. Starters whose check date falls after
    ``p.end`` are not yet countable and are left out."""
    cohort = art_start_cohort(t, p, codes).withColumn(
        "check_at", F.col("data_inicio") + F.make_ym_interval(F.lit(0), F.lit(months))
    ).filter(F.col("check_at") <= ts(p.end))
    status = on_art_at(t, p, cohort, "check_at", grace_days, codes)
    joined = cohort.join(status, [*KEY, "check_at"])
    return joined.groupBy("location_id", F.trunc(F.to_date("data_inicio"), "month").alias("start_month")).agg(
        F.count(F.lit(1)).alias("started"),
        F.count(F.when(F.col("on_art"), True)).alias("retained"),
    )
