"""Runnable jobs: one function per report, check or repair, taking ``(spark, tables_dir)``.

Each job reads the extract under ``tables_dir`` (``<tables_dir>/<table>.parquet``)
with declared schemas, runs with the report's standard parameters, and
returns its result as a DataFrame. Jobs that produce a table for others
(line lists, registers, repaired snapshots, quarantines) also write it as a
new snapshot under the session's output root and return the stored copy.
Reports and cohorts take another period and facility as ``period``; the
operators take every parameter.
"""

from __future__ import annotations

import secrets
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.config import CODES, CONTACT_LIST_PERIOD, PRE_ART_PERIOD, Period
from cohortspark.operators import (
    analytics,
    anonymity,
    changes,
    cohorts,
    comparison,
    continuity,
    datasets,
    demographics,
    identity,
    matching,
    merging,
    pathways,
    quality,
    repair,
    reporting,
    risk,
    sketches,
    states,
    visits,
)
from cohortspark.plans import export, reports
from cohortspark.sources.sinks import output_root, publish, state_dir
from cohortspark.sources.tables import SchemaMismatchError, Tables
from cohortspark.sources.visit_mapping import standard_visit_mapping

KEY = cohorts.KEY
WHOLE_RECORD = Period.of("2010-01-01 00:00:00", "2020-01-01 00:00:00", None)
REPORT_DATE = datetime(2018, 6, 20)
REGISTER_DATE = date(2018, 12, 20)
EXPORT_LOCATION = 410
EXPORT_FACILITY_CODE = 200693
EXPORT_CUTOFF = date(2018, 12, 20)


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def _single(df: DataFrame, *columns: str) -> DataFrame:
    """A one-facility result: drop the facility key, keep the given columns."""
    return df.select(*columns)


def _stored(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    return publish(df, f"{output_root(spark)}/{name}", partition_by)


# Cohorts and timelines (contact-list parameters unless stated) ---------------


def art_start_cohort(spark: SparkSession, tables_dir: str, period: Period = CONTACT_LIST_PERIOD) -> DataFrame:
    """Patients whose earliest ART evidence at facility 418 falls in 2017-07-21 .. 2018-06-20."""
    df = cohorts.art_start_cohort(_tables(spark, tables_dir), period)
    return _single(df, "patient_id", "data_inicio")


def first_art_coded_event(spark: SparkSession, tables_dir: str, period: Period = CONTACT_LIST_PERIOD) -> DataFrame:
    """First pickup or follow-up where ART start was recorded as a coded answer."""
    df = cohorts.first_art_coded_event(_tables(spark, tables_dir), period)
    return _single(df, "patient_id", "data_inicio")


def first_recorded_art_date(spark: SparkSession, tables_dir: str, period: Period = CONTACT_LIST_PERIOD) -> DataFrame:
    """Earliest ART start date written on a pickup or follow-up form."""
    df = cohorts.first_recorded_art_date(_tables(spark, tables_dir), period)
    return _single(df, "patient_id", "data_inicio")


def art_program_enrolments(spark: SparkSession, tables_dir: str, period: Period = CONTACT_LIST_PERIOD) -> DataFrame:
    """ART programme enrolments at the facility up to the report end."""
    df = cohorts.art_program_enrolments(_tables(spark, tables_dir), period)
    return _single(df, "patient_program_id", "patient_id", "date_enrolled")


def first_pickup(spark: SparkSession, tables_dir: str, period: Period = CONTACT_LIST_PERIOD) -> DataFrame:
    """First drug pickup at the facility up to the report end."""
    df = cohorts.first_pickup(_tables(spark, tables_dir), period)
    return _single(df, "patient_id", "data_inicio")


def transferred_in(spark: SparkSession, tables_dir: str, period: Period = CONTACT_LIST_PERIOD) -> DataFrame:
    """ART enrolments that began as a transfer in during the period."""
    return _single(cohorts.transferred_in(_tables(spark, tables_dir), period), "patient_id")


def max_children_count(spark: SparkSession, tables_dir: str, period: Period = CONTACT_LIST_PERIOD) -> DataFrame:
    """Largest number of children recorded before the report end."""
    df = cohorts.max_children_count(_tables(spark, tables_dir), period)
    return _single(df, "person_id", "filhos")


def pregnancy_evidence(spark: SparkSession, tables_dir: str, period: Period = CONTACT_LIST_PERIOD) -> DataFrame:
    """Latest sign of pregnancy around the report end."""
    df = cohorts.pregnancy_evidence(_tables(spark, tables_dir), period)
    return _single(df, "patient_id", "data_gravida")


def last_pickup(spark: SparkSession, tables_dir: str, period: Period = CONTACT_LIST_PERIOD) -> DataFrame:
    """Latest drug pickup and the next pickup date recorded at it."""
    df = cohorts.last_pickup(_tables(spark, tables_dir), period)
    return _single(df, "patient_id", "encounter_datetime", "value_datetime")


def last_consultation(spark: SparkSession, tables_dir: str, period: Period = CONTACT_LIST_PERIOD) -> DataFrame:
    """Latest follow-up up to the report end and the next consultation date set at it."""
    df = cohorts.last_consultation(_tables(spark, tables_dir), period)
    return _single(df, "patient_id", "encounter_datetime", "value_datetime")


def first_followup_in_period(spark: SparkSession, tables_dir: str, period: Period = CONTACT_LIST_PERIOD) -> DataFrame:
    """First follow-up in the period at any facility."""
    return cohorts.first_followup_in_period(_tables(spark, tables_dir), period)


def contact_consent(spark: SparkSession, tables_dir: str, period: Period = CONTACT_LIST_PERIOD) -> DataFrame:
    """First counselling visit where the patient accepted being contacted."""
    df = cohorts.contact_consent(_tables(spark, tables_dir), period)
    return _single(df, "patient_id", "data_aceita")


def exited_art_program(spark: SparkSession, tables_dir: str, period: Period = CONTACT_LIST_PERIOD) -> DataFrame:
    """Patients with a still-open ART exit state."""
    return _single(cohorts.exited_art_program(_tables(spark, tables_dir), period), "patient_id")


def missed_pickups(spark: SparkSession, tables_dir: str, period: Period = CONTACT_LIST_PERIOD) -> DataFrame:
    """Patients 4 to 11 days late for their next pickup who have not left ART."""
    df = cohorts.missed_pickups(_tables(spark, tables_dir), period)
    return _single(df, "patient_id", "encounter_datetime", "due_date")


def current_on_art(spark: SparkSession, tables_dir: str, period: Period = CONTACT_LIST_PERIOD) -> DataFrame:
    """Patients whose drugs have not run out more than 28 days before the report end."""
    df = cohorts.current_on_art(_tables(spark, tables_dir), period)
    return _single(df, "patient_id", "last_pickup", "due_date")


def viral_load_suppression(spark: SparkSession, tables_dir: str, period: Period = CONTACT_LIST_PERIOD) -> DataFrame:
    """Latest viral load of the past year of each patient on ART, and whether it is suppressed."""
    df = cohorts.viral_load_suppression(_tables(spark, tables_dir), period)
    return _single(df, "patient_id", "viral_load_date", "viral_load", "suppressed")


def retention_on_art(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ART starters per facility and month over 2010-2018 and how many were on ART 12 months later."""
    p = Period.of("2010-01-01 00:00:00", "2019-12-31 00:00:00", None)
    return cohorts.retention_on_art(_tables(spark, tables_dir), p)


def pre_art_start_cohort(spark: SparkSession, tables_dir: str, period: Period = PRE_ART_PERIOD) -> DataFrame:
    """Patients first entered in pre-ART register book 1 or 2 in the period (facility 212)."""
    df = cohorts.pre_art_start_cohort(_tables(spark, tables_dir), period)
    return _single(df, "patient_id", "data_inicio")


def enrolled_in_care(spark: SparkSession, tables_dir: str, period: Period = PRE_ART_PERIOD) -> DataFrame:
    """Patients opened in care by an intake visit or a pre-ART enrolment."""
    return _single(cohorts.enrolled_in_care(_tables(spark, tables_dir), period), "patient_id")


def membership_flags(spark: SparkSession, tables_dir: str, period: Period = PRE_ART_PERIOD) -> DataFrame:
    """SIM/NAO enrolment and ART-start flags for the pre-ART start cohort."""
    t = _tables(spark, tables_dir)
    cohort = cohorts.pre_art_start_cohort(t, period)
    df = cohorts.membership_flags(cohort, t, period)
    return _single(df, "patient_id", "registado_progr_pre_tarv", "registado_progr_tarv", "iniciou_tarv")


def latest_cd4(spark: SparkSession, tables_dir: str, period: Period = CONTACT_LIST_PERIOD) -> DataFrame:
    """Each patient's latest CD4 count up to the report end, with its date."""
    return _single(cohorts.latest_cd4(_tables(spark, tables_dir), period), "patient_id", "cd4_date", "cd4")


def treatment_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's stretches of ART and the interruptions between them."""
    return continuity.treatment_episodes(_tables(spark, tables_dir))


def drug_supply_balance(spark: SparkSession, tables_dir: str, at: datetime = REPORT_DATE) -> DataFrame:
    """Days with and without drugs of every patient since the first pickup."""
    return continuity.drug_supply_balance(_tables(spark, tables_dir), at)


def time_to_loss_curves(spark: SparkSession, tables_dir: str, at: datetime = WHOLE_RECORD.end) -> DataFrame:
    """Share of patients still in care by days since their first pickup, per start year."""
    return continuity.time_to_loss_curves(_tables(spark, tables_dir), at)


def care_pathways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent orders of visit types in the half year before patients leave ART."""
    return pathways.care_pathways(_tables(spark, tables_dir), standard_visit_mapping(spark))


def tracing_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-tracing visits, and whether and when they brought the patient back."""
    return continuity.tracing_outcomes(_tables(spark, tables_dir))


def monthly_art_report(
    spark: SparkSession, tables_dir: str, first_month: date = date(2010, 1, 1), last_month: date = date(2019, 12, 1)
) -> DataFrame:
    """Patients on ART per facility and month, with those gained and lost since the month before."""
    return continuity.monthly_art_report(_tables(spark, tables_dir), first_month, last_month)


def time_to_art_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from entering care to the earliest ART evidence."""
    p = Period.of(None, "2020-01-01 00:00:00", 418)
    df = cohorts.time_to_art_start(_tables(spark, tables_dir), p)
    return _single(df, "patient_id", "care_date", "art_date", "days")


# Demographics -----------------------------------------------------------------


def first_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First live address record per person."""
    return demographics.first_address(_tables(spark, tables_dir))


def first_name_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First live name record per person."""
    return demographics.first_name_record(_tables(spark, tables_dir))


def first_identifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First live identifier record per patient."""
    return demographics.first_identifier(_tables(spark, tables_dir))


def phone_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One contact phone per person."""
    return demographics.phone_number(_tables(spark, tables_dir))


def patient_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gender and birthdate of persons who are patients."""
    return demographics.patient_details(_tables(spark, tables_dir))


def patient_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age at 2018-12-20, rounded to the nearest year."""
    return demographics.patient_age(_tables(spark, tables_dir), REGISTER_DATE)


# Programme states ---------------------------------------------------------------


def state_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled states of the pre-ART programme."""
    return states.state_labels(_tables(spark, tables_dir), CODES.pre_art_program)


def priority_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's most telling labelled pre-ART state."""
    return states.priority_state(_tables(spark, tables_dir), CODES.pre_art_program)


def program_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of every pre-ART enrolment."""
    return states.program_state_history(_tables(spark, tables_dir), CODES.pre_art_program)


def program_state_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per patient and state label, in reading order."""
    return states.program_state_summary(_tables(spark, tables_dir), CODES.pre_art_program)


def program_state_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of moves between workflow states."""
    return states.program_state_transitions(_tables(spark, tables_dir))


def state_at_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States in force on 2018-06-20."""
    return states.state_at_date(_tables(spark, tables_dir), REPORT_DATE.date())


def overlapping_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of states of one enrolment whose date ranges overlap."""
    return states.overlapping_states(_tables(spark, tables_dir))


# Reports --------------------------------------------------------------------------


def _report(spark, tables_dir, narrow, build, p: Period, columns, name, partition_by=None) -> DataFrame:
    """Build a report over its narrowed tables, write it, then release the slice."""
    t = narrow(_tables(spark, tables_dir), p)
    try:
        return _stored(spark, build(t, p).select(*columns), name, partition_by)
    finally:
        t.release()


def new_art_line_list(spark: SparkSession, tables_dir: str, period: Period = CONTACT_LIST_PERIOD) -> DataFrame:
    """Line list of new ART starters, minus transfers in."""
    return _report(
        spark, tables_dir, reports.contact_list_tables, reports.new_art_line_list, period,
        reports.LINE_LIST_COLUMNS, "new_art_line_list",
    )


def missed_pickup_line_list(spark: SparkSession, tables_dir: str, period: Period = CONTACT_LIST_PERIOD) -> DataFrame:
    """Line list of patients 4 to 11 days late for a pickup."""
    return _report(
        spark, tables_dir, reports.contact_list_tables, reports.missed_pickup_line_list, period,
        reports.LINE_LIST_COLUMNS, "missed_pickup_line_list",
    )


def contact_list(spark: SparkSession, tables_dir: str, period: Period = CONTACT_LIST_PERIOD) -> DataFrame:
    """New ART starters followed by patients late for a pickup."""
    return _report(
        spark, tables_dir, reports.contact_list_tables, reports.contact_list, period,
        reports.LINE_LIST_COLUMNS, "contact_list",
    )


def contact_list_all_locations(spark: SparkSession, tables_dir: str, period: Period = CONTACT_LIST_PERIOD) -> DataFrame:
    """The contact list of every facility, partitioned by facility."""
    columns = ["location_id", "patient_id", "a_faltar"] + [
        c for c in reports.LINE_LIST_COLUMNS if c not in ("patient_id", "a_faltar")
    ]
    stored = _report(
        spark, tables_dir, reports.contact_list_tables, reports.contact_list_all_locations,
        period.at(None), columns, "contact_list_all_locations", ["location_id"],
    )
    return stored.select(*columns)


def pre_art_register(spark: SparkSession, tables_dir: str, period: Period = PRE_ART_PERIOD) -> DataFrame:
    """Pre-ART register of facility 212 for 2010-09-21 .. 2018-12-20."""
    return _report(
        spark, tables_dir, reports.register_tables, reports.pre_art_register, period,
        reports.REGISTER_COLUMNS, "pre_art_register",
    )


# Analytics -------------------------------------------------------------------------


def monthly_art_starts(spark: SparkSession, tables_dir: str, period: Period = WHOLE_RECORD) -> DataFrame:
    """ART starters per facility and month over the whole record."""
    return analytics.monthly_art_starts(_tables(spark, tables_dir), period)


def overdue_pickups_by_days(spark: SparkSession, tables_dir: str, period: Period = CONTACT_LIST_PERIOD) -> DataFrame:
    """Patients per facility by days overdue for their pickup."""
    return analytics.overdue_pickups_by_days(_tables(spark, tables_dir), period.at(None))


def pickup_adherence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days late of every pickup against its scheduled date."""
    return analytics.pickup_adherence(_tables(spark, tables_dir))


def late_entry_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per facility and year, and those typed in more than 30 days late."""
    return analytics.late_entry_summary(_tables(spark, tables_dir))


def approx_distinct_patients_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct patients per facility and month."""
    return analytics.approx_distinct_patients_by_month(_tables(spark, tables_dir))


def approx_entry_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 95th percentile of data-entry delay per facility."""
    return analytics.approx_entry_lag_quantiles(_tables(spark, tables_dir))


def approx_pickup_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of pickup delay per facility."""
    return analytics.approx_pickup_delay_quantiles(_tables(spark, tables_dir))


def chart_audit_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About 1% of each facility's live encounters, for chart review."""
    return analytics.chart_audit_sample(_tables(spark, tables_dir))


def top_patients_by_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 patients with most live encounters."""
    return analytics.top_patients_by_encounters(_tables(spark, tables_dir))


def patient_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's live encounters as an ordered list."""
    return analytics.patient_timeline(_tables(spark, tables_dir))


def indicator_cube(spark: SparkSession, tables_dir: str, at: datetime = REPORT_DATE) -> DataFrame:
    """Patients on ART by facility, sex and age band, with all subtotals."""
    return analytics.indicator_cube(_tables(spark, tables_dir), at)


def patient_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients seen per year at either and at both of two facilities, estimated from stored monthly summaries.

    The summaries are the table ``patient_sketches``; see :mod:`cohortspark.operators.sketches` for other questions.
    """
    return sketches.shared_patients(_stored(spark, sketches.patient_sketches(_tables(spark, tables_dir)), "patient_sketches"))


def reporting_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which a facility's data entry changed abruptly and for good."""
    return reporting.reporting_breaks(_tables(spark, tables_dir))


def treatment_outcomes(spark: SparkSession, tables_dir: str, at: datetime = REPORT_DATE) -> DataFrame:
    """The outcome, at the report date, of everyone who ever picked up drugs at a facility."""
    return continuity.treatment_outcomes(_tables(spark, tables_dir), at)


# Visit types ------------------------------------------------------------------------


def assign_visit_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit type of every encounter."""
    t = _tables(spark, tables_dir)
    typed = visits.assign_visit_types(t.encounter, standard_visit_mapping(spark))
    return typed.select("encounter_id", "patient_id", "encounter_type", "visit_type")


def visit_type_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounters per facility, month and visit type."""
    t = _tables(spark, tables_dir)
    return visits.visit_type_monthly_counts(t.encounter, standard_visit_mapping(spark))


# Quality checks ----------------------------------------------------------------------


def validate_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of encounter rows failing a check, with the reason."""
    return _stored(spark, quality.validate_encounters(_tables(spark, tables_dir)), "quarantine/encounter")


def validate_obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of observation rows failing a check, with the reason."""
    return _stored(spark, quality.validate_obs(_tables(spark, tables_dir)), "quarantine/obs")


def obs_on_voided_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live observations still attached to voided encounters."""
    return quality.obs_on_voided_encounters(_tables(spark, tables_dir))


def duplicate_pickup_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups entered more than once: patient, time and count."""
    return repair.duplicate_visit_groups(_tables(spark, tables_dir).encounter, CODES.pickup)


def duplicate_home_visit_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home visits entered more than once: patient, time and count."""
    return repair.duplicate_visit_groups(_tables(spark, tables_dir).encounter, CODES.home_visit)


def duplicate_encounter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated visits and surplus rows per encounter type."""
    return repair.duplicate_encounter_summary(_tables(spark, tables_dir).encounter)


def duplicate_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NIDs on two or more live identifier rows."""
    return repair.duplicate_identifiers(_tables(spark, tables_dir).patient_identifier, CODES.nid_identifier)


def encounters_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounter rows per facility."""
    return repair.encounters_by_location(_tables(spark, tables_dir).encounter)


def normalized_duplicate_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised NIDs shared by different patients."""
    return identity.normalized_duplicate_identifiers(_tables(spark, tables_dir))


def patient_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients linked through shared NIDs, directly or by chain."""
    return identity.patient_identity_clusters(_tables(spark, tables_dir))


def duplicate_person_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of person records that are likely the same human."""
    return identity.duplicate_person_candidates(_tables(spark, tables_dir))


def match_incoming_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People from another facility who are registered here already, misspelt names included."""
    return matching.match_incoming_persons(_tables(spark, tables_dir))


def matched_cohorts(spark: SparkSession, tables_dir: str, at: datetime = REPORT_DATE) -> DataFrame:
    """Every patient who left ART, per facility, with a similar patient who stayed."""
    return _stored(spark, comparison.matched_cohorts(_tables(spark, tables_dir), at), "matched_cohorts")


def missed_pickup_risk_model(spark: SparkSession, tables_dir: str, period: Period = CONTACT_LIST_PERIOD) -> DataFrame:
    """Train on pickups up to the report end; score patients on ART at every facility.

    ``held_out_auc`` says on every row how well the model told misses apart for patients it was not trained on.
    """
    t = _tables(spark, tables_dir).narrowed()
    p = period.at(None)
    examples = t.keep(risk.pickup_examples(t, p.end))
    try:
        fitted = risk.train_risk_model(examples)
        scores = risk.score_active_patients(t, p, fitted.model).withColumn("held_out_auc", F.lit(fitted.test_auc))
        return _stored(spark, scores, "missed_pickup_risk")
    finally:
        t.release()


# Repairs -------------------------------------------------------------------------------


def load_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every table of the extract as a snapshot; rows stored per table.

    Fails if a table's stored types differ from the declared ones.
    """
    summary, errors = export.load_extract(spark, tables_dir, f"{output_root(spark)}/extract")
    if errors:
        raise SchemaMismatchError("; ".join(errors.values()))
    return summary


def dedupe_obs_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The observation table with re-delivered copies removed."""
    return _stored(spark, repair.dedupe_obs(_tables(spark, tables_dir).obs), "obs_deduplicated")


def normalize_location_encounter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every encounter relocated to facility 410."""
    df = repair.normalize_location(_tables(spark, tables_dir).encounter, EXPORT_LOCATION)
    return _stored(spark, df, "relocated/encounter")


def normalize_location_obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observation relocated to facility 410."""
    df = repair.normalize_location(_tables(spark, tables_dir).obs, EXPORT_LOCATION)
    stored = _stored(spark, df, "relocated/obs")
    return stored.select("obs_id", "encounter_id", "person_id", "concept_id", "location_id", "voided")


def normalize_location_patient_program(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every enrolment relocated to facility 410."""
    df = repair.normalize_location(_tables(spark, tables_dir).patient_program, EXPORT_LOCATION)
    return _stored(spark, df, "relocated/patient_program")


def _void_job(spark: SparkSession, tables_dir: str, types: list[int], name: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    result = repair.void_duplicate_visits(t.encounter, types)
    root = f"{output_root(spark)}/{name}"
    voided = publish(result.newly_voided, f"{root}/newly_voided")
    publish(repair.cascade_void(t.obs, voided), f"{root}/obs")
    encounter = publish(result.encounter, f"{root}/encounter")
    return encounter.select("encounter_id", "voided")


def void_duplicate_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Void repeated pickups (keeping the newest entry) and their observations."""
    return _void_job(spark, tables_dir, [CODES.pickup], "void_duplicate_pickups")


def void_duplicate_home_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Void repeated home visits (keeping the newest entry) and their observations."""
    return _void_job(spark, tables_dir, [CODES.home_visit], "void_duplicate_home_visits")


def cascade_void_obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations voided with the visits that deduplication voids."""
    t = _tables(spark, tables_dir)
    voided = repair.void_duplicate_visits(t.encounter, [CODES.pickup, CODES.home_visit]).newly_voided
    obs = repair.dedupe_obs(repair.cascade_void(t.obs, voided))
    stored = _stored(spark, obs, "cascade_void_obs")
    return stored.select("obs_id", "encounter_id", "voided")


def backfill_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visit found or made for each encounter without one; writes both tables with these visits."""
    t, root = _tables(spark, tables_dir), f"{output_root(spark)}/backfill_visits"
    found = publish(visits.visits_for_encounters(t.encounter, t.visit), f"{root}/found")
    encounter, visit = visits.with_backfilled_visits(t.encounter, t.visit, found)
    publish(encounter, f"{root}/encounter")
    publish(visit, f"{root}/visit")
    return found.select("encounter_id", "visit_id", "created", "date_started")


def merge_duplicate_patients(spark: SparkSession, tables_dir: str, clusters: DataFrame | None = None) -> DataFrame:
    """Merge the records of each confirmed cluster into one; rows moved per table and absorbed id.

    ``clusters`` (patient_id, cluster_id) are those that a reviewer has confirmed; by default all that share a national id.
    All ten tables are written anew, see :func:`cohortspark.operators.merging.merge_records`.
    """
    t, root = _tables(spark, tables_dir), f"{output_root(spark)}/merge_duplicate_patients"
    if clusters is None:
        clusters = identity.patient_identity_clusters(t)
    absorbed = publish(merging.absorbed_records(t, clusters), f"{root}/absorbed")
    export.concurrently(lambda table: publish(table[1], f"{root}/{table[0]}"), list(merging.merge_records(t, absorbed).items()))
    return _stored(spark, merging.moved_rows(t, absorbed), "merge_duplicate_patients/moved")


def stamp_export_properties(
    spark: SparkSession,
    tables_dir: str,
    facility_code: int | str = EXPORT_FACILITY_CODE,
    cutoff: date | datetime | str = EXPORT_CUTOFF,
) -> DataFrame:
    """The facility's settings with the export's facility code and cut-off date.

    The table is kept for the next run over the same extract, which starts from it.
    """
    kept = state_dir(spark, "global_property", tables_dir)
    properties = export.current_properties(spark, tables_dir, kept)
    return publish(repair.stamp_export_properties(properties, facility_code, cutoff), kept)


def prepare_export(
    spark: SparkSession,
    tables_dir: str,
    facility_code: int | str = EXPORT_FACILITY_CODE,
    location: int = EXPORT_LOCATION,
    cutoff: date | datetime | str = EXPORT_CUTOFF,
) -> DataFrame:
    """Stamp, relocate, deduplicate and audit one facility's extract for export."""
    properties = stamp_export_properties(spark, tables_dir, facility_code, cutoff)
    result = export.prepare_export(_tables(spark, tables_dir), facility_code, location, cutoff, properties)
    stored = export.write_export(result, f"{output_root(spark)}/export")
    return stored.encounter


def changes_between(spark: SparkSession, old: Tables, new: Tables) -> DataFrame:
    """What changed between two extracts: one row for each changed id, with the columns that differ.

    Added, changed and voided rows are also written in full, as the new extract has them, one
    table for each of its tables.
    """
    listed = None
    for name, rows in changes.extract_changes(old, new).items():
        key = rows.columns[0]
        stored = _stored(spark, rows.select(key, "change", "columns", "new"), f"extract_changes/{name}")
        _stored(spark, stored.filter("new is not null").select(key, "new.*"), f"extract_changes/{name}_to_send")
        summary = stored.select(F.lit(name).alias("table"), F.col(key).alias("id"), "change", "columns")
        listed = summary if listed is None else listed.unionByName(summary)
    return listed


def extract_changes(spark: SparkSession, tables_dir: str, old_dir: str) -> DataFrame:
    """What the extract in ``tables_dir`` changes against the one in ``old_dir``, see :func:`changes_between`."""
    return changes_between(spark, _tables(spark, old_dir), _tables(spark, tables_dir))


# Tables for analysis ---------------------------------------------------------------------


def flat_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per live encounter with its answers."""
    return _stored(spark, datasets.flat_encounters(_tables(spark, tables_dir)), "flat_encounters")


def anonymous_patient_table(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """All patients without ids, in groups of at least ``k`` by age, sex and district."""
    return _stored(
        spark, anonymity.anonymous_patient_table(_tables(spark, tables_dir), REGISTER_DATE, k), "anonymous_patient_table"
    )


RESEARCH_SECRET_CONF = "spark.cohortspark.research.secret"


def research_extract(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """All patients' answers without identities, for outside researchers.

    Pseudonyms follow from ``secret``, or from the session's ``spark.cohortspark.research.secret``.
    Without either, a random one is made for this session, and no later session can repeat them.
    """
    secret = secret or spark.conf.get(RESEARCH_SECRET_CONF, None)
    if not secret:
        secret = secrets.token_hex(32)
        spark.conf.set(RESEARCH_SECRET_CONF, secret)
    return _stored(spark, datasets.research_extract(_tables(spark, tables_dir), secret), "research_extract")
