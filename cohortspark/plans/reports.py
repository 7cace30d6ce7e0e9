"""Line lists and registers assembled from the cohort and demographic operators.

Every attribute is reduced to one row per patient before it is joined, so the
reports need no collapsing afterwards and each join is at most one-to-one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.config import CODES, Codes, Period
from cohortspark.functions import age_nearest_year, day, dmy, joined_with_spaces
from cohortspark.operators import cohorts, demographics, states
from cohortspark.sources.tables import Tables

KEY = cohorts.KEY

LINE_LIST_COLUMNS = [
    "patient_id",
    "nid",
    "owner_name",
    "nome",
    "apelido",
    "genero",
    "data_do_nacimento",
    "data_ultima_consulta",
    "data_proxima_consulta",
    "filhos",
    "gravida",
    "estado_tarv",
    "telefone",
    "provincia",
    "distrito",
    "bairro",
    "celula",
    "a_faltar",
]


@dataclass(frozen=True)
class AddressColumns:
    """Which address columns fill the line list's place columns."""

    provincia: str
    distrito: str
    bairro: str = "address5"
    celula: str = "address1"


# The two halves of the contact list fill province and district differently.
NEW_STARTER_ADDRESS = AddressColumns("state_province", "county_district")
LATE_PICKUP_ADDRESS = AddressColumns("county_district", "address2")


def _people(t: Tables, address: AddressColumns) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Per-person identifier, name parts, phone and place columns, keyed by patient_id."""
    ids = demographics.first_identifier(t).select("patient_id", F.col("identifier").alias("nid"))
    names = demographics.first_name_record(t).select(F.col("person_id").alias("patient_id"), *demographics.NAME_COLUMNS)
    phones = demographics.phone_number(t).select(F.col("person_id").alias("patient_id"), "telefone")
    places = demographics.first_address(t).select(
        F.col("person_id").alias("patient_id"),
        F.col(address.provincia).alias("provincia"),
        F.col(address.distrito).alias("distrito"),
        F.col(address.bairro).alias("bairro"),
        F.col(address.celula).alias("celula"),
    )
    return ids, names, phones, places


def for_patients(t: Tables, patients: DataFrame) -> Tables:
    """The person-level tables cut down to the given patients before any aggregation.

    A report's patients are usually a small share of everyone, so the lookups
    read, shuffle and reduce only their rows.
    """
    ids = patients.select("patient_id").distinct()
    persons = ids.select(F.col("patient_id").alias("person_id"))
    return t.replace(
        person=t.person.join(persons, "person_id", "left_semi"),
        person_name=t.person_name.join(persons, "person_id", "left_semi"),
        person_address=t.person_address.join(persons, "person_id", "left_semi"),
        person_attribute=t.person_attribute.join(persons, "person_id", "left_semi"),
        patient_identifier=t.patient_identifier.join(ids, "patient_id", "left_semi"),
    )


def _slice(t: Tables, p: Period, types: list[int], concepts: list[int]) -> Tables:
    """The facility's visits of the given types (voided ones too) and the live
    answers to the given concepts that lie on those visits or were recorded at
    the facility, taken in one pass and kept.

    An answer's own facility can differ from its visit's, so answers are kept
    either way; answers elsewhere, on other visits, are never read by a report.
    """
    visits = t.encounter.filter(_at(p) & F.col("encounter_type").isin(types))
    on_visits = visits.select("encounter_id").withColumn("_on_visit", F.lit(True))
    answers = (
        t.obs.filter((F.col("voided") == 0) & F.col("concept_id").isin(concepts))
        .join(on_visits, "encounter_id", "left")
        .filter(F.col("_on_visit").isNotNull() | _at(p))
        .select(t.obs.columns)
    )
    return t.narrowed(encounter=visits, obs=answers)


def contact_list_tables(t: Tables, p: Period, codes: Codes = CODES) -> Tables:
    """The visits and live answers the contact list reads, taken in one pass and kept.

    Both halves of the list and all their lookups then read this slice instead
    of scanning the encounter and observation tables once per lookup.
    """
    types = sorted({codes.pickup, *codes.followup, *codes.pregnancy_visit_types})
    concepts = [
        codes.art_plan, codes.art_start_date, codes.next_pickup_date, codes.next_consultation_date,
        codes.children_count, codes.pregnant, codes.weeks_pregnant, codes.delivery_date,
    ]
    return _slice(t, p, types, concepts)


def register_tables(t: Tables, p: Period, codes: Codes = CODES) -> Tables:
    """The visits and live answers the pre-ART register reads, taken in one pass and kept."""
    types = sorted({codes.pre_art_book, *codes.intake, *codes.art_evidence_types})
    return _slice(t, p, types, [codes.register_book, codes.art_start_date])


def _at(p: Period) -> Column:
    if p.location is None:
        return F.col("location_id").isNotNull()
    return F.col("location_id") == F.lit(p.location)


def _line_list(
    base: DataFrame, patients: DataFrame, t: Tables, address: AddressColumns, gravida: Column, a_faltar: str
) -> DataFrame:
    ids, names, phones, places = _people(for_patients(t, patients), address)
    rows = (
        base.join(ids, "patient_id", "left")
        .join(names, "patient_id", "left")
        .join(phones, "patient_id", "left")
        .join(places, "patient_id", "left")
    )
    return rows.select(
        "location_id",
        "patient_id",
        "nid",
        F.lit("").alias("owner_name"),
        joined_with_spaces(F.col("given_name"), F.col("middle_name")).alias("nome"),
        F.coalesce(F.col("family_name"), F.lit("")).alias("apelido"),
        F.col("gender").alias("genero"),
        F.col("birthdate").alias("data_do_nacimento"),
        "data_ultima_consulta",
        "data_proxima_consulta",
        "filhos",
        gravida.alias("gravida"),
        F.lit("tarv").alias("estado_tarv"),
        "telefone",
        "provincia",
        "distrito",
        "bairro",
        "celula",
        F.lit(a_faltar).alias("a_faltar"),
    )


def _children(t: Tables, p: Period, codes: Codes) -> DataFrame:
    return cohorts.max_children_count(t, p, codes).withColumnRenamed("person_id", "patient_id")


def _persons(t: Tables) -> DataFrame:
    return t.person.select(F.col("person_id").alias("patient_id"), "gender", "birthdate")


def new_art_line_list(t: Tables, p: Period, codes: Codes = CODES) -> DataFrame:
    """New ART starters in the period, minus transfers in, with contact details.

    Keyed by (location_id, patient_id); ``a_faltar`` is '0'.
    """
    cohort = cohorts.art_start_cohort(t, p, codes).join(cohorts.transferred_in(t, p, codes), KEY, "left_anti")
    pickup = cohorts.last_pickup(t, p, codes).select(*KEY, dmy(F.col("encounter_datetime")).alias("data_ultima_consulta"))
    consult = cohorts.last_consultation(t, p, codes).select(
        *KEY, dmy(F.col("value_datetime")).alias("data_proxima_consulta")
    )
    pregnant = cohorts.pregnancy_evidence(t, p, codes).select(*KEY, F.lit(True).alias("_pregnant"))
    cohort = t.keep(cohort.select(*KEY))
    persons = demographics.patient_details(for_patients(t, cohort)).select(
        F.col("person_id").alias("patient_id"), "gender", "birthdate"
    )
    base = (
        cohort
        .join(pickup, KEY, "left")
        .join(consult, KEY, "left")
        .join(_children(t, p, codes), KEY, "left")
        .join(pregnant, KEY, "left")
        .join(persons, "patient_id", "left")
    )
    gravida = F.when(F.col("_pregnant"), F.lit("TRUE")).otherwise(F.lit(""))
    return _line_list(base, cohort, t, NEW_STARTER_ADDRESS, gravida, "0")


def missed_pickup_line_list(t: Tables, p: Period, min_days: int = 4, max_days: int = 11, codes: Codes = CODES) -> DataFrame:
    """Patients 4 to 11 days late for a pickup who have a person row; ``a_faltar`` is '1'."""
    late = cohorts.missed_pickups(t, p, min_days, max_days, codes).select(
        *KEY,
        dmy(F.col("encounter_datetime")).alias("data_ultima_consulta"),
        dmy(F.col("due_date")).alias("data_proxima_consulta"),
    )
    late = t.keep(late)
    base = late.join(_persons(for_patients(t, late)), "patient_id").join(_children(t, p, codes), KEY, "left")
    return _line_list(base, late, t, LATE_PICKUP_ADDRESS, F.lit(""), "1")


def contact_list(t: Tables, p: Period, codes: Codes = CODES) -> DataFrame:
    """New starters followed by late patients; a patient in both appears twice."""
    return new_art_line_list(t, p, codes).unionByName(missed_pickup_line_list(t, p, codes=codes))


def encounter_locations(t: Tables) -> DataFrame:
    """Facilities that occur on at least one encounter row."""
    return t.whole("encounter").filter(F.col("location_id").isNotNull()).select("location_id").distinct()


def contact_list_all_locations(t: Tables, p: Period, codes: Codes = CODES) -> DataFrame:
    """The contact list of every facility that occurs on an encounter, in one job."""
    every = contact_list(t, p.at(None), codes)
    return every.join(encounter_locations(t), "location_id", "left_semi")


REGISTER_COLUMNS = [
    "patient_id",
    "NID",
    "NomeCompleto",
    "gender",
    "idade_actual",
    "Distrito",
    "PAdministrativo",
    "Localidade",
    "Bairro",
    "PontoReferencia",
    "data_inicio",
    "registado_progr_pre_tarv",
    "registado_progr_tarv",
    "iniciou_tarv",
    "tipo_saida",
]


def pre_art_register(t: Tables, p: Period, codes: Codes = CODES) -> DataFrame:
    """Pre-ART book entries in the period of patients in care and not on ART,
    with enrolment flags and their most telling pre-ART state."""
    starts = t.keep(cohorts.pre_art_start_cohort(t, p, codes))
    cohort = starts.join(_persons(for_patients(t, starts)), "patient_id").join(
        cohorts.enrolled_in_care(t, p, codes), KEY, "left_semi"
    )
    flags = cohorts.membership_flags(cohort, t, p, codes).filter(F.col("registado_progr_tarv") == "NAO")
    exit_state = states.priority_state(t, codes.pre_art_program).select("patient_id", F.col("name").alias("tipo_saida"))
    people = for_patients(t, starts)
    ids = demographics.first_identifier(people).select("patient_id", F.col("identifier").alias("NID"))
    names = demographics.first_name_record(people).select(
        F.col("person_id").alias("patient_id"), *demographics.NAME_COLUMNS
    )
    places = demographics.first_address(people).withColumnRenamed("person_id", "patient_id")
    rows = (
        cohort.join(flags, KEY)
        .join(exit_state, "patient_id")
        .join(ids, "patient_id", "left")
        .join(names, "patient_id", "left")
        .join(places, "patient_id", "left")
    )
    return rows.select(
        "location_id",
        "patient_id",
        "NID",
        joined_with_spaces(F.col("given_name"), F.col("middle_name"), F.col("family_name")).alias("NomeCompleto"),
        "gender",
        age_nearest_year(F.col("birthdate"), day(p.end)).alias("idade_actual"),
        F.col("county_district").alias("Distrito"),
        F.col("address2").alias("PAdministrativo"),
        F.col("address6").alias("Localidade"),
        F.col("address5").alias("Bairro"),
        F.col("address1").alias("PontoReferencia"),
        "data_inicio",
        "registado_progr_pre_tarv",
        "registado_progr_tarv",
        "iniciou_tarv",
        "tipo_saida",
    )
