"""Run parameters and the code book of the clinical data model."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime


def as_datetime(value: str | date | datetime) -> datetime:
    """Parse ``YYYY-MM-DD[ HH:MM[:SS]]`` text, or widen a date, to a naive datetime."""
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    return datetime.fromisoformat(value.strip())


def minus_years(ts: datetime, years: int) -> datetime:
    """The same wall-clock instant ``years`` calendar years earlier (29 Feb -> 28 Feb)."""
    try:
        return ts.replace(year=ts.year - years)
    except ValueError:
        return ts.replace(year=ts.year - years, day=28)


@dataclass(frozen=True)
class Period:
    """A reporting window ``[start, end]`` at one facility.

    ``location`` is a facility's ``location_id``. ``None`` means every facility
    at once: location-bound operators then keep ``location_id`` as part of
    their key, so one job serves a whole province-wide extract.
    ``end`` is usually midnight, which excludes the rest of that day.
    """

    start: datetime | None
    end: datetime
    location: int | None

    @classmethod
    def of(cls, start, end, location) -> "Period":
        return cls(None if start is None else as_datetime(start), as_datetime(end), location)

    def at(self, location: int | None) -> "Period":
        return replace(self, location=location)


# The report parameters the line lists were written for: a contact list for
# 2017-07-21 .. 2018-06-20 at facility 418, and a pre-ART register for
# 2010-09-21 .. 2018-12-20 at facility 212.
CONTACT_LIST_PERIOD = Period.of("2017-07-21 00:00:00", "2018-06-20 00:00:00", 418)
PRE_ART_PERIOD = Period.of("2010-09-21 00:00:00", "2018-12-20 00:00:00", 212)


@dataclass(frozen=True)
class Codes:
    """Encounter types, concepts, programmes and states used by the reports."""

    # encounter types
    pickup: int = 18
    adult_followup: int = 6
    child_followup: int = 9
    adult_intake: int = 5
    child_intake: int = 7
    pre_art_book: int = 32
    home_visit: int = 21
    counselling: tuple[int, ...] = (34, 35)
    # observation questions and answers
    art_plan: int = 1255
    art_plan_start: int = 1256
    art_start_date: int = 1190
    next_pickup_date: int = 5096
    next_consultation_date: int = 1410
    children_count: int = 5573
    pregnant: int = 1982
    pregnant_yes: int = 44
    weeks_pregnant: int = 1279
    delivery_date: int = 1600
    register_book: int = 6263
    register_books: tuple[int, ...] = (6259, 6260)
    contact_consent: int = 6309
    contact_accepts: int = 6307
    viral_load: int = 856
    cd4_count: int = 5497
    days_of_drugs: int = 1715
    visit_reason: int = 2016
    patient_found: int = 2017
    # programmes
    pre_art_program: int = 1
    art_program: int = 2
    pregnancy_program: int = 8
    # workflow states (program_workflow_state_id, not concepts)
    transferred_in_state: int = 29
    art_exit_states: tuple[int, ...] = (7, 8, 9, 10)
    # person attributes and identifiers
    phone_attribute: int = 9
    second_phone_attribute: int = 8
    nid_identifier: int = 2

    @property
    def followup(self) -> tuple[int, int]:
        return (self.adult_followup, self.child_followup)

    @property
    def art_evidence_types(self) -> tuple[int, int, int]:
        return (self.pickup, self.adult_followup, self.child_followup)

    @property
    def intake(self) -> tuple[int, int]:
        return (self.adult_intake, self.child_intake)

    @property
    def pregnancy_visit_types(self) -> tuple[int, int]:
        return (self.adult_intake, self.adult_followup)


CODES = Codes()

# Portuguese labels of the programme states, as stored in concept_name.
STATE_LABELS = (
    "ACTIVO NO PROGRAMA",
    "ABANDONO",
    "TRANSFERIDO PARA",
    "INICIAR",
    "OBITOU",
    "TRANSFERIDO DE",
)
# Reading order of the state summary: listed labels in this order, after every
# unlisted or missing label (which rank 0).
SUMMARY_LABEL_ORDER = ("ACTIVO NO PROGRAMA", "INICIAR", "ABANDONO", "OBITOU")
# Priority of the register's exit type, most telling first.
EXIT_PRIORITY = ("TRANSFERIDO DE", "OBITOU", "TRANSFERIDO PARA", "ACTIVO NO PROGRAMA")
