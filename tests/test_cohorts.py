"""Hand-built cases for the cohort and line-list operators (facility 418, period
2017-07-21 .. 2018-06-20). All rows are made up for the tests."""

from __future__ import annotations

from cohortspark.config import CONTACT_LIST_PERIOD as P
from cohortspark.operators import cohorts
from cohortspark.plans import reports


def patient(i, voided=0):
    return {"patient_id": i, "voided": voided, "date_created": "2010-01-01"}


def enc(eid, pid, etype, at, location=418, voided=0):
    return {
        "encounter_id": eid, "patient_id": pid, "encounter_type": etype, "encounter_datetime": at,
        "location_id": location, "voided": voided, "date_created": at,
    }


def obs(oid, eid, pid, concept, at, coded=None, when=None, number=None, location=418, voided=0):
    return {
        "obs_id": oid, "encounter_id": eid, "person_id": pid, "concept_id": concept, "obs_datetime": at,
        "value_coded": coded, "value_datetime": when, "value_numeric": number, "location_id": location,
        "voided": voided, "date_created": at,
    }


def ids(df, column="patient_id"):
    return sorted(r[column] for r in df.collect())


def test_earliest_evidence_before_period_excludes(tables):
    t = tables(
        patient=[patient(1)],
        encounter=[enc(10, 1, 18, "2017-08-01")],
        obs=[obs(100, 10, 1, 1190, "2017-08-01", when="2016-01-01")],
    )
    assert ids(cohorts.art_start_cohort(t, P)) == []


def test_end_of_period_is_midnight(tables):
    t = tables(
        patient=[patient(1), patient(2)],
        encounter=[enc(10, 1, 18, "2018-06-20 00:00:00"), enc(11, 2, 18, "2018-06-20 09:00:00")],
    )
    assert ids(cohorts.art_start_cohort(t, P)) == [1]


def test_transfer_in_needs_midnight_enrolment(tables):
    program = [
        {"patient_program_id": 1, "patient_id": 1, "program_id": 2, "date_enrolled": "2017-09-01 00:00:00",
         "location_id": 418},
        {"patient_program_id": 2, "patient_id": 2, "program_id": 2, "date_enrolled": "2017-09-01 10:00:00",
         "location_id": 418},
    ]
    states = [
        {"patient_state_id": 1, "patient_program_id": 1, "state": 29, "start_date": "2017-09-01"},
        {"patient_state_id": 2, "patient_program_id": 2, "state": 29, "start_date": "2017-09-01"},
    ]
    t = tables(patient=[patient(1), patient(2)], patient_program=program, patient_state=states)
    assert ids(cohorts.transferred_in(t, P)) == [1]


def test_children_is_largest_before_end(tables):
    t = tables(
        obs=[
            obs(1, None, 7, 5573, "2017-01-01", number=5.0),
            obs(2, None, 7, 5573, "2018-01-01", number=2.0),
            obs(3, None, 7, 5573, "2018-06-20", number=9.0),
        ]
    )
    assert [r["filhos"] for r in cohorts.max_children_count(t, P).collect()] == [5.0]


def test_pregnancy_windows_differ(tables):
    t = tables(
        patient=[patient(1), patient(2)],
        encounter=[enc(10, 1, 6, "2017-07-01")],
        obs=[obs(100, 10, 1, 1279, "2017-07-01", number=20.0)],
        patient_program=[
            {"patient_program_id": 5, "patient_id": 2, "program_id": 8, "date_enrolled": "2017-07-01",
             "location_id": 418}
        ],
    )
    assert ids(cohorts.pregnancy_evidence(t, P)) == [1]


def test_last_pickup_never_falls_back(tables):
    t = tables(
        patient=[patient(1)],
        encounter=[enc(10, 1, 18, "2018-01-01"), enc(11, 1, 18, "2018-03-01")],
        obs=[obs(100, 10, 1, 5096, "2018-01-01", when="2018-02-01")],
    )
    assert cohorts.last_pickup(t, P).count() == 0


def test_last_pickup_has_no_end_bound_and_uses_voided_twin(tables):
    t = tables(
        patient=[patient(1), patient(2)],
        encounter=[
            enc(10, 1, 18, "2018-08-01"),
            enc(20, 2, 18, "2018-03-01"),
            enc(21, 2, 18, "2018-03-01", voided=1),
        ],
        obs=[
            obs(100, 10, 1, 5096, "2018-08-01", when="2018-09-01"),
            obs(200, 21, 2, 5096, "2018-03-01", when="2018-04-01"),
        ],
    )
    got = {r["patient_id"]: (str(r["encounter_datetime"]), str(r["value_datetime"]))
           for r in cohorts.last_pickup(t, P).collect()}
    assert got == {1: ("2018-08-01 00:00:00", "2018-09-01 00:00:00"), 2: ("2018-03-01 00:00:00", "2018-04-01 00:00:00")}


def _late(pid, eid, due, obs_at=None):
    at = "2018-05-20 00:00:00"
    return enc(eid, pid, 18, at), obs(eid * 10, eid, pid, 5096, obs_at or at, when=due)


def test_missed_pickup_window_is_inclusive(tables):
    pairs = [_late(1, 1, "2018-06-17"), _late(2, 2, "2018-06-16"), _late(3, 3, "2018-06-09"), _late(4, 4, "2018-06-08")]
    t = tables(
        patient=[patient(i) for i in range(1, 5)],
        encounter=[e for e, _ in pairs],
        obs=[o for _, o in pairs],
    )
    assert ids(cohorts.missed_pickups(t, P)) == [2, 3]


def test_missed_pickup_needs_same_time_and_no_open_exit(tables):
    pairs = [_late(1, 1, "2018-06-15", obs_at="2018-05-20 01:00:00"), _late(2, 2, "2018-06-15"),
             _late(3, 3, "2018-06-15")]
    program = [
        {"patient_program_id": p, "patient_id": p, "program_id": 2, "date_enrolled": "2016-01-01", "location_id": 418}
        for p in (2, 3)
    ]
    states = [
        {"patient_state_id": 2, "patient_program_id": 2, "state": 7, "start_date": "2018-01-01"},
        {"patient_state_id": 3, "patient_program_id": 3, "state": 7, "start_date": "2018-01-01",
         "end_date": "2018-12-01"},
    ]
    t = tables(
        patient=[patient(i) for i in range(1, 4)],
        encounter=[e for e, _ in pairs],
        obs=[o for _, o in pairs],
        patient_program=program,
        patient_state=states,
    )
    assert ids(cohorts.missed_pickups(t, P)) == [3]


def test_contact_list_keeps_both_rows(tables):
    at = "2018-05-20 00:00:00"
    t = tables(
        patient=[patient(1)],
        person=[{"person_id": 1, "gender": "F", "birthdate": "1990-01-01", "date_created": "2010-01-01"}],
        person_name=[{"person_name_id": 1, "person_id": 1, "given_name": "Ana", "family_name": "Silva"}],
        person_address=[{"person_address_id": 1, "person_id": 1, "state_province": "Prov", "county_district": "Dist",
                         "address2": "Post"}],
        encounter=[enc(1, 1, 18, at)],
        obs=[obs(10, 1, 1, 5096, at, when="2018-06-15")],
    )
    rows = {r["a_faltar"]: r for r in reports.contact_list(t, P).collect()}
    assert set(rows) == {"0", "1"}
    assert rows["0"]["nome"] == "Ana " and rows["0"]["apelido"] == "Silva"
    assert (rows["0"]["provincia"], rows["0"]["distrito"]) == ("Prov", "Dist")
    assert (rows["1"]["provincia"], rows["1"]["distrito"]) == ("Dist", "Post")
    assert rows["0"]["data_ultima_consulta"] == "20/05/2018"
    assert rows["1"]["data_proxima_consulta"] == "15/06/2018"


def test_line_list_without_name_row(tables):
    t = tables(patient=[patient(1)], encounter=[enc(1, 1, 18, "2018-01-01")])
    row = reports.new_art_line_list(t, P).collect()[0]
    assert (row["nome"], row["apelido"], row["gravida"], row["nid"]) == (" ", "", "", None)


def test_viral_load_suppression_threshold_and_missing(tables):
    at = "2018-06-01 00:00:00"
    t = tables(
        patient=[patient(1), patient(2), patient(3)],
        encounter=[enc(i, i, 18, at) for i in (1, 2, 3)],
        obs=[obs(10 + i, i, i, 5096, at, when="2018-07-01") for i in (1, 2, 3)]
        + [
            obs(21, None, 1, 856, "2017-01-01", number=50.0),     # older than a year: ignored
            obs(22, None, 1, 856, "2018-01-01", number=999.0),
            obs(23, None, 2, 856, "2018-02-01", number=1000.0),
        ],
    )
    got = {r["patient_id"]: (r["viral_load"], r["suppressed"]) for r in cohorts.viral_load_suppression(t, P).collect()}
    assert got == {1: (999.0, True), 2: (1000.0, False), 3: (None, None)}


def test_retention_checks_each_patient_at_their_own_date(tables):
    from cohortspark.config import Period

    p = Period.of("2016-01-01 00:00:00", "2018-06-20 00:00:00", 418)
    # Made-up histories: patient 1 supplied at month 12, patient 2 ran out, patient 3 exited before month 12.
    encounters, answers = [], []
    for pid, last_due in ((1, "2017-02-10"), (2, "2016-11-01"), (3, "2017-02-10")):
        encounters += [enc(pid * 10, pid, 18, "2016-01-15"), enc(pid * 10 + 1, pid, 18, "2016-12-20")]
        answers += [obs(pid * 100, pid * 10, pid, 5096, "2016-01-15", when="2016-02-15"),
                    obs(pid * 100 + 1, pid * 10 + 1, pid, 5096, "2016-12-20", when=last_due)]
    t = tables(
        patient=[patient(i) for i in (1, 2, 3)],
        encounter=encounters,
        obs=answers,
        patient_program=[{"patient_program_id": 3, "patient_id": 3, "program_id": 2, "date_enrolled": "2016-01-15",
                          "location_id": 418}],
        patient_state=[{"patient_state_id": 3, "patient_program_id": 3, "state": 9, "start_date": "2016-12-25"}],
    )
    rows = [(r["started"], r["retained"]) for r in cohorts.retention_on_art(t, p).collect()]
    assert rows == [(3, 1)]
