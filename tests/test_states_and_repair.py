"""Hand-built cases for programme states, repairs and visit types. All rows are made up for the tests."""

from __future__ import annotations

from datetime import date

from cohortspark.config import PRE_ART_PERIOD
from cohortspark.operators import repair, visits
from cohortspark.plans import reports
from cohortspark.sources.visit_mapping import read_visit_mapping, standard_visit_mapping

WORKFLOW = [
    {"program_workflow_state_id": s, "program_workflow_id": 1, "program_id": 1, "concept_id": c, "initial": 0,
     "terminal": 0}
    for s, c in [(1, 6269), (2, 1707), (3, 1706), (4, 1256), (5, 1366), (6, 1369)]
]
NAMES = [
    {"concept_name_id": i, "concept_id": c, "name": n}
    for i, (c, n) in enumerate(
        [(6269, "ACTIVO NO PROGRAMA"), (1707, "ABANDONO"), (1706, "TRANSFERIDO PARA"), (1256, "INICIAR"),
         (1366, "OBITOU"), (1366, "DIED"), (1369, "TRANSFERIDO DE"), (1369, "Transferido de ")]
    )
]


def _history(tables, state_lists):
    programs, rows = [], []
    for pid, states_of in state_lists.items():
        programs.append({"patient_program_id": pid, "patient_id": pid, "program_id": 1, "date_enrolled": "2015-01-01",
                         "location_id": 212})
        for k, (state, start) in enumerate(states_of):
            rows.append({"patient_state_id": pid * 10 + k, "patient_program_id": pid, "state": state,
                         "start_date": start})
    return tables(patient_program=programs, patient_state=rows, workflow_state=WORKFLOW, concept_name=NAMES)


def test_register_drops_abandon_only_and_art_patients(tables):
    def book(eid, pid):
        return {"encounter_id": eid, "patient_id": pid, "encounter_type": 32, "encounter_datetime": "2015-02-01",
                "location_id": 212, "date_created": "2015-02-01"}

    def answer(eid, pid):
        return {"obs_id": eid, "encounter_id": eid, "person_id": pid, "concept_id": 6263, "value_coded": 6259,
                "date_created": "2015-02-01"}

    pids = [1, 2, 3, 4, 5]
    programs = [{"patient_program_id": p, "patient_id": p, "program_id": 1, "date_enrolled": "2015-01-01",
                 "location_id": 212} for p in pids]
    programs.append({"patient_program_id": 55, "patient_id": 5, "program_id": 2, "date_enrolled": "2016-01-01",
                     "location_id": 212})
    states_rows = [
        {"patient_state_id": 10, "patient_program_id": 1, "state": 2, "start_date": "2016-01-01"},
        {"patient_state_id": 20, "patient_program_id": 2, "state": 4, "start_date": "2016-01-01"},
        {"patient_state_id": 40, "patient_program_id": 4, "state": 1, "start_date": "2016-01-01"},
        {"patient_state_id": 41, "patient_program_id": 4, "state": 2, "start_date": "2016-02-01"},
        {"patient_state_id": 50, "patient_program_id": 5, "state": 1, "start_date": "2016-01-01"},
    ]
    t = tables(
        patient=[{"patient_id": p, "date_created": "2015-01-01"} for p in pids],
        person=[{"person_id": p, "birthdate": "2000-12-20", "gender": "M", "date_created": "2015-01-01"} for p in pids],
        encounter=[book(p, p) for p in pids],
        obs=[answer(p, p) for p in pids],
        patient_program=programs,
        patient_state=states_rows,
        workflow_state=WORKFLOW,
        concept_name=NAMES,
    )
    rows = reports.pre_art_register(t, PRE_ART_PERIOD).collect()
    assert [(r["patient_id"], r["tipo_saida"], r["idade_actual"]) for r in rows] == [(4, "ACTIVO NO PROGRAMA", 18)]


def _visit(eid, pid, etype, at, voided=0):
    return {"encounter_id": eid, "patient_id": pid, "encounter_type": etype, "encounter_datetime": at,
            "location_id": 410, "voided": voided, "date_created": "2018-01-01"}


def test_void_keeps_highest_id_in_one_pass(tables):
    t = tables(
        encounter=[_visit(1, 9, 18, "2018-01-01"), _visit(4, 9, 18, "2018-01-01"), _visit(7, 9, 18, "2018-01-01"),
                   _visit(2, 9, 18, "2018-02-01"), _visit(3, 9, 18, "2018-02-01"),
                   _visit(8, 9, 18, None), _visit(9, 9, 18, None)],
        obs=[{"obs_id": 100 + i, "encounter_id": i, "person_id": 9, "concept_id": 5096, "date_created": "2018-01-01"}
             for i in (1, 2, 3, 4, 7)],
    )
    result = repair.void_duplicate_pickups(t.encounter)
    flags = {r["encounter_id"]: r["voided"] for r in result.encounter.collect()}
    assert flags == {1: 1, 4: 1, 7: 0, 2: 1, 3: 0, 8: 0, 9: 0}
    obs = {r["encounter_id"]: r["voided"] for r in repair.cascade_void(t.obs, result.newly_voided).collect()}
    assert obs == {1: 1, 2: 1, 4: 1, 3: 0, 7: 0}
    again = repair.void_duplicate_pickups(result.encounter)
    assert again.newly_voided.count() == 0
    remaining = repair.duplicate_visit_groups(result.encounter, 18).collect()
    assert [(r["encounter_datetime"], r["n"]) for r in remaining] == [(None, 2)]


def test_home_visit_repair_leaves_other_types(tables):
    t = tables(encounter=[_visit(5, 1, 21, "2018-01-01"), _visit(6, 1, 21, "2018-01-01"), _visit(7, 1, 18, "2018-01-01")])
    flags = {r["encounter_id"]: r["voided"] for r in repair.void_duplicate_home_visits(t.encounter).encounter.collect()}
    assert flags == {5: 1, 6: 0, 7: 0}


def test_cascade_keeps_earlier_voids_alone(tables, spark):
    t = tables(obs=[{"obs_id": 1, "encounter_id": 3, "person_id": 1, "concept_id": 1, "date_created": "2018-01-01"}])
    none = spark.createDataFrame([], "encounter_id long")
    assert repair.cascade_void(t.obs, none).collect()[0]["voided"] == 0


def test_relocation(tables):
    t = tables(patient_program=[
        {"patient_program_id": i, "patient_id": i, "program_id": 1, "date_enrolled": "2018-01-01", "location_id": loc}
        for i, loc in [(1, None), (2, 212), (3, 410)]
    ])
    relocated = repair.normalize_location(t.patient_program, 410)
    assert {r["location_id"] for r in relocated.collect()} == {410}


def test_stamping_changes_only_the_export_properties(tables):
    # Made-up settings: one export property is there already, and another one differs from it by case.
    held = [(4, "locale", None, None, "u4"), (7, "esaudemetadata.hfc", "1", "own text", "u7"),
            (9, "ESAUDEMETADATA.HFC", " ", "", "u9")]
    columns = ["global_property_id", "property", "property_value", "description", "uuid"]
    props = tables(global_property=[dict(zip(columns, row)) for row in held]).global_property
    once = sorted(map(tuple, repair.stamp_export_properties(props, 200693, date(2018, 12, 20)).collect()))
    assert once[0] == held[0] and once[2] == held[2]
    assert once[1] == (7, "esaudemetadata.hfc", "200693", "own text", "u7")
    assert once[3][:4] == (10, "esaudemetadata.dateToImportTo", "2018-12-20",
                           "Date when data should be fetched to provide it") and len(once) == 4
    again = tables(global_property=[dict(zip(columns, row)) for row in once]).global_property
    assert sorted(map(tuple, repair.stamp_export_properties(again, 200693, "2018-12-20").collect())) == once
    later = sorted(map(tuple, repair.stamp_export_properties(again, 200693, "2019-01-31").collect()))
    assert later[:3] == once[:3] and later[3] == (*once[3][:2], "2019-01-31", *once[3][3:])


def test_duplicate_identifiers_count_rows(tables):
    t = tables(patient_identifier=[
        {"patient_identifier_id": i, "patient_id": 1, "identifier": "NID1", "identifier_type": 2} for i in (1, 2)
    ])
    assert [(r["identifier"], r["n"]) for r in repair.duplicate_identifiers(t.patient_identifier).collect()] == [
        ("NID1", 2)
    ]


def test_visit_types_first_followup(tables, spark):
    t = tables(encounter=[_visit(1, 1, 6, "2018-01-01"), _visit(2, 1, 9, "2018-02-01"), _visit(3, 1, 35, "2018-03-01"),
                          _visit(4, 1, 6, "2017-01-01", voided=1)])
    got = {r["encounter_id"]: r["visit_type"] for r in visits.assign_visit_types(t.encounter, standard_visit_mapping(spark)).collect()}
    assert got == {1: 5, 2: 3, 3: None, 4: 3}


def test_mapping_file_parses(spark, scratch_dir):
    # A lookup file with made-up codes and labels.
    text = "encounterTypeId:visitTypeId\n71:4, CLINIC: EYES:FOLLOW-UP\n\n" \
           " 72:9, CLINIC: TEETH: CHECK:FIRST VISIT ----\n73:1 , WARD:NIGHT :ROUND\n\n"
    path = f"{scratch_dir}/mapping.txt"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    rows = sorted(tuple(r) for r in read_visit_mapping(spark, path).collect())
    assert rows == [
        (71, 4, "CLINIC: EYES", "FOLLOW-UP"),
        (72, 9, "CLINIC: TEETH: CHECK", "FIRST VISIT"),
        (73, 1, "WARD:NIGHT", "ROUND"),
    ]
    assert standard_visit_mapping(spark).count() == 27
