"""Identity resolution against brute force, and the risk model's held-out accuracy.

Identifiers, names and pickup histories here are made up for the tests.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from cohortspark.config import Period
from cohortspark.operators import cohorts, identity, risk


def _nid(i, pid, text, voided=0, kind=2):
    return {"patient_identifier_id": i, "patient_id": pid, "identifier": text, "identifier_type": kind,
            "voided": voided}


def test_clusters_follow_chains(tables):
    t = tables(patient_identifier=[
        _nid(1, 10, "0001/2010/0001"), _nid(2, 11, "0001-2010-0001 "),   # 10-11 by a spelling variant
        _nid(3, 11, "0002/2010/0002"), _nid(4, 12, "0002/2010/0002"),   # 11-12, so 10-12 by chain
        _nid(5, 13, "0003/2010/0003"), _nid(6, 13, "0003/2010/0003"),   # one patient twice: no cluster
        _nid(7, 14, "0004/2010/0004"), _nid(8, 15, "0004/2010/0004", voided=1),
        _nid(9, 16, "x"), _nid(10, 17, "X", kind=3),
    ])
    got = sorted(tuple(r) for r in identity.patient_identity_clusters(t).collect())
    assert got == [(10, 10, 3), (11, 10, 3), (12, 10, 3)]
    shared = {r["nid"]: (r["patients"], r["rows"]) for r in identity.normalized_duplicate_identifiers(t).collect()}
    assert shared == {"0001/2010/0001": (2, 2), "0002/2010/0002": (2, 2)}


def test_components_match_brute_force(tables):
    rng = random.Random(3)
    rows, pid_nids = [], {}
    for i in range(200):
        pid, nid = rng.randrange(60), rng.randrange(80)
        rows.append(_nid(i, pid, f"N{nid}"))
        pid_nids.setdefault(pid, set()).add(nid)
    t = tables(patient_identifier=rows)
    parent = {p: p for p in pid_nids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_nid = {}
    for pid, nids in pid_nids.items():
        for n in nids:
            by_nid.setdefault(n, []).append(pid)
    for members in by_nid.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            parent[max(a, b)] = min(a, b)
    groups = {}
    for p in pid_nids:
        groups.setdefault(find(p), []).append(p)
    expected = sorted((p, min(g), len(g)) for g in groups.values() if len(g) > 1 for p in g)
    got = sorted(tuple(r) for r in identity.patient_identity_clusters(t).collect())
    assert got == expected


def test_person_candidates_link_to_lowest_id(tables):
    people = [{"person_id": i, "birthdate": "1980-05-01", "gender": "F", "date_created": "2010-01-01"} for i in (1, 2, 3, 4)]
    names = [
        {"person_name_id": 1, "person_id": 1, "given_name": "Maria", "family_name": "Cossa"},
        {"person_name_id": 2, "person_id": 2, "given_name": " maria ", "family_name": "COSSA"},
        {"person_name_id": 3, "person_id": 3, "given_name": "Joana", "family_name": "Cossa"},
        {"person_name_id": 4, "person_id": 4, "given_name": "Marya", "family_name": "Cosa"},  # misspelt
    ]
    phones = [
        {"person_attribute_id": 1, "person_id": 3, "person_attribute_type_id": 9, "value": "+258 84 123 4567"},
        {"person_attribute_id": 2, "person_id": 2, "person_attribute_type_id": 8, "value": "841234567"},
    ]
    t = tables(person=people, person_name=names, person_attribute=phones)
    got = sorted((r["person_id"], r["candidate_person_id"], tuple(r["matched_on"]), r["score"])
                 for r in identity.duplicate_person_candidates(t).collect())
    assert got == [(2, 1, ("name_birthdate", "similar_name_birthdate"), 6), (3, 2, ("phone",), 1),
                   (4, 1, ("similar_name_birthdate",), 3)]


def test_risk_model_learns_a_planted_signal(tables):
    rng = random.Random(11)
    encounters, obs = [], []
    start = datetime(2015, 1, 1)
    eid = 0
    for pid in range(1, 161):
        reliable = pid % 2 == 0
        at = start + timedelta(days=rng.randrange(30))
        for _ in range(12):
            eid += 1
            due = at + timedelta(days=30)
            encounters.append({"encounter_id": eid, "patient_id": pid, "encounter_type": 18, "encounter_datetime": at,
                               "location_id": 418, "date_created": at})
            obs.append({"obs_id": eid, "encounter_id": eid, "person_id": pid, "concept_id": 5096,
                        "obs_datetime": at, "value_datetime": due, "date_created": at})
            late = rng.randrange(0, 5) if reliable else rng.randrange(10, 40)
            at = due + timedelta(days=late)
    people = [{"patient_id": pid} for pid in range(1, 161)]
    t = tables(encounter=encounters, obs=obs, patient=people)
    examples = risk.pickup_examples(t, datetime(2018, 6, 20))
    fitted = risk.train_risk_model(examples, seed=5)
    assert fitted.test_rows > 0 and fitted.train_rows > fitted.test_rows
    assert fitted.test_auc > 0.8

    # Everyone on ART gets a score.
    p = Period.of(None, "2015-12-01 00:00:00", 418)
    scores = {r["patient_id"]: r["risk"] for r in risk.score_active_patients(t, p, fitted.model).collect()}
    assert set(scores) == {r["patient_id"] for r in cohorts.current_on_art(t, p).collect()} and scores

    # A later pickup leaves the features of earlier ones as they were.
    later = {"encounter_id": 10**6, "patient_id": 1, "encounter_type": 18, "encounter_datetime": datetime(2018, 1, 1),
             "location_id": 418}
    due = {"obs_id": 10**6, "encounter_id": 10**6, "person_id": 1, "concept_id": 5096,
           "value_datetime": datetime(2018, 2, 1)}
    more = risk.pickup_examples(tables(encounter=[*encounters, later], obs=[*obs, due]), datetime(2018, 6, 20))
    columns = ["encounter_id", *risk.FEATURES]
    before, after = (sorted(map(tuple, e.filter("encounter_id < 1000000").select(columns).collect())) for e in (examples, more))
    assert before == after
