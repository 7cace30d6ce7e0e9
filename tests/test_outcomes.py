"""Supply balance, loss curves, anonymous groups, extract changes and pathways on small made-up records."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cohortspark.operators import anonymity, changes, continuity, pathways
from cohortspark.sources.visit_mapping import standard_visit_mapping

DAY = timedelta(days=1)


def test_supply_matches_a_walk_through_all_days(tables):
    rng = random.Random(4)
    begin, end = date(2018, 1, 1), date(2018, 6, 20)
    encounters, obs, want = [], [], {}
    ids = itertools.count(1)
    for patient in range(1, 40):
        brought = {}
        for at in sorted(rng.sample(range(170), rng.randint(1, 6))):
            given = rng.choice([0, 5, 30, 30, 60])
            for _ in range(rng.randint(1, 2)):  # some pickups are entered twice
                e = next(ids)
                encounters.append({"encounter_id": e, "patient_id": patient, "encounter_type": 18,
                                   "encounter_datetime": f"{begin + at * DAY} 0{rng.randint(0, 9)}:00:00"})
                obs.append({"obs_id": e, "encounter_id": e, "person_id": patient, "concept_id": 1715, "value_numeric": float(given)})
            brought[begin + at * DAY] = given
        left = without = 0
        for i in range((end - min(brought)).days):
            left += brought.get(min(brought) + i * DAY, 0)
            without += left == 0
            left -= left > 0
        want[patient] = (min(brought), sum(brought.values()), without, left)
    t = tables(patient=[{"patient_id": p} for p in range(1, 40)], encounter=encounters, obs=obs)
    got = continuity.drug_supply_balance(t, datetime(2018, 6, 20))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == want


def test_supply_falls_back_on_the_next_date(tables):
    visit = {"patient_id": 1, "encounter_type": 18, "encounter_datetime": "2018-06-01 00:00:00"}
    t = tables(
        patient=[{"patient_id": 1}], encounter=[{"encounter_id": 1, **visit}],
        obs=[{"obs_id": 1, "encounter_id": 1, "concept_id": 1715, "value_numeric": 2.5},
             {"obs_id": 2, "encounter_id": 1, "concept_id": 5096, "value_datetime": "2018-06-08 00:00:00"},
             {"obs_id": 3, "encounter_id": 1, "concept_id": 5096, "value_datetime": "2108-06-08 00:00:00"}],
    )
    assert tuple(continuity.drug_supply_balance(t, datetime(2018, 6, 20)).first()) == (1, date(2018, 6, 1), 7, 12, 0)


def test_unfinished_histories_count_while_they_were_seen(tables):
    # (first pickup, due date): two lost after 30 and 60 days, one still supplied, one without a due date.
    histories = [("2019-01-01", "2019-01-31"), ("2019-01-01", "2019-03-02"), ("2019-01-01", "2019-12-20"), ("2019-02-01", None)]
    t = tables(
        patient=[{"patient_id": i} for i in range(4)],
        encounter=[{"encounter_id": i, "patient_id": i, "encounter_type": 18, "encounter_datetime": f"{a} 08:00:00"}
                   for i, (a, _) in enumerate(histories)],
        obs=[{"obs_id": i, "encounter_id": i, "concept_id": 5096, "value_datetime": f"{b} 00:00:00"}
             for i, (_, b) in enumerate(histories) if b],
    )
    got = sorted(map(tuple, continuity.time_to_loss_curves(t, datetime(2020, 1, 1)).collect()))
    assert got == [(2019, 30, 3, 1, pytest.approx(2 / 3)), (2019, 60, 2, 1, pytest.approx(1 / 3))]


@pytest.mark.parametrize("most", [50_000, 20])
def test_groups_are_large_enough_and_can_not_be_cut(spark, most):
    rng = random.Random(8)
    people = [(min(90, int(rng.gauss(30, 20))), rng.choice("FFM"), rng.choice(["", "ALTO", "BAIXO", "É", "Z"])) for _ in range(700)]
    people += [(25, "F", "ALTO")] * 300
    k, columns = 10, ["age", "sex", "district"]
    rows = anonymity.anonymous_groups(spark.createDataFrame(people, "age int, sex string, district string"), columns, k, most)
    found = {tuple(r[:3]): (r["n"], tuple(tuple(r[f"{c}_in_group"]) for c in columns)) for r in rows.collect()}
    assert {c: n for c, (n, _) in found.items()} == Counter(people)
    groups = {}
    for combination, (n, label) in found.items():
        groups.setdefault(label, []).append((combination, n))
    for members in groups.values():
        assert sum(n for _, n in members) >= k
        for i in range(3):
            for cut in {c[i] for c, _ in members}:
                below = sum(n for c, n in members if c[i] <= cut)
                assert min(below, sum(n for _, n in members) - below) < k
    for a, b in itertools.combinations(groups, 2):
        assert max(a[0]) < min(b[0]) or max(b[0]) < min(a[0]) or not set(a[1]) & set(b[1]) or not set(a[2]) & set(b[2])


def test_anonymous_table_shows_groups(tables):
    t = tables(
        patient=[{"patient_id": i} for i in range(25)] + [{"patient_id": 99, "voided": 1}],
        person=[{"person_id": i, "gender": " f" if i % 2 else "M", "birthdate": "1990-01-01"} for i in range(20)],
        person_address=[{"person_address_id": i, "person_id": i, "county_district": "alto "} for i in range(20)],
        obs=[{"obs_id": i, "person_id": 0, "concept_id": 5497, "value_numeric": float(i)} for i in range(3)],
    )
    rows = Counter((r["age_from"], r["age_to"], tuple(r["sexes"]), tuple(r["districts"]), r["cd4"])
                   for r in anonymity.anonymous_patient_table(t, date(2018, 12, 20), k=5).collect())
    assert rows == {(-1, -1, ("",), ("",), None): 5, (29, 29, ("F",), ("ALTO",), None): 10,
                    (29, 29, ("M",), ("ALTO",), None): 9, (29, 29, ("M",), ("ALTO",), 2.0): 1}
    assert anonymity.anonymous_patient_table(t, date(2018, 12, 20), k=26).count() == 0


def test_changes_between_extracts(tables):
    row = {"patient_id": 1, "encounter_type": 18, "location_id": 5}
    old = tables(encounter=[{"encounter_id": i, **row} for i in range(1, 6)] + [{"encounter_id": 7, **row, "visit_id": None}])
    new = tables(encounter=[
        {"encounter_id": 1, **row}, {"encounter_id": 2, **row, "voided": 1, "location_id": None},
        {"encounter_id": 3, **row, "location_id": None, "visit_id": 5}, {"encounter_id": 4, **row}, {"encounter_id": 4, **row},
        {"encounter_id": 6, **row}, {"encounter_id": 7, **row},
    ])
    found = changes.extract_changes(old, new, ["encounter"])["encounter"].collect()
    assert {r["encounter_id"]: (r["change"], r["columns"]) for r in found} == {
        2: ("voided", ["location_id", "voided"]), 3: ("changed", ["location_id", "visit_id"]), 5: ("removed", None), 6: ("added", None)}
    assert {r["encounter_id"]: r["new"] and r["new"]["patient_id"] for r in found} == {2: 1, 3: 1, 5: None, 6: 1}


def test_pathways_match_enumeration(spark, tables):
    rng = random.Random(2)
    types = {18: 8, 13: 7, 21: 15, 32: 14}
    left = date(2018, 6, 30)
    visits = {p: sorted((rng.randint(1, 200), rng.choice(list(types))) for _ in range(rng.randint(0, 6))) for p in range(30)}
    ids = itertools.count()
    t = tables(
        patient=[{"patient_id": p} for p in visits],
        patient_program=[{"patient_program_id": p, "patient_id": p, "program_id": 2} for p in visits],
        patient_state=[{"patient_state_id": p, "patient_program_id": p, "state": 8, "start_date": str(left)} for p in visits],
        encounter=[{"encounter_id": next(ids), "patient_id": p, "encounter_type": e, "encounter_datetime": f"{left - d * DAY} 00:00:00"}
                   for p, vs in visits.items() for d, e in vs],
    )
    want = Counter()
    for vs in visits.values():
        order = [types[e] for d, e in sorted({(d, e) for d, e in vs if d <= 180}, key=lambda v: (-v[0], types[v[1]]))]
        want.update({tuple(order[i] for i in c) for n in range(1, len(order) + 1) for c in itertools.combinations(range(len(order)), n)})
    got = pathways.care_pathways(t, standard_visit_mapping(spark)).collect()
    assert {tuple(r["pathway"]): r["patients"] for r in got} == {p: n for p, n in want.items() if n >= 3}
    assert pathways.care_pathways(t, standard_visit_mapping(spark), least_patients=31).count() == 0
