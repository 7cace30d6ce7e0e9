from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from cohortspark.operators import comparison
from cohortspark.operators.skew import ranked_in_groups

PEOPLE = "location_id int, patient_id long, sex string, start_year int, left boolean, score double"


def _people(spark, n=600):
    """Made-up patients; a third of them share one score, and some lack a sex, facility or year."""
    rng = random.Random(4)
    rows = [
        (rng.choice([1, 1, 2]), i, rng.choice(["F", "M"]), rng.choice([2014, 2015]), rng.random() < 0.4,
         0.25 if i % 3 == 0 else rng.gauss(0, 1))
        for i in range(n)
    ]
    rows += [(1, n, None, 2014, True, 0.0), (None, n + 1, "F", 2014, True, 0.0), (1, n + 2, "F", None, False, 0.0)]
    rows += [(2, 0, "F", 2014, True, 0.0)] if rows[0][0] != 2 else [(1, 0, "F", 2014, True, 0.0)]  # one patient at two facilities
    return rows, spark.createDataFrame(rows, PEOPLE).repartition(7)


def test_pairs_are_one_to_one_similar_and_leave_no_near_stayer_over(spark):
    rows, people = _people(spark)
    caliper = 0.2
    pairs = comparison.matched_pairs(people, caliper).collect()
    by_id = {(r[0], r[1]): r for r in rows}
    mean = sum(r[5] for r in rows) / len(rows)
    spread = (sum((r[5] - mean) ** 2 for r in rows) / len(rows)) ** 0.5
    used = Counter()
    for p in pairs:
        one, other = by_id[p["location_id"], p["patient_id"]], by_id[p["location_id"], p["match_id"]]
        assert one[4] and not other[4] and one[2:4] == other[2:4] and None not in one[:4]
        assert abs(one[5] - other[5]) < caliper * spread
        used.update([one[:2], other[:2]])
    assert max(used.values()) == 1 and len(pairs) > 100
    free = [r for r in rows if r[:2] not in used and None not in r[:4]]
    for a in free:
        for b in free:
            if a[4] and not b[4] and (a[0], *a[2:4]) == (b[0], *b[2:4]):
                assert abs(a[5] - b[5]) >= caliper / 2 * spread - 1e-9


def test_no_pairs_without_one_of_the_groups(spark):
    _, people = _people(spark, 60)
    assert comparison.matched_pairs(people.filter("left")).count() == 0
    assert comparison.matched_pairs(people.limit(0)).count() == 0


@pytest.mark.parametrize("partitions", [1, 9])
def test_ranks_in_groups_of_any_size(spark, partitions):
    rng = random.Random(2)
    rows = [("hot" if i % 3 else rng.choice(["a", "b", None]), rng.randrange(50), i) for i in range(900)]
    table = spark.createDataFrame(rows, "g string, x int, id int").repartition(partitions)
    got = {r["id"]: r["rank"] for r in ranked_in_groups(table, ["g"], ["x", "id"], "rank").collect()}
    groups = {}
    for g, x, i in rows:
        groups.setdefault(g, []).append((x, i))
    assert got == {i: rank for members in groups.values() for rank, (_, i) in enumerate(sorted(members))}


def _programme(n=300):
    """Made-up patients of whom the young leave more often; the last three have odd records."""
    rng = random.Random(9)
    t = {name: [] for name in ("patient", "person", "person_address", "encounter", "obs", "patient_program", "patient_state")}
    for pid in range(1, n + 1):
        start = datetime(2016, 1, 1) + timedelta(days=rng.randrange(360))
        age = rng.randrange(18, 70)
        left = rng.random() < (0.7 if age < 35 else 0.25)
        t["patient"].append({"patient_id": pid})
        t["person"].append({"person_id": pid, "gender": rng.choice(["F", "m"]), "birthdate": date(2016 - age, 1, 1)})
        t["person_address"].append({"person_address_id": pid, "person_id": pid, "county_district": rng.choice(["X", "x ", "Y", None])})
        t["encounter"].append({"encounter_id": pid, "patient_id": pid, "encounter_type": 18, "encounter_datetime": start, "location_id": 5})
        t["obs"].append({"obs_id": pid, "encounter_id": pid, "person_id": pid, "concept_id": 5096, "value_datetime": datetime(2018, 7, 1),
                         "location_id": 5, "obs_datetime": start})
        t["obs"].append({"obs_id": n + pid, "encounter_id": pid, "person_id": pid, "concept_id": 5497, "location_id": 5,
                         "value_numeric": float(rng.randrange(50, 900)), "obs_datetime": start})
        t["patient_program"].append({"patient_program_id": pid, "patient_id": pid, "program_id": 2, "date_enrolled": start, "location_id": 5})
        if left:
            t["patient_state"].append({"patient_state_id": pid, "patient_program_id": pid, "state": rng.choice([7, 8, 9, 10]),
                                       "start_date": (start + timedelta(days=200)).date()})
    t["person"] = [{**p, "gender": None, "birthdate": None} if p["person_id"] == n else p for p in t["person"] if p["person_id"] != n - 1]
    t["patient"][n - 3]["voided"] = 1
    return t


def test_every_leaver_is_listed_and_matching_removes_the_age_gap(tables):
    rows = _programme()
    t, at = tables(**rows), datetime(2018, 6, 20)
    gone = {s["patient_program_id"] for s in rows["patient_state"]} - {298}
    result = comparison.matched_cohorts(t, at).collect()
    assert sorted(r["patient_id"] for r in result) == sorted(gone)
    matched = [r for r in result if r["match_id"] is not None]
    assert len({r["match_id"] for r in matched}) == len(matched) > len(gone) / 2
    assert not {r["match_id"] for r in matched} & gone and 298 not in {r["match_id"] for r in matched}

    people = comparison.with_propensity(comparison.leavers_and_stayers(t, at))
    age = {r["feature"]: r for r in comparison.balance(people, comparison.matched_pairs(people), ["age", "cd4"]).collect()}["age"]
    known = [(r["left"], r["age"]) for r in people.collect() if r["age"] is not None]
    means = [sum(a for left, a in known if left is side) / sum(left is side for left, _ in known) for side in (True, False)]
    assert age["before"] * (means[0] - means[1]) > 0 and age["before"] < -0.3
    assert abs(age["after"]) < 0.15


def test_no_patients(tables):
    assert comparison.matched_cohorts(tables(), datetime(2018, 6, 20)).count() == 0
