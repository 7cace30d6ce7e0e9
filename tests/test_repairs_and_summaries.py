"""Merged records, backfilled visits, patient summaries, breaks in data entry and answered visits on made-up records."""

from __future__ import annotations

import itertools
import random
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortspark.operators import identity, matching, merging, reporting, sketches, visits
from cohortspark.sources.tables import SCHEMAS, Tables
from cohortspark.streaming import streams


def test_merge_moves_everything_to_the_lowest_live_record(tables, spark):
    t = tables(
        patient=[{"patient_id": 1, "voided": 1}, {"patient_id": 2}, {"patient_id": 3}, {"patient_id": 8, "voided": 1},
                 {"patient_id": 9, "voided": 1}],
        person=[{"person_id": p} for p in (1, 2, 3, 8, 9)],
        patient_identifier=[{"patient_identifier_id": i, "patient_id": p, "identifier": nid, "identifier_type": 2}
                            for i, (p, nid) in enumerate([(1, "a/1"), (2, "A-1"), (2, "b"), (3, "b"), (8, "c"), (9, "c")])],
        encounter=[{"encounter_id": 1, "patient_id": 3}, {"encounter_id": 2, "patient_id": 1, "voided": 1},
                   {"encounter_id": 3, "patient_id": 9}],
        obs=[{"obs_id": 1, "person_id": 3}, {"obs_id": 1, "person_id": 3}, {"obs_id": 2, "person_id": None}],
    )
    absorbed = merging.absorbed_records(t, identity.patient_identity_clusters(t)).checkpoint()
    assert sorted(map(tuple, absorbed.collect())) == [(1, 2), (3, 2)]
    merged = merging.merge_records(t, absorbed)
    for name, rows in merged.items():
        assert rows.count() == t.table(name).count() and rows.schema == t.table(name).schema, name
    assert {r.encounter_id: r.patient_id for r in merged["encounter"].collect()} == {1: 2, 2: 2, 3: 9}
    assert {r.patient_id: r.voided for r in merged["patient"].collect()} == {1: 1, 2: 0, 3: 1, 8: 1, 9: 1}
    assert {r.person_id: r.voided for r in merged["person"].collect()} == {1: 1, 2: 0, 3: 1, 8: 0, 9: 0}
    moved = {(r.table, r.old_id): r.rows for r in merging.moved_rows(t, absorbed).collect()}
    assert moved == {("patient_identifier", 1): 1, ("patient_identifier", 3): 1, ("encounter", 1): 1, ("encounter", 3): 1,
                     ("obs", 3): 1}
    again = Tables.of(spark, **merged)
    assert merging.absorbed_records(again, identity.patient_identity_clusters(again)).count() == 0


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_incoming_people_match_like_all_pairs(tables):
    # Made-up names over three letters, so that many are near each other, some very short.
    rng = random.Random(5)

    def people(first: int, n: int) -> list[tuple]:
        return [(first + i, "".join(rng.choices("abc", k=rng.randint(1, 4))), "".join(rng.choices("abc", k=rng.randint(1, 4))),
                 rng.choice(["2000-01-01", "2001-01-01", "1900-01-01", None]), rng.choice(["841234567", "+258 84-123-4567", "123", None]))
                for i in range(n)]

    here, incoming = people(1, 60), people(100, 60)
    names = [[{"person_name_id": p, "person_id": p, "given_name": g, "family_name": f} for p, g, f, *_ in side] for side in (here, incoming)]
    t = tables(
        person=[{"person_id": p, "birthdate": b} for p, _, _, b, _ in here], person_name=names[0], incoming_person_name=names[1],
        person_attribute=[{"person_attribute_id": p, "person_id": p, "person_attribute_type_id": 9, "value": v} for p, *_, v in here],
        incoming_person=[{"person_id": p, "birthdate": b, "attributes": [(p, 8, v, 0), (p, 9, "849999999", 1)]} for p, _, _, b, v in incoming],
    )
    want = {}
    for a, b in itertools.product(incoming, here):
        distance = _distance(a[1] + a[2], b[1] + b[2])
        born = a[3] == b[3] and a[3] not in (None, "1900-01-01")
        phone = all(len(x[4] or "") >= 9 for x in (a, b))
        if distance <= 2 and (born or phone):
            want[a[0], b[0]] = (distance, born, phone)
    got = {(r[0], r[1]): tuple(r[2:]) for r in matching.match_incoming_persons(t).collect()}
    assert got == want and len(want) > 100


def test_names_lose_case_space_and_accents(spark):
    rows = spark.createDataFrame([("JO\u00c3O ", "da Concei\u00e7\u00e3o"), ("Ana", " \t"), (None, "Sitoe")], "a string, b string")
    got = [r[0] for r in rows.select(matching.full_name(F.col("a"), F.col("b"))).collect()]
    assert got == ["joaodaconceicao", None, None]


def test_backfilled_visits_leave_nothing_to_find(tables, spark):
    seen = [
        # encounter, patient, time, visit
        (-5, 1, "2018-01-01 09:00:00", None), (2, 1, "2018-01-01 08:00:00", 77), (3, 1, "2018-01-02 08:00:00", None),
        (4, 2, "2018-01-01 10:00:00", None), (5, 2, "2018-01-01 11:00:00", 10), (6, 2, None, None), (7, 3, "2018-01-01 10:00:00", None),
    ]
    t = tables(
        encounter=[{"encounter_id": e, "patient_id": p, "encounter_datetime": at, "visit_id": v} for e, p, at, v in seen],
        visit=[{"visit_id": 12, "patient_id": 2, "date_started": "2018-01-01 07:00:00"},
               {"visit_id": 10, "patient_id": 2, "date_started": "2018-01-01 12:00:00"},
               {"visit_id": 11, "patient_id": 3, "date_started": "2018-01-01 12:00:00", "voided": 1}],
    )
    found = visits.visits_for_encounters(t.encounter, t.visit).checkpoint()
    got = {r.encounter_id: (r.visit_id, r.created, r.date_started) for r in found.collect()}
    assert set(got) == {-5, 2, 3, 4, 7}
    assert got[4] == (10, False, datetime(2018, 1, 1, 12))
    assert got[-5] == got[2] and got[2][1:] == (True, datetime(2018, 1, 1, 8))
    new = {got[e][0] for e in (2, 3, 7)}
    assert len(new) == 3 and min(new) > 77
    encounter, visit = visits.with_backfilled_visits(t.encounter, t.visit, found)
    assert encounter.count() == len(seen) and visit.count() == 6 and visit.columns == t.visit.columns
    assert visits.visits_for_encounters(encounter, visit).count() == 0


def test_no_visits_to_backfill_in_empty_tables(tables):
    t = tables()
    assert visits.visits_for_encounters(t.encounter, t.visit).count() == 0


def test_summaries_answer_like_the_visits(spark):
    rng = np.random.default_rng(1)
    rows = {(loc, int(p), month) for loc, low, high in ((1, 0, 60_000), (2, 40_000, 90_000), (3, 500_000, 500_040))
            for month in (1, 2) for p in rng.integers(low, high, 30_000)}
    columns = spark.createDataFrame(sorted(rows), "location_id int, patient_id long, month int")
    encounter = columns.select(
        "location_id", "patient_id", F.lit(0).alias("voided"),
        F.make_timestamp_ntz(F.lit(2018), "month", F.lit(3), F.lit(0), F.lit(0), F.lit(0)).alias("encounter_datetime"),
    )
    stored = sketches.patient_sketches(Tables.of(spark, encounter=encounter)).checkpoint()
    people = {loc: {p for place, p, _ in rows if place == loc} for loc in (1, 2, 3)}
    got = {(r.location_a, r.location_b): (r.either, r.both) for r in sketches.shared_patients(stored).collect()}
    assert set(got) == {(1, 2), (1, 3), (2, 3)}
    for (a, b), (either, both) in got.items():
        exact = len(people[a] | people[b])
        assert abs(either - exact) <= 0.05 * exact and abs(both - len(people[a] & people[b])) <= 0.05 * exact
    january = sketches.merged(stored.filter("month = date'2018-01-01'")).select(sketches.estimate("patients")).first()[0]
    assert january == pytest.approx(len({p for _, p, month in rows if month == 1}), rel=0.05)


def test_breaks_are_jumps_that_last():
    rng = np.random.default_rng(7)
    steady, growing = rng.poisson(80, 96), rng.poisson(np.linspace(20, 200, 96))
    halved = rng.poisson(np.r_[np.full(50, 120), np.full(46, 50)])
    gap = np.r_[rng.poisson(90, 40), [0, 0], rng.poisson(90, 54)]
    silent = np.r_[rng.poisson(30, 60), np.zeros(36)]
    found = [[at for at, _, _ in reporting.level_changes(c.astype(float), 6, 0.3)] for c in (steady, growing, halved, gap, silent)]
    assert found[:2] == [[], []] and found[3] == []
    assert len(found[2]) == 1 and abs(found[2][0] - 50) <= 1
    assert found[4] == [60]


def test_a_silent_facility_has_a_break(tables):
    ids, rng, rows = itertools.count(), random.Random(2), []
    for location, months in ((1, 36), (2, 20), (None, 36)):
        for m in range(months):
            for _ in range(rng.randint(18, 22)):
                rows.append({"encounter_id": next(ids), "location_id": location,
                             "date_created": f"{2015 + m // 12}-{m % 12 + 1:02}-{rng.randint(1, 28):02} 10:00:00"})
    got = reporting.reporting_breaks(tables(encounter=rows)).collect()
    assert [(r.location_id, r.month) for r in got] == [(2, date(2016, 9, 1))]
    assert got[0].before == pytest.approx(20, abs=4) and got[0].after < 1
    assert reporting.reporting_breaks(tables()).count() == 0


def test_answers_find_their_visits_in_any_order(tables, spark, scratch_dir):
    visit = {"patient_id": 1, "encounter_type": 6, "encounter_datetime": "2018-01-01 00:00:00"}
    deliveries = [
        ("obs", [{"obs_id": 1, "encounter_id": 1, "concept_id": 5}, {"obs_id": 2, "encounter_id": 9}]),
        ("encounter", [{"encounter_id": 1, **visit}, {"encounter_id": 2, **visit}, {"encounter_id": 3, **visit, "voided": 1}]),
        ("obs", [{"obs_id": 1, "encounter_id": 1, "concept_id": 5}, {"obs_id": 3, "encounter_id": 3}]),
        ("obs", [{"obs_id": 4, "encounter_id": 2, "concept_id": 6}, {"obs_id": 5, "encounter_id": 2, "voided": 1}]),
        ("encounter", [{"encounter_id": 1, **visit}, {"encounter_id": 4, **visit}]),
    ]
    folder, seen = f"{scratch_dir}/landing", []
    for name in ("encounter", "obs"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{folder}/{name}0.parquet")
    for i, (name, rows) in enumerate(deliveries, 1):
        tables(**{name: rows}).table(name).coalesce(1).write.parquet(f"{folder}/{name}{i}.parquet")
        # Every delivery is a restart of both queries.
        source, answers = (streams.table_stream(spark, folder, n) for n in ("encounter", "obs"))
        streams.pair_visits_with_answers(source, answers, f"{scratch_dir}/pairs", f"{scratch_dir}/c1").awaitTermination()
        streams.land_visits(source, f"{scratch_dir}/visits", f"{scratch_dir}/c2").awaitTermination()
        found = streams.answered_visits(
            spark.read.schema(streams.VISIT_SCHEMA).parquet(f"{scratch_dir}/visits"),
            spark.read.schema(f"{streams.VISIT_SCHEMA}, obs_id long, concept_id int").parquet(f"{scratch_dir}/pairs"),
        )
        seen.append(sorted((r.encounter_id, r.obs_id or 0) for r in found.collect()))
    assert seen == [[], [(1, 1), (2, 0)], [(1, 1), (2, 0)], [(1, 1), (2, 4)], [(1, 1), (2, 4), (4, 0)]]
