"""Hand-built cases for the de-identified extract, per-patient timelines and delay quantiles. All rows are made up."""

from __future__ import annotations

import hashlib
import hmac
from datetime import datetime

from cohortspark.operators import analytics, datasets


def _visit(i, patient, kind, at, location=418, voided=0):
    return {"encounter_id": i, "patient_id": patient, "encounter_type": kind, "encounter_datetime": at,
            "location_id": location, "voided": voided}


def test_research_extract_hides_who_and_when(tables):
    t = tables(
        patient=[{"patient_id": 1}, {"patient_id": 2}, {"patient_id": 3, "voided": 1}],
        encounter=[_visit(1, 1, 18, "2018-01-10"), _visit(2, 1, 6, "2018-01-01", voided=1)],
        obs=[
            {"obs_id": 1, "encounter_id": 1, "person_id": 1, "concept_id": 5096, "obs_datetime": "2018-01-11 08:00:00",
             "value_datetime": "2018-01-05"},
            {"obs_id": 1, "encounter_id": 1, "person_id": 1, "concept_id": 5096, "obs_datetime": "2018-01-11 08:00:00",
             "value_datetime": "2018-01-05"},
            {"obs_id": 2, "encounter_id": 2, "person_id": 1, "concept_id": 1390, "value_text": "free text"},
            {"obs_id": 3, "person_id": 2, "concept_id": 5089, "obs_datetime": "2018-01-11", "value_numeric": 50.0},
            {"obs_id": 4, "person_id": 3, "concept_id": 5089},
        ],
    )
    key = {i: hmac.new(b"secret", str(i).encode(), hashlib.sha256).hexdigest() for i in (1, 2)}
    rows = {tuple(r) for r in datasets.research_extract(t, "secret").collect()}
    assert rows == {
        (key[1], 1, 18, 5096, None, None, -5),
        (key[1], None, 6, 1390, None, None, None),
        (key[2], None, None, 5089, None, 50.0, None),
    }
    long = "s" * 100
    other = {r["patient_key"] for r in datasets.research_extract(t, long).collect()}
    assert hmac.new(long.encode(), b"1", hashlib.sha256).hexdigest() in other and not other & set(key.values())


def test_research_extract_shuffles_answers_without_pseudonyms(tables):
    t = tables(patient=[{"patient_id": 1}], obs=[{"obs_id": 1, "person_id": 1, "concept_id": 5089}])
    plan = datasets.research_extract(t, "secret")._jdf.queryExecution().optimizedPlan().toString()
    moved = plan[plan.index("RepartitionByExpression"):]
    assert "AS patient_key" in plan and "AS patient_key" not in moved


def test_the_research_secret_is_in_no_plan(tables):
    t = tables(patient=[{"patient_id": 1}], obs=[{"obs_id": 1, "person_id": 1, "concept_id": 5089}])
    extract = datasets.research_extract(t, "open sesame")
    extract.collect()
    plan = extract._jdf.queryExecution().toString().lower()
    padded = [bytes(b ^ pad for b in b"open sesame") for pad in (0x36, 0x5C)]
    for found in [b"open sesame", *padded]:
        assert found.hex() not in plan and found.decode("latin-1").lower() not in plan
        assert ", ".join(str(b) for b in found) not in plan


def test_timeline_orders_events_with_undated_ones_last(tables):
    t = tables(encounter=[_visit(5, 1, 6, None), _visit(4, 1, 18, "2018-02-01", None), _visit(3, 1, 6, "2018-02-01"),
                          _visit(2, 1, 6, "2018-03-01"), _visit(1, 1, 6, "2018-01-01", voided=1), _visit(6, 2, 6, None)])
    got = {r["patient_id"]: r for r in analytics.patient_timeline(t).collect()}
    first, last = datetime(2018, 2, 1), datetime(2018, 3, 1)
    assert [tuple(e) for e in got[1]["events"]] == [(first, 6, 418, 3), (first, 18, None, 4), (last, 6, 418, 2),
                                                    (None, 6, 418, 5)]
    assert tuple(got[1])[1:4] == (4, first, last) and tuple(got[2])[1:4] == (1, None, None)


def test_pickup_delay_quantiles(tables):
    # Patient i comes back i days after the due date: delays 0 to 99 at one facility, and one of -3 at another.
    visits, dates = [], []
    for i in range(100):
        back = datetime.fromordinal(datetime(2018, 2, 1).toordinal() + i)
        visits += [_visit(2 * i, i, 18, "2018-01-01"), _visit(2 * i + 1, i, 18, back, None)]
        dates.append((2 * i, i, datetime(2018, 2, 1)))
    visits += [_visit(900, 900, 18, "2018-01-01", 212), _visit(901, 900, 18, "2018-01-29", 212)]
    dates.append((900, 900, datetime(2018, 2, 1)))
    t = tables(encounter=visits, obs=[
        {"obs_id": e, "encounter_id": e, "person_id": p, "concept_id": 5096, "value_datetime": due} for e, p, due in dates
    ])
    got = {r["location_id"]: tuple(r)[1:] for r in analytics.approx_pickup_delay_quantiles(t).collect()}
    assert got[212] == (1, -3, -3)
    n, p50, p90 = got[418]
    assert n == 100 and abs(p50 - 49.5) <= 1.5 and abs(p90 - 89.5) <= 1.5
