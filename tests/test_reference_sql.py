"""Every job with a reference query returns exactly what the query returns.

Runs on the sf0.01 tables and on the small table copy with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from cohortspark.plans import jobs
from cohortspark.plans.reference_sql import reference_sql, reference_sql_names
from cohortspark.streaming import jobs as stream_jobs
from oracle import compare, duckdb_over

STREAMING = {"stream_obs_ingest", "stream_encounter_daily_counts", "stream_duplicate_pickup_alerts",
             "stream_answered_visits"}
NAMES = reference_sql_names()


def _job(name):
    return getattr(stream_jobs if name in STREAMING else jobs, name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def extract(request, data_dir):
    folder = data_dir / request.param
    if not folder.exists():
        pytest.skip(f"{folder} is missing")
    return str(folder), duckdb_over(str(folder))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, extract, name):
    folder, con = extract
    problem = compare(_job(name)(spark, folder), con, reference_sql(name))
    assert problem is None, f"{name}: {problem}"


def test_every_reference_query_names_a_job():
    for name in NAMES:
        assert callable(_job(name)), name
