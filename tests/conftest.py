from __future__ import annotations

import os
import tempfile
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cohortspark.sources.sinks import OUTPUT_DIR_CONF
from cohortspark.sources.tables import SCHEMAS, Tables


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("cohortspark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(OUTPUT_DIR_CONF, scratch + "/out")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _row(name: str, values: dict) -> tuple:
    fields = SCHEMAS[name].fields
    unknown = set(values) - {f.name for f in fields}
    if unknown:
        raise KeyError(f"{name}: unknown columns {unknown}")
    defaults = {"voided": 0, "preferred": 0, "birthdate_estimated": 0, "dead": 0, "locale": "pt", "locale_preferred": 1}
    out = []
    for f in fields:
        v = values.get(f.name, defaults.get(f.name))
        if isinstance(v, str) and f.dataType.typeName() in ("timestamp_ntz", "date"):
            v = datetime.fromisoformat(v) if f.dataType.typeName() == "timestamp_ntz" else date.fromisoformat(v)
        out.append(v)
    return tuple(out)


def make_tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    """A table bundle from literal rows; tables not given are empty."""
    frames = {name: spark.createDataFrame([_row(name, r) for r in rs], SCHEMAS[name]) for name, rs in rows.items()}
    return Tables.of(spark, **frames)


@pytest.fixture()
def tables(spark):
    def build(**rows):
        return make_tables(spark, **rows)

    return build
