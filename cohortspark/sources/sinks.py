"""Versioned table snapshots on any Hadoop file system.

A job never writes over an existing table. Each write goes to a new folder
``<table>/run=<UTC time>-<random>``; the Parquet committer marks it complete
with ``_SUCCESS`` only after every task has committed. Readers take the newest
complete run, so a rerun replaces the table atomically and a failed run is
never seen. Old runs stay until an operator retires them.

The shared output root comes from the session: ``spark.cohortspark.output.dir``
if set, else the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.cohortspark.output.dir"


def output_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, from the session's configuration."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/") + "/cohortspark"
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/") + "/cohortspark"
    raise RuntimeError(
        f"no shared output folder: set {OUTPUT_DIR_CONF} or spark.checkpoint.dir"
    )


def new_run_id() -> str:
    """A sortable, unique name for one run's folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    fs, hadoop_path = _fs(spark, path)
    return fs.exists(hadoop_path)


def write_snapshot(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new run of the table at ``table_dir``; return the run's path."""
    path = f"{table_dir.rstrip('/')}/run={new_run_id()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest complete run of a table, or ``None`` if there is none."""
    fs, pattern = _fs(spark, f"{table_dir.rstrip('/')}/run=*/_SUCCESS")
    statuses = fs.globStatus(pattern)
    if not statuses:
        return None
    runs = sorted(str(s.getPath().getParent().toString()) for s in statuses)
    return runs[-1]


def read_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest complete run of a table."""
    path = latest_snapshot(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no complete snapshot under {table_dir}")
    return spark.read.parquet(path)


def publish(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a new snapshot and return it read back from storage.

    Reading back cuts the lineage: downstream work starts from the stored
    files instead of recomputing the job.
    """
    path = write_snapshot(df, table_dir, partition_by)
    return df.sparkSession.read.parquet(path)


def write_batch(df: DataFrame, table_dir: str, batch_id: int, partition_by: list[str] | None = None) -> str:
    """Write one micro-batch's rows as a new run of ``<table>/batch=<id>``.

    A replayed batch writes another run of the same batch; readers take one
    complete run per batch, so the batch counts once however often it ran.
    """
    return write_snapshot(df, f"{table_dir.rstrip('/')}/batch={batch_id:012d}", partition_by)


def committed_batches(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """The newest complete run of every batch of a table, by batch id."""
    fs, pattern = _fs(spark, f"{table_dir.rstrip('/')}/batch=*/run=*/_SUCCESS")
    latest: dict[int, str] = {}
    for status in fs.globStatus(pattern) or []:
        run = str(status.getPath().getParent().toString())
        batch = int(run.rsplit("/batch=", 1)[1].split("/", 1)[0])
        if batch not in latest or run > latest[batch]:
            latest[batch] = run
    return latest


def read_batches(spark: SparkSession, table_dir: str, schema, before: int | None = None) -> DataFrame:
    """All committed batches of a table (only those before ``before`` if given)."""
    runs = [path for batch, path in sorted(committed_batches(spark, table_dir).items())
            if before is None or batch < before]
    empty = spark.createDataFrame([], schema)
    if not runs:
        return empty
    # The batches' folders may be partitioned themselves; from the table's folder on, all have the same structure.
    return spark.read.schema(schema).option("basePath", table_dir).parquet(*runs).select(*empty.columns)


def state_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder under the output root for what job ``name`` keeps between its runs over ``source``."""
    return f"{output_root(spark)}/_state/{name}/source={hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def stored_files(spark: SparkSession, pattern: str) -> dict[str, str]:
    """Size and time of change of every data file that a pattern of files and folders matches."""
    fs, hadoop_path = _fs(spark, pattern)
    found = {}
    for match in fs.globStatus(hadoop_path) or []:
        files = fs.listFiles(match.getPath(), True)
        while files.hasNext():
            status = files.next()
            if not status.getPath().getName().startswith(("_", ".")):
                found[status.getPath().toString()] = f"{status.getLen()} {status.getModificationTime()}"
    return found


def delivery_state_dir(spark: SparkSession, name: str, source: str, pattern: str) -> str:
    """The folder for what a streaming job keeps between its runs over the files that ``pattern`` matches.

    A stream knows files by name and would not read one again. So when a file that an earlier run saw has been
    replaced, the job starts over in a new folder.
    """
    root = state_dir(spark, name, source)
    files = stored_files(spark, pattern)
    seen = read_snapshot(spark, f"{root}/seen").collect() if latest_snapshot(spark, f"{root}/seen") else []
    replaced = any(files.get(r["file"], r["version"]) != r["version"] for r in seen)
    kept = seen[0]["state"] if seen and not replaced else f"{root}/state={new_run_id()}"
    versions = ({} if replaced else {r["file"]: r["version"] for r in seen}) | files
    rows = [(file, version, kept) for file, version in sorted(versions.items())]
    write_snapshot(spark.createDataFrame(rows, "file string, version string, state string"), f"{root}/seen")
    return kept
