"""Writing job outputs and publishing the outputs of one run together.

Plain Parquet has no multi-table transactions, so a run writes every output under a new folder of its
own and only then appends one commit record per table to ``<root>/_commits``. Readers resolve tables
through their latest commits, so they see all outputs of a run or none of them. A run that was stopped
leaves files that nobody reads; running it again writes and commits anew.

A run that rewrites tables names the versions it started from. If another run published newer ones in
the meantime, its output would undo them, so nothing is committed and the run computes again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from invoflow.schemas import TABLE_SCHEMAS

COMMIT_SCHEMA = StructType([
    StructField("run_id", StringType(), False),
    StructField("table_name", StringType(), False),
    StructField("path", StringType(), False),
    StructField("committed_at", TimestampNTZType(), False),
])

# Beside table NAME, NAME + APPLIED lists the files of the change log that the table holds.
APPLIED = "_applied_changes"
NOTIFICATION_ID_BASE = "notification_id_base"


class TablesMovedOn(Exception):
    """Another run published newer versions of the tables that this run started from."""


def run_path(root: str, run_id: str, name: str) -> str:
    return f"{root.rstrip('/')}/runs/{run_id}/{name}.parquet"


def commits_path(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def read_if_there(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The Parquet files under ``path``, or None before anything was written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def _commit(spark: SparkSession, root: str, run_id: str, paths: dict[str, str]) -> None:
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    records = [(run_id, name, path, now) for name, path in paths.items()]
    spark.createDataFrame(records, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(commits_path(root))


def publish(
    spark: SparkSession,
    root: str,
    run_id: str,
    tables: dict[str, DataFrame],
    parallel_tables: int = 1,
    based_on: dict[str, str | None] | None = None,
    also_as: dict[str, str] | None = None,
) -> dict[str, str]:
    """Write all ``tables`` of one run, then commit them together. Returns table -> path.

    With ``parallel_tables`` > 1 the tables are written from several threads, so Spark runs
    their jobs side by side on the cluster. ``based_on`` gives the paths of the tables that the run
    started from (None: there was none); unless they are still the latest, TablesMovedOn is raised
    instead of committing. ``also_as`` commits written tables under further names.
    """
    attempt = f"{run_id}-{uuid.uuid4().hex[:12]}"
    paths = {name: run_path(root, attempt, name) for name in tables}

    def write(name: str) -> None:
        tables[name].write.mode("overwrite").parquet(paths[name])

    with ThreadPoolExecutor(max_workers=max(1, parallel_tables)) as pool:
        list(pool.map(write, list(tables)))
    paths |= {name: paths[written] for name, written in (also_as or {}).items()}
    if based_on:
        latest = latest_paths(spark, root)
        if any(latest.get(name) != path for name, path in based_on.items()):
            raise TablesMovedOn(f"{run_id} started from tables that are no longer the latest under {root}")
    _commit(spark, root, run_id, paths)
    return paths


def until_published(run: Callable[[], dict[str, str]]) -> dict[str, str]:
    """Repeat ``run``, which reads the latest tables and publishes new ones, until no other run came between."""
    while True:
        try:
            return run()
        except TablesMovedOn:
            continue


def register(spark: SparkSession, root: str, run_id: str, paths: dict[str, str]) -> dict[str, str]:
    """Commit tables that already exist elsewhere (a snapshot written by another job) without copying.

    Later runs read them through the commit log like any published table and write their own
    outputs under ``root``; the registered files are never modified.
    """
    _commit(spark, root, run_id, paths)
    return dict(paths)


def latest_paths(spark: SparkSession, root: str) -> dict[str, str]:
    """Path of the latest committed version of every table, from one reading of the commit records."""
    commits = read_if_there(spark, commits_path(root), COMMIT_SCHEMA)
    if commits is None:
        return {}
    latest = commits.groupBy("table_name").agg(F.max_by("path", F.struct("committed_at", "run_id")).alias("path"))
    return {r["table_name"]: r["path"] for r in latest.collect()}


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the latest committed version of table ``name`` (with its declared schema when it has one)."""
    path = latest_paths(spark, root).get(name)
    if path is None:
        raise FileNotFoundError(f"no committed version of {name} under {root}")
    return PublishedTables(spark, {name: path}).table(name)


class PublishedTables:
    """Tables at fixed paths: reports on them don't move when later runs publish newer versions."""

    def __init__(self, spark: SparkSession, paths: dict[str, str]):
        self.spark, self.paths = spark, paths

    def table(self, name: str) -> DataFrame:
        declared = TABLE_SCHEMAS.get(name)
        if declared is None:
            return self.spark.read.parquet(self.paths[name])
        return self.spark.read.schema(declared).parquet(self.paths[name]).select(*declared.fieldNames())
