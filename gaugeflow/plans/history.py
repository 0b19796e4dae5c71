"""Jobs over the landed tables' commit history and committed snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.timefmt import timestamp_literal
from gaugeflow.operators import history, snapshot
from gaugeflow.session import use_job_settings
from gaugeflow.sources import tables


def _inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    use_job_settings(spark)
    return tables.landed_readings(spark, base), tables.commit_log(spark, base)


def committed_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Every landed row of a committed version, columns unchanged."""
    readings, commits = _inputs(spark, base)
    return snapshot.committed(readings, commits)


def default_table(commits: DataFrame) -> str:
    """The first landed table by name, used when a job is not told which table to read."""
    row = commits.agg(F.min("table_name").alias("t")).first()
    if row is None or row["t"] is None:
        raise ValueError("the commit log is empty")
    return row["t"]


def snapshot_as_of_version(
    spark: SparkSession, base: str, table: str | None = None, version: int | None = None
) -> DataFrame:
    """Rows of ``table`` as of committed ``version``.

    Without arguments it reads the first table at the greatest committed
    version not above half its latest one, a mid-history point.
    """
    readings, commits = _inputs(spark, base)
    table = table or default_table(commits)
    if version is None:
        mine = commits.where(F.col("table_name") == table)
        top = mine.agg(F.max("version")).first()[0]
        version = mine.where(F.col("version") <= top // 2).agg(F.max("version")).first()[0]
    return snapshot.snapshot_as_of_version(readings, commits, table, int(version))


def snapshot_as_of_time(
    spark: SparkSession, base: str, table: str | None = None, at: str = "2024-04-15T00:00:00Z"
) -> DataFrame:
    """Rows of ``table`` as they were at instant ``at`` (ISO text, UTC by default)."""
    readings, commits = _inputs(spark, base)
    table = table or default_table(commits)
    return snapshot.snapshot_as_of_time(readings, commits, table, timestamp_literal(at))


def table_monitor(spark: SparkSession, base: str) -> DataFrame:
    readings, commits = _inputs(spark, base)
    return history.table_monitor(readings, commits)


def table_growth(spark: SparkSession, base: str) -> DataFrame:
    readings, commits = _inputs(spark, base)
    return history.table_growth(readings, commits)


def commit_interval_stats(spark: SparkSession, base: str) -> DataFrame:
    _, commits = _inputs(spark, base)
    return history.commit_interval_stats(commits)


def table_freshness(
    spark: SparkSession, base: str, at: str = "2024-06-01T00:00:00Z", max_age_seconds: float = 300.0
) -> DataFrame:
    _, commits = _inputs(spark, base)
    return history.table_freshness(commits, timestamp_literal(at), max_age_seconds)


def commit_audit(spark: SparkSession, base: str) -> DataFrame:
    readings, commits = _inputs(spark, base)
    return history.commit_audit(readings, commits)


def writer_restarts(spark: SparkSession, base: str) -> DataFrame:
    _, commits = _inputs(spark, base)
    return history.writer_restarts(commits)
