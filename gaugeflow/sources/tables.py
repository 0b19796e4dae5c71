"""Batch readers for the ingest tables kept as Parquet under one folder.

Each table is one Parquet dataset named ``<name>.parquet`` under ``base``.
The readers only declare scans; Catalyst prunes columns and pushes filters
into them when a job uses a few columns or filters on time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "gauge_stations",
    "fetch_results",
    "raw_messages",
    "flat_messages",
    "landed_readings",
    "commit_log",
    "test_messages",
)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan table ``name`` stored under folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def stations(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "gauge_stations")


def fetch_results(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "fetch_results")


def raw_messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "raw_messages")


def flat_messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "flat_messages")


def landed_readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "landed_readings")


def commit_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "commit_log")


def test_messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "test_messages")


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt out to as many tasks as the session setting ``gaugeflow.scan.tasks`` names, if it is set.

    Useful where a small table lies in one file and each row costs much work.
    Without the setting a scan stays as Spark splits it and nothing is shuffled.
    """
    tasks = df.sparkSession.conf.get("gaugeflow.scan.tasks", None)
    return df.repartition(int(tasks)) if tasks else df
