"""Table maintenance: day-partitioned export, compaction and atomic table swaps.

Compaction writes a table's visible rows as one new version whose commit
record has operation ``OPTIMIZE``.  A read at or after that version sees the
compacted rows plus later commits; a read of an older version still sees the
old files, which stay in place.  File sizes follow adaptive execution's
advisory partition size through a ``rebalance`` hint, which also splits a
table that holds a third of all rows across many writers.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeflow.functions.timefmt import utc_day
from gaugeflow.operators.snapshot import OPTIMIZE, committed
from gaugeflow.schemas import COMMIT_LOG_SCHEMA, LANDED_SCHEMA, READING_COLUMNS, READING_SCHEMA


def visible(readings: DataFrame, commits: DataFrame, as_of: int | None = None) -> DataFrame:
    """Rows a reader sees, honouring compactions: committed, and not superseded by a later OPTIMIZE.

    ``as_of`` reads the table as of that version (time travel).
    """
    log = commits if as_of is None else commits.where(F.col("version") <= as_of)
    rows = readings if as_of is None else readings.where(F.col("version") <= as_of)
    return committed(rows, log)


def compact(readings: DataFrame, commits: DataFrame, out_path: str) -> DataFrame:
    """Rewrite every table's visible rows as one new OPTIMIZE version under ``out_path``.

    Returns the commit records to append to the log.  The new version folders
    are written with dynamic partition overwrite, so a rerun after a failure
    before the commit replaces them instead of adding rows.  Must not run while
    an uncommitted append to the same table is in flight.
    """
    spark = readings.sparkSession
    now = int(time.time() * 1000)
    # Above every version in the log and in the data: a written but never
    # committed version must not become visible under the new commit.
    top = (
        commits.select("table_name", "version")
        .unionByName(readings.select("table_name", "version"))
        .groupBy("table_name")
        .agg((F.max("version") + 1).alias("new_version"))
        .join(commits.select("table_name").distinct(), "table_name", "left_semi")
    )
    current = visible(readings, commits).join(top, "table_name")
    (
        current.select("table_name", F.col("new_version").alias("version"), *READING_COLUMNS)
        .hint("rebalance", "table_name")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("table_name", "version")
        .parquet(f"{out_path.rstrip('/')}/data")
    )
    records = top.select(
        "table_name",
        F.col("new_version").alias("version"),
        F.lit(now).cast("long").alias("commit_ms"),
        F.lit(OPTIMIZE).alias("operation"),
        F.lit(None).cast("string").alias("stream_id"),
        F.lit(None).cast("long").alias("batch_id"),
    )
    records.write.mode("append").parquet(f"{out_path.rstrip('/')}/commits")
    return spark.read.schema(COMMIT_LOG_SCHEMA).parquet(f"{out_path.rstrip('/')}/commits")


def read_compacted(spark: SparkSession, out_path: str) -> DataFrame:
    """Rows written by ``compact`` under ``out_path``, in landed layout."""
    schema = T.StructType(READING_SCHEMA.fields + LANDED_SCHEMA.fields[:2])
    return spark.read.schema(schema).parquet(f"{out_path.rstrip('/')}/data").select(
        "table_name", "version", *READING_COLUMNS
    )


def export_by_day(rows: DataFrame, out_path: str) -> None:
    """Write rows as Parquet partitioned by UTC observation day, replacing only the days written.

    Dynamic partition overwrite makes a rerun idempotent: each day present in
    the input is rewritten whole, other days are left alone.
    """
    (
        rows.select(*READING_COLUMNS, utc_day("value_datatime").alias("day"))
        .hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(out_path)
    )


def read_export(spark: SparkSession, out_path: str) -> DataFrame:
    schema = T.StructType(READING_SCHEMA.fields + [T.StructField("day", T.DateType())])
    return spark.read.schema(schema).parquet(out_path)


class TablePointer:
    """Names the table readers should use; a rebuild swaps it with one appended record.

    Records are (sequence, path); the highest sequence wins, so a swap is a
    single file appearing, and readers see either the old or the new table.
    """

    SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("path", T.StringType())])

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def current(self) -> str | None:
        try:
            row = self.spark.read.schema(self.SCHEMA).parquet(self.path).orderBy(F.col("seq").desc()).first()
        except Exception:
            return None
        return None if row is None else row["path"]

    def swap(self, target: str) -> None:
        seq = time.time_ns()
        self.spark.createDataFrame([(seq, target)], self.SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

