"""Streaming sinks that merge committed batches into keyed state tables.

Each micro-batch of committed readings (possibly several commits) is first
reduced to its own state with the closed-form rule, then merged into the
current state, which is read from its written table rather than carried as a
DataFrame: every batch starts from files, so lineage never grows with the
stream.  The new state is written as version ``batch=<id>``; a replayed batch
recomputes and overwrites the same version, and since the merges are
idempotent the result does not change.  Readers take the newest complete
version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gaugeflow.operators import merge
from gaugeflow.streaming.jobs import await_all

LATEST_SCHEMA = T.StructType(
    [
        T.StructField("notation", T.StringType()),
        T.StructField("station_reference", T.StringType()),
        T.StructField("value_datatime", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("value_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("version_applied", T.LongType()),
        T.StructField("commit_ms", T.LongType()),
    ]
)
DEDUP_SCHEMA = T.StructType(
    [
        T.StructField("value_id", T.StringType()),
        T.StructField("station_reference", T.StringType()),
        T.StructField("notation", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("value_datatime", T.TimestampType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("version_applied", T.LongType()),
    ]
)


class StateTable:
    """A keyed state table kept as one folder per version, ``batch=<id>``, plus a done marker."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _versions(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        done = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                done.append(int(name.split("=", 1)[1]))
        return sorted(done)

    def current(self, before: int | None = None) -> DataFrame:
        """The newest complete version (older than ``before`` when given), or an empty state."""
        versions = [v for v in self._versions() if before is None or v < before]
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/batch={versions[-1]}")

    def write(self, state: DataFrame, batch_id: int) -> None:
        state.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")


def merge_sink(
    spark: SparkSession, table: StateTable, commits: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame],
    reduce: Callable[[DataFrame, DataFrame], DataFrame],
):
    """A ``foreachBatch`` function: reduce the batch, merge it into the state, write the next version."""

    def each(batch: DataFrame, batch_id: int) -> None:
        incoming = reduce(batch, commits)
        table.write(combine(table.current(before=batch_id), incoming), batch_id)

    return each


def latest_sink(spark: SparkSession, path: str, commits: DataFrame):
    table = StateTable(spark, path, LATEST_SCHEMA)
    return table, merge_sink(
        spark, table, commits, merge.latest_upsert, lambda rows, log: merge.latest_state(rows, log, keep_order=True)
    )


def dedup_sink(spark: SparkSession, path: str, commits: DataFrame):
    table = StateTable(spark, path, DEDUP_SCHEMA)
    return table, merge_sink(spark, table, commits, merge.dedup_insert, merge.dedup_state)


def run_merge(stream: DataFrame, each, checkpoint: str, name: str, timeout_seconds: float | None = None) -> None:
    """Drain committed readings through a merge sink."""
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    await_all(stream.sparkSession, [query], timeout_seconds)

