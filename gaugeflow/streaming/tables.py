"""A versioned, append-only reading table with a commit log.

Layout under the table path::

    data/table_name=<name>/version=<v>/part-*.parquet   rows written by commit v
    commits/part-*.parquet                              one record per commit

A writer first writes a version's rows, then appends its commit record.
Readers keep only rows whose ``(table_name, version)`` has a commit record,
so a crash between the two steps exposes nothing, and a retry of the same
version overwrites its own data folder.  This is the model the landed tables
and their commit log follow, so every reading job runs on it unchanged.

Rows are counted while they are written, and the count is kept in the commit
record, so the table's size and growth can be read from its log alone.

Each streaming micro-batch becomes one version.  The commit record carries the
stream's identity and batch id; a batch whose (stream, batch) pair is already
committed is skipped, which makes replays after a restart no-ops.  The writer
is single-threaded per table (one streaming query), as with the stream sinks
it stands in for.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeflow.config import IngestConfig
from gaugeflow.streaming.maintenance import OPTIMIZE, visible
from gaugeflow.schemas import COMMIT_LOG_SCHEMA, LANDED_SCHEMA, POSITION_FIELDS, READING_COLUMNS, ROWS_ADDED


COMMIT_RECORD = T.StructType([*COMMIT_LOG_SCHEMA.fields, ROWS_ADDED])


class CrashInjected(RuntimeError):
    """Raised by a test hook to stop a writer between its data write and its commit."""


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, name: str, columns: list[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = name
        self.columns = columns or list(READING_COLUMNS)

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    @property
    def commits_path(self) -> str:
        return f"{self.path}/commits"

    def commits(self) -> DataFrame:
        """The commit log with the rows each commit added (empty before the table is created)."""
        if not path_exists(self.spark, self.commits_path):
            return self.spark.createDataFrame([], COMMIT_RECORD)
        return self.spark.read.schema(COMMIT_RECORD).parquet(self.commits_path)

    def rows(self) -> DataFrame:
        """Every written row with its ``table_name`` and ``version``, committed or not."""
        fields = {f.name: f for f in LANDED_SCHEMA.fields + POSITION_FIELDS}
        if not path_exists(self.spark, self.data_path):
            schema = T.StructType([fields["table_name"], fields["version"]] + [fields[c] for c in self.columns])
            return self.spark.createDataFrame([], schema)
        # Declaring the partition columns' types keeps ``version`` a bare
        # partition column, so a filter on it prunes version folders.
        schema = T.StructType([fields[c] for c in self.columns] + [fields["table_name"], fields["version"]])
        df = self.spark.read.schema(schema).parquet(self.data_path)
        return df.select("table_name", "version", *self.columns)

    def snapshot(self, as_of: int | None = None) -> DataFrame:
        """Committed rows readers see, now or as of committed version ``as_of``.

        A compaction (an ``OPTIMIZE`` commit) supersedes the versions below it
        for later reads; reads of older versions still see the old files.
        """
        return visible(self.rows(), self.commits(), as_of)

    def compact(self) -> int:
        """Rewrite the visible rows as one new ``OPTIMIZE`` version and return its number.

        The new number is above every version in the log and in the data, so
        an uncommitted folder never becomes visible.  An append that is between
        its data write and its commit notices the new version and lands above it.
        """
        versions = self.commits().select("version").unionByName(self.rows().select("version"))
        top = versions.agg(F.max("version")).first()[0]
        version = 0 if top is None else int(top) + 1
        current = self.snapshot().where(F.col("table_name") == self.name)
        target = f"{self.data_path}/table_name={self.name}/version={version}"
        current.select(*self.columns).hint("rebalance").write.mode("overwrite").parquet(target)
        self._append_commit(version, OPTIMIZE, None, None, 0)
        return version

    def _append_commit(self, version: int, operation: str, stream_id: str | None, batch_id: int | None, rows: int) -> None:
        record = [(self.name, version, int(time.time() * 1000), operation, stream_id, batch_id, rows)]
        self.spark.createDataFrame(record, COMMIT_RECORD).coalesce(1).write.mode("append").parquet(
            self.commits_path
        )

    def create(self) -> None:
        """Write version 0, the empty ``CREATE TABLE`` commit, unless the table exists."""
        if self.commits().where(F.col("table_name") == self.name).limit(1).count() == 0:
            self._append_commit(0, "CREATE TABLE", None, None, 0)

    def _state(self, stream_id: str, batch_id: int) -> tuple[bool, int]:
        row = (
            self.commits()
            .where(F.col("table_name") == self.name)
            .agg(
                F.max("version").alias("top"),
                F.max(((F.col("stream_id") == stream_id) & (F.col("batch_id") == batch_id)).cast("int")).alias("done"),
            )
            .first()
        )
        top = -1 if row is None or row["top"] is None else int(row["top"])
        return bool(row and row["done"]), top + 1

    def append(
        self,
        batch: DataFrame,
        stream_id: str,
        batch_id: int,
        operation: str = "STREAMING UPDATE",
        crash_before_commit: Callable[[int], bool] | None = None,
    ) -> int | None:
        """Land one batch as the next version; returns it, or None when the batch was already committed.

        A compaction that commits while the batch is written would hide its
        version, so the batch is then written again as a later one.
        """
        done, free = self._state(stream_id, batch_id)
        if done:
            return None
        version = None
        while version != free:
            version = free
            target = f"{self.data_path}/table_name={self.name}/version={version}"
            written = Observation()
            rows = batch.select(*self.columns).observe(written, F.count(F.lit(1)).alias("rows"))
            rows.write.mode("overwrite").parquet(target)
            if crash_before_commit is not None and crash_before_commit(batch_id):
                raise CrashInjected(f"stopped after writing version {version} of batch {batch_id}")
            free = self._state(stream_id, batch_id)[1]
        self._append_commit(version, operation, stream_id, batch_id, written.get["rows"])
        return version


class DeltaTable:
    """A landed table in the Delta format, with the interface the table job uses.

    The format's own transaction log makes each batch visible at once.  It also
    remembers the last batch of each stream and ignores one that is written again.
    The connector's package has to be on the session's class path.
    """

    source = "delta"

    def __init__(self, spark: SparkSession, path: str, name: str, columns: list[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = name
        self.columns = columns or list(READING_COLUMNS)

    def create(self) -> None:
        """Nothing: the first append creates the table."""

    def append(
        self,
        batch: DataFrame,
        stream_id: str,
        batch_id: int,
        operation: str = "STREAMING UPDATE",
        crash_before_commit: Callable[[int], bool] | None = None,
    ) -> None:
        """Land one batch; the connector skips it if this stream has already committed it or a later one."""
        if crash_before_commit is not None and crash_before_commit(batch_id):
            raise CrashInjected(f"stopped before writing batch {batch_id}")
        writer = batch.select(*self.columns).write.format(self.source).mode("append")
        # The history keeps the user's metadata, where ``delta_commits`` finds the writer again.
        note = json.dumps({"stream_id": stream_id, "batch_id": batch_id, "operation": operation})
        writer.options(txnAppId=stream_id, txnVersion=batch_id, userMetadata=note).save(self.path)

    def snapshot(self, as_of: int | None = None) -> DataFrame:
        """The table's rows now or as of version ``as_of``."""
        reader = self.spark.read.format(self.source)
        return (reader if as_of is None else reader.option("versionAsOf", as_of)).load(self.path)

    def commits(self) -> DataFrame:
        """The table's history in the columns of a commit log."""
        return delta_commits(self.spark.sql(f"DESCRIBE HISTORY {self.source}.`{self.path}`"), self.name)


def delta_commits(history: DataFrame, name: str) -> DataFrame:
    """A Delta table's ``DESCRIBE HISTORY`` as commit records of table ``name``.

    The writer's stream and batch come from its sink's parameters or, for batch writes, from the metadata that
    ``DeltaTable`` adds.  ``rows_added`` is null where the history has no count of written rows, and 0 for commits that only rearrange them.
    """
    parameters, note = F.col("operationParameters"), F.col("userMetadata")
    plain = F.regexp_replace(parameters["queryId"], '"', "")
    rearranged = F.col("operation").isin(OPTIMIZE, "CREATE TABLE")
    return history.select(
        F.lit(name).alias("table_name"),
        F.col("version").cast("long").alias("version"),
        F.unix_millis("timestamp").alias("commit_ms"),
        F.coalesce(F.get_json_object(note, "$.operation"), "operation").alias("operation"),
        F.coalesce(plain, F.get_json_object(note, "$.stream_id")).alias("stream_id"),
        F.coalesce(parameters["epochId"], F.get_json_object(note, "$.batch_id")).cast("long").alias("batch_id"),
        F.when(rearranged, 0).otherwise(F.col("operationMetrics")["numOutputRows"].cast("long")).cast("long").alias("rows_added"),
    )


def landing_table(spark: SparkSession, cfg: IngestConfig, columns: list[str] | None = None) -> VersionedTable | DeltaTable:
    """The table that the table job writes, in the configured format."""
    kinds = {"versioned": VersionedTable, "delta": DeltaTable}
    if cfg.table_format not in kinds:
        raise ValueError(f"unknown table format {cfg.table_format!r}; choose one of {', '.join(kinds)}")
    return kinds[cfg.table_format](spark, cfg.table_path, cfg.table_name, columns)


def checkpoint_stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The identity Structured Streaming keeps in a checkpoint; it survives restarts."""
    text = "".join(r.value for r in spark.read.text(f"{checkpoint.rstrip('/')}/metadata").collect())
    return json.loads(text)["id"]


def claim_checkpoint(spark: SparkSession, checkpoint: str, table: VersionedTable | DeltaTable) -> None:
    """Tie a checkpoint to one table; refuse to write another table from it."""
    marker = f"{checkpoint.rstrip('/')}/gaugeflow-sink"
    owner = f"{table.path}#{table.name}"
    if path_exists(spark, marker):
        found = spark.read.text(marker).first()
        if found is None or found.value != owner:
            raise RuntimeError(f"checkpoint {checkpoint} belongs to another table sink: {found and found.value}")
        return
    spark.createDataFrame([(owner,)], "value string").coalesce(1).write.mode("overwrite").text(marker)
