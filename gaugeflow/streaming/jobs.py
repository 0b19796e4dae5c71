"""The two ingest jobs and the pipeline that links them through the flat topic.

Parse job: raw document topic -> validate and flatten -> flat topic, with
invalid documents written to a quarantine folder with their reason.
Table job: flat topic -> decode by key name -> versioned table, with messages
that are not JSON objects quarantined with their offsets.

Both jobs are ``foreachBatch`` queries: each micro-batch is a plain DataFrame,
transformed by the same operators the batch jobs use, and written
idempotently (a replayed batch overwrites its own output and a committed
table batch is skipped), so with a checkpoint a restart neither loses nor
repeats data.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeflow.config import IngestConfig
from gaugeflow.functions import jsonv as J
from gaugeflow.operators.documents import document_outcomes
from gaugeflow.operators.messages import decode_flat_messages, encode_reading
from gaugeflow.schemas import READING_COLUMNS
from gaugeflow.sources.tables import spread
from gaugeflow.sources.topics import publish, read_topic_stream
from gaugeflow.streaming.tables import VersionedTable, checkpoint_stream_id, claim_checkpoint, landing_table

PARSE_JOB = "parse_job"
TABLE_JOB = "table_job"


def _trigger(writer, interval_seconds: int | None):
    if interval_seconds is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{interval_seconds} seconds")


def parse_job(
    spark: SparkSession,
    cfg: IngestConfig,
    created_at: Callable[[], Column] = F.current_timestamp,
    source_path: str | None = None,
    interval_seconds: int | None = None,
) -> list[StreamingQuery]:
    """Start the parse job: raw topic from its earliest offset to the flat topic.

    Each document is parsed once per micro-batch.  Valid ones give one flat
    message per measure; invalid ones are set aside with their position and reason.
    ``created_at`` stamps each document once
    before flattening; ``current_timestamp()`` has one value per micro-batch.
    ``source_path`` reads retained raw topic records from a folder or file
    instead of the configured topic.  With ``cfg.strict_documents`` an invalid
    document fails the query, before anything of its micro-batch is published.
    """
    quarantine = f"{cfg.checkpoint_root.rstrip('/')}/quarantine/{PARSE_JOB}"

    def each(batch: DataFrame, batch_id: int) -> None:
        outcomes = document_outcomes(spread(batch), created_at(), strict=cfg.strict_documents)
        message = F.when(F.col("reason").isNull(), encode_reading())
        outcomes = outcomes.select("source_partition", "source_offset", "reason", message.alias("value")).persist()
        try:
            publish(outcomes.where("reason is null").select("value"), cfg, cfg.flat_topic, f"{PARSE_JOB}-{batch_id:012d}")
            rejects = outcomes.where("reason is not null").drop("value")
            rejects.write.mode("overwrite").parquet(f"{quarantine}/batch-{batch_id:012d}")
        finally:
            outcomes.unpersist()

    stream = read_topic_stream(spark, cfg, cfg.raw_topic, path=source_path)
    writer = stream.writeStream.queryName(PARSE_JOB).foreachBatch(each).option("checkpointLocation", cfg.checkpoint(PARSE_JOB))
    return [_trigger(writer, interval_seconds).start()]


def table_job(
    spark: SparkSession,
    cfg: IngestConfig,
    source_path: str | None = None,
    interval_seconds: int | None = None,
    keep_position: bool = False,
    console_rows: int = 0,
    crash_before_commit: Callable[[int], bool] | None = None,
) -> StreamingQuery:
    """Start the table job: flat topic from its earliest offset to the landed table, in the format ``cfg`` names.

    One micro-batch is one table version.  ``keep_position`` also lands the
    source partition and offset of each row.  ``console_rows`` > 0 prints that
    many rows of each committed batch, beside the table.  ``crash_before_commit``
    is a test hook that stops the job after a batch's data is written and
    before it is committed.
    """
    columns = (["topic_partition", "topic_offset"] if keep_position else []) + list(READING_COLUMNS)
    table = landing_table(spark, cfg, columns)
    checkpoint = cfg.checkpoint(TABLE_JOB)
    quarantine = f"{cfg.checkpoint_root.rstrip('/')}/quarantine/{TABLE_JOB}"
    table.create()

    identity: dict[str, str] = {}

    def each(batch: DataFrame, batch_id: int) -> None:
        if "stream_id" not in identity:
            claim_checkpoint(spark, checkpoint, table)
            identity["stream_id"] = checkpoint_stream_id(spark, checkpoint)
        stream_id = identity["stream_id"]
        batch = batch.persist()
        try:
            rows = decode_flat_messages(batch)
            version = table.append(rows, stream_id, batch_id, crash_before_commit=crash_before_commit)
            bad = batch.where(~J.is_object(J.parse(F.col("value")))).select("topic_partition", "topic_offset", "value")
            bad.write.mode("overwrite").parquet(f"{quarantine}/batch-{batch_id:012d}")
            if console_rows and version is not None:
                print(f"{cfg.table_name} version {version} (batch {batch_id})")
                rows.show(console_rows, truncate=False)
        finally:
            batch.unpersist()

    stream = read_topic_stream(spark, cfg, cfg.flat_topic, path=source_path)
    writer = stream.writeStream.queryName(TABLE_JOB).foreachBatch(each).option("checkpointLocation", checkpoint)
    return _trigger(writer, interval_seconds).start()


def await_all(spark: SparkSession, queries: list[StreamingQuery], timeout_seconds: float | None = None) -> None:
    """Wait on every query; if one fails or time runs out, stop all of them and raise."""
    try:
        for q in queries:
            if timeout_seconds is None:
                q.awaitTermination()
            elif not q.awaitTermination(timeout_seconds):
                raise TimeoutError(f"{q.name} did not finish within {timeout_seconds} s")
    except BaseException:
        for q in queries:
            if q.isActive:
                q.stop()
        raise


def run_ingest(spark: SparkSession, cfg: IngestConfig) -> list[StreamingQuery]:
    """Run both jobs continuously on their poll and commit intervals until either fails.

    They share nothing but the flat topic and the configuration.
    """
    queries = parse_job(spark, cfg, interval_seconds=cfg.poll_seconds) + [
        table_job(spark, cfg, interval_seconds=cfg.commit_seconds)
    ]
    try:
        spark.streams.awaitAnyTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()
    return queries


def drain_ingest(
    spark: SparkSession,
    cfg: IngestConfig,
    created_at: Callable[[], Column] = F.current_timestamp,
    raw_source: str | None = None,
    timeout_seconds: float | None = None,
) -> VersionedTable:
    """Process everything retained with both jobs running at once; if either fails, both stop.

    The table job commits flat messages while the parse job still publishes
    them, and ends once it has landed all that the finished parse job left.
    """
    if not cfg.brokers:
        # The table job may look for its topic before anything is published.
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(cfg.topic_path(cfg.flat_topic))
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    ends = None if timeout_seconds is None else time.monotonic() + timeout_seconds
    started: list[StreamingQuery] = []
    try:
        started.append(table_job(spark, cfg, interval_seconds=1))
        started += parse_job(spark, cfg, created_at=created_at, source_path=raw_source)
        table, *parsing = started
        while any(q.isActive for q in parsing):
            if table.awaitTermination(0.2):
                raise RuntimeError("the table job ended before the parse job")
            if failed := next((q.exception() for q in parsing if q.exception()), None):
                raise failed
            if ends is not None and time.monotonic() > ends:
                raise TimeoutError(f"the parse job did not finish within {timeout_seconds} s")
        await_all(spark, parsing)
        table.processAllAvailable()
    finally:
        for q in started:
            if q.isActive:
                q.stop()
    return VersionedTable(spark, cfg.table_path, cfg.table_name)
