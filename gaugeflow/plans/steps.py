"""Jobs for each building block of the ingest, one at a time.

These run the individual steps the end-to-end jobs are made of (fetching,
topic reads and writes, the parse steps, table reads, JSON and timestamp
functions) over the whole tables, so each step can be checked and timed on
its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeflow.config import IngestConfig
from gaugeflow.functions import jsonv as J
from gaugeflow.functions.timefmt import epoch_millis_to_second, epoch_millis_to_timestamp, timestamp_literal
from gaugeflow.operators import documents, labels, messages
from gaugeflow.operators import topics as topics_ops
from gaugeflow.operators.history import distinct_commits
from gaugeflow.operators.snapshot import committed
from gaugeflow.schemas import READING_COLUMNS
from gaugeflow.session import new_work_dir, use_job_settings
from gaugeflow.sources import tables
from gaugeflow.sources.http import FETCH_SCHEMA, poll_once, poll_stream as start_poll_stream
from gaugeflow.sources.topics import publish, publish_records, publish_stream, read_topic, read_topic_stream, tail_topic
from gaugeflow.streaming.feed import drained_feed
from gaugeflow.streaming.jobs import await_all, table_job
from gaugeflow.streaming.tables import VersionedTable

DEFAULT_STAMP = "2024-06-02T00:00:00Z"


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    use_job_settings(spark)
    return tables.read_table(spark, base, name)


def _drain_to_files(stream: DataFrame, work: str, name: str) -> str:
    """Run a stateless stream to the end of its input into Parquet files; return the folder."""
    out = f"{work}/out"
    query = (
        stream.writeStream.queryName(name)
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    await_all(stream.sparkSession, [query])
    return out


# Fetching


def http_fetch_json(spark: SparkSession, base: str, timeout: float = 10.0) -> DataFrame:
    """GET every registered station's document once, from executors: status, error, latency and JSON body."""
    use_job_settings(spark)
    return poll_once(tables.stations(spark, base), max(1, spark.sparkContext.defaultParallelism), timeout)


def poll_stream(spark: SparkSession, base: str, ticks: int = 2, interval_seconds: int = 1) -> DataFrame:
    """Run the polling stream for exactly ``ticks`` polls and return every attempt it logged."""
    use_job_settings(spark)
    work = new_work_dir(spark, "poll_stream")
    cfg = IngestConfig.under(work)
    attempts = f"{work}/attempts"
    query = start_poll_stream(
        spark, f"{base}/gauge_stations.parquet", cfg, max(1, spark.sparkContext.defaultParallelism),
        timeout=10.0, attempts_path=attempts, interval_seconds=interval_seconds, polls=ticks,
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    schema = T.StructType(FETCH_SCHEMA.fields + [T.StructField("batch", T.IntegerType())])
    return spark.read.schema(schema).parquet(attempts).drop("body")


# Topics


def topic_publish_documents(spark: SparkSession, base: str) -> DataFrame:
    """Publish every retained raw document unchanged to a topic and read the messages back."""
    cfg = IngestConfig.under(new_work_dir(spark, "topic_publish_documents"))
    publish(_read(spark, base, "raw_messages").select("value"), cfg, cfg.raw_topic)
    return read_topic(spark, cfg, cfg.raw_topic).select("value")


def topic_scan_earliest(spark: SparkSession, base: str) -> DataFrame:
    """Stream the raw topic from its earliest record as UTF-8 text, dropping key and metadata."""
    use_job_settings(spark)
    work = new_work_dir(spark, "topic_scan_earliest")
    cfg = IngestConfig.under(work)
    stream = read_topic_stream(spark, cfg, cfg.raw_topic, path=f"{base}/raw_messages.parquet").select("value")
    return spark.read.parquet(_drain_to_files(stream, work, "topic_scan_earliest"))


def topic_publish_rows(spark: SparkSession, base: str, created_at: str = DEFAULT_STAMP) -> DataFrame:
    """Stream flattened readings to the flat topic, one JSON message per row, and read them back with the document and measure they come from."""
    use_job_settings(spark)
    work = new_work_dir(spark, "topic_publish_rows")
    cfg = IngestConfig.under(work)
    stream = read_topic_stream(spark, cfg, cfg.raw_topic, path=f"{base}/raw_messages.parquet")
    place = ["source_partition", "source_offset", "measure_index"]
    flat = documents.flatten_documents(stream, timestamp_literal(created_at)).select(*place, messages.encode_reading().alias("value"))
    query = publish_stream(flat, cfg, cfg.flat_topic, "topic_publish_rows", f"{work}/checkpoint")
    await_all(spark, [query.trigger(availableNow=True).start()])
    return spark.read.parquet(cfg.topic_path(cfg.flat_topic)).select(*place, "value")


def topic_scan_typed(spark: SparkSession, base: str) -> DataFrame:
    """Stream the flat topic from its start as typed readings, decoded by key name."""
    use_job_settings(spark)
    work = new_work_dir(spark, "topic_scan_typed")
    cfg = IngestConfig.under(work)
    stream = read_topic_stream(spark, cfg, cfg.flat_topic, path=f"{base}/flat_messages.parquet")
    return spark.read.parquet(_drain_to_files(messages.decode_flat_messages(stream), work, "topic_scan_typed"))


def json_parse_dynamic(spark: SparkSession, base: str) -> DataFrame:
    """Parse every topic message with no schema: its top-level JSON type and member count."""
    out = None
    for name in ("raw_messages", "flat_messages", "test_messages"):
        parsed = tables.spread(_read(spark, base, name)).select(
            F.lit(name).alias("topic"), "topic_partition", "topic_offset", J.parse(F.col("value")).alias("_v")
        )
        part = parsed.select(
            "topic",
            "topic_partition",
            "topic_offset",
            F.coalesce(J.json_type(F.col("_v")), F.lit("unparseable")).alias("json_type"),
            F.size(J.as_map(F.col("_v"))).alias("members"),
        )
        out = part if out is None else out.unionByName(part)
    return out


# Parse steps


def station_parse(spark: SparkSession, base: str, created_at: str = DEFAULT_STAMP) -> DataFrame:
    return documents.station_parse(tables.spread(_read(spark, base, "raw_messages")), timestamp_literal(created_at))


def ingest_timestamp(spark: SparkSession, base: str) -> DataFrame:
    """Valid documents stamped with the processing time, one value per run."""
    return documents.station_parse(tables.spread(_read(spark, base, "raw_messages")), F.current_timestamp())


def measures_explode(spark: SparkSession, base: str) -> DataFrame:
    return documents.measures_explode(tables.spread(_read(spark, base, "raw_messages")))


def coerce_text(spark: SparkSession, base: str) -> DataFrame:
    """Every key of every flat message as text, read the way a tree model's ``asText`` reads it."""
    members = messages.json_objects(tables.spread(_read(spark, base, "flat_messages"))).withColumn("_text", messages.written_fields())
    m = F.col("_m")
    entries = F.array(
        *[F.struct(F.lit(k).alias("field"), J.json_type(m[k]).alias("json_type"), J.coerce_text(m[k], F.col("_text")[k]).alias("text"))
          for k in READING_COLUMNS]
    )
    return members.select("topic_partition", "topic_offset", F.explode(entries).alias("_e")).select(
        "topic_partition", "topic_offset", "_e.field", "_e.json_type", "_e.text"
    )


def coerce_double(spark: SparkSession, base: str) -> DataFrame:
    """Every flat message's ``value`` as double: the tree-model coercion and the default decode side by side."""
    members = messages.json_objects(tables.spread(_read(spark, base, "flat_messages")))
    v = F.col("_m")["value"]
    return members.select(
        "topic_partition",
        "topic_offset",
        J.json_type(v).alias("json_type"),
        J.coerce_double(v).alias("coerced"),
        J.lenient_double(v).alias("decoded"),
    )


def json_encode_nested(spark: SparkSession, base: str) -> DataFrame:
    """Decode the labelled generator topic and encode each message again as nested JSON."""
    parsed = labels.test_message_parse(_read(spark, base, "test_messages"))
    return parsed.select(
        "topic_partition",
        "topic_offset",
        labels.encode_test_message(F.col("random_value"), F.col("sent_at"), F.col("value_status")).alias("value"),
    )


# Tables


def table_append(spark: SparkSession, base: str, console_rows: int = 0) -> DataFrame:
    """Stream the flat topic into a new versioned table and read its committed rows back."""
    use_job_settings(spark)
    cfg = IngestConfig.under(new_work_dir(spark, "table_append"))
    await_all(spark, [table_job(spark, cfg, source_path=f"{base}/flat_messages.parquet", console_rows=console_rows)])
    return VersionedTable(spark, cfg.table_path, cfg.table_name).snapshot().select(*READING_COLUMNS)


def stream_tee(spark: SparkSession, base: str) -> DataFrame:
    """The table job showing each committed batch on the console as it lands in the table."""
    return table_append(spark, base, console_rows=5)


def stream_keep_late_rows(spark: SparkSession, base: str) -> DataFrame:
    """Stream committed readings with no watermark: late, out-of-order and repeated rows all reach the sink."""
    use_job_settings(spark)
    work = new_work_dir(spark, "stream_keep_late_rows")
    stream = drained_feed(spark, lambda: tables.landed_readings(spark, base), f"{base}/commit_log.parquet", work)
    return spark.read.parquet(_drain_to_files(stream, work, "stream_keep_late_rows"))


def table_version(spark: SparkSession, base: str) -> DataFrame:
    """Current version of each landed table: its greatest committed version."""
    return _read(spark, base, "commit_log").groupBy("table_name").agg(F.max("version").alias("version"))


def table_last_commit(spark: SparkSession, base: str) -> DataFrame:
    """Time of each landed table's newest commit."""
    log = _read(spark, base, "commit_log")
    newest = log.groupBy("table_name").agg(F.max_by("commit_ms", "version").alias("commit_ms"))
    return newest.select(
        "table_name",
        epoch_millis_to_timestamp("commit_ms").alias("last_commit"),
        epoch_millis_to_second("commit_ms").alias("last_commit_second"),
    )


def table_shape(spark: SparkSession, base: str) -> DataFrame:
    """Rows and columns of each landed table's committed snapshot."""
    rows = committed(_read(spark, base, "landed_readings"), tables.commit_log(spark, base))
    counts = rows.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))
    names = distinct_commits(tables.commit_log(spark, base)).select("table_name").distinct()
    return names.join(counts, "table_name", "left").select(
        "table_name", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), F.lit(len(READING_COLUMNS)).alias("columns")
    )


def commit_times(spark: SparkSession, base: str) -> DataFrame:
    """Every commit with its epoch milliseconds as an instant and cut to the whole second."""
    log = _read(spark, base, "commit_log")
    return log.select(
        "table_name",
        "version",
        "commit_ms",
        epoch_millis_to_timestamp("commit_ms").alias("commit_time"),
        epoch_millis_to_second("commit_ms").alias("commit_second"),
    )


def topic_scan_latest(spark: SparkSession, base: str, subscribed_at: str = "2024-05-15T00:00:00Z") -> DataFrame:
    """Follow the flat topic from a subscription on: later messages with their metadata, text and decoded reading.

    The retained messages are published in two parts, as they were sent before and after ``subscribed_at``,
    with the subscription in between.  ``reading`` is the message decoded by key name (null when the value is
    not a JSON object), which is what a debug consumer prints.
    """
    retained = _read(spark, base, "flat_messages")
    later = topics_ops.topic_tail(retained, timestamp_literal(subscribed_at)).withColumn("msg_key", F.lit(None).cast("binary"))
    key = ["topic_partition", "topic_offset"]
    work = new_work_dir(spark, "topic_scan_latest")
    cfg = IngestConfig.under(work)

    def tail(stream: DataFrame):
        members = stream.select("topic_partition", "topic_offset", "msg_timestamp", "value", J.as_map(J.parse("value")).alias("_m"))
        reading = F.when(F.col("_m").isNotNull(), F.struct(*messages.decode_reading(F.col("_m"))))
        heard = members.select("topic_partition", "topic_offset", "msg_timestamp", "value", reading.alias("reading"))
        return heard.writeStream.queryName("topic_scan_latest").format("parquet").option("path", f"{work}/heard")

    publish_records(retained.join(later, key, "left_anti"), cfg, cfg.flat_topic)
    tail_topic(spark, cfg, cfg.flat_topic, f"{work}/checkpoint", tail)
    publish_records(later, cfg, cfg.flat_topic)
    await_all(spark, [tail_topic(spark, cfg, cfg.flat_topic, f"{work}/checkpoint", tail).trigger(availableNow=True).start()])
    return spark.read.parquet(f"{work}/heard")
