"""Topic readers and writers, for Kafka or for Parquet topic folders.

Both forms yield the same columns: ``topic_partition``, ``topic_offset``,
``msg_timestamp``, ``msg_key`` and ``value`` (UTF-8 text).  Readers start from
the earliest retained message unless told otherwise.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugeflow.config import IngestConfig
from gaugeflow.schemas import TOPIC_SCHEMA


def stream_glob(path: str) -> str:
    """A path pattern the file stream source accepts for a folder or for a single file."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("msg_timestamp"),
        F.col("key").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def read_topic(spark: SparkSession, cfg: IngestConfig, topic: str) -> DataFrame:
    """Every retained message of ``topic`` as a batch DataFrame."""
    if cfg.brokers:
        raw = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", cfg.brokers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .load()
        )
        return _from_kafka(raw)
    return spark.read.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true").parquet(cfg.topic_path(topic))


def read_topic_stream(
    spark: SparkSession, cfg: IngestConfig, topic: str, path: str | None = None, starting: str = "earliest"
) -> DataFrame:
    """``topic`` as a stream from ``starting`` (``earliest`` or ``latest``).

    ``path`` overrides the offline topic folder, for reading retained topic
    records kept elsewhere.  ``failOnDataLoss`` stays on so that messages lost
    to retention are reported rather than skipped.
    """
    if cfg.brokers and path is None:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", cfg.brokers)
            .option("subscribe", topic)
            .option("startingOffsets", starting)
            .option("failOnDataLoss", "true")
        )
        if cfg.max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", cfg.max_offsets_per_trigger)
        # Split each topic partition's offset range so a topic with few
        # partitions still keeps every core busy.
        reader = reader.option("minPartitions", spark.sparkContext.defaultParallelism)
        return _from_kafka(reader.load())
    if starting != "earliest":
        raise ValueError("a topic folder is read from its start; tail_topic follows it from now on")
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if cfg.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", cfg.max_files_per_trigger)
    if path:
        return reader.parquet(stream_glob(path))
    return reader.option("recursiveFileLookup", "true").parquet(cfg.topic_path(topic))


def tail_topic(
    spark: SparkSession, cfg: IngestConfig, topic: str, checkpoint: str, write: Callable[[DataFrame], DataStreamWriter]
) -> DataStreamWriter:
    """Subscribe to ``topic`` from now on; returns the writer to start, which gets only what arrives later.

    ``write`` makes a writer (its transformations and sink) from the stream of messages.  The first call for a
    ``checkpoint`` subscribes: the position the topic has then is kept there, and a restarted query goes on
    from where it stopped.  Kafka's source keeps it when the query first starts.  For a topic folder, a first run records
    all present files as read; its filter lets nothing through, so they aren't opened.
    """
    if cfg.brokers:
        return write(read_topic_stream(spark, cfg, topic, starting="latest")).option("checkpointLocation", checkpoint)
    stream = read_topic_stream(spark, cfg, topic)
    subscribed = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{checkpoint.rstrip('/')}/commits/0")
    if not subscribed.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(subscribed):
        present = write(stream.where(F.lit(False))).option("checkpointLocation", checkpoint)
        present.trigger(availableNow=True).start().awaitTermination()
    return write(stream).option("checkpointLocation", checkpoint)


def as_topic_records(values: DataFrame) -> DataFrame:
    """Text values (column ``value``) as unkeyed records for a topic folder.

    A folder has no broker, so the records have no partition or offset.  Further columns are kept beside them.
    """
    others = [c for c in values.columns if c not in TOPIC_SCHEMA.fieldNames()]
    return values.select(
        F.lit(None).cast("int").alias("topic_partition"),
        F.lit(None).cast("long").alias("topic_offset"),
        F.current_timestamp().alias("msg_timestamp"),
        F.lit(None).cast("binary").alias("msg_key"),
        "value",
        *others,
    )


def publish_records(records: DataFrame, cfg: IngestConfig, topic: str) -> None:
    """Add retained topic records, with the positions and times they have, to a topic folder."""
    records.select(*TOPIC_SCHEMA.fieldNames()).write.mode("append").parquet(cfg.topic_path(topic))


def publish(values: DataFrame, cfg: IngestConfig, topic: str, batch: str | None = None) -> None:
    """Publish a batch of text messages (column ``value``) to ``topic`` as unkeyed UTF-8 records.

    Like a producer, this is at-least-once: a retried publish appends again.  In a topic folder a named
    ``batch`` appears at once, through a rename, and is left out if it is there already.
    A topic folder written this way must not also be a streaming sink's
    output folder, whose metadata log would hide these files.
    """
    if cfg.brokers:
        (
            values.select(F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", cfg.brokers)
            .option("topic", topic)
            .save()
        )
        return
    if batch is None:
        as_topic_records(values).write.mode("append").parquet(cfg.topic_path(topic))
        return
    context = values.sparkSession.sparkContext
    target, staged = (context._jvm.org.apache.hadoop.fs.Path(p) for p in (f"{cfg.topic_path(topic)}/{batch}", f"{cfg.checkpoint_root}/staged/{uuid.uuid4().hex}"))
    files = target.getFileSystem(context._jsc.hadoopConfiguration())
    if files.exists(target):
        return
    as_topic_records(values).write.parquet(staged.toString())
    files.mkdirs(target.getParent())
    if not files.rename(staged, target):
        raise OSError(f"could not move {staged} to {target}")


def publish_stream(values: DataFrame, cfg: IngestConfig, topic: str, name: str, checkpoint: str) -> DataStreamWriter:
    """A streaming writer that publishes text messages (column ``value``) to ``topic``.

    Kafka's sink is at-least-once; a topic folder is written by the file sink, whose metadata log
    makes each micro-batch appear exactly once, and also keeps further columns of ``values``.
    """
    if cfg.brokers:
        writer = (
            values.select(F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"))
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", cfg.brokers)
            .option("topic", topic)
        )
    else:
        writer = as_topic_records(values).writeStream.format("parquet").option("path", cfg.topic_path(topic))
    return writer.queryName(name).option("checkpointLocation", checkpoint)
