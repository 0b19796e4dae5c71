"""Schemas shared by the jobs: the reading record, topic messages and the commit log."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten columns of a reading, in stored order.  ``value_datatime`` keeps the
# spelling used by the flat topic and the landed tables.
READING_COLUMNS = [
    "station_reference",
    "river_name",
    "created_at",
    "notation",
    "parameter_name",
    "qualifier",
    "value_id",
    "value",
    "value_datatime",
    "unitname",
]

READING_SCHEMA = T.StructType(
    [
        T.StructField("station_reference", T.StringType()),
        T.StructField("river_name", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("notation", T.StringType()),
        T.StructField("parameter_name", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value_id", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("value_datatime", T.TimestampType()),
        T.StructField("unitname", T.StringType()),
    ]
)

TIMESTAMP_COLUMNS = ("created_at", "value_datatime")
TEXT_COLUMNS = tuple(c for c in READING_COLUMNS if c not in TIMESTAMP_COLUMNS and c != "value")

# A landed table row: which table, which commit wrote it, then the reading.
LANDED_COLUMNS = ["table_name", "version"] + READING_COLUMNS

# Topic messages as stored by a topic reader: partition, offset, producer time, key and text value.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
        T.StructField("msg_timestamp", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("value", T.StringType()),
    ]
)

COMMIT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("commit_ms", T.LongType()),
        T.StructField("operation", T.StringType()),
        T.StructField("stream_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

# Rows a commit added, counted while they were written; logs of other writers may lack it.
ROWS_ADDED = T.StructField("rows_added", T.LongType())

LANDED_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("version", T.LongType())] + READING_SCHEMA.fields
)

# Source position a landed row may keep: the flat message it was decoded from.
POSITION_FIELDS = [T.StructField("topic_partition", T.IntegerType()), T.StructField("topic_offset", T.LongType())]
