"""Topic-level jobs: offset holes, the debug tail, JSON structure profile and throughput."""

from __future__ import annotations

import json
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeflow.functions import jsonv as J
from gaugeflow.functions.timefmt import MICROS_PER_HOUR, truncate_micros
from gaugeflow.operators.sequences import sequence_scan

# Offsets are bucketed in blocks of this many for the skew-safe neighbour scan.
OFFSET_BLOCK = 1 << 20
# Paths a task counts before it hands them on.
MOST_PATHS = 100_000


def topic_offset_gaps(topics: dict[str, DataFrame]) -> DataFrame:
    """Holes between neighbouring present offsets of every topic partition."""
    offsets = None
    for name, df in topics.items():
        part = df.select(F.lit(name).alias("topic"), "topic_partition", "topic_offset")
        offsets = part if offsets is None else offsets.unionByName(part)
    present = offsets.distinct()
    linked = sequence_scan(
        present, ["topic", "topic_partition"], "topic_offset", [], F.floor(F.col("topic_offset") / OFFSET_BLOCK)
    )
    return linked.where(F.col("topic_offset") - F.col("prev_topic_offset") > 1).select(
        "topic",
        "topic_partition",
        (F.col("prev_topic_offset") + 1).alias("first_missing"),
        (F.col("topic_offset") - 1).alias("last_missing"),
        (F.col("topic_offset") - F.col("prev_topic_offset") - 1).alias("missing"),
    )


def topic_tail(messages: DataFrame, subscribed_at: Column) -> DataFrame:
    """Messages after a subscription at ``subscribed_at``.

    Per partition, the last offset published at or before the subscription is
    the start; every later offset is returned whatever its own timestamp.
    The per-partition starts are one row per partition.
    """
    start = messages.groupBy("topic_partition").agg(
        F.coalesce(F.max(F.when(F.col("msg_timestamp") <= subscribed_at, F.col("topic_offset"))), F.lit(-1)).alias(
            "_start"
        )
    )
    return (
        messages.join(start, "topic_partition")
        .where(F.col("topic_offset") > F.col("_start"))
        .select("topic_partition", "topic_offset", "msg_timestamp", "value")
    )


class Members(list):
    """Key and value pairs of a JSON object, repeated keys included."""


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


#: Integers are only told apart from decimals, so their digits (however many) aren't converted.
_HOOKS = {"object_pairs_hook": Members, "parse_int": lambda digits: 0, "parse_constant": _no_number}


def json_paths(text: str | None) -> list[tuple[str, str, int]]:
    """(path, JSON type, occurrences) for every value in one JSON document.

    The root is ``$``, object members append ``.key``, array elements ``[*]``.
    Text that is not JSON, or is nested too deeply to be read, gives one ``unparseable`` entry at ``$``.
    """
    try:
        doc = json.loads(text, **_HOOKS) if text is not None else None
    except (ValueError, RecursionError):
        doc = None
    if text is None or (doc is None and text.strip() != "null"):
        return [("$", "unparseable", 1)]
    seen: Counter = Counter()
    stack = [("$", doc)]
    while stack:
        where, node = stack.pop()
        if isinstance(node, Members):
            kind = "object"
            # Half of a surrogate pair can't be written as UTF-8, so it is shown escaped.
            stack.extend((f"{where}.{k.encode('utf-8', 'backslashreplace').decode()}", x) for k, x in node)
        elif isinstance(node, list):
            kind = "array"
            stack.extend((f"{where}[*]", x) for x in node)
        elif isinstance(node, str):
            kind = "string"
        elif isinstance(node, bool):
            kind = "boolean"
        elif node is None:
            kind = "null"
        elif isinstance(node, int):
            kind = "integer"
        else:
            kind = "decimal"
        seen[(where, kind)] += 1
    return [(p, k, n) for (p, k), n in seen.items()]


PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("json_type", T.StringType()),
        T.StructField("messages", T.LongType()),
        T.StructField("occurrences", T.LongType()),
    ]
)


def _profile_partition(batches):
    """Walk every message of a partition and emit its (topic, path, type) partial counts.

    Counting inside the task is the map-side half of the aggregate.  Where keys
    are ids, paths never stop growing, so a task hands on what it has counted
    whenever it holds ``MOST_PATHS`` of them.
    """
    counts: dict[tuple[str, str, str], list[int]] = {}

    def partial() -> pd.DataFrame:
        rows = [(*key, *n) for key, n in counts.items()]
        counts.clear()
        return pd.DataFrame(rows, columns=PROFILE_SCHEMA.names)

    for batch in batches:
        for topic, text in zip(batch["topic"], batch["value"]):
            for where, kind, n in json_paths(text):
                found = counts.setdefault((topic, where, kind), [0, 0])
                found[0] += 1
                found[1] += n
            if len(counts) >= MOST_PATHS:
                yield partial()
    if counts:
        yield partial()


def topic_key_profile(topics: dict[str, DataFrame]) -> DataFrame:
    """Per topic, JSON path and type: messages holding such a value and total occurrences.

    Each message is walked once by a small Python function over Arrow
    batches, which also pre-aggregates its partition; Spark sums the partial
    counts across partitions.
    """
    texts = None
    for name, df in topics.items():
        part = df.select(F.lit(name).alias("topic"), "value")
        texts = part if texts is None else texts.unionByName(part)
    partial = texts.mapInPandas(_profile_partition, PROFILE_SCHEMA)
    return partial.groupBy("topic", "path", "json_type").agg(
        F.sum("messages").alias("messages"), F.sum("occurrences").alias("occurrences")
    )


def topic_throughput(messages: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: messages, UTF-8 bytes and messages that are not JSON objects."""
    start = truncate_micros("msg_timestamp", MICROS_PER_HOUR)
    return (
        messages.groupBy(start.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("bytes"),
            F.sum((~J.is_object(J.parse(F.col("value")))).cast("long")).alias("undecodable"),
        )
        .select(
            "window_start",
            (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
            "messages",
            "bytes",
            "undecodable",
        )
    )


TOPIC_OFFSET_GAPS_SQL = """
WITH o AS (
  SELECT DISTINCT 'raw_messages' AS topic, topic_partition, topic_offset FROM raw_messages UNION
  SELECT DISTINCT 'flat_messages', topic_partition, topic_offset FROM flat_messages UNION
  SELECT DISTINCT 'test_messages', topic_partition, topic_offset FROM test_messages),
l AS (SELECT topic, topic_partition, lag(topic_offset) OVER (PARTITION BY topic, topic_partition
        ORDER BY topic_offset) AS a, topic_offset AS b FROM o)
SELECT topic, topic_partition, a + 1 AS first_missing, b - 1 AS last_missing, b - a - 1 AS missing
FROM l WHERE b - a > 1
"""

FLAT_TOPIC_TAIL_SQL = """
WITH e AS (SELECT topic_partition,
             coalesce(max(CASE WHEN msg_timestamp <= TIMESTAMPTZ '2024-05-15 00:00:00+00' THEN topic_offset END), -1)
               AS e
           FROM flat_messages GROUP BY topic_partition)
SELECT f.topic_partition, f.topic_offset, f.msg_timestamp, f.value
FROM flat_messages f JOIN e USING (topic_partition) WHERE f.topic_offset > e.e
"""
