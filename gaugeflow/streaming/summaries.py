"""Streaming summaries over committed readings, the poll log and the flat topic.

Each summary is a Structured Streaming query in update mode with no
watermark, so late rows still update their window (every late reading is
kept) and the final state equals the batch answer.  Updated rows go
to a ``KeyedUpdateSink``: every micro-batch writes its own partition folder
(overwritten on a retry, so the sink is idempotent) and readers keep, per
key, the row of the newest batch.  State lives in the checkpoint, so a
restart neither loses nor double-counts rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gaugeflow.functions import jsonv as J
from gaugeflow.operators.fetch import failed
from gaugeflow.operators.readings import READING_DEDUP_SQL, reading_dedup
from gaugeflow.operators.sequences import sequence_scan
from gaugeflow.operators.series import latest_reading_per_series
from gaugeflow.schemas import TOPIC_SCHEMA
from gaugeflow.sources.topics import stream_glob
from gaugeflow.streaming.jobs import await_all

TIME = "value_datatime"
MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


class KeyedUpdateSink:
    """A keyed result table fed by update-mode micro-batches."""

    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = keys

    def write(self, updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Current rows: per key, the row written by the newest batch."""
        rows = spark.read.parquet(self.path)
        cols = [c for c in rows.columns if c != "batch"]
        payload = F.struct(*[F.col(c) for c in cols if c not in self.keys])
        latest = rows.groupBy(*self.keys).agg(F.max_by(payload, F.col("batch")).alias("_r"))
        return latest.select(*self.keys, *[F.col(f"_r.{c}").alias(c) for c in cols if c not in self.keys])


def run_update_query(
    stream: DataFrame, sink: KeyedUpdateSink, checkpoint: str, name: str, timeout_seconds: float | None = None
) -> None:
    """Drain a streaming aggregate into ``sink`` (everything available now), then stop."""
    query = (
        stream.writeStream.queryName(name)
        .outputMode("update")
        .foreachBatch(sink.write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    await_all(stream.sparkSession, [query], timeout_seconds)


def _window_cols(w: str = "window") -> list[Column]:
    return [F.col(f"{w}.start").alias("window_start"), F.col(f"{w}.end").alias("window_end")]


def hourly_counts(rows: DataFrame) -> DataFrame:
    """Rows and distinct reading ids per station and UTC hour of observation.

    The distinct ids of one station-hour are kept as a set in state; its size
    is bounded by the station's series times four readings per hour.
    """
    agg = (
        rows.where(F.col("station_reference").isNotNull() & F.col(TIME).isNotNull())
        .groupBy("station_reference", F.window(TIME, "1 hour"))
        .agg(F.count(F.lit(1)).alias("rows"), F.collect_set("value_id").alias("_ids"))
    )
    return agg.select("station_reference", *_window_cols(), "rows", F.size("_ids").cast("long").alias("readings"))


def sliding_levels(rows: DataFrame) -> DataFrame:
    """Rows and mean value per series in one-hour windows sliding every 15 minutes."""
    agg = (
        rows.where(F.col("notation").isNotNull() & F.col(TIME).isNotNull() & F.col("value").isNotNull())
        .groupBy("notation", F.window(TIME, "1 hour", "15 minutes"))
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("value").alias("mean_value"))
    )
    return agg.select("notation", *_window_cols(), "rows", "mean_value")


def first_deliveries(rows: DataFrame) -> DataFrame:
    """One row per reading id, chosen as ``reading_dedup`` chooses.

    The running minimum per id is the streaming state; a later, better
    delivery replaces the emitted row, so the result does not depend on
    arrival order.
    """
    return reading_dedup(rows).select("value_id", "station_reference", "created_at", "notation", "value", TIME)


def latest_per_series(rows: DataFrame) -> DataFrame:
    """Current reading per series; the state only moves to a newer observation."""
    return latest_reading_per_series(rows)


def fetch_health(fetches: DataFrame) -> DataFrame:
    """Attempts, failures, timeouts and mean latency per 15-minute window of request time."""
    agg = fetches.groupBy(F.window("requested_at", "15 minutes")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum(failed().cast("long")).alias("failures"),
        F.sum(F.col("http_status").isNull().cast("long")).alias("timeouts"),
        F.avg("elapsed_ms").alias("mean_elapsed_ms"),
    )
    return agg.select(*_window_cols(), "attempts", "failures", "timeouts", "mean_elapsed_ms")


def topic_throughput(messages: DataFrame) -> DataFrame:
    """Messages, UTF-8 bytes and undecodable messages per hour of arrival."""
    agg = messages.groupBy(F.window("msg_timestamp", "1 hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("bytes"),
        F.sum((~J.is_object(J.parse(F.col("value")))).cast("long")).alias("undecodable"),
    )
    return agg.select(*_window_cols(), "messages", "bytes", "undecodable")


SESSION_STATE = T.StructType(
    [
        T.StructField("starts", T.ArrayType(T.LongType())),
        T.StructField("ends", T.ArrayType(T.LongType())),
        T.StructField("attempts", T.ArrayType(T.LongType())),
        T.StructField("failures", T.ArrayType(T.LongType())),
    ]
)
SESSION_OUTPUT = T.StructType(
    [
        T.StructField("station_reference", T.StringType()),
        T.StructField("day", T.LongType()),
        T.StructField("session_start_us", T.LongType()),
        T.StructField("session_end_us", T.LongType()),
        T.StructField("attempts", T.LongType()),
        T.StructField("failures", T.LongType()),
    ]
)


def merge_sessions(sessions: list[tuple[int, int, int, int]], gap_us: int) -> list[tuple[int, int, int, int]]:
    """Merge (start, end, attempts, failures) intervals whose distance is at most ``gap_us``."""
    out: list[list[int]] = []
    for start, end, n, bad in sorted(sessions):
        if out and start - out[-1][1] <= gap_us:
            last = out[-1]
            last[1] = max(last[1], end)
            last[2] += n
            last[3] += bad
        else:
            out.append([start, end, n, bad])
    return [tuple(s) for s in out]


def station_sessions_fn(gap_us: int):
    """State function for ``applyInPandasWithState``: a station's sessions of one day, merged with new attempts.

    Emits the day's session list whenever it changes; late attempts can merge
    sessions, so the sink replaces the day's sessions wholesale.
    """

    def fn(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        sessions: list[tuple[int, int, int, int]] = []
        if state.exists:
            s = state.get
            sessions = list(zip(s[0], s[1], s[2], s[3]))
        for pdf in batches:
            sessions.extend((int(t), int(t), 1, int(b)) for t, b in zip(pdf["t_us"], pdf["failed"]))
        merged = merge_sessions(sessions, gap_us)
        state.update(tuple(list(col) for col in zip(*merged)) if merged else ([], [], [], []))
        yield pd.DataFrame(
            {
                "station_reference": [key[0]] * len(merged),
                "day": [key[1]] * len(merged),
                "session_start_us": [m[0] for m in merged],
                "session_end_us": [m[1] for m in merged],
                "attempts": [m[2] for m in merged],
                "failures": [m[3] for m in merged],
            }
        )

    return fn


def station_sessions(fetches: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Polling sessions per station and day as a stateful stream; ``read_sessions`` joins them over midnight.

    State and updates stay as small as a day's sessions, however long or busy a station's history is.
    """
    attempts = fetches.where(F.col("station_reference").isNotNull()).select(
        "station_reference",
        F.floor(F.unix_micros("requested_at") / F.lit(MICROS_PER_DAY)).alias("day"),
        F.unix_micros("requested_at").alias("t_us"),
        failed().cast("long").alias("failed"),
    )
    return attempts.groupBy("station_reference", "day").applyInPandasWithState(
        station_sessions_fn(int(gap_minutes * 60_000_000)),
        SESSION_OUTPUT,
        SESSION_STATE,
        "update",
        GroupStateTimeout.NoTimeout,
    )


def read_sessions(spark: SparkSession, path: str, gap_minutes: float = 30.0) -> DataFrame:
    """Current sessions: each station and day's newest list, joined where less than the gap lies between days."""
    rows = spark.read.parquet(path)
    newest = rows.groupBy("station_reference", "day").agg(F.max("batch").alias("batch"))
    span = F.struct(F.col("session_start_us").alias("start"), F.col("session_end_us").alias("end"))
    parts = rows.join(newest, ["station_reference", "day", "batch"]).withColumn("span", span)
    linked = sequence_scan(
        parts,
        ["station_reference"],
        "session_start_us",
        ["span"],
        F.floor(F.col("day") / F.lit(30)),
        start=lambda before, now: before.isNull() | (now["start"] - before["end"] > F.lit(int(gap_minutes * 60_000_000))),
        start_on="span",
    )
    return linked.groupBy("station_reference", "run_id").agg(
        F.timestamp_micros(F.min("session_start_us")).alias("session_start"),
        F.timestamp_micros(F.max("session_end_us")).alias("session_end"),
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
    ).drop("run_id")


def topic_stream(spark: SparkSession, path: str) -> DataFrame:
    """Retained topic records in a folder or file, as a stream from the start."""
    return spark.readStream.schema(TOPIC_SCHEMA).parquet(stream_glob(path))


def fetch_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.readStream.schema(schema).parquet(stream_glob(path))



COMMITTED = """
committed AS (
  SELECT r.* FROM landed_readings r
  WHERE EXISTS (SELECT 1 FROM commit_log c WHERE c.table_name = r.table_name AND c.version = r.version))
"""

HOURLY_COUNTS_SQL = f"""
WITH {COMMITTED}
SELECT station_reference, date_trunc('hour', value_datatime) AS window_start,
       date_trunc('hour', value_datatime) + INTERVAL 1 HOUR AS window_end,
       count(*) AS rows, count(DISTINCT value_id) AS readings
FROM committed WHERE station_reference IS NOT NULL AND value_datatime IS NOT NULL GROUP BY ALL
"""

SLIDING_LEVELS_SQL = f"""
WITH {COMMITTED},
w AS (SELECT notation, value, make_timestamptz((epoch_us(value_datatime) // 900000000 - k) * 900000000) AS s
      FROM committed, range(0, 4) t(k)
      WHERE notation IS NOT NULL AND value_datatime IS NOT NULL AND value IS NOT NULL)
SELECT notation, s AS window_start, s + INTERVAL 1 HOUR AS window_end, count(*) AS rows, avg(value) AS mean_value
FROM w GROUP BY ALL
"""

THRESHOLD_ALERTS_SQL = f"""
WITH {COMMITTED}
SELECT table_name, version, notation, value_id, value, value_datatime FROM committed WHERE value > 5
"""

FETCH_HEALTH_SQL = """
SELECT make_timestamptz(epoch_us(requested_at) // 900000000 * 900000000) AS window_start,
       make_timestamptz(epoch_us(requested_at) // 900000000 * 900000000 + 900000000) AS window_end,
       count(*) AS attempts,
       sum(CASE WHEN http_status IS NULL OR http_status <> 200 OR error IS NOT NULL THEN 1 ELSE 0 END) AS failures,
       sum(CASE WHEN http_status IS NULL THEN 1 ELSE 0 END) AS timeouts, avg(elapsed_ms) AS mean_elapsed_ms
FROM fetch_results GROUP BY ALL
"""

STATION_SESSIONS_SQL = """
WITH a AS (SELECT station_reference, requested_at,
             CASE WHEN http_status IS NULL OR http_status <> 200 OR error IS NOT NULL THEN 1 ELSE 0 END AS bad,
             CASE WHEN lag(requested_at) OVER w IS NULL
                    OR epoch_us(requested_at) - epoch_us(lag(requested_at) OVER w) > 1800000000 THEN 1 ELSE 0 END AS st
           FROM fetch_results WHERE station_reference IS NOT NULL
           WINDOW w AS (PARTITION BY station_reference ORDER BY requested_at)),
s AS (SELECT *, sum(st) OVER (PARTITION BY station_reference ORDER BY requested_at
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM a)
SELECT station_reference, min(requested_at) AS session_start, max(requested_at) AS session_end,
       count(*) AS attempts, sum(bad) AS failures
FROM s GROUP BY station_reference, sid
"""

TOPIC_THROUGHPUT_SQL = """
SELECT date_trunc('hour', msg_timestamp) AS window_start, date_trunc('hour', msg_timestamp) + INTERVAL 1 HOUR
         AS window_end, count(*) AS messages, coalesce(sum(octet_length(encode(value))), 0) AS bytes,
       sum(CASE WHEN value IS NULL OR NOT coalesce(json_valid(value), false) THEN 1
                WHEN json_type(value::JSON) <> 'OBJECT' THEN 1 ELSE 0 END) AS undecodable
FROM flat_messages GROUP BY ALL
"""

FIRST_DELIVERIES_SQL = (
    "SELECT value_id, station_reference, created_at, notation, value, value_datatime FROM ("
    + READING_DEDUP_SQL
    + ") d"
)
