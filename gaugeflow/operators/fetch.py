"""Poll health: failures, latency and reconciliation with the raw topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.timefmt import utc_day
from gaugeflow.operators.documents import checked_documents
from gaugeflow.operators.sequences import sequence_scan


def failed(fetches_status="http_status", error="error"):
    """A poll failed: no response, a status other than 200, or an error."""
    return F.col(fetches_status).isNull() | (F.col(fetches_status) != 200) | F.col(error).isNotNull()


def succeeded():
    return (F.col("http_status") == 200) & F.col("error").isNull()


def fetch_error_rates(fetches: DataFrame) -> DataFrame:
    """Per station and UTC day: attempts, failures, timeouts and the failure rate."""
    return (
        fetches.groupBy("station_reference", utc_day("requested_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.sum(failed().cast("long")).alias("failures"),
            F.sum(F.col("http_status").isNull().cast("long")).alias("timeouts"),
        )
        .withColumn("failure_rate", F.col("failures") / F.col("attempts"))
    )


def nearest_rank_percentiles(
    rows: DataFrame, group: list[str], value: str, percents: dict[str, int], count_name: str
) -> DataFrame:
    """Exact nearest-rank percentiles: the value at position ceil(p/100 * n) in ascending order.

    Rows are first counted per (group, value).  For integer latencies that
    histogram is bounded by the value range, not the row count, so the
    running sum runs over a small table even when one group holds most rows.
    Ranks are compared in integer arithmetic (100 * cum >= p * n).
    """
    hist = rows.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_k"))
    upto = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*group)
    hist = hist.withColumn("_cum", F.sum("_k").over(upto)).withColumn("_n", F.sum("_k").over(whole))
    aggs = [F.first("_n").alias(count_name)]
    for name, p in percents.items():
        aggs.append(F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * p, F.col(value))).alias(name))
    aggs.append(F.max(value).alias("_max"))
    return hist.groupBy(*group).agg(*aggs)


def fetch_latency_daily(fetches: DataFrame) -> DataFrame:
    """Per UTC day of successful polls: count, exact p50/p95/p99 and max of ``elapsed_ms``."""
    ok = fetches.where(succeeded()).select(utc_day("requested_at").alias("day"), "elapsed_ms")
    out = nearest_rank_percentiles(ok, ["day"], "elapsed_ms", {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}, "fetches")
    return out.select("day", F.col("fetches").cast("long"), "p50_ms", "p95_ms", "p99_ms", F.col("_max").alias("max_ms"))


def station_ingest_funnel(fetches: DataFrame, messages: DataFrame) -> DataFrame:
    """Per station and UTC day, how far polls get: made, answered, published, valid, and the readings they yield.

    Each message is checked once; copies of a message count once, and only
    through the polls that refer to it.
    """
    checked = checked_documents(messages).select(
        F.col("topic_partition").alias("raw_partition"),
        F.col("topic_offset").alias("raw_offset"),
        F.when(F.col("reason").isNull(), F.coalesce(F.greatest(F.size("measures"), F.lit(0)), F.lit(0))).alias("_measures"),
    )
    found = checked.groupBy("raw_partition", "raw_offset").agg(F.max("_measures").alias("_measures"), F.lit(True).alias("_found"))
    answered = F.col("http_status").isNotNull()
    published = answered & F.col("_found").isNotNull()
    valid = published & F.col("_measures").isNotNull()
    return (
        fetches.join(found, ["raw_partition", "raw_offset"], "left")
        .groupBy("station_reference", utc_day("requested_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("polls"),
            F.count_if(answered).alias("answered"),
            F.count_if(published).alias("published"),
            F.count_if(valid).alias("valid"),
            F.coalesce(F.sum(F.when(valid, F.col("_measures"))), F.lit(0)).cast("long").alias("readings"),
        )
    )


def fetch_publish_reconcile(fetches: DataFrame, messages: DataFrame) -> DataFrame:
    """Findings between polls and the raw topic.

    ``missing_message``: a poll recorded a publish position with no message;
    ``not_published``: a successful poll never published;
    ``unreferenced_message``: a message no poll accounts for.
    """
    pos = messages.select("topic_partition", "topic_offset").distinct()
    refs = fetches.where(F.col("raw_offset").isNotNull()).select(
        "fetch_id", F.col("raw_partition").alias("topic_partition"), F.col("raw_offset").alias("topic_offset")
    )
    missing = refs.join(pos, ["topic_partition", "topic_offset"], "left_anti").select(
        F.lit("missing_message").alias("kind"), "fetch_id", "topic_partition", "topic_offset"
    )
    not_published = fetches.where(succeeded() & F.col("raw_offset").isNull()).select(
        F.lit("not_published").alias("kind"),
        "fetch_id",
        F.lit(None).cast("int").alias("topic_partition"),
        F.lit(None).cast("long").alias("topic_offset"),
    )
    unreferenced = pos.join(refs, ["topic_partition", "topic_offset"], "left_anti").select(
        F.lit("unreferenced_message").alias("kind"),
        F.lit(None).cast("long").alias("fetch_id"),
        "topic_partition",
        "topic_offset",
    )
    return missing.unionByName(not_published).unionByName(unreferenced)


FETCH_ERROR_RATES_SQL = """
SELECT station_reference, CAST(requested_at AS DATE) AS day, count(*) AS attempts,
  sum(CASE WHEN http_status IS NULL OR http_status <> 200 OR error IS NOT NULL THEN 1 ELSE 0 END) AS failures,
  sum(CASE WHEN http_status IS NULL THEN 1 ELSE 0 END) AS timeouts,
  sum(CASE WHEN http_status IS NULL OR http_status <> 200 OR error IS NOT NULL THEN 1 ELSE 0 END) / count(*)
    AS failure_rate
FROM fetch_results GROUP BY ALL
"""

FETCH_LATENCY_DAILY_SQL = """
WITH ok AS (SELECT CAST(requested_at AS DATE) AS day, elapsed_ms,
              row_number() OVER (PARTITION BY CAST(requested_at AS DATE) ORDER BY elapsed_ms) AS rk,
              count(*) OVER (PARTITION BY CAST(requested_at AS DATE)) AS n
            FROM fetch_results WHERE http_status = 200 AND error IS NULL)
SELECT day, any_value(n) AS fetches,
  min(CASE WHEN rk = (50 * n + 99) // 100 THEN elapsed_ms END) AS p50_ms,
  min(CASE WHEN rk = (95 * n + 99) // 100 THEN elapsed_ms END) AS p95_ms,
  min(CASE WHEN rk = (99 * n + 99) // 100 THEN elapsed_ms END) AS p99_ms,
  max(elapsed_ms) AS max_ms
FROM ok GROUP BY day
"""

FETCH_PUBLISH_RECONCILE_SQL = """
WITH pos AS (SELECT DISTINCT topic_partition, topic_offset FROM raw_messages)
SELECT 'missing_message' AS kind, f.fetch_id, f.raw_partition AS topic_partition, f.raw_offset AS topic_offset
FROM fetch_results f WHERE f.raw_offset IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM pos p WHERE p.topic_partition = f.raw_partition AND p.topic_offset = f.raw_offset)
UNION ALL
SELECT 'not_published', fetch_id, NULL, NULL FROM fetch_results
WHERE http_status = 200 AND error IS NULL AND raw_offset IS NULL
UNION ALL
SELECT 'unreferenced_message', NULL, p.topic_partition, p.topic_offset FROM pos p WHERE NOT EXISTS (
  SELECT 1 FROM fetch_results f WHERE f.raw_offset IS NOT NULL AND f.raw_partition = p.topic_partition
    AND f.raw_offset = p.topic_offset)
"""


def poll_period_drift(fetches: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station: how the interval between its poll attempts compares with its requested period.

    Intervals come from neighbouring attempts by request time, scanned in
    daily buckets so a busy station spreads over tasks.  The median and
    exact mean interval are compared with ``poll_seconds`` from the registry
    (null when the station is not registered).
    """
    attempts = (
        fetches.where(F.col("station_reference").isNotNull())
        .select("station_reference", F.unix_micros("requested_at").alias("t_us"))
        .distinct()
    )
    linked = sequence_scan(attempts, ["station_reference"], "t_us", [], F.floor(F.col("t_us") / F.lit(86_400_000_000)))
    gaps = linked.where(F.col("prev_t_us").isNotNull()).select(
        "station_reference", ((F.col("t_us") - F.col("prev_t_us")) / F.lit(1e6)).alias("interval_s")
    )
    stats = gaps.groupBy("station_reference").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.avg("interval_s").alias("mean_interval_s"),
        F.percentile_approx("interval_s", 0.5, 10_000).alias("median_interval_s"),
    )
    registry = stations.select("station_reference", "poll_seconds")
    return stats.join(registry, "station_reference", "left").select(
        "station_reference",
        "poll_seconds",
        "intervals",
        "median_interval_s",
        "mean_interval_s",
        (F.col("median_interval_s") / F.col("poll_seconds")).alias("median_to_requested"),
    )


POLL_PERIOD_DRIFT_SQL = """
WITH a AS (SELECT DISTINCT station_reference, epoch_us(requested_at) AS t FROM fetch_results
           WHERE station_reference IS NOT NULL),
g AS (SELECT station_reference, (t - lag(t) OVER (PARTITION BY station_reference ORDER BY t)) / 1e6 AS s FROM a),
st AS (SELECT station_reference, count(s) AS intervals, avg(s) AS mean_interval_s FROM g
       WHERE s IS NOT NULL GROUP BY 1)
SELECT st.station_reference, r.poll_seconds, st.intervals, st.mean_interval_s
FROM st LEFT JOIN gauge_stations r USING (station_reference)
"""
