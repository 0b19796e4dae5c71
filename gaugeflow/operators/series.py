"""Per-series analytics over committed readings.

A series is a ``notation``.  Its points are the distinct observation times,
each with the greatest value landed for it, so repeated polls of the same
reading count once.  Ordered logic runs through ``sequences`` with one bucket
per UTC day, so a busy series still spreads across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.timefmt import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    micros_between,
    utc_day,
    utc_hour,
    whole_minutes_between,
)
from gaugeflow.operators.sequences import sequence_scan

KEY = ["notation"]
T = "value_datatime"


def series_points(rows: DataFrame) -> DataFrame:
    """Distinct ``(notation, value_datatime)`` with the greatest value among its rows."""
    return (
        rows.where(F.col("notation").isNotNull() & F.col(T).isNotNull() & F.col("value").isNotNull())
        .groupBy("notation", T)
        .agg(F.max("value").alias("value"))
    )


def _linked(points: DataFrame, carry: list[str], start=None) -> DataFrame:
    return sequence_scan(points, KEY, T, carry, utc_day(T), start=start, start_on="value" if start else None)


def reading_gaps(rows: DataFrame, limit_minutes: float = 60.0) -> DataFrame:
    """Neighbouring observation times of a series further apart than the limit."""
    times = rows.where(F.col("notation").isNotNull() & F.col(T).isNotNull()).select("notation", T).distinct()
    linked = _linked(times, [])
    gap = micros_between(T, f"prev_{T}")
    return linked.where(gap > F.lit(int(limit_minutes * MICROS_PER_MINUTE))).select(
        "notation",
        F.col(f"prev_{T}").alias("gap_start"),
        F.col(T).alias("gap_end"),
        whole_minutes_between(T, f"prev_{T}").alias("gap_minutes"),
    )


def rate_of_change_alerts(rows: DataFrame, max_rate_per_hour: float = 0.5) -> DataFrame:
    """Neighbouring points whose value changes faster than the limit per hour."""
    linked = _linked(series_points(rows), ["value"])
    hours = micros_between(T, f"prev_{T}") / F.lit(float(MICROS_PER_HOUR))
    rate = (F.col("value") - F.col("prev_value")) / hours
    return (
        linked.where(F.col(f"prev_{T}").isNotNull())
        .select(
            "notation",
            F.col(f"prev_{T}").alias("prev_time"),
            F.col(T).alias("time"),
            "prev_value",
            "value",
            rate.alias("rate_per_hour"),
        )
        .where(F.abs("rate_per_hour") > F.lit(float(max_rate_per_hour)))
    )


def flatline_runs(rows: DataFrame, min_points: int = 8) -> DataFrame:
    """Maximal runs of at least ``min_points`` consecutive points with the same value."""
    runs = _linked(series_points(rows), ["value"], start=lambda prev, cur: prev.isNull() | (cur != prev))
    return (
        runs.groupBy("notation", "run_id")
        .agg(
            F.min(T).alias("run_start"),
            F.max(T).alias("run_end"),
            F.count(F.lit(1)).alias("points"),
            F.max("value").alias("value"),
        )
        .where(F.col("points") >= min_points)
        .drop("run_id")
    )


def high_level_episodes(rows: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Maximal runs of consecutive points above ``threshold``: start, end, length and peak."""
    limit = F.lit(float(threshold))
    high = F.col("value") > limit
    runs = _linked(
        series_points(rows), ["value"], start=lambda prev, cur: (cur > limit) & ~F.coalesce(prev > limit, F.lit(False))
    )
    return (
        runs.where(high)
        .groupBy("notation", "run_id")
        .agg(
            F.min(T).alias("start_time"),
            F.max(T).alias("end_time"),
            F.count(F.lit(1)).alias("points"),
            F.max("value").alias("peak_value"),
        )
        .drop("run_id")
    )


def series_gap_fill(rows: DataFrame, max_gap_minutes: float = 120.0, step_minutes: int = 15) -> DataFrame:
    """Linear interpolation at whole ``step_minutes`` slots strictly inside short gaps."""
    step = step_minutes * MICROS_PER_MINUTE
    linked = _linked(series_points(rows), ["value"])
    a = F.unix_micros(F.col(f"prev_{T}"))
    b = F.unix_micros(F.col(T))
    first = (F.floor(a / F.lit(step)) + 1) * F.lit(step)
    last = (F.ceil(b / F.lit(step)) - 1) * F.lit(step)
    short = linked.where(
        F.col(f"prev_{T}").isNotNull() & (b - a <= F.lit(int(max_gap_minutes * MICROS_PER_MINUTE))) & (first <= last)
    )
    slots = short.select(
        "notation",
        a.alias("_a"),
        b.alias("_b"),
        F.col("prev_value").alias("_va"),
        F.col("value").alias("_vb"),
        F.explode(F.sequence(first.cast("long"), last.cast("long"), F.lit(step).cast("long"))).alias("_s"),
    )
    value = F.col("_va") + (F.col("_vb") - F.col("_va")) * (F.col("_s") - F.col("_a")) / (F.col("_b") - F.col("_a"))
    return slots.select("notation", F.timestamp_micros("_s").alias("slot_time"), value.alias("value"))


def distinct_triples(rows: DataFrame) -> DataFrame:
    """Committed rows with the three reading keys set."""
    return rows.where(F.col("notation").isNotNull() & F.col(T).isNotNull() & F.col("value").isNotNull())


def series_daily_stats(rows: DataFrame) -> DataFrame:
    """Per series and UTC day: count, min, max and mean over distinct (notation, time, value)."""
    triples = distinct_triples(rows).select("notation", T, "value").distinct()
    return triples.groupBy("notation", utc_day(T).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )


def river_hourly_levels(rows: DataFrame, parameter: str = "Water Level") -> DataFrame:
    """Hourly mean level per river (trimmed, lower-cased name) over distinct readings."""
    level = distinct_triples(rows).where(
        (F.col("parameter_name") == parameter) & F.col("river_name").isNotNull()
    ).select(
        F.lower(F.trim("river_name")).alias("river"),
        utc_hour(T).alias("hour"),
        "notation",
        T,
        "value",
        "station_reference",
    )
    readings = (
        level.select("river", "hour", "notation", T, "value")
        .distinct()
        .groupBy("river", "hour")
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("value").alias("mean_value"))
    )
    stations = level.groupBy("river", "hour").agg(F.count_distinct("station_reference").alias("stations"))
    return readings.join(stations, ["river", "hour"]).select("river", "hour", "readings", "stations", "mean_value")


def station_daily_summary(rows: DataFrame) -> DataFrame:
    """Per station and UTC day of observation: rows, distinct readings, series and polls."""
    return (
        rows.where(F.col("station_reference").isNotNull() & F.col(T).isNotNull())
        .groupBy("station_reference", utc_day(T).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("value_id").alias("readings"),
            F.count_distinct("notation").alias("series"),
            F.count_distinct("created_at").alias("polls"),
        )
    )


def series_catalog(rows: DataFrame) -> DataFrame:
    """One row per series: its usual station, parameter, qualifier and unit, time range and counts."""
    return (
        rows.where(F.col("notation").isNotNull())
        .groupBy("notation")
        .agg(
            F.mode("station_reference", True).alias("station_reference"),
            F.mode("parameter_name", True).alias("parameter_name"),
            F.mode("qualifier", True).alias("qualifier"),
            F.mode("unitname", True).alias("unitname"),
            F.min(T).alias("first_reading"),
            F.max(T).alias("last_reading"),
            F.count_distinct("value_id").alias("readings"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def latest_reading_per_series(rows: DataFrame) -> DataFrame:
    """Newest reading of every series by observation time.

    Ties go to the greatest ``created_at``, then the greatest value (nulls
    lowest), then the smallest ``value_id``.  Expressed as ``min`` over a
    struct whose fields encode that order, so it is a hash aggregate with a
    map-side partial step: a hot series is reduced before the shuffle.
    """
    rank = F.struct(
        (-F.unix_micros(T)).alias("t"),
        F.col("created_at").isNull().alias("c_null"),
        (-F.unix_micros("created_at")).alias("c"),
        F.col("value").isNull().alias("v_null"),
        (-F.col("value")).alias("v"),
        F.col("value_id").isNull().alias("id_null"),
        F.col("value_id").alias("id"),
        F.col("station_reference").alias("station_reference"),
        F.col(T).alias(T),
        F.col("value").alias("value"),
        F.col("created_at").alias("created_at"),
    )
    best = (
        rows.where(F.col("notation").isNotNull() & F.col(T).isNotNull())
        .groupBy("notation")
        .agg(F.min(rank).alias("b"))
    )
    return best.select(
        "notation",
        F.col("b.station_reference").alias("station_reference"),
        F.col(f"b.{T}").alias(T),
        F.col("b.value").alias("value"),
        F.col("b.id").alias("value_id"),
        F.col("b.created_at").alias("created_at"),
    )


def stale_stations(rows: DataFrame, at: Column, max_age_hours: float = 6.0) -> DataFrame:
    """Stations whose newest reading at or before ``at`` is older than the limit."""
    last = (
        rows.where(F.col("station_reference").isNotNull() & F.col(T).isNotNull() & (F.col(T) <= at))
        .groupBy("station_reference")
        .agg(F.max(T).alias("last_reading"))
    )
    limit = F.lit(int(max_age_hours * MICROS_PER_HOUR))
    return last.where(micros_between(at, "last_reading") > limit).select(
        "station_reference", "last_reading", whole_minutes_between(at, "last_reading").alias("age_minutes")
    )


_POINTS = """
  SELECT notation, value_datatime AS t, max(value) AS value FROM committed
  WHERE notation IS NOT NULL AND value_datatime IS NOT NULL AND value IS NOT NULL
  GROUP BY ALL
"""

COMMITTED_CTE = """
committed AS (
  SELECT r.* FROM landed_readings r
  WHERE EXISTS (SELECT 1 FROM commit_log c WHERE c.table_name = r.table_name AND c.version = r.version))
"""

READING_GAPS_SQL = f"""
WITH {COMMITTED_CTE},
t AS (SELECT DISTINCT notation, value_datatime AS t FROM committed
      WHERE notation IS NOT NULL AND value_datatime IS NOT NULL),
l AS (SELECT notation, lag(t) OVER (PARTITION BY notation ORDER BY t) AS a, t AS b FROM t)
SELECT notation, a AS gap_start, b AS gap_end,
       floor((epoch_us(b) - epoch_us(a)) / 60000000)::BIGINT AS gap_minutes
FROM l WHERE a IS NOT NULL AND epoch_us(b) - epoch_us(a) > 3600000000
"""

RATE_OF_CHANGE_ALERTS_SQL = f"""
WITH {COMMITTED_CTE}, p AS ({_POINTS}),
l AS (SELECT notation, lag(t) OVER w AS prev_time, t AS time, lag(value) OVER w AS prev_value, value
      FROM p WINDOW w AS (PARTITION BY notation ORDER BY t))
SELECT *, (value - prev_value) / ((epoch_us(time) - epoch_us(prev_time)) / 3600000000.0) AS rate_per_hour
FROM l WHERE prev_time IS NOT NULL
  AND abs((value - prev_value) / ((epoch_us(time) - epoch_us(prev_time)) / 3600000000.0)) > 0.5
"""

FLATLINE_RUNS_SQL = f"""
WITH {COMMITTED_CTE}, p AS ({_POINTS}),
s AS (SELECT *, CASE WHEN lag(value) OVER w IS NULL OR lag(value) OVER w <> value THEN 1 ELSE 0 END AS st
      FROM p WINDOW w AS (PARTITION BY notation ORDER BY t)),
r AS (SELECT *, sum(st) OVER (PARTITION BY notation ORDER BY t) AS rid FROM s)
SELECT notation, min(t) AS run_start, max(t) AS run_end, count(*) AS points, max(value) AS value
FROM r GROUP BY notation, rid HAVING count(*) >= 8
"""

HIGH_LEVEL_EPISODES_SQL = f"""
WITH {COMMITTED_CTE}, p AS ({_POINTS}),
s AS (SELECT *, value > 5 AS hi,
        CASE WHEN value > 5 AND NOT coalesce(lag(value) OVER w > 5, false) THEN 1 ELSE 0 END AS st
      FROM p WINDOW w AS (PARTITION BY notation ORDER BY t)),
r AS (SELECT *, sum(st) OVER (PARTITION BY notation ORDER BY t) AS rid FROM s)
SELECT notation, min(t) AS start_time, max(t) AS end_time, count(*) AS points, max(value) AS peak_value
FROM r WHERE hi GROUP BY notation, rid
"""

SERIES_GAP_FILL_SQL = f"""
WITH {COMMITTED_CTE}, p AS ({_POINTS}),
l AS (SELECT notation, epoch_us(lag(t) OVER w) AS a, lag(value) OVER w AS va, epoch_us(t) AS b, value AS vb
      FROM p WINDOW w AS (PARTITION BY notation ORDER BY t)),
g AS (SELECT * FROM l WHERE a IS NOT NULL AND b - a <= 7200000000),
s AS (SELECT notation, a, b, va, vb, unnest(range((a // 900000000 + 1) * 900000000, b, 900000000)) AS s FROM g)
SELECT notation, make_timestamptz(s) AS slot_time, va + (vb - va) * (s - a) / (b - a) AS value FROM s
"""

SERIES_DAILY_STATS_SQL = f"""
WITH {COMMITTED_CTE},
d AS (SELECT DISTINCT notation, value_datatime, value FROM committed
      WHERE notation IS NOT NULL AND value_datatime IS NOT NULL AND value IS NOT NULL)
SELECT notation, CAST(value_datatime AS DATE) AS day, count(*) AS readings, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value
FROM d GROUP BY ALL
"""

RIVER_HOURLY_LEVELS_SQL = f"""
WITH {COMMITTED_CTE},
l AS (SELECT lower(trim(river_name)) AS river, date_trunc('hour', value_datatime) AS hour, notation,
             value_datatime, value, station_reference
      FROM committed WHERE parameter_name = 'Water Level' AND river_name IS NOT NULL AND notation IS NOT NULL
        AND value_datatime IS NOT NULL AND value IS NOT NULL),
r AS (SELECT river, hour, count(*) AS readings, avg(value) AS mean_value
      FROM (SELECT DISTINCT river, hour, notation, value_datatime, value FROM l) GROUP BY ALL),
s AS (SELECT river, hour, count(DISTINCT station_reference) AS stations FROM l GROUP BY ALL)
SELECT river, hour, readings, stations, mean_value FROM r JOIN s USING (river, hour)
"""

STATION_DAILY_SUMMARY_SQL = f"""
WITH {COMMITTED_CTE}
SELECT station_reference, CAST(value_datatime AS DATE) AS day, count(*) AS rows,
       count(DISTINCT value_id) AS readings, count(DISTINCT notation) AS series,
       count(DISTINCT created_at) AS polls
FROM committed WHERE station_reference IS NOT NULL AND value_datatime IS NOT NULL GROUP BY ALL
"""

SERIES_CATALOG_SQL = f"""
WITH {COMMITTED_CTE},
c AS (SELECT * FROM committed WHERE notation IS NOT NULL),
m AS (SELECT notation, k, v FROM (
        SELECT notation, k, v, row_number() OVER (PARTITION BY notation, k ORDER BY n DESC, v) AS rn FROM (
          SELECT notation, k, v, count(*) AS n FROM (
            SELECT notation, 's' AS k, station_reference AS v FROM c UNION ALL
            SELECT notation, 'p', parameter_name FROM c UNION ALL
            SELECT notation, 'q', qualifier FROM c UNION ALL
            SELECT notation, 'u', unitname FROM c) WHERE v IS NOT NULL GROUP BY ALL)) WHERE rn = 1),
a AS (SELECT notation, min(value_datatime) AS first_reading, max(value_datatime) AS last_reading,
             count(DISTINCT value_id) AS readings, count(*) AS rows FROM c GROUP BY notation)
SELECT a.notation,
  (SELECT v FROM m WHERE m.notation = a.notation AND k = 's') AS station_reference,
  (SELECT v FROM m WHERE m.notation = a.notation AND k = 'p') AS parameter_name,
  (SELECT v FROM m WHERE m.notation = a.notation AND k = 'q') AS qualifier,
  (SELECT v FROM m WHERE m.notation = a.notation AND k = 'u') AS unitname,
  first_reading, last_reading, readings, rows
FROM a
"""

LATEST_READING_PER_SERIES_SQL = f"""
WITH {COMMITTED_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY notation ORDER BY value_datatime DESC,
        created_at DESC NULLS LAST, value DESC NULLS LAST, value_id ASC NULLS LAST) AS rn
      FROM committed WHERE notation IS NOT NULL AND value_datatime IS NOT NULL)
SELECT notation, station_reference, value_datatime, value, value_id, created_at FROM r WHERE rn = 1
"""

STALE_STATIONS_SQL = f"""
WITH {COMMITTED_CTE},
l AS (SELECT station_reference, max(value_datatime) AS last_reading FROM committed
      WHERE station_reference IS NOT NULL AND value_datatime IS NOT NULL
        AND value_datatime <= TIMESTAMPTZ '2024-06-01 00:00:00+00' GROUP BY ALL)
SELECT station_reference, last_reading,
       floor((epoch_us(TIMESTAMPTZ '2024-06-01 00:00:00+00') - epoch_us(last_reading)) / 60000000)::BIGINT
         AS age_minutes
FROM l WHERE epoch_us(TIMESTAMPTZ '2024-06-01 00:00:00+00') - epoch_us(last_reading) > 6 * 3600000000
"""


def series_daily_completeness(rows: DataFrame) -> DataFrame:
    """Per series and UTC day: readings received against the slots expected at the series' step.

    A series' step is its most common gap between neighbouring observation
    times (ties to the shorter gap), found with the bucketed neighbour scan.
    ``expected`` is the number of steps in a day and ``completeness`` the
    share received; series with a single observation have no step.
    """
    times = rows.where(F.col("notation").isNotNull() & F.col(T).isNotNull()).select("notation", T).distinct()
    linked = _linked(times, [])
    gaps = linked.where(F.col(f"prev_{T}").isNotNull()).select(
        "notation", (micros_between(T, f"prev_{T}") / F.lit(1e6)).alias("gap_s")
    )
    step = (
        gaps.groupBy("notation", "gap_s")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("notation")
        .agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("gap_s").alias("s"))).alias("w"))
        .select("notation", F.col("w.s").alias("step_seconds"))
    )
    daily = times.groupBy("notation", utc_day(T).alias("day")).agg(F.count(F.lit(1)).alias("readings"))
    expected = F.lit(86400.0) / F.col("step_seconds")
    return daily.join(step, "notation", "left").select(
        "notation",
        "day",
        "readings",
        "step_seconds",
        expected.alias("expected"),
        (F.col("readings") / expected).alias("completeness"),
    )


SERIES_DAILY_COMPLETENESS_SQL = f"""
WITH {COMMITTED_CTE},
t AS (SELECT DISTINCT notation, value_datatime FROM committed WHERE notation IS NOT NULL AND value_datatime IS NOT NULL),
g AS (SELECT notation, (epoch_us(value_datatime) - epoch_us(lag(value_datatime) OVER (PARTITION BY notation
        ORDER BY value_datatime))) / 1e6 AS gap_s FROM t),
c AS (SELECT notation, gap_s, count(*) AS n FROM g WHERE gap_s IS NOT NULL GROUP BY ALL),
s AS (SELECT notation, gap_s AS step_seconds FROM (
        SELECT *, row_number() OVER (PARTITION BY notation ORDER BY n DESC, gap_s) AS rn FROM c) WHERE rn = 1),
d AS (SELECT notation, CAST(value_datatime AS DATE) AS day, count(*) AS readings FROM t GROUP BY ALL)
SELECT d.notation, d.day, d.readings, s.step_seconds, 86400.0 / s.step_seconds AS expected,
       d.readings / (86400.0 / s.step_seconds) AS completeness
FROM d LEFT JOIN s USING (notation)
"""
