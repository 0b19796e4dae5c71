"""Row-level jobs over committed readings: dedup, conflicts, copies, lag and labels.

Choosing one row per key is written as ``min`` over a struct whose leading
fields encode the preference order.  That is a hash aggregate with a map-side
partial step, so a key repeated across a third of all rows is reduced to one
row per task before the shuffle, unlike ``row_number`` over a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.timefmt import (
    MICROS_PER_MINUTE,
    micros_between,
    plain_text,
    seconds_between,
    utc_day,
    whole_minutes_between,
)
from gaugeflow.operators.series import COMMITTED_CTE
from gaugeflow.schemas import LANDED_COLUMNS, READING_COLUMNS

T = "value_datatime"


def reading_dedup(rows: DataFrame) -> DataFrame:
    """One row per ``value_id``: its first delivery.

    Preference: least ``created_at`` (null counts as latest), then smallest
    ``table_name``, ``version``, then smallest value (nulls last); the
    remaining columns (non-null first) only make the choice deterministic
    among rows that tie on every preference key.
    """
    rest = [c for c in READING_COLUMNS if c not in ("value_id", "created_at", "value")]
    order = F.struct(
        F.col("created_at").isNull().alias("c_null"),
        F.col("created_at").alias("created_at"),
        F.col("table_name").alias("table_name"),
        F.col("version").alias("version"),
        F.col("value").isNull().alias("v_null"),
        F.col("value").alias("value"),
        *[x for c in rest for x in (F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c))],
    )
    best = rows.where(F.col("value_id").isNotNull()).groupBy("value_id").agg(F.min(order).alias("b"))
    return best.select(
        "value_id", *[F.col(f"b.{c}").alias(c) for c in READING_COLUMNS if c != "value_id"]
    )


def reading_conflicts(rows: DataFrame) -> DataFrame:
    """Reading ids landed with two or more distinct values (null is one value)."""
    stats = (
        rows.where(F.col("value_id").isNotNull())
        .groupBy("value_id")
        .agg(
            (F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))).alias("distinct_values"),
            F.count(F.lit(1)).alias("rows"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return stats.where(F.col("distinct_values") >= 2).select(
        "value_id", F.col("distinct_values").cast("long"), "rows", "min_value", "max_value"
    )


def duplicate_deliveries(rows: DataFrame) -> DataFrame:
    """Rows landed more than once with all twelve columns equal, with their copy count."""
    return (
        rows.groupBy(*LANDED_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def _lagged(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("created_at").isNotNull() & F.col(T).isNotNull())


def ingest_lag_stats(rows: DataFrame) -> DataFrame:
    """Per station and UTC day of processing: how far processing trails observation, in seconds."""
    lag = seconds_between("created_at", T)
    return (
        _lagged(rows)
        .where(F.col("station_reference").isNotNull())
        .groupBy("station_reference", utc_day("created_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(lag).alias("min_lag_seconds"),
            F.max(lag).alias("max_lag_seconds"),
            F.avg(lag).alias("mean_lag_seconds"),
        )
    )


def late_readings(rows: DataFrame, limit_minutes: float = 60.0) -> DataFrame:
    """Rows processed more than the limit after they were observed."""
    return _lagged(rows).where(
        micros_between("created_at", T) > F.lit(int(limit_minutes * MICROS_PER_MINUTE))
    ).select(
        "table_name",
        "version",
        "value_id",
        "notation",
        T,
        "created_at",
        whole_minutes_between("created_at", T).alias("lag_minutes"),
    )


def threshold_label(value, threshold: float = 5.0):
    """``High`` above the threshold, ``Low`` at or below it, null for a null value."""
    return F.when(value > F.lit(float(threshold)), F.lit("High")).when(
        value <= F.lit(float(threshold)), F.lit("Low")
    )


def reading_threshold_label(rows: DataFrame, threshold: float = 5.0) -> DataFrame:
    return rows.select(
        "table_name", "version", "notation", "value_id", "value",
        threshold_label(F.col("value"), threshold).alias("value_status"),
    )


def reading_time_text(rows: DataFrame) -> DataFrame:
    """Timestamps as ``yyyy-MM-dd HH:mm:ss[.ffffff]`` text (fraction only when non-zero)."""
    return rows.select(
        "table_name",
        "version",
        "value_id",
        plain_text("created_at").alias("created_at_text"),
        plain_text(T).alias("value_datatime_text"),
    )


READING_DEDUP_SQL = f"""
WITH {COMMITTED_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY value_id ORDER BY created_at ASC NULLS LAST, table_name,
        version, value ASC NULLS LAST, station_reference NULLS LAST, river_name NULLS LAST, notation NULLS LAST,
        parameter_name NULLS LAST, qualifier NULLS LAST, value_datatime NULLS LAST, unitname NULLS LAST) AS rn
      FROM committed WHERE value_id IS NOT NULL)
SELECT value_id, station_reference, river_name, created_at, notation, parameter_name, qualifier, value,
       value_datatime, unitname
FROM r WHERE rn = 1
"""

READING_CONFLICTS_SQL = f"""
WITH {COMMITTED_CTE}
SELECT value_id, count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       count(*) AS rows, min(value) AS min_value, max(value) AS max_value
FROM committed WHERE value_id IS NOT NULL GROUP BY value_id
HAVING count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) >= 2
"""

DUPLICATE_DELIVERIES_SQL = f"""
WITH {COMMITTED_CTE}
SELECT table_name, version, station_reference, river_name, created_at, notation, parameter_name, qualifier,
       value_id, value, value_datatime, unitname, count(*) AS copies
FROM committed GROUP BY ALL HAVING count(*) > 1
"""

INGEST_LAG_STATS_SQL = f"""
WITH {COMMITTED_CTE},
l AS (SELECT station_reference, CAST(created_at AS DATE) AS day,
             (epoch_us(created_at) - epoch_us(value_datatime)) / 1e6 AS lag
      FROM committed WHERE station_reference IS NOT NULL AND created_at IS NOT NULL
        AND value_datatime IS NOT NULL)
SELECT station_reference, day, count(*) AS rows, min(lag) AS min_lag_seconds, max(lag) AS max_lag_seconds,
       avg(lag) AS mean_lag_seconds
FROM l GROUP BY ALL
"""

LATE_READINGS_SQL = f"""
WITH {COMMITTED_CTE}
SELECT table_name, version, value_id, notation, value_datatime, created_at,
       floor((epoch_us(created_at) - epoch_us(value_datatime)) / 60000000)::BIGINT AS lag_minutes
FROM committed WHERE created_at IS NOT NULL AND value_datatime IS NOT NULL
  AND epoch_us(created_at) - epoch_us(value_datatime) > 3600000000
"""

READING_THRESHOLD_LABEL_SQL = f"""
WITH {COMMITTED_CTE}
SELECT table_name, version, notation, value_id, value,
       CASE WHEN value > 5 THEN 'High' WHEN value <= 5 THEN 'Low' END AS value_status
FROM committed
"""

READING_TIME_TEXT_SQL = f"""
WITH {COMMITTED_CTE}
SELECT table_name, version, value_id,
  CASE WHEN created_at IS NULL THEN NULL WHEN epoch_us(created_at) % 1000000 = 0
       THEN strftime(created_at, '%Y-%m-%d %H:%M:%S') ELSE strftime(created_at, '%Y-%m-%d %H:%M:%S.%f') END
    AS created_at_text,
  CASE WHEN value_datatime IS NULL THEN NULL WHEN epoch_us(value_datatime) % 1000000 = 0
       THEN strftime(value_datatime, '%Y-%m-%d %H:%M:%S') ELSE strftime(value_datatime, '%Y-%m-%d %H:%M:%S.%f') END
    AS value_datatime_text
FROM committed
"""
