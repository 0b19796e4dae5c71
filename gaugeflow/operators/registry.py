"""Jobs that join readings with the station registry.

The registry holds one row per station, so a join on ``station_reference``
never multiplies readings.  It is joined without a broadcast hint: Spark's
size-checked automatic broadcast (re-checked at run time by adaptive
execution) picks a broadcast while the registry is small and a sort-merge
join beyond it, and adaptive skew handling splits the partition of a hot
station.  Readings are aggregated per station before a full outer join.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from gaugeflow.functions import jsonv as J
from gaugeflow.functions.timefmt import utc_day
from gaugeflow.operators.documents import checked_documents
from gaugeflow.operators.series import COMMITTED_CTE

TIME = "value_datatime"


def station_enriched_readings(rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Every committed reading with its station's town, catchment and coordinates (null if unregistered)."""
    registry = stations.select("station_reference", "town", "catchment_name", "lat", "lon")
    return rows.join(registry, "station_reference", "left").select(
        "table_name", "version", "value_id", "station_reference", "notation", "value", TIME,
        "town", "catchment_name", "lat", "lon",
    )


def catchment_daily_rainfall(rows: DataFrame, stations: DataFrame, parameter: str = "Rainfall") -> DataFrame:
    """Daily rainfall per catchment over distinct (notation, time, value) readings of registered stations."""
    registry = stations.where(F.col("catchment_name").isNotNull()).select("station_reference", "catchment_name")
    rain = (
        rows.where(
            (F.col("parameter_name") == parameter)
            & F.col("notation").isNotNull()
            & F.col(TIME).isNotNull()
            & F.col("value").isNotNull()
        )
        .select("station_reference", "notation", TIME, "value")
        .join(registry, "station_reference")
        .withColumn("day", utc_day(TIME))
    )
    totals = (
        rain.select("catchment_name", "day", "notation", TIME, "value")
        .distinct()
        .groupBy("catchment_name", "day")
        .agg(F.sum("value").alias("total_mm"), F.count(F.lit(1)).alias("readings"))
    )
    stations_per_day = rain.groupBy("catchment_name", "day").agg(
        F.count_distinct("station_reference").alias("stations")
    )
    return totals.join(stations_per_day, ["catchment_name", "day"]).select(
        "catchment_name", "day", "total_mm", "stations", "readings"
    )


def registry_coverage(rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations in the registry, in the readings or both, with their committed row count and last reading."""
    seen = (
        rows.where(F.col("station_reference").isNotNull())
        .groupBy("station_reference")
        .agg(F.count(F.lit(1)).alias("reading_rows"), F.max(TIME).alias("last_reading"))
    )
    registered = stations.select("station_reference").distinct().withColumn("in_registry", F.lit(True))
    return registered.join(seen, "station_reference", "full").select(
        "station_reference",
        F.coalesce(F.col("in_registry"), F.lit(False)).alias("in_registry"),
        F.coalesce(F.col("reading_rows"), F.lit(0)).cast("long").alias("reading_rows"),
        "last_reading",
    )


_SPACES = re.compile(r"\s+")


def normal_river_name(name: str | None) -> str | None:
    """NFC, trimmed, inner white space collapsed to one space, then Unicode case-folded."""
    if name is None:
        return None
    return _SPACES.sub(" ", unicodedata.normalize("NFC", name).strip()).casefold()


@pandas_udf(T.StringType())
def _normal_river_name(names: pd.Series) -> pd.Series:
    return names.map(normal_river_name)


def river_name_variants(stations: DataFrame) -> DataFrame:
    """Registry river names grouped by normal form, with their distinct spellings."""
    named = stations.where(F.col("river_name").isNotNull()).withColumn(
        "normal_name", _normal_river_name("river_name")
    )
    return named.groupBy("normal_name").agg(
        F.count_distinct("river_name").alias("variants"),
        F.count(F.lit(1)).alias("stations"),
        F.array_sort(F.collect_set("river_name")).alias("spellings"),
    )


STATION_ENRICHED_READINGS_SQL = f"""
WITH {COMMITTED_CTE}
SELECT r.table_name, r.version, r.value_id, r.station_reference, r.notation, r.value, r.value_datatime,
       s.town, s.catchment_name, s.lat, s.lon
FROM committed r LEFT JOIN gauge_stations s ON r.station_reference = s.station_reference
"""

CATCHMENT_DAILY_RAINFALL_SQL = f"""
WITH {COMMITTED_CTE},
j AS (SELECT s.catchment_name, CAST(r.value_datatime AS DATE) AS day, r.station_reference, r.notation,
             r.value_datatime, r.value
      FROM committed r JOIN gauge_stations s ON r.station_reference = s.station_reference
      WHERE r.parameter_name = 'Rainfall' AND r.notation IS NOT NULL AND r.value_datatime IS NOT NULL
        AND r.value IS NOT NULL AND s.catchment_name IS NOT NULL),
t AS (SELECT catchment_name, day, sum(value) AS total_mm, count(*) AS readings
      FROM (SELECT DISTINCT catchment_name, day, notation, value_datatime, value FROM j) GROUP BY ALL),
s AS (SELECT catchment_name, day, count(DISTINCT station_reference) AS stations FROM j GROUP BY ALL)
SELECT catchment_name, day, total_mm, stations, readings FROM t JOIN s USING (catchment_name, day)
"""

REGISTRY_COVERAGE_SQL = f"""
WITH {COMMITTED_CTE},
seen AS (SELECT station_reference, count(*) AS n, max(value_datatime) AS last_reading FROM committed
         WHERE station_reference IS NOT NULL GROUP BY ALL),
reg AS (SELECT DISTINCT station_reference FROM gauge_stations)
SELECT coalesce(reg.station_reference, seen.station_reference) AS station_reference,
       reg.station_reference IS NOT NULL AS in_registry, coalesce(seen.n, 0) AS reading_rows,
       seen.last_reading
FROM reg FULL JOIN seen ON reg.station_reference = seen.station_reference
"""


def station_status_conflicts(rows: DataFrame, stations: DataFrame, active: str = "Active") -> DataFrame:
    """Stations whose registry status disagrees with what they land.

    ``reporting_while_inactive``: a station not marked Active has committed
    readings observed after it was registered; ``silent_while_active``: an
    Active station has no committed reading at all.  Readings are reduced to
    one row per station before the join.
    """
    seen = (
        rows.where(F.col("station_reference").isNotNull())
        .groupBy("station_reference")
        .agg(F.count(F.lit(1)).alias("reading_rows"), F.max(TIME).alias("last_reading"))
    )
    registry = stations.select("station_reference", "status", "registered_at")
    joined = registry.join(seen, "station_reference", "left")
    inactive = (
        F.coalesce(F.col("status"), F.lit("")) != active
    ) & (F.col("last_reading") > F.col("registered_at"))
    silent = (F.col("status") == active) & F.col("reading_rows").isNull()
    return joined.where(inactive | silent).select(
        "station_reference",
        "status",
        F.when(silent, F.lit("silent_while_active")).otherwise(F.lit("reporting_while_inactive")).alias("issue"),
        F.coalesce("reading_rows", F.lit(0)).cast("long").alias("reading_rows"),
        "last_reading",
    )


def refresh_registry(stations: DataFrame, messages: DataFrame) -> DataFrame:
    """The registry with unknown stations added and river names corrected from station documents.

    A station's name comes from its newest valid document that gives one.
    All registry columns are kept (null for added stations); ``change`` says
    ``added``, ``renamed`` or ``unchanged``.  Refreshing again with the same documents changes nothing.
    """
    checked = checked_documents(messages, keep=["msg_timestamp"]).drop("measures")
    valid = J.keep_rows(checked, F.col("reason").isNull() & F.col("station_reference").isNotNull())
    newest = F.struct("msg_timestamp", "topic_partition", "topic_offset", "river_name")
    published = valid.groupBy("station_reference").agg(
        F.max(F.when(F.col("river_name").isNotNull(), newest))["river_name"].alias("_published")
    )
    name = F.col("_published")
    change = (
        F.when(F.col("_registered").isNull(), "added")
        .when(name.isNotNull() & ~name.eqNullSafe(F.col("river_name")), "renamed")
        .otherwise("unchanged")
    )
    joined = stations.withColumn("_registered", F.lit(True)).join(published, "station_reference", "full")
    return (
        joined.withColumn("change", change)
        .withColumn("river_name", F.coalesce(name, F.col("river_name")))
        .select(*stations.columns, "change")
    )


STATION_STATUS_CONFLICTS_SQL = f"""
WITH {COMMITTED_CTE},
seen AS (SELECT station_reference, count(*) AS n, max(value_datatime) AS last_reading FROM committed
         WHERE station_reference IS NOT NULL GROUP BY 1)
SELECT s.station_reference, s.status,
       CASE WHEN s.status = 'Active' AND seen.n IS NULL THEN 'silent_while_active'
            ELSE 'reporting_while_inactive' END AS issue,
       coalesce(seen.n, 0) AS reading_rows, seen.last_reading
FROM gauge_stations s LEFT JOIN seen USING (station_reference)
WHERE (coalesce(s.status, '') <> 'Active' AND seen.last_reading > s.registered_at)
   OR (s.status = 'Active' AND seen.n IS NULL)
"""
