"""Approximate summaries for very large committed tables.

Quantiles use Spark's ``percentile_approx`` (a mergeable Greenwald-Khanna
summary per group, combined map-side), distinct counts use HyperLogLog++ via
``approx_count_distinct``.  Both keep a bounded sketch per group, so a group
with a third of all rows costs the same memory as a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.timefmt import seconds_between, utc_day
from gaugeflow.operators.fetch import succeeded

# Relative rank error of the quantile sketch is 1 / ACCURACY, a hundred times
# tighter than the one-percent rank error the dashboards allow.
ACCURACY = 10_000


def _quantiles(col: str, qs: list[float]):
    return F.percentile_approx(col, qs, ACCURACY)


def approx_value_quantiles(rows: DataFrame) -> DataFrame:
    """Per parameter: exact row count and approximate 5th, 50th and 95th percentile values."""
    agg = (
        rows.where(F.col("parameter_name").isNotNull() & F.col("value").isNotNull())
        .groupBy("parameter_name")
        .agg(F.count(F.lit(1)).alias("rows"), _quantiles("value", [0.05, 0.5, 0.95]).alias("q"))
    )
    return agg.select("parameter_name", "rows", *[F.col("q")[i].alias(n) for i, n in enumerate(["p05", "p50", "p95"])])


def approx_distinct_daily(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day of observation: exact rows and approximate distinct series and readings."""
    return (
        rows.where(F.col("value_datatime").isNotNull())
        .groupBy(utc_day("value_datatime").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("notation", rsd).alias("series"),
            F.approx_count_distinct("value_id", rsd).alias("readings"),
        )
    )


def approx_top_stations(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stations with the most committed rows.

    Counting per station is an exact hash aggregate with map-side combine, as
    cheap as a sketch and with no count error; the top ``k`` is taken with a
    bounded ``orderBy().limit()`` (a per-task top-k merged on one task).
    """
    counts = (
        rows.where(F.col("station_reference").isNotNull())
        .groupBy("station_reference")
        .agg(F.count(F.lit(1)).alias("estimated_rows"))
    )
    top = counts.orderBy(F.col("estimated_rows").desc(), F.col("station_reference")).limit(k)
    return top.select(
        F.row_number()
        .over(Window.orderBy(F.col("estimated_rows").desc(), F.col("station_reference")))
        .cast("int")
        .alias("rank"),
        "station_reference",
        "estimated_rows",
    )


def approx_ingest_lag_percentiles(rows: DataFrame) -> DataFrame:
    """Per station: exact rows and approximate 50th, 90th and 99th percentile processing lag."""
    lagged = rows.where(
        F.col("station_reference").isNotNull() & F.col("created_at").isNotNull() & F.col("value_datatime").isNotNull()
    ).select("station_reference", seconds_between("created_at", "value_datatime").alias("lag"))
    agg = lagged.groupBy("station_reference").agg(
        F.count(F.lit(1)).alias("rows"), _quantiles("lag", [0.5, 0.9, 0.99]).alias("q")
    )
    names = ["p50_lag_s", "p90_lag_s", "p99_lag_s"]
    return agg.select("station_reference", "rows", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def approx_fetch_latency(fetches: DataFrame) -> DataFrame:
    """Per UTC day of successful polls: exact count and approximate p50/p95/p99 latency."""
    ok = fetches.where(succeeded())
    agg = ok.groupBy(utc_day("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("fetches"), _quantiles("elapsed_ms", [0.5, 0.95, 0.99]).alias("q")
    )
    names = ["p50_ms", "p95_ms", "p99_ms"]
    return agg.select("day", "fetches", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(names)])
