"""Jobs over committed readings: quality, per-series analytics, registry joins and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.functions.timefmt import timestamp_literal
from gaugeflow.operators import approx, documents, messages, rainfall, readings, registry, series, snapshot
from gaugeflow.session import use_job_settings
from gaugeflow.sources import tables


def committed_rows(spark: SparkSession, base: str) -> DataFrame:
    """Committed landed readings of every table under ``base``."""
    use_job_settings(spark)
    return snapshot.committed(tables.landed_readings(spark, base), tables.commit_log(spark, base))


def reading_dedup(spark, base):
    return readings.reading_dedup(committed_rows(spark, base))


def reading_conflicts(spark, base):
    return readings.reading_conflicts(committed_rows(spark, base))


def duplicate_deliveries(spark, base):
    return readings.duplicate_deliveries(committed_rows(spark, base))


def ingest_lag_stats(spark, base):
    return readings.ingest_lag_stats(committed_rows(spark, base))


def late_readings(spark, base, limit_minutes: float = 60.0):
    return readings.late_readings(committed_rows(spark, base), limit_minutes)


def reading_threshold_label(spark, base, threshold: float = 5.0):
    return readings.reading_threshold_label(committed_rows(spark, base), threshold)


def reading_time_text(spark, base):
    return readings.reading_time_text(committed_rows(spark, base))


def latest_reading_per_series(spark, base):
    return series.latest_reading_per_series(committed_rows(spark, base))


def series_catalog(spark, base):
    return series.series_catalog(committed_rows(spark, base))


def series_daily_stats(spark, base):
    return series.series_daily_stats(committed_rows(spark, base))


def station_daily_summary(spark, base):
    return series.station_daily_summary(committed_rows(spark, base))


def river_hourly_levels(spark, base):
    return series.river_hourly_levels(committed_rows(spark, base))


def reading_gaps(spark, base, limit_minutes: float = 60.0):
    return series.reading_gaps(committed_rows(spark, base), limit_minutes)


def stale_stations(spark, base, at: str = "2024-06-01T00:00:00Z", max_age_hours: float = 6.0):
    return series.stale_stations(committed_rows(spark, base), timestamp_literal(at), max_age_hours)


def flatline_runs(spark, base, min_points: int = 8):
    return series.flatline_runs(committed_rows(spark, base), min_points)


def rate_of_change_alerts(spark, base, max_rate_per_hour: float = 0.5):
    return series.rate_of_change_alerts(committed_rows(spark, base), max_rate_per_hour)


def high_level_episodes(spark, base, threshold: float = 5.0):
    return series.high_level_episodes(committed_rows(spark, base), threshold)


def series_gap_fill(spark, base, max_gap_minutes: float = 120.0):
    return series.series_gap_fill(committed_rows(spark, base), max_gap_minutes)


def station_enriched_readings(spark, base):
    return registry.station_enriched_readings(committed_rows(spark, base), tables.stations(spark, base))


def catchment_daily_rainfall(spark, base):
    return registry.catchment_daily_rainfall(committed_rows(spark, base), tables.stations(spark, base))


def registry_coverage(spark, base):
    return registry.registry_coverage(committed_rows(spark, base), tables.stations(spark, base))


def river_name_variants(spark, base):
    use_job_settings(spark)
    return registry.river_name_variants(tables.stations(spark, base))


def approx_value_quantiles(spark, base):
    return approx.approx_value_quantiles(committed_rows(spark, base))


def approx_distinct_daily(spark, base):
    return approx.approx_distinct_daily(committed_rows(spark, base))


def approx_top_stations(spark, base, k: int = 10):
    return approx.approx_top_stations(committed_rows(spark, base), k)


def approx_ingest_lag_percentiles(spark, base):
    return approx.approx_ingest_lag_percentiles(committed_rows(spark, base))


def documents_from_readings(spark, base):
    return documents.documents_from_readings(committed_rows(spark, base))


def readings_to_flat_messages(spark, base):
    return messages.readings_to_flat_messages(committed_rows(spark, base))


def station_status_conflicts(spark, base):
    """Registry status against activity: inactive stations still reporting, active ones silent."""
    return registry.station_status_conflicts(committed_rows(spark, base), tables.stations(spark, base))


def series_daily_completeness(spark, base):
    """Per series and day, readings received against the slots its usual step implies."""
    return series.series_daily_completeness(committed_rows(spark, base))


def rainfall_neighbour_check(spark, base, within_km: float = 50.0):
    """Rain gauges that stay dry while the gauges around them get rain."""
    return rainfall.rainfall_neighbour_check(committed_rows(spark, base), tables.stations(spark, base), within_km)


def catchment_rain_response(spark, base):
    """Per catchment, how many days after rain the water levels rise."""
    return rainfall.catchment_rain_response(committed_rows(spark, base), tables.stations(spark, base))
