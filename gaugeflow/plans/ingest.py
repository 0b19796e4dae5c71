"""End-to-end ingest jobs: the two-stage pipeline, rebuilds, exports and table maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.config import IngestConfig
from gaugeflow.functions.timefmt import timestamp_literal
from gaugeflow.operators import merge, registry
from gaugeflow.operators.snapshot import committed
from gaugeflow.schemas import READING_COLUMNS
from gaugeflow.session import new_work_dir, use_job_settings
from gaugeflow.sources import tables
from gaugeflow.sources.http import poll_and_publish, recorded_poll
from gaugeflow.streaming import live
from gaugeflow.streaming.jobs import drain_ingest
from gaugeflow.streaming.maintenance import TablePointer, compact, export_by_day, read_compacted, read_export, visible
from gaugeflow.streaming.tables import VersionedTable

DEFAULT_STAMP = "2024-06-02T00:00:00Z"


def two_stage_ingest(spark: SparkSession, base: str, created_at: str = DEFAULT_STAMP) -> DataFrame:
    """Retained raw documents through the parse job, the flat topic and the table job, then the landed rows.

    Runs in a fresh folder below the session's shared checkpoint folder; the
    processing stamp is fixed to ``created_at`` so a replay is reproducible.
    """
    use_job_settings(spark)
    cfg = IngestConfig.under(new_work_dir(spark, "two_stage_ingest"))
    table = drain_ingest(
        spark, cfg, created_at=lambda: timestamp_literal(created_at), raw_source=f"{base}/raw_messages.parquet"
    )
    return table.snapshot().select(*READING_COLUMNS)


def replay_rebuild_table(spark: SparkSession, base: str, created_at: str = DEFAULT_STAMP) -> DataFrame:
    """Rebuild the landed table from the retained raw topic and swap it in atomically.

    Readers resolve the table through a pointer.  The rebuild runs both jobs
    from fresh checkpoints at the earliest offset into a new table folder;
    only when it has drained does one pointer record switch readers to it.
    """
    use_job_settings(spark)
    work = new_work_dir(spark, "replay_rebuild_table")
    pointer = TablePointer(spark, f"{work}/current")
    old = VersionedTable(spark, f"{work}/table-0", "gauge_readings")
    old.create()
    pointer.swap(old.path)
    cfg = IngestConfig(
        table_path=f"{work}/table-1", checkpoint_root=f"{work}/checkpoints-1", topic_root=f"{work}/topics-1"
    )
    drain_ingest(spark, cfg, created_at=lambda: timestamp_literal(created_at), raw_source=f"{base}/raw_messages.parquet")
    pointer.swap(cfg.table_path)
    return VersionedTable(spark, pointer.current(), cfg.table_name).snapshot().select(*READING_COLUMNS)


def readings_export_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Export committed readings by observation day, twice (a rerun must not double), and read back."""
    use_job_settings(spark)
    out = f"{new_work_dir(spark, 'readings_export_by_day')}/export"
    rows = committed(tables.landed_readings(spark, base), tables.commit_log(spark, base))
    export_by_day(rows, out)
    export_by_day(rows, out)
    return read_export(spark, out)


def table_compact(spark: SparkSession, base: str) -> DataFrame:
    """Compact every landed table into one new version and return the snapshot read after it."""
    use_job_settings(spark)
    out = new_work_dir(spark, "table_compact")
    readings = tables.landed_readings(spark, base)
    commits = tables.commit_log(spark, base)
    new_commits = compact(readings, commits, out)
    after = visible(readings.unionByName(read_compacted(spark, out)), commits.unionByName(new_commits))
    return after.select("table_name", *READING_COLUMNS)


def series_latest_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Latest reading per series after merging every committed batch in commit order."""
    use_job_settings(spark)
    return merge.latest_state(tables.landed_readings(spark, base), tables.commit_log(spark, base))


def reading_dedup_merge(spark: SparkSession, base: str) -> DataFrame:
    """First delivery of every reading id after inserting every committed batch in commit order."""
    use_job_settings(spark)
    return merge.dedup_state(tables.landed_readings(spark, base), tables.commit_log(spark, base))


def station_poll_publish(spark: SparkSession, base: str, timeout: float = 10.0) -> DataFrame:
    """One poll cycle over the station registry: every attempt, with JSON bodies published to the raw topic."""
    use_job_settings(spark)
    cfg = IngestConfig.under(new_work_dir(spark, "station_poll_publish"))
    registry = tables.stations(spark, base)
    tasks = max(1, spark.sparkContext.defaultParallelism)
    return poll_and_publish(spark, registry, cfg, tasks, timeout).drop("body")


def registry_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Bring the station registry up to date from the raw topic, write it as a table and show what changed."""
    use_job_settings(spark)
    path = f"{new_work_dir(spark, 'registry_refresh')}/gauge_stations.parquet"
    messages = tables.spread(tables.read_table(spark, base, "raw_messages"))
    registry.refresh_registry(tables.stations(spark, base), messages).write.parquet(path)
    return spark.read.parquet(path).select("station_reference", "river_name", "change")


def live_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Poll the recorded endpoints poll by poll while both ingest jobs run, then return the landed readings."""
    use_job_settings(spark)
    stations, answers = tables.stations(spark, base), tables.read_table(spark, base, "endpoint_bodies")
    polls = (answers.agg({"poll_no": "max"}).first()[0] or 0) + 1
    cfg = IngestConfig.under(new_work_dir(spark, "live_ingest"))
    table = live.live_ingest(spark, cfg, lambda n: recorded_poll(stations, answers, n), polls)
    return table.snapshot().select(*READING_COLUMNS)
