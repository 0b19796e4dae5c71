"""Poller, parse job and table job running side by side, linked only by the two topics."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.config import IngestConfig
from gaugeflow.operators.history import logged_monitor
from gaugeflow.sources.topics import publish
from gaugeflow.streaming.jobs import parse_job, table_job
from gaugeflow.streaming.tables import VersionedTable

log = logging.getLogger(__name__)


def poll_job(spark: SparkSession, cfg: IngestConfig, poll: Callable[[int], DataFrame], polls: int, interval_seconds: int):
    """Publish the messages (column ``value``) of ``poll(0)``, ``poll(1)`` … to the raw topic, one poll per interval."""

    def each(_: DataFrame, tick: int) -> None:
        if tick < polls:
            publish(poll(tick), cfg, cfg.raw_topic, f"poll-{tick}")

    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    return (
        ticks.writeStream.queryName("poll_job")
        .foreachBatch(each)
        .option("checkpointLocation", cfg.checkpoint("poll_job"))
        .trigger(processingTime=f"{interval_seconds} seconds")
        .start()
    )


def live_ingest(
    spark: SparkSession,
    cfg: IngestConfig,
    poll: Callable[[int], DataFrame],
    polls: int,
    interval_seconds: int = 1,
    created_at: Callable[[], Column] = F.current_timestamp,
) -> VersionedTable:
    """Make ``polls`` polls and land their readings while polling goes on; returns the table once all is landed.

    Each job has its own checkpoint.  If one fails, all are stopped and its
    error is raised.  The table's version, last commit and size are logged during the run.
    """
    if not cfg.brokers:
        # The jobs may look for their topics before anything is published.
        for topic in (cfg.raw_topic, cfg.flat_topic):
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(cfg.topic_path(topic))
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    table = VersionedTable(spark, cfg.table_path, cfg.table_name)
    jobs = []
    try:
        jobs.append(table_job(spark, cfg, interval_seconds=interval_seconds))
        jobs += parse_job(spark, cfg, created_at=created_at, interval_seconds=interval_seconds)
        poller = poll_job(spark, cfg, poll, polls, interval_seconds)
        jobs.append(poller)
        seen = -1
        while seen < polls - 1:
            for job in jobs:
                if not job.isActive:
                    raise job.exception() or RuntimeError(f"{job.name} ended while polling went on")
            done = poller.lastProgress["batchId"] if poller.lastProgress else -1
            if done > seen:
                seen = done
                log.info("after poll %d: %s", seen, logged_monitor(table.commits()).first())
            time.sleep(0.2)
        poller.stop()
        for job in (*jobs[1:-1], jobs[0]):
            job.processAllAvailable()
    finally:
        for job in jobs:
            if job.isActive:
                job.stop()
    return table
