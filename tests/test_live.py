"""Jobs that run side by side: polls land while polling goes on, and appends survive a compaction."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gaugeflow.config import IngestConfig
from gaugeflow.operators.documents import flatten_documents
from gaugeflow.plans import ingest
from gaugeflow.schemas import READING_COLUMNS
from gaugeflow.sources import tables
from gaugeflow.sources.http import recorded_poll
from gaugeflow.streaming.live import live_ingest
from gaugeflow.streaming.tables import VersionedTable


def test_live_run_lands_what_the_jobs_give_one_by_one(spark, small_dir):
    stations, answers = tables.stations(spark, small_dir), tables.read_table(spark, small_dir, "endpoint_bodies")
    messages = None
    for n in range(answers.agg(F.max("poll_no")).first()[0] + 1):
        poll = recorded_poll(stations, answers, n)
        messages = messages.unionByName(poll) if messages else poll
    topic = messages.select(F.lit(0).alias("topic_partition"), F.monotonically_increasing_id().alias("topic_offset"), "value")
    want = flatten_documents(topic, F.current_timestamp()).select(*READING_COLUMNS).drop("created_at")
    landed = ingest.live_ingest(spark, small_dir)
    got = landed.drop("created_at")
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0
    assert landed.where("created_at is null").count() == 0
    assert landed.select("created_at").distinct().count() > 1


def test_a_failing_poll_stops_every_job(spark, tmp_path):
    def poll(n):
        raise ValueError("made up for this test")

    with pytest.raises(Exception, match="made up"):
        live_ingest(spark, IngestConfig.under(str(tmp_path)), poll, 2)
    assert not spark.streams.active


def test_append_lands_above_a_compaction_that_came_first(spark, tmp_path):
    rows = spark.createDataFrame([("a",), ("b",)], "notation string")
    table = VersionedTable(spark, str(tmp_path), "t", ["notation"])
    table.create()
    table.append(rows, "w", 0)
    compactions = []

    def meanwhile(_):
        if not compactions:
            compactions.append(table.compact())
        return False

    version = table.append(rows, "w", 1, crash_before_commit=meanwhile)
    assert version > compactions[0]
    assert table.snapshot().count() == 4
