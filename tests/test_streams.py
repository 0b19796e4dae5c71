"""Streaming jobs drain to the batch answer; ingest, export, compaction and merges keep their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gaugeflow.operators import merge
from gaugeflow.operators.documents import document_outcomes, flatten_documents, raw_document_violations
from gaugeflow.plans import history, ingest, readings, topics
from gaugeflow.schemas import READING_COLUMNS
from gaugeflow.streaming import summaries as S
from gaugeflow.streaming.tables import VersionedTable
from tests.oracle import assert_same_rows


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_two_stage_ingest_lands_parse_rows(spark, request, which):
    base = request.getfixturevalue(which)
    landed = ingest.two_stage_ingest(spark, base)
    _same(landed, topics.raw_to_flat(spark, base).select(*READING_COLUMNS))


def test_ingest_stops_both_jobs_if_one_fails(spark, small_dir, tmp_path, monkeypatch):
    from gaugeflow.config import IngestConfig
    from gaugeflow.streaming import jobs

    def broken(batch):
        raise ValueError("made-up failure")

    monkeypatch.setattr(jobs, "decode_flat_messages", broken)
    with pytest.raises(Exception, match="made-up failure"):
        jobs.drain_ingest(spark, IngestConfig.under(str(tmp_path)), raw_source=f"{small_dir}/raw_messages.parquet")
    assert not spark.streams.active


def test_replay_rebuild_equals_two_stage(spark, small_dir):
    _same(ingest.replay_rebuild_table(spark, small_dir), topics.raw_to_flat(spark, small_dir).select(*READING_COLUMNS))


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_export_and_compaction_keep_rows(spark, request, which):
    base = request.getfixturevalue(which)
    snap = history.committed_snapshot(spark, base)
    exported = ingest.readings_export_by_day(spark, base)
    _same(exported.drop("day"), snap.select(*READING_COLUMNS))
    bad_days = exported.where(
        F.col("value_datatime").isNotNull() & (F.col("day") != F.to_date("value_datatime"))
    ).count()
    assert bad_days == 0
    _same(ingest.table_compact(spark, base), snap.drop("version"))


def test_readings_to_flat_messages_round_trip(spark, sf_dir):
    from gaugeflow.operators.messages import decode_flat_messages

    msgs = readings.readings_to_flat_messages(spark, sf_dir)
    as_topic = msgs.select(
        F.lit(0).alias("topic_partition"), F.monotonically_increasing_id().alias("topic_offset"), "value"
    )
    back = decode_flat_messages(as_topic).select(*READING_COLUMNS)
    _same(back, history.committed_snapshot(spark, sf_dir).select(*READING_COLUMNS))


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_documents_flatten_back_to_rows(spark, request, which):
    from gaugeflow.operators.documents import flatten_documents

    sf_dir = request.getfixturevalue(which)
    docs = readings.documents_from_readings(spark, sf_dir)
    as_topic = docs.select(
        F.lit(0).alias("topic_partition"), F.monotonically_increasing_id().alias("topic_offset"),
        F.col("document").alias("value"), "created_at",
    )
    flat = flatten_documents(as_topic, F.col("created_at"))
    rows = history.committed_snapshot(spark, sf_dir).where(
        "station_reference IS NOT NULL AND created_at IS NOT NULL"
    )
    # A group with a null observation time rebuilds into a document whose
    # dateTime is null, which the parse rules reject; the law covers the rest.
    whole = rows.groupBy("station_reference", "created_at").agg(
        F.min(F.col("value_datatime").isNotNull().cast("int")).alias("ok")
    ).where("ok = 1").drop("ok")
    docs = docs.join(whole, ["station_reference", "created_at"], "left_semi")
    rows = rows.join(whole, ["station_reference", "created_at"], "left_semi")
    strict_time = F.date_trunc("second", "value_datatime")
    expected = rows.withColumn("value_datatime", strict_time).select(*READING_COLUMNS)
    assert (docs.agg(F.sum("measure_count")).first()[0] or 0) == rows.count()
    # Documents carry each row's river name as its group's; compare the other columns.
    cols = [c for c in READING_COLUMNS if c != "river_name"]
    _same(flat.select(*cols), expected.select(*cols))


def _ts(text):
    import datetime as dt

    return dt.datetime.fromisoformat(text)


# Hand-built batches: a late reading, an equal observation time in a later
# batch, null values and ids, and a repeated id with a better created_at later.
BATCH_ROWS = [
    ("t1", 1, "A", "A-level", "2024-03-01 00:15:00", 1.0, "id1", "2024-03-01 00:20:00"),
    ("t1", 1, "A", "A-level", "2024-03-01 00:30:00", 2.0, "id2", "2024-03-01 00:20:00"),
    ("t1", 2, "A", "A-level", "2024-03-01 00:15:00", 9.0, "id1", "2024-03-01 00:40:00"),
    ("t1", 2, "A", "A-level", "2024-03-01 00:30:00", None, "id3", "2024-03-01 00:40:00"),
    ("t1", 3, "B", "B-flow", "2024-03-01 01:00:00", 5.0, None, None),
    ("t1", 3, "B", "B-flow", "2024-03-01 01:00:00", 4.0, "id4", None),
    ("t2", 1, "A", "A-level", "2024-03-01 00:30:00", 3.0, "id2", "2024-03-01 00:10:00"),
    ("t2", 2, "B", "B-flow", "2024-03-01 00:45:00", 7.0, "id5", "2024-03-01 01:10:00"),
    ("t2", 3, "A", "A-level", "2024-03-01 00:30:00", 3.0, "id2", "2024-03-01 00:10:00"),
]
COMMITS = [("t1", 0, 0), ("t1", 1, 1000), ("t2", 1, 1500), ("t1", 2, 2000), ("t2", 2, 2500), ("t1", 3, 3000), ("t2", 3, 3000)]


def test_merges_batch_by_batch_equal_closed_form(spark):
    rows = spark.createDataFrame(
        [(t, v, s, n, _ts(d), x, i, _ts(c) if c else None) for t, v, s, n, d, x, i, c in BATCH_ROWS],
        "table_name string, version bigint, station_reference string, notation string, "
        "value_datatime timestamp, value double, value_id string, created_at timestamp",
    )
    commits = spark.createDataFrame(COMMITS, "table_name string, version bigint, commit_ms bigint")
    state = spark.createDataFrame(
        [], "notation string, station_reference string, value_datatime timestamp, value double, "
        "value_id string, table_name string, version_applied bigint, commit_ms bigint"
    )
    target = spark.createDataFrame(
        [], "value_id string, station_reference string, notation string, created_at timestamp, value double, "
        "value_datatime timestamp, table_name string, version_applied bigint"
    )
    for table, version, ms in sorted(COMMITS, key=lambda c: (c[2], c[0], c[1])):
        batch = rows.where((F.col("table_name") == table) & (F.col("version") == version))
        # The states are a few rows; rebuilding them keeps each merge's plan short.
        merged = merge.latest_merge(state, batch, ms, table, version)
        state = spark.createDataFrame(merged.collect(), merged.schema)
        inserted = merge.dedup_merge(target, batch, table, version)
        target = spark.createDataFrame(inserted.collect(), inserted.schema)
    _same(state.drop("commit_ms"), merge.latest_state(rows, commits))
    _same(target, merge.dedup_state(rows, commits))
    for table, version, ms in COMMITS:
        again = rows.where((F.col("table_name") == table) & (F.col("version") == version))
        _same(merge.dedup_merge(target, again, table, version), target)
        _same(merge.latest_merge(state, again, ms, table, version), state)


def test_merge_sessions_rule():
    gap = 30 * 60_000_000
    points = [(t, t, 1, b) for t, b in [(0, 0), (gap, 1), (3 * gap, 0), (2 * gap, 0)]]
    # 0 and gap are exactly one gap apart (same session); 2*gap bridges gap and 3*gap.
    assert S.merge_sessions(points, gap) == [(0, 3 * gap, 4, 1)]
    assert S.merge_sessions([(0, 0, 1, 0), (gap + 1, gap + 1, 1, 0)], gap) == [(0, 0, 1, 0), (gap + 1, gap + 1, 1, 0)]


def test_sessions_merge_when_late_attempts_bridge_them(spark, sf_dir, tmp_path):
    """Late attempts arriving in a later batch merge sessions emitted earlier."""
    from gaugeflow.sources import tables as tbl

    fetches = tbl.fetch_results(spark, sf_dir)
    folder = str(tmp_path / "fetches")
    first_half_minute = F.second("requested_at") < 30
    fetches.where(first_half_minute).write.mode("append").parquet(folder)
    checkpoint = str(tmp_path / "checkpoint")
    sink = str(tmp_path / "sink")

    def run():
        stream = S.station_sessions(S.fetch_stream(spark, folder, fetches.schema))
        query = (
            stream.writeStream.outputMode("update")
            .foreachBatch(lambda df, bid: df.write.mode("overwrite").parquet(f"{sink}/batch={bid}"))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination(600)

    run()
    fetches.where(~first_half_minute).write.mode("append").parquet(folder)
    run()
    assert_same_rows(S.read_sessions(spark, sink), sf_dir, S.STATION_SESSIONS_SQL)


def test_versioned_table_compaction_and_time_travel(spark, small_dir, tmp_path):
    """Compacting a table changes no visible row, and older versions still read their old rows."""
    from gaugeflow.config import IngestConfig
    from gaugeflow.streaming.jobs import await_all, table_job
    from gaugeflow.streaming.tables import VersionedTable

    cfg = IngestConfig.under(str(tmp_path))
    await_all(spark, [table_job(spark, cfg, source_path=f"{small_dir}/flat_messages.parquet")], 600)
    table = VersionedTable(spark, cfg.table_path, cfg.table_name)
    before = spark.createDataFrame(table.snapshot().collect(), table.snapshot().schema)
    last = table.commits().agg(F.max("version")).first()[0]
    version = table.compact()
    assert version == last + 1
    after = table.snapshot()
    _same(after.drop("version"), before.drop("version"))
    assert [r[0] for r in after.select("version").distinct().collect()] == [version]
    _same(table.snapshot(as_of=last), before)


def test_each_document_is_parsed_once(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/raw_messages.parquet")
    both = document_outcomes(raw, F.current_timestamp())
    assert both._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
    bad = both.where("reason is not null").selectExpr("source_partition", "source_offset", "reason")
    assert sorted(bad.collect()) == sorted(raw_document_violations(raw).collect())
    assert both.where("reason is null").count() == flatten_documents(raw, F.current_timestamp()).count()
