"""Building-block jobs agree with the end-to-end jobs they are part of."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from gaugeflow.plans import history, steps, topics
from gaugeflow.schemas import READING_COLUMNS


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_topic_round_trips(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/raw_messages.parquet")
    _same(steps.topic_publish_documents(spark, small_dir).select("value"), raw.select("value"))
    _same(steps.topic_scan_earliest(spark, small_dir), raw.select("value"))
    flat = steps.topic_publish_rows(spark, small_dir)
    from gaugeflow.operators.messages import decode_flat_messages

    named = flat.withColumnsRenamed({"source_partition": "topic_partition", "source_offset": "topic_offset"})
    _same(decode_flat_messages(named).select(*READING_COLUMNS), topics.raw_to_flat(spark, small_dir).select(*READING_COLUMNS))
    _same(steps.topic_scan_typed(spark, small_dir), topics.flat_to_table(spark, small_dir))


def test_table_append_and_late_rows(spark, small_dir):
    _same(steps.table_append(spark, small_dir), topics.flat_to_table(spark, small_dir).select(*READING_COLUMNS))
    _same(steps.stream_keep_late_rows(spark, small_dir), history.committed_snapshot(spark, small_dir))


def test_parse_steps(spark, odd_dir):
    flat = topics.raw_to_flat(spark, odd_dir)
    parsed = steps.station_parse(spark, odd_dir)
    assert parsed.agg(F.sum("measure_count")).first()[0] == flat.count()
    exploded = steps.measures_explode(spark, odd_dir)
    _same(
        exploded.select("topic_partition", "topic_offset", "measure_index"),
        flat.selectExpr("source_partition AS topic_partition", "source_offset AS topic_offset", "measure_index"),
    )


def test_coercions_match_compat_decode(spark, odd_dir):
    compat = topics.flat_to_table_compat(spark, odd_dir)
    text = steps.coerce_text(spark, odd_dir)
    pivot = text.groupBy("topic_partition", "topic_offset").pivot("field", READING_COLUMNS).agg(F.first("text"))
    cols = [c for c in READING_COLUMNS if c != "value"]
    want = compat.select("topic_partition", "topic_offset", *[F.col(f"f{READING_COLUMNS.index(c)}").alias(c) for c in cols])
    _same(pivot.select("topic_partition", "topic_offset", *cols), want)
    doubles = steps.coerce_double(spark, odd_dir).select("topic_partition", "topic_offset", F.col("coerced").alias("f7"))
    _same(doubles, compat.select("topic_partition", "topic_offset", "f7"))


def test_table_reads_agree_with_monitor(spark, sf_dir):
    monitor = history.table_monitor(spark, sf_dir)
    _same(steps.table_version(spark, sf_dir), monitor.select("table_name", "version"))
    _same(
        steps.table_last_commit(spark, sf_dir).select("table_name", F.col("last_commit_second").alias("last_commit")),
        monitor.select("table_name", "last_commit"),
    )
    _same(
        steps.table_shape(spark, sf_dir),
        monitor.select("table_name", F.col("num_rows").alias("rows"), F.col("num_columns").alias("columns")),
    )


def test_nested_encoding_round_trips(spark, sf_dir):
    encoded = steps.json_encode_nested(spark, sf_dir)
    from gaugeflow.operators.labels import test_message_parse

    _same(test_message_parse(encoded), topics.test_message_parse(spark, sf_dir))


def test_dynamic_parse_types(spark, odd_dir):
    kinds = {r.json_type for r in steps.json_parse_dynamic(spark, odd_dir).select("json_type").distinct().collect()}
    assert "object" in kinds and "unparseable" in kinds


def test_topic_scan_latest_decodes_the_tail(spark, sf_dir):
    got = steps.topic_scan_latest(spark, sf_dir)
    tail = topics.flat_topic_tail(spark, sf_dir)
    _same(got.select("topic_partition", "topic_offset", "msg_timestamp", "value"), tail)
    decoded = got.where(F.col("reading").isNotNull()).select("topic_partition", "topic_offset", "reading.*")
    from gaugeflow.operators.messages import decode_flat_messages

    _same(decoded, decode_flat_messages(tail))


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_ingest_funnel_counts_each_poll(spark, request, which):
    """Counted again poll by poll from the parse job's own results."""
    base = request.getfixturevalue(which)
    sizes = Counter()
    for r in topics.raw_to_flat(spark, base).select("source_partition", "source_offset", "measure_index").distinct().collect():
        sizes[r.source_partition, r.source_offset] += 1
    bad = {(r.topic_partition, r.topic_offset) for r in topics.raw_document_violations(spark, base).collect()}
    there = {tuple(r) for r in spark.read.parquet(f"{base}/raw_messages.parquet").select("topic_partition", "topic_offset").collect()}
    want = {}
    for p in spark.read.parquet(f"{base}/fetch_results.parquet").collect():
        counts = want.setdefault((p.station_reference, p.requested_at.date()), [0] * 5)
        key = (p.raw_partition, p.raw_offset)
        answered = p.http_status is not None
        published = answered and key in there
        valid = published and key not in bad
        for i, n in enumerate((1, answered, published, valid, sizes[key] if valid else 0)):
            counts[i] += n
    got = topics.station_ingest_funnel(spark, base).collect()
    assert {(r.station_reference, r.day): [r.polls, r.answered, r.published, r.valid, r.readings] for r in got} == want
    assert len(got) == len(want)
