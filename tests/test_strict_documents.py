"""Invalid documents fail a strict job; odd but valid JSON does not."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gaugeflow.config import IngestConfig
from gaugeflow.operators.documents import flatten_documents, raw_document_violations
from gaugeflow.operators.topics import json_paths
from gaugeflow.sources.topics import publish, read_topic
from gaugeflow.streaming.jobs import await_all, parse_job

READING = '"latestReading": {"@id": "r", "value": 1.5, "dateTime": "2024-05-01T00:00:00Z"}'
MEASURE = f'{{"notation": "n", "parameterName": "p", "qualifier": "q", "unitName": "m", {READING}}}'
# Made-up documents: a good one, one with a repeated key, and one without its river.
GOOD = f'{{"items": {{"stationReference": "S", "riverName": "R", "measures": [{MEASURE}]}}}}'
REPEATED = GOOD.replace('"riverName": "R"', '"riverName": "old", "riverName": "R"')
BAD = GOOD.replace('"riverName": "R", ', "")


def _messages(spark, *values):
    return spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "topic_partition int, topic_offset long, value string")


def test_first_invalid_document_fails_a_strict_job(spark):
    now = F.current_timestamp()
    bad = flatten_documents(_messages(spark, GOOD, BAD), now, strict=True)
    for job in (bad.count, bad.select("created_at").collect, bad.select(F.lit(1)).collect):
        with pytest.raises(Exception, match="partition 0, offset 1: missing_key"):
            job()
    assert flatten_documents(_messages(spark, GOOD, BAD), now).count() == 1
    assert flatten_documents(_messages(spark, GOOD, GOOD), now, strict=True).count() == 2


def test_strict_parse_job_stops_with_the_reason(spark, tmp_path):
    for name, strict in (("lenient", False), ("strict", True)):
        cfg = IngestConfig.under(str(tmp_path / name), strict_documents=strict)
        publish(spark.createDataFrame([(GOOD,), (BAD,)], "value string"), cfg, cfg.raw_topic)
        if strict:
            with pytest.raises(StreamingQueryException, match="missing_key"):
                await_all(spark, parse_job(spark, cfg))
        else:
            await_all(spark, parse_job(spark, cfg))
            assert read_topic(spark, cfg, cfg.flat_topic).count() == 1


def test_repeated_keys_are_read_and_the_last_counts(spark):
    messages = _messages(spark, REPEATED)
    assert raw_document_violations(messages).count() == 0
    assert flatten_documents(messages, F.current_timestamp()).first()["river_name"] == json.loads(REPEATED)["items"]["riverName"]


def test_structure_of_odd_json():
    """Deep nesting, half a surrogate pair, repeated keys, many digits and numbers that JSON lacks, all made up."""
    assert json_paths("[" * 100_000 + "]" * 100_000) == json_paths("NaN") == [("$", "unparseable", 1)]
    assert json_paths(json.dumps({"\ud800": None}))[1] == ("$.\\ud800", "null", 1)
    assert ("$.a", "integer", 2) in json_paths('{"a": 1, "a": 2}') and json_paths("9" * 5000) == [("$", "integer", 1)]
    assert json_paths("null") == [("$", "null", 1)]
