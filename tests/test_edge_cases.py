"""Hand-built documents and messages for every validation and decoding case.

All station documents and messages below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gaugeflow.operators import documents, messages

GOOD_MEASURE = {
    "notation": "ST1-up", "parameterName": "Water Level", "qualifier": "Upstream", "unitName": "m",
    "latestReading": {"@id": "reading/1", "value": 0.25, "dateTime": "2024-01-01T10:00:00Z"},
}
SECOND = {
    "notation": "ST1-down", "parameterName": "Water Level", "qualifier": "Downstream", "unitName": "m",
    "latestReading": {"@id": "reading/2", "value": 2.5, "dateTime": "2024-01-01T10:00:00Z"},
}


def doc(measures=None, **items):
    body = {"stationReference": "ST1", "riverName": "River 1", "measures": [GOOD_MEASURE, SECOND]}
    if measures is not None:
        body["measures"] = measures
    body.update(items)
    return json.dumps({"items": body, "meta": {"comment": "x" * 50}})


def with_reading(**changes):
    m = json.loads(json.dumps(GOOD_MEASURE))
    m["latestReading"].update(changes)
    return m


def without(d, key):
    d = json.loads(json.dumps(d))
    d.pop(key)
    return d


CASES = [
    ("valid", doc(), None, 2),
    ("extra keys", json.dumps({"items": {**json.loads(doc())["items"], "extra": [1, 2]}, "x": 1}), None, 2),
    ("empty measures", doc(measures=[]), None, 0),
    ("measures object", doc(measures={}), "bad_shape", 0),
    ("measures text", doc(measures=""), "bad_shape", 0),
    ("measures null", doc().replace('"measures": [', '"measures": null, "x": [', 1), "bad_shape", 0),
    ("single measure object", doc(measures=GOOD_MEASURE), "bad_shape", 0),
    ("river null", doc(riverName=None), None, 2),
    ("value null", doc(measures=[with_reading(value=None)]), None, 1),
    ("value integer", doc(measures=[with_reading(value=2)]), None, 1),
    ("value array", doc(measures=[with_reading(value=[1])]), "bad_type", 0),
    ("value text", doc(measures=[with_reading(value="1.5")]), "bad_type", 0),
    ("missing station", json.dumps({"items": {"riverName": "R", "measures": []}}), "missing_key", 0),
    ("missing qualifier", doc(measures=[without(GOOD_MEASURE, "qualifier")]), "missing_key", 0),
    ("items array", json.dumps({"items": [1]}), "no_items", 0),
    ("no items", json.dumps({"error": 404}), "no_items", 0),
    ("reading text", doc(measures=[{**GOOD_MEASURE, "latestReading": "none"}]), "bad_shape", 0),
    ("second measure bad", doc(measures=[GOOD_MEASURE, with_reading(dateTime="2024-02-30T10:00:00Z")]), "bad_datetime", 0),
    ("truncated", doc()[:40], "bad_json", 0),
    ("array document", "[1, 2]", "bad_json", 0),
    ("offset with colon", doc(measures=[with_reading(dateTime="2024-01-01T10:00:00+01:00")]), None, 1),
    ("offset without colon", doc(measures=[with_reading(dateTime="2024-01-01T10:00:00+0100")]), None, 1),
    ("no offset", doc(measures=[with_reading(dateTime="2024-01-01T10:00:00")]), "bad_datetime", 0),
    ("fraction", doc(measures=[with_reading(dateTime="2024-01-01T10:00:00.5Z")]), "bad_datetime", 0),
    ("unpadded", doc(measures=[with_reading(dateTime="2024-1-1T1:0:0Z")]), "bad_datetime", 0),
    ("null value text", None, "bad_json", 0),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(0, i, text) for i, (_, text, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "topic_partition int, topic_offset bigint, value string")


def test_reasons_and_row_counts(spark, raw):
    reasons = {r.topic_offset: r.reason for r in documents.raw_document_violations(raw).collect()}
    counts = {}
    for r in documents.flatten_documents(raw, F.lit(None).cast("timestamp")).collect():
        counts[r.source_offset] = counts.get(r.source_offset, 0) + 1
    for i, (name, _, reason, rows) in enumerate(CASES):
        assert reasons.get(i) == reason, name
        assert counts.get(i, 0) == rows, name


def test_offsets_give_utc(spark, raw):
    by_offset = {
        r.source_offset: r.value_datatime
        for r in documents.flatten_documents(raw, F.lit(None).cast("timestamp")).collect()
    }
    names = [c[0] for c in CASES]
    assert by_offset[names.index("offset with colon")] == dt.datetime(2024, 1, 1, 9)
    assert by_offset[names.index("offset without colon")] == dt.datetime(2024, 1, 1, 9)


FLAT_VALUES = [
    ('{"value": null}', None, 0.0, "null"),
    ('{"value": "abc"}', None, 0.0, "abc"),
    ('{"value": "1.5"}', 1.5, 1.5, "1.5"),
    ('{"value": 7}', 7.0, 7.0, "7"),
    ('{"value": 1.50}', 1.5, 1.5, None),
    ('{"value": true}', 1.0, 1.0, "true"),
    ('{"value": false}', 0.0, 0.0, "false"),
    ('{"value": [1]}', None, 0.0, ""),
    ('{"value": {"a": 1}}', None, 0.0, ""),
    ('{"other": 1}', None, None, None),
]


def test_flat_value_decoding(spark):
    rows = [(0, i, text) for i, (text, _, _, _) in enumerate(FLAT_VALUES)]
    df = spark.createDataFrame(rows, "topic_partition int, topic_offset bigint, value string")
    decoded = {r.topic_offset: r.value for r in messages.decode_flat_messages(df).collect()}
    compat = {r.topic_offset: (r.f7, r.f0) for r in messages.decode_flat_messages_compat(df).collect()}
    for i, (text, want, want_compat, _) in enumerate(FLAT_VALUES):
        assert decoded[i] == want, text
        assert compat[i][0] == want_compat, text


def test_flat_text_and_times(spark):
    # Made-up flat messages with odd text and timestamp forms.
    rows = [
        (0, 0, '{"station_reference": 7, "river_name": null, "created_at": "2024-03-01 10:00:00", '
               '"value_datatime": "2024-03-01T10:00:00.123+01:00", "notation": [1, 2], "qualifier": {"a": 1}}'),
        (0, 1, '{"created_at": "2024-03-01T10:00:00.1234567Z", "value_datatime": "2024-03-01T10:00:00"}'),
    ]
    df = spark.createDataFrame(rows, "topic_partition int, topic_offset bigint, value string")
    got = {r.topic_offset: r for r in messages.decode_flat_messages(df).collect()}
    assert got[0].station_reference == "7" and got[0].river_name is None
    assert got[0].notation == "[1,2]" and got[0].qualifier == '{"a":1}'
    assert got[0].created_at == dt.datetime(2024, 3, 1, 10)
    assert got[0].value_datatime == dt.datetime(2024, 3, 1, 9, 0, 0, 123000)
    assert got[1].created_at is None
    assert got[1].value_datatime == dt.datetime(2024, 3, 1, 10)
    compat = {r.topic_offset: r for r in messages.decode_flat_messages_compat(df).collect()}
    assert compat[0].f0 == "7" and compat[0].f1 == "null" and compat[0].f3 == "" and compat[0].f5 == ""
    assert compat[0].f2 == "2024-03-01 10:00:00"
