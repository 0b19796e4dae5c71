"""Properties: encoding a reading and decoding it gives it back; parsing adds no shuffle or Python."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugeflow.operators import documents, messages
from gaugeflow.schemas import READING_COLUMNS, READING_SCHEMA

# Made-up readings: any text (including quotes, backslashes and non-ASCII),
# finite doubles and microsecond instants, with nulls anywhere.
text = st.one_of(st.none(), st.text(max_size=20))
instant = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2100, 1, 1)),
)
number = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64))
reading = st.tuples(text, text, instant, text, text, text, text, number, instant, text)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(reading, min_size=1, max_size=40))
def test_decode_undoes_encode(spark, rows):
    df = spark.createDataFrame(rows, READING_SCHEMA)
    encoded = df.select(
        F.lit(0).alias("topic_partition"),
        F.monotonically_increasing_id().alias("topic_offset"),
        messages.encode_reading().alias("value"),
    )
    back = messages.decode_flat_messages(encoded).select(*READING_COLUMNS)
    assert back.exceptAll(df).count() == 0
    assert df.exceptAll(back).count() == 0


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parsing_adds_no_shuffle_or_python(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/raw_messages.parquet")
    flat = spark.read.parquet(f"{small_dir}/flat_messages.parquet")
    for df in (
        documents.flatten_documents(raw, F.current_timestamp()),
        documents.raw_document_violations(raw),
        messages.decode_flat_messages(flat),
        messages.flat_message_violations(flat),
    ):
        plan = _physical(df)
        assert "Exchange" not in plan
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_committed_filter_is_a_semi_join(spark, small_dir):
    from gaugeflow.plans.history import committed_snapshot

    df = committed_snapshot(spark, small_dir)
    df.count()
    plan = _physical(df)
    assert "LeftSemi" in plan


def _render(moment: dt.datetime, sep: str, digits: int, zone: str) -> str:
    text = moment.strftime(f"%Y-%m-%d{sep}%H:%M:%S")
    if digits:
        text += "." + f"{moment.microsecond:06d}"[:digits]
    return text + zone


stamp = st.builds(
    _render,
    st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2100, 1, 1)),
    st.sampled_from(["T", " ", "t", "_"]),
    st.integers(min_value=0, max_value=7),
    st.sampled_from(["", "Z", "+01:00", "-05:30", "+0100", "z", "+01"]),
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(stamp, st.text(max_size=30)), min_size=1, max_size=60))
def test_relaxed_timestamp_parse_matches_rule(spark, texts):
    from gaugeflow.functions.timefmt import parse_relaxed_instant
    from tests import brute

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.u for r in df.select("i", parse_relaxed_instant(F.col("t")).alias("u")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == brute.relaxed_instant(t), t


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(stamp, st.text(max_size=30)), min_size=1, max_size=60))
def test_strict_timestamp_parse_matches_rule(spark, texts):
    from gaugeflow.functions.timefmt import parse_strict_offset_instant
    from tests import brute

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.u for r in df.select("i", parse_strict_offset_instant(F.col("t")).alias("u")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == brute.strict_instant(t), t


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2100, 1, 1)), min_size=1, max_size=60))
def test_plain_text_round_trip(spark, moments):
    from gaugeflow.functions.timefmt import parse_plain_utc, plain_text

    df = spark.createDataFrame([(i, m) for i, m in enumerate(moments)], "i int, t timestamp")
    out = df.select("i", plain_text("t").alias("text")).select("i", "text", parse_plain_utc("text").alias("back"))
    got = {r.i: (r.text, r.back) for r in out.collect()}
    for i, m in enumerate(moments):
        assert got[i] == (str(m), m)
