"""JSON jobs against plain-Python versions of their rules, on real and odd tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pandas as pd
import pytest

from gaugeflow.operators import topics
from gaugeflow.plans import topics as tj
from tests import brute
from tests.oracle import norm


def _topic_rows(spark, base, name):
    df = spark.read.parquet(f"{base}/{name}.parquet").select("topic_partition", "topic_offset", "value")
    return [tuple(r) for r in df.collect()]


def _norm_rows(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def _spark(df):
    return Counter(tuple(norm(r[c]) for c in df.columns) for r in df.collect())


BASES = ["small_dir", "sf_dir", "odd_dir"]


@pytest.mark.parametrize("which", BASES)
def test_raw_to_flat(spark, request, which):
    base = request.getfixturevalue(which)
    stamp = dt.datetime(2024, 6, 2)
    want = _norm_rows(brute.raw_to_flat(_topic_rows(spark, base, "raw_messages"), stamp))
    got = _spark(tj.raw_to_flat(spark, base))
    assert got == want


@pytest.mark.parametrize("which", BASES)
def test_raw_document_violations(spark, request, which):
    base = request.getfixturevalue(which)
    rows = _topic_rows(spark, base, "raw_messages")
    want = _norm_rows((p, o, r) for p, o, t in rows if (r := brute.raw_reason(t)) is not None)
    got = _spark(tj.raw_document_violations(spark, base))
    assert got == want


def test_violations_and_rows_are_disjoint(spark, sf_dir):
    bad = tj.raw_document_violations(spark, sf_dir).select("topic_partition", "topic_offset")
    flat = tj.raw_to_flat(spark, sf_dir).selectExpr("source_partition AS topic_partition", "source_offset AS topic_offset")
    assert bad.intersect(flat).count() == 0


@pytest.mark.parametrize("which", BASES)
def test_flat_to_table(spark, request, which):
    base = request.getfixturevalue(which)
    want = _norm_rows(brute.flat_to_table(_topic_rows(spark, base, "flat_messages")))
    assert _spark(tj.flat_to_table(spark, base)) == want


@pytest.mark.parametrize("which", BASES)
def test_flat_to_table_compat(spark, request, which):
    base = request.getfixturevalue(which)
    want = _norm_rows(brute.flat_to_table_compat(_topic_rows(spark, base, "flat_messages")))
    assert _spark(tj.flat_to_table_compat(spark, base)) == want


@pytest.mark.parametrize("which", BASES)
def test_flat_message_violations(spark, request, which):
    base = request.getfixturevalue(which)
    rows = _topic_rows(spark, base, "flat_messages")
    want = _norm_rows((p, o, *v) for p, o, t in rows if (v := brute.flat_violation(t)) is not None)
    assert _spark(tj.flat_message_violations(spark, base)) == want


@pytest.mark.parametrize("which", BASES)
def test_test_message_parse_and_audit(spark, request, which):
    base = request.getfixturevalue(which)
    rows = _topic_rows(spark, base, "test_messages")
    parsed = [(p, o, *m) for p, o, t in rows if (m := brute.test_message(t)) is not None]
    assert _spark(tj.test_message_parse(spark, base)) == _norm_rows(parsed)

    def expected(rv):
        return None if rv is None else ("High" if rv > 5 else "Low")

    audit = [(p, o, rv, st, expected(rv)) for p, o, rv, _, st in parsed if expected(rv) is None or st != expected(rv)]
    assert _spark(tj.label_audit(spark, base)) == _norm_rows(audit)

    train = [(rv, st) for _, _, rv, _, st in parsed if rv is not None and st in ("High", "Low")]
    errors = [(sum((rv > t) != (st == "High") for rv, st in train), t) for t in range(8)]
    best_errors, best_t = min(errors)
    got = tj.status_threshold_learn(spark, base).collect()[0]
    assert (got["threshold"], got["errors"], got["examples"]) == (best_t, best_errors, len(train))


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_reading_time_parse(spark, request, which):
    base = request.getfixturevalue(which)
    want = []
    for p, o, t in _topic_rows(spark, base, "raw_messages"):
        d = brute.loads(t)
        if not isinstance(d, dict) or not isinstance(d.get("items"), dict):
            continue
        ms = d["items"].get("measures")
        if not isinstance(ms, list):
            continue
        for i, m in enumerate(ms):
            if isinstance(m, dict) and isinstance(m.get("latestReading"), dict) and "dateTime" in m["latestReading"]:
                x = m["latestReading"]["dateTime"]
                text = x if isinstance(x, str) else None
                want.append((p, o, i, text, brute.strict_instant(text)))
    assert _spark(tj.reading_time_parse(spark, base)) == _norm_rows(want)


def test_strict_time_rules(spark):
    from pyspark.sql import functions as F

    from gaugeflow.functions.timefmt import parse_strict_offset_instant

    cases = {
        "2024-01-01T10:00:00Z": dt.datetime(2024, 1, 1, 10),
        "2024-01-01T10:00:00+01:00": dt.datetime(2024, 1, 1, 9),
        "2024-01-01T10:00:00+0100": dt.datetime(2024, 1, 1, 9),
        "2024-01-01T10:00:00-0130": dt.datetime(2024, 1, 1, 11, 30),
        "2024-1-1T1:0:0Z": None,
        "2024-01-01T10:00:00+01": None,
        "2024-01-01T10:00:00": None,
        "2024-01-01T10:00:00.5Z": None,
        "2024-02-30T10:00:00Z": None,
        "2024-01-01t10:00:00z": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["u"] for r in df.select("t", parse_strict_offset_instant(F.col("t")).alias("u")).collect()}
    assert got == cases


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_topic_key_profile(spark, request, which):
    base = request.getfixturevalue(which)
    names = ("raw_messages", "flat_messages", "test_messages")
    texts = {n: [r.value for r in spark.read.parquet(f"{base}/{n}.parquet").select("value").collect()] for n in names}
    want = brute.json_profile(texts)
    got = {
        (r.topic, r.path, r.json_type): (r.messages, r.occurrences)
        for r in tj.topic_key_profile(spark, base).collect()
    }
    assert got == want


def test_key_profile_holds_few_paths_at_once(spark, monkeypatch):
    """Made-up messages whose keys are ids: a task hands its counts on, and the sums stay right."""
    monkeypatch.setattr(topics, "MOST_PATHS", 50)
    values = [f'{{"id{i}": 1, "n": 123456789012345678901}}' for i in range(500)]
    parts = list(topics._profile_partition([pd.DataFrame({"topic": "t", "value": values})]))
    assert len(parts) > 5 and max(map(len, parts)) < 60
    got = topics.topic_key_profile({"t": spark.createDataFrame([(v,) for v in values], "value string").coalesce(1)}).collect()
    found = {(r.path, r.json_type): (r.messages, r.occurrences) for r in got}
    assert len(found) == 502 and found["$.n", "integer"] == (500, 500) and found["$.id7", "integer"] == (1, 1)
