"""Approximate summaries stay inside their error bounds against exact answers."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from gaugeflow.plans import readings, topics
from tests.oracle import duck

COMMITTED = """
  SELECT r.* FROM landed_readings r
  WHERE EXISTS (SELECT 1 FROM commit_log c WHERE c.table_name = r.table_name AND c.version = r.version)
"""


def _rank_ok(values: list[float], got: float, q: float, slack: float) -> bool:
    """``got`` is a value of the group whose 1-based ascending rank is within ``slack`` of ceil(q n)."""
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= slack


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_value_quantiles(spark, request, which):
    base = request.getfixturevalue(which)
    exact = duck(base).execute(
        f"SELECT parameter_name, value FROM ({COMMITTED}) WHERE parameter_name IS NOT NULL AND value IS NOT NULL"
    ).df()
    for r in readings.approx_value_quantiles(spark, base).collect():
        vals = exact.loc[exact.parameter_name == r.parameter_name, "value"].tolist()
        assert r.rows == len(vals)
        for q, got in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert _rank_ok(vals, got, q, 0.01 * len(vals)), (r.parameter_name, q)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_ingest_lag_percentiles(spark, request, which):
    base = request.getfixturevalue(which)
    exact = duck(base).execute(
        f"SELECT station_reference, (epoch_us(created_at) - epoch_us(value_datatime)) / 1e6 AS lag FROM ({COMMITTED}) "
        "WHERE station_reference IS NOT NULL AND created_at IS NOT NULL AND value_datatime IS NOT NULL"
    ).df()
    for r in readings.approx_ingest_lag_percentiles(spark, base).collect():
        vals = exact.loc[exact.station_reference == r.station_reference, "lag"].round(6).tolist()
        assert r.rows == len(vals)
        for q, got in ((0.5, r.p50_lag_s), (0.9, r.p90_lag_s), (0.99, r.p99_lag_s)):
            assert _rank_ok(vals, round(got, 6), q, max(1, 0.01 * len(vals)))


def test_fetch_latency(spark, sf_dir):
    exact = duck(sf_dir).execute(
        "SELECT CAST(requested_at AS DATE) AS day, elapsed_ms FROM fetch_results WHERE http_status = 200 AND error IS NULL"
    ).df()
    for r in topics.approx_fetch_latency(spark, sf_dir).collect():
        vals = exact.loc[exact.day == pd.Timestamp(r.day), "elapsed_ms"].tolist()
        assert r.fetches == len(vals)
        for q, got in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            assert _rank_ok(vals, got, q, max(1, 0.01 * len(vals)))


def test_distinct_daily(spark, sf_dir):
    exact = {
        d: (n, s, k)
        for d, n, s, k in duck(sf_dir).execute(
            f"SELECT CAST(value_datatime AS DATE), count(*), count(DISTINCT notation), count(DISTINCT value_id) "
            f"FROM ({COMMITTED}) WHERE value_datatime IS NOT NULL GROUP BY 1"
        ).fetchall()
    }
    got = readings.approx_distinct_daily(spark, sf_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        n, s, k = exact[r.day]
        assert r.rows == n
        assert abs(r.series - s) <= 0.05 * s and abs(r.readings - k) <= 0.05 * k


def test_top_stations(spark, sf_dir):
    exact = duck(sf_dir).execute(
        f"SELECT station_reference, count(*) AS n FROM ({COMMITTED}) WHERE station_reference IS NOT NULL "
        "GROUP BY 1 ORDER BY n DESC, station_reference"
    ).fetchall()
    got = readings.approx_top_stations(spark, sf_dir).orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, min(10, len(exact)) + 1))
    assert [(r.station_reference, r.estimated_rows) for r in got] == exact[:10]


def test_poll_period_drift_median(spark, sf_dir):
    exact = duck(sf_dir).execute(
        "WITH a AS (SELECT DISTINCT station_reference, epoch_us(requested_at) AS t FROM fetch_results "
        "WHERE station_reference IS NOT NULL) "
        "SELECT station_reference, (t - lag(t) OVER (PARTITION BY station_reference ORDER BY t)) / 1e6 AS s FROM a"
    ).df().dropna()
    for r in topics.poll_period_drift(spark, sf_dir).collect():
        vals = exact.loc[exact.station_reference == r.station_reference, "s"].round(6).tolist()
        assert r.intervals == len(vals)
        assert _rank_ok(vals, round(r.median_interval_s, 6), 0.5, max(1, 0.01 * len(vals)))
