"""Reading, series, registry and poll jobs against SQL over the same tables."""

from __future__ import annotations

import statistics

import pytest

from gaugeflow.operators import fetch, readings, registry, series
from gaugeflow.plans import readings as rj
from gaugeflow.plans import topics as tj
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_poll_period_drift(spark, request, which):
    base = request.getfixturevalue(which)
    got = tj.poll_period_drift(spark, base).drop("median_interval_s", "median_to_requested")
    assert_same_rows(got, base, fetch.POLL_PERIOD_DRIFT_SQL)


def test_river_name_variants_match_python(spark, odd_dir):
    import unicodedata

    from gaugeflow.operators.registry import normal_river_name

    names = [r.river_name for r in spark.read.parquet(f"{odd_dir}/gauge_stations.parquet").collect()]
    groups: dict = {}
    for n in names:
        if n is not None:
            groups.setdefault(normal_river_name(n), []).append(n)
    want = {k: (len(set(v)), len(v), sorted(set(v))) for k, v in groups.items()}
    got = {r.normal_name: (r.variants, r.stations, r.spellings) for r in rj.river_name_variants(spark, odd_dir).collect()}
    assert got == want
    for n in names:
        if n is not None:
            assert normal_river_name("  " + n.upper() + chr(9)) == normal_river_name(n)
            assert normal_river_name(unicodedata.normalize("NFD", n)) == normal_river_name(n)
