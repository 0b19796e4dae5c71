"""Commit history and committed-snapshot jobs against SQL over the same tables."""

from __future__ import annotations

import pytest

from gaugeflow.operators import history, snapshot
from gaugeflow.plans import history as jobs
from tests.oracle import assert_same_rows, duck

CASES = [
    (jobs.table_freshness, history.TABLE_FRESHNESS_SQL),
    (jobs.committed_snapshot, snapshot.COMMITTED_SNAPSHOT_SQL),
    (jobs.table_monitor, history.TABLE_MONITOR_SQL),
    (jobs.table_growth, history.TABLE_GROWTH_SQL),
    (jobs.commit_interval_stats, history.COMMIT_INTERVAL_STATS_SQL),
    (jobs.commit_audit, history.COMMIT_AUDIT_SQL),
    (jobs.writer_restarts, history.WRITER_RESTARTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), base, sql)


@pytest.mark.parametrize("job,sql", CASES[3:], ids=[c[0].__name__ for c in CASES[3:]])
def test_blocks_of_versions_are_stitched(spark, odd_dir, monkeypatch, job, sql):
    monkeypatch.setattr(history, "BLOCK", 3)
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_growth_ends_at_monitor_rows(spark, sf_dir):
    growth = jobs.table_growth(spark, sf_dir).toPandas()
    monitor = jobs.table_monitor(spark, sf_dir).toPandas().set_index("table_name")
    for name, part in growth.groupby("table_name"):
        part = part.sort_values("version")
        assert part["total_rows"].is_monotonic_increasing
        assert part["total_rows"].iloc[-1] == monitor.loc[name, "num_rows"]


def test_snapshot_as_of_version_laws(spark, sf_dir):
    con = duck(sf_dir)
    table, top = con.execute("SELECT min(table_name), NULL FROM commit_log").fetchall()[0]
    top = con.execute(f"SELECT max(version) FROM commit_log WHERE table_name = '{table}'").fetchall()[0][0]
    latest = jobs.snapshot_as_of_version(spark, sf_dir, table, top).count()
    full = jobs.committed_snapshot(spark, sf_dir).where(f"table_name = '{table}'").count()
    assert latest == full
    earlier = jobs.snapshot_as_of_version(spark, sf_dir, table, top // 2).count()
    assert earlier <= latest


def test_snapshot_rejects_uncommitted_version(spark, sf_dir):
    with pytest.raises(ValueError):
        jobs.snapshot_as_of_version(spark, sf_dir, "no_such_table", 1)


def test_snapshot_as_of_time_matches_version(spark, sf_dir):
    con = duck(sf_dir)
    table = con.execute("SELECT min(table_name) FROM commit_log").fetchall()[0][0]
    version = con.execute(
        f"SELECT max(version) FROM commit_log WHERE table_name = '{table}' "
        "AND commit_ms <= epoch_ms(TIMESTAMPTZ '2024-04-15 00:00:00+00')"
    ).fetchall()[0][0]
    by_time = jobs.snapshot_as_of_time(spark, sf_dir, table, "2024-04-15T00:00:00Z")
    by_version = jobs.snapshot_as_of_version(spark, sf_dir, table, version)
    assert by_time.exceptAll(by_version).count() == 0 and by_version.exceptAll(by_time).count() == 0


def test_table_reads_and_merges_match_sql(spark, sf_dir, odd_dir):
    from gaugeflow.operators import merge
    from gaugeflow.plans import ingest, steps

    for base in (sf_dir, odd_dir):
        assert_same_rows(steps.table_version(spark, base), base, history.TABLE_VERSION_SQL)
        assert_same_rows(steps.commit_times(spark, base), base, history.COMMIT_TIMES_SQL)
        assert_same_rows(ingest.series_latest_upsert(spark, base), base, merge.LATEST_STATE_SQL)
        assert_same_rows(ingest.reading_dedup_merge(spark, base), base, merge.DEDUP_STATE_SQL)
