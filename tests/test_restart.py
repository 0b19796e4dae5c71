"""The table job, stopped after a commit and crashed before one, lands every flat message once."""

from __future__ import annotations

from gaugeflow.plans import restart, topics


def test_restart_lands_each_message_once(spark, sf_dir):
    got, want = restart.ingest_restart_resume(spark, sf_dir), topics.flat_to_table(spark, sf_dir)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
