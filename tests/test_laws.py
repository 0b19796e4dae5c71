"""Monotonicity laws of parameterised jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from gaugeflow.plans import history, readings, topics
from tests.oracle import duck


def test_later_subscription_never_adds_tail_rows(spark, sf_dir):
    earlier = topics.flat_topic_tail(spark, sf_dir, subscribed_at="2024-04-01T00:00:00Z")
    later = topics.flat_topic_tail(spark, sf_dir, subscribed_at="2024-05-01T00:00:00Z")
    assert later.exceptAll(earlier).count() == 0
    assert later.count() < earlier.count()


def test_higher_version_never_removes_rows(spark, sf_dir):
    con = duck(sf_dir)
    table = con.execute("SELECT min(table_name) FROM commit_log").fetchall()[0][0]
    versions = [
        v for (v,) in con.execute(f"SELECT version FROM commit_log WHERE table_name = '{table}' ORDER BY version").fetchall()
    ]
    low, high = versions[len(versions) // 4], versions[3 * len(versions) // 4]
    a = history.snapshot_as_of_version(spark, sf_dir, table, low)
    b = history.snapshot_as_of_version(spark, sf_dir, table, high)
    assert a.exceptAll(b).count() == 0


def test_raising_threshold_never_turns_low_into_high(spark, sf_dir):
    key = ["table_name", "version", "value_id", "value"]
    at5 = readings.reading_threshold_label(spark, sf_dir, 5.0).select(*key, F.col("value_status").alias("s5"))
    at8 = readings.reading_threshold_label(spark, sf_dir, 8.0).select(*key, F.col("value_status").alias("s8"))
    pairs = at5.join(at8, key).where((F.col("s5") == "Low") & (F.col("s8") == "High"))
    assert pairs.count() == 0
