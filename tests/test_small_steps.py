"""The console side of the table job, nulls in encoded messages, and the processing stamp."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from gaugeflow.config import IngestConfig
from gaugeflow.operators.labels import encode_test_message
from gaugeflow.plans import steps
from gaugeflow.sources.topics import publish
from gaugeflow.streaming.jobs import await_all, table_job


def test_committed_rows_are_shown_beside_the_table(spark, tmp_path, capsys):
    cfg = IngestConfig.under(str(tmp_path / "work"))
    publish(spark.createDataFrame([('{"notation": "shown-on-console"}',)], "value string"), cfg, cfg.flat_topic)
    await_all(spark, [table_job(spark, cfg, console_rows=5)])
    shown = capsys.readouterr().out
    assert "version 1 (batch 0)" in shown and "shown-on-console" in shown


def test_encoded_message_writes_nulls(spark):
    at = F.lit("2024-05-01 10:00:00.5").cast("timestamp")
    text = spark.range(1).select(encode_test_message(F.lit(None).cast("int"), at, F.lit("Low")).alias("value")).first().value
    assert '"random_value":null' in text.replace(" ", "")
    assert json.loads(text) == {"test_data": {"random_value": None}, "timestamp": "2024-05-01 10:00:00.500000", "value_status": "Low"}


def test_documents_of_one_run_share_the_processing_time(spark, small_dir):
    before = dt.datetime.now(dt.timezone.utc).timestamp()
    stamps = steps.ingest_timestamp(spark, small_dir).select(F.unix_micros("created_at")).distinct().collect()
    assert len(stamps) == 1 and before - 1 <= stamps[0][0] / 1e6 <= dt.datetime.now(dt.timezone.utc).timestamp() + 1
