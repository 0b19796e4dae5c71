"""Landing in a Delta table and reading its history, without the connector.

Its place is taken by a small made-up data source that records the rows and options it is
given, so these tests show what the connector is asked to do, not that it does it.
"""

from __future__ import annotations

import datetime as dt
import json
import pathlib
import uuid

import pytest
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from gaugeflow.config import IngestConfig
from gaugeflow.operators.history import logged_growth, logged_monitor, table_growth, table_monitor
from gaugeflow.operators.snapshot import version_at
from gaugeflow.sources.topics import publish
from gaugeflow.streaming.jobs import await_all, table_job
from gaugeflow.streaming.tables import DeltaTable, VersionedTable, checkpoint_stream_id, delta_commits, landing_table


class RecordedTable(DataSource):
    @classmethod
    def name(cls):
        return "recorded_table"

    def writer(self, schema, overwrite):
        return RecordedWriter(dict(self.options), schema.fieldNames(), overwrite)


class RecordedWriter(DataSourceWriter):
    def __init__(self, options, columns, overwrite):
        self.options, self.columns, self.overwrite = options, columns, overwrite

    def write(self, iterator):
        rows = [row["notation"] for row in iterator]
        message = WriterCommitMessage()
        message.rows = rows
        return message

    def commit(self, messages):
        folder = pathlib.Path(self.options["path"])
        folder.mkdir(parents=True, exist_ok=True)
        held = sorted(r for m in messages if m for r in m.rows)
        record = {"options": self.options, "rows": held, "columns": self.columns, "overwrite": self.overwrite}
        (folder / f"{uuid.uuid4().hex}.json").write_text(json.dumps(record))


def test_table_job_lands_each_batch_with_its_stream_and_number(spark, tmp_path, monkeypatch):
    spark.dataSource.register(RecordedTable)
    monkeypatch.setattr(DeltaTable, "source", "recorded_table")
    cfg = IngestConfig.under(str(tmp_path / "work"), table_format="delta")
    for i in range(2):
        publish(spark.createDataFrame([(f'{{"notation": "n{i}"}}',)], "value string"), cfg, cfg.flat_topic)
        await_all(spark, [table_job(spark, cfg)])
    writes = [json.loads(p.read_text()) for p in pathlib.Path(cfg.table_path).glob("*.json")]
    writes.sort(key=lambda w: w["options"]["txnversion"])
    assert [w["rows"] for w in writes] == [["n0"], ["n1"]] and not any(w["overwrite"] for w in writes)
    stream = checkpoint_stream_id(spark, cfg.checkpoint("table_job"))
    assert [(w["options"]["txnappid"], w["options"]["txnversion"]) for w in writes] == [(stream, "0"), (stream, "1")]
    assert json.loads(writes[1]["options"]["usermetadata"])["batch_id"] == 1


def test_unknown_format_is_refused(spark):
    with pytest.raises(ValueError, match="versioned, delta"):
        landing_table(spark, IngestConfig.under("unused", table_format="csv"))


def test_history_reads_as_a_commit_log(spark):
    at = lambda s: dt.datetime(2024, 5, 1, 0, 0, s, 500_000, dt.timezone.utc)
    note = json.dumps({"stream_id": "s2", "batch_id": 4, "operation": "STREAMING UPDATE"})
    # Made-up history with the columns that DESCRIBE HISTORY gives.
    history = [
        (0, at(0), "CREATE TABLE", {}, {}, None),
        (1, at(1), "STREAMING UPDATE", {"queryId": "s1", "epochId": "0"}, {"numOutputRows": "5"}, None),
        (2, at(2), "WRITE", {"mode": "Append"}, {"numOutputRows": "7"}, note),
        (3, at(3), "OPTIMIZE", {}, {"numOutputRows": "12"}, None),
    ]
    kinds = "version long, timestamp timestamp, operation string, operationParameters map<string,string>, operationMetrics map<string,string>, userMetadata string"
    log = delta_commits(spark.createDataFrame(history, kinds), "levels")
    assert [(r.version, r.operation, r.stream_id, r.batch_id, r.rows_added) for r in log.orderBy("version").collect()] == [
        (0, "CREATE TABLE", None, None, 0), (1, "STREAMING UPDATE", "s1", 0, 5), (2, "STREAMING UPDATE", "s2", 4, 7), (3, "OPTIMIZE", None, None, 0)
    ]
    seen = logged_monitor(log).first()
    assert (seen.table_name, seen.version, seen.last_commit.second, seen.num_rows) == ("levels", 3, 3, 12)
    assert [r.total_rows for r in logged_growth(log).orderBy("version").collect()] == [0, 5, 12, 12]
    from pyspark.sql import functions as F

    assert version_at(log, "levels", F.lit(at(2))) == 2


def test_logged_counts_equal_a_full_count(spark, tmp_path):
    cfg = IngestConfig.under(str(tmp_path / "work"))
    for i in range(3):
        rows = spark.range(i * 50).selectExpr("concat('{\"notation\": \"', id, '\"}') as value").repartition(3)
        publish(rows, cfg, cfg.flat_topic)
        await_all(spark, [table_job(spark, cfg)])
    table = VersionedTable(spark, cfg.table_path, cfg.table_name)
    log, rows = table.commits(), table.rows()
    assert logged_monitor(log).collect() == table_monitor(rows, log).collect() and logged_monitor(log).first().num_rows == 150
    assert sorted(logged_growth(log).collect()) == sorted(table_growth(rows, log).collect())
    table.compact()
    assert logged_monitor(table.commits()).first().num_rows == table.snapshot().count() == 150
