"""Following a topic from the subscription on, and working off a backlog in bounded steps."""

from __future__ import annotations

from gaugeflow.config import IngestConfig
from gaugeflow.sources.topics import publish, tail_topic
from gaugeflow.streaming.jobs import await_all, table_job
from gaugeflow.streaming.tables import VersionedTable


def _send(spark, cfg, topic, *values):
    publish(spark.createDataFrame([(v,) for v in values], "value string").coalesce(1), cfg, topic)


def _tail(spark, cfg, work):
    write = lambda messages: messages.select("value").writeStream.format("parquet").option("path", f"{work}/out")
    return tail_topic(spark, cfg, "news", f"{work}/checkpoint", write)


def _heard(spark, cfg, work):
    """Run the tail once over all that is there, as a job that was started (again) would."""
    await_all(spark, [_tail(spark, cfg, work).trigger(availableNow=True).start()])
    return sorted(r.value for r in spark.read.schema("value string").parquet(f"{work}/out").collect())


def test_only_later_messages_arrive_also_after_a_restart(spark, tmp_path):
    cfg = IngestConfig.under(str(tmp_path / "work"))
    _send(spark, cfg, "news", "before 1", "before 2")
    _send(spark, cfg, "news", "before 3")
    _tail(spark, cfg, tmp_path)
    _send(spark, cfg, "news", "after 1")
    assert _heard(spark, cfg, tmp_path) == ["after 1"]
    _send(spark, cfg, "news", "while stopped")
    assert _heard(spark, cfg, tmp_path) == ["after 1", "while stopped"]
    assert _heard(spark, cfg, tmp_path) == ["after 1", "while stopped"]


def test_backlog_in_several_commits_gives_the_rows_of_one(spark, tmp_path):
    landed = []
    for name, most in (("whole", None), ("parts", 2)):
        cfg = IngestConfig.under(str(tmp_path / name), max_files_per_trigger=most)
        for i in range(5):
            _send(spark, cfg, cfg.flat_topic, f'{{"notation": "n{i}", "value": {i}}}', f'{{"notation": "m{i}"}}')
        await_all(spark, [table_job(spark, cfg)])
        table = VersionedTable(spark, cfg.table_path, cfg.table_name)
        landed.append(sorted((r.notation, r.value) for r in table.snapshot().collect()))
        assert table.commits().where("batch_id is not null").count() == (3 if most else 1)
    assert landed[0] == landed[1] and len(landed[0]) == 10
