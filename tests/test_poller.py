"""The poller against file endpoints: JSON bodies are published unchanged, others only logged."""

from __future__ import annotations

import json
import ssl
import time

import pandas as pd
from pyspark.sql import functions as F

from gaugeflow.config import IngestConfig
from gaugeflow.sources.http import KeptConnections, fetcher, poll_and_publish, poll_once, poll_stream
from gaugeflow.sources.topics import read_topic


def test_poll_cycle_publishes_json_bodies(spark, tmp_path):
    # Made-up station documents served from files instead of live endpoints.
    good = tmp_path / "ST1.json"
    good.write_text(json.dumps({"items": {"stationReference": "ST1", "riverName": "R", "measures": []}}))
    broken = tmp_path / "ST2.json"
    broken.write_text("<html>maintenance</html>")
    missing = tmp_path / "ST3.json"
    registry = spark.createDataFrame(
        [("ST1", good.as_uri()), ("ST2", broken.as_uri()), ("ST3", missing.as_uri()), ("ST4", None)],
        "station_reference string, endpoint_url string",
    )
    cfg = IngestConfig.under(str(tmp_path / "work"))
    attempts = {r.station_reference: r for r in poll_and_publish(spark, registry, cfg, tasks=2).collect()}
    assert set(attempts) == {"ST1", "ST2", "ST3"}
    assert attempts["ST1"].http_status == 200 and attempts["ST1"].error is None
    assert attempts["ST2"].http_status == 200 and attempts["ST2"].body_bytes == len("<html>maintenance</html>")
    assert attempts["ST3"].http_status is None and attempts["ST3"].error
    published = read_topic(spark, cfg, cfg.raw_topic)
    assert [r.value for r in published.collect()] == [good.read_text()]
    assert published.where(F.col("msg_key").isNotNull()).count() == 0


def test_slow_stations_are_polled_side_by_side(spark, tmp_path):
    """Any fetch function can be given; 32 answers of half a second each do not take 16 seconds."""

    def slow(url, timeout):
        # Made-up answers instead of live endpoints.
        time.sleep(0.5)
        return 200, None, json.dumps({"url": url}).encode()

    registry = spark.range(32).selectExpr("concat('ST', id) station_reference", "concat('made-up:', id) endpoint_url")
    cfg = IngestConfig.under(str(tmp_path / "work"))
    poll_and_publish(spark, registry.limit(1), cfg, tasks=1, fetch=slow).unpersist()
    started = time.monotonic()
    attempts = poll_and_publish(spark, registry, cfg, tasks=2, fetch=slow)
    assert time.monotonic() - started < 10
    assert attempts.where("http_status = 200").count() == 32
    assert read_topic(spark, cfg, cfg.raw_topic).count() == 33


def test_polls_are_counted_and_go_on_after_a_restart(spark, tmp_path):
    # A made-up station document served from a file.
    good = tmp_path / "ST1.json"
    good.write_text('{"items": {}}')
    spark.createDataFrame([("ST1", good.as_uri())], "station_reference string, endpoint_url string").write.parquet(f"{tmp_path}/stations")
    cfg = IngestConfig.under(str(tmp_path / "work"))
    for polls in (2, 5):
        query = poll_stream(spark, f"{tmp_path}/stations", cfg, 1, attempts_path=f"{tmp_path}/attempts", interval_seconds=1, polls=polls)
        query.processAllAvailable()
        query.stop()
        made = spark.read.parquet(f"{tmp_path}/attempts").groupBy("batch").count().collect()
        assert sorted(map(tuple, made)) == [(poll, 1) for poll in range(polls)]
    assert read_topic(spark, cfg, cfg.raw_topic).count() == 5


def test_a_bad_body_does_not_end_the_poll(spark):
    """Made-up answers: nested beyond any parser's limit, a repeated key, and text after the document."""
    bodies = {"deep": "[" * 200_000 + "]" * 200_000, "repeated": '{"a": 1, "a": 2}', "after": "{} {}", "good": "{}"}
    registry = spark.createDataFrame([(k, k) for k in bodies], "station_reference string, endpoint_url string")
    attempts = poll_once(registry, 2, fetch=lambda url, timeout: (200, None, bodies[url].encode())).collect()
    assert {r.station_reference: r.body_bytes for r in attempts} == {k: len(v) for k, v in bodies.items()}
    assert {r.station_reference for r in attempts if r.body} == {"repeated", "good"}


class FakeConnection:
    """Stands in for a network connection; the host closes it after three answers."""

    made = 0

    def __init__(self, host, timeout):
        FakeConnection.made += 1
        self.left = 3

    def request(self, method, target, headers):
        if not self.left:
            raise ConnectionResetError("closed by host")
        self.left -= 1
        self.target = target

    def getresponse(self):
        body = self.target.encode()
        return type("Response", (), {"status": 200, "read": lambda self: body})()

    def close(self):
        self.left = 0


def test_connections_are_kept(monkeypatch):
    monkeypatch.setattr("http.client.HTTPConnection", FakeConnection)
    monkeypatch.setattr("urllib.request.getproxies", dict)
    get = KeptConnections()
    answers = [get(f"http://made-up.example/{i}?q=1", 1.0) for i in range(9)]
    assert answers == [(200, None, f"/{i}?q=1".encode()) for i in range(9)] and FakeConnection.made == 3


def test_certificates_are_loaded_once(monkeypatch):
    """Stations whose made-up host cannot be reached do not load the trusted certificates again and again."""
    made, make = [], ssl.create_default_context

    def counted(*args, **options):
        made.append(1)
        return make(*args, **options)

    monkeypatch.setattr("ssl.create_default_context", counted)
    monkeypatch.setattr("ssl._create_default_https_context", counted)
    monkeypatch.setattr("urllib.request.getproxies", dict)
    stations = pd.DataFrame({"station_reference": [str(i) for i in range(40)], "endpoint_url": "https://made-up.invalid/1"})
    attempts = next(fetcher(1.0)(iter([stations])))
    assert len(attempts) == 40 and attempts["error"].notna().all() and len(made) == 1
