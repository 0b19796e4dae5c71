"""Upgrading stored tables and refreshing the registry, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import json

from gaugeflow.operators.registry import refresh_registry
from gaugeflow.schemas import READING_COLUMNS
from gaugeflow.streaming.tables import VersionedTable
from gaugeflow.streaming.upgrade import upgrade_stored_table

STORED = ", ".join(f"f{i} {'double' if i == 7 else 'string'}" for i in range(10))


def test_stored_rows_become_typed_once(spark, tmp_path):
    rows = [
        ("S1", "null", "2024-03-01T10:00:00.5Z", "n", "", "Null", None, 0.0, "2024-03-01 11:00:00+01:00", "null "),
        ("S1", "null", "2024-03-01T10:00:00.5Z", "n", "", "Null", None, 0.0, "2024-03-01 11:00:00+01:00", "null "),
        ("null", "Wye", "null", "n", "p", "q", "v", None, "yesterday", "m"),
    ]
    spark.createDataFrame(rows, STORED).write.parquet(f"{tmp_path}/old")
    table = VersionedTable(spark, f"{tmp_path}/new", "readings")
    upgrade_stored_table(spark, f"{tmp_path}/old", table, "parquet")
    upgrade_stored_table(spark, f"{tmp_path}/old", table, "parquet")
    got = sorted((tuple(r) for r in table.snapshot().select(*READING_COLUMNS).collect()), key=repr)
    first = ("S1", None, dt.datetime(2024, 3, 1, 10, 0, 0, 500000), "n", "", "Null", None, 0.0, dt.datetime(2024, 3, 1, 10), "null ")
    assert got == [first, first, (None, "Wye", None, "n", "p", "q", "v", None, None, "m")]
    assert spark.read.parquet(f"{tmp_path}/old").count() == 3


def _message(offset, station, river, minute=0, **items):
    body = {"items": {"stationReference": station, "riverName": river, "measures": [], **items}}
    return (0, offset, dt.datetime(2024, 3, 1, 0, minute), json.dumps(body))


def test_registry_follows_the_newest_documents(spark):
    stations = spark.createDataFrame(
        [("A", "Wye", "Ross"), ("B", None, "Bath"), ("C", "Usk", None), ("D", "Dee", None)],
        "station_reference string, river_name string, town string",
    )
    messages = spark.createDataFrame(
        [
            _message(1, "A", "River Wye", 5),
            _message(2, "A", "wye", 5),
            _message(3, "A", "older", 1),
            _message(4, "A", None, 9),
            _message(5, "B", "Avon"),
            _message(6, "C", "Usk"),
            _message(7, "D", "invalid", measures="none"),
            _message(8, "E", None),
            _message(9, None, "nobody"),
        ],
        "topic_partition int, topic_offset long, msg_timestamp timestamp, value string",
    )
    once = refresh_registry(stations, messages)
    assert sorted(map(tuple, once.collect()), key=repr) == [
        ("A", "wye", "Ross", "renamed"),
        ("B", "Avon", "Bath", "renamed"),
        ("C", "Usk", None, "unchanged"),
        ("D", "Dee", None, "unchanged"),
        ("E", None, None, "added"),
    ]
    again = refresh_registry(once.drop("change"), messages)
    assert {r.change for r in again.collect()} == {"unchanged"}
