"""A body is one JSON value: whatever follows it makes the text invalid."""

from __future__ import annotations

from gaugeflow.functions import jsonv as J


def test_text_after_a_body_is_rejected(spark):
    good = ['{"a":1}', ' \n{"a":[1,{"b":"],["}]}\n', "[1,2]", "2.5", "null"]
    bad = ['{"a":1} trailing', '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1}],[', '{"a":1},0],[1', '{"a":1}]', "", " ", None, '{"a":']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "i int, t string")
    got = {r.i for r in rows.where(J.parse("t").isNotNull()).collect()}
    assert got == set(range(len(good)))


def test_numbers_end_with_their_text(spark):
    rows = spark.createDataFrame([('"1.5"',), ('"1.5\\n"',)], "t string").select(J.lenient_double(J.parse("t")).alias("v"))
    assert [r.v for r in rows.collect()] == [1.5, None]


def test_stored_layout_keeps_the_fraction_of_whole_numbers(spark):
    from gaugeflow.operators.messages import decode_flat_messages_compat

    body = '{"station_reference": 2.0, "river_name": 7, "notation": 1.5, "qualifier": true, "unitname": null, "value_id": {"a": 1}, "value": "1.5"}'
    rows = spark.createDataFrame([(0, 0, body)], "topic_partition int, topic_offset long, value string")
    got = decode_flat_messages_compat(rows).first()
    assert (got.f0, got.f1, got.f2, got.f3, got.f5, got.f6, got.f7, got.f9) == ("2.0", "7", None, "1.5", "true", "", 1.5, "null")
