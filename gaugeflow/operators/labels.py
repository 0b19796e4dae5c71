"""The labelled generator topic: decode, audit against the High/Low rule, and learn the cut.

Each message carries ``{"test_data": {"random_value": n}, "timestamp": ..., "value_status": ...}``
and the generator's rule is ``High`` when the value is above 5, else ``Low``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions import jsonv as J
from gaugeflow.functions.timefmt import parse_plain_utc, plain_text
from gaugeflow.operators.readings import threshold_label

TOPIC_KEY = ["topic_partition", "topic_offset"]


def test_message_parse(messages: DataFrame) -> DataFrame:
    """Typed rows: integer random value, UTC send time and the status label as sent."""
    members = messages.select(*TOPIC_KEY, J.as_map(J.parse(F.col("value"))).alias("_m"))
    parsed = J.keep_rows(members, F.col("_m").isNotNull())
    m = F.col("_m")
    rv = J.get(m["test_data"], "random_value")
    sent = m["timestamp"]
    status = m["value_status"]
    return parsed.select(
        *TOPIC_KEY,
        F.when(J.json_type(rv) == "integer", J.get(m["test_data"], "random_value", as_type="int")).alias(
            "random_value"
        ),
        parse_plain_utc(F.when(J.json_type(sent) == "string", F.try_variant_get(sent, "$", "string"))).alias(
            "sent_at"
        ),
        F.when(J.json_type(status) == "string", F.try_variant_get(status, "$", "string")).alias("value_status"),
    )


def label_audit(messages: DataFrame, threshold: int = 5) -> DataFrame:
    """Messages whose label contradicts the rule, or that carry no usable value."""
    decoded = test_message_parse(messages).withColumn(
        "expected_status", threshold_label(F.col("random_value"), threshold)
    )
    agrees = F.col("expected_status").isNotNull() & F.col("value_status").isNotNull() & (
        F.col("value_status") == F.col("expected_status")
    )
    return decoded.where(~agrees).select(*TOPIC_KEY, "random_value", "value_status", "expected_status")


def status_threshold_learn(messages: DataFrame, candidates: range = range(0, 8)) -> DataFrame:
    """The integer cut t (rule: High when value > t) with the fewest training errors, ties to the smallest.

    One aggregate pass counts the errors of every candidate cut at once.
    """
    train = test_message_parse(messages).where(
        F.col("random_value").isNotNull() & F.col("value_status").isin("High", "Low")
    )
    high = F.col("value_status") == "High"
    errors = [
        F.sum(((F.col("random_value") > t) != high).cast("long")).alias(f"e{t}") for t in candidates
    ]
    counts = train.agg(F.count(F.lit(1)).alias("examples"), *errors)
    best = F.array_min(
        F.array(*[F.struct(F.coalesce(F.col(f"e{t}"), F.lit(0)).alias("errors"), F.lit(t).alias("threshold"))
                  for t in candidates])
    )
    return counts.select(
        best["threshold"].cast("int").alias("threshold"),
        best["errors"].cast("long").alias("errors"),
        F.col("examples").cast("long"),
    )


def encode_test_message(random_value, sent_at, status) -> "F.Column":
    """A generator message as JSON: value nested under ``test_data``, plain timestamp text, label."""
    return F.to_json(
        F.struct(
            F.struct(random_value.alias("random_value")).alias("test_data"),
            plain_text(sent_at).alias("timestamp"),
            status.alias("value_status"),
        ),
        {"ignoreNullFields": "false"},
    )
