"""Jobs over the topics and the poll log: parsing, decoding, validation and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.functions.timefmt import timestamp_literal
from gaugeflow.operators import approx, documents, fetch, labels, messages, topics
from gaugeflow.session import use_job_settings
from gaugeflow.sources import tables

# Processing stamp used when a parse job is replayed over retained documents
# and no stamp is given: the end of the feed's observation span.
DEFAULT_STAMP = "2024-06-02T00:00:00Z"


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    use_job_settings(spark)
    return tables.read_table(spark, base, name)


def _messages(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A topic table for per-message JSON work, spread over every core."""
    return tables.spread(_read(spark, base, name))


def raw_to_flat(spark, base, created_at: str = DEFAULT_STAMP):
    """Every valid raw document flattened to typed readings with its source position."""
    return documents.flatten_documents(_messages(spark, base, "raw_messages"), timestamp_literal(created_at))


def raw_document_violations(spark, base):
    return documents.raw_document_violations(_messages(spark, base, "raw_messages"))


def reading_time_parse(spark, base):
    return documents.reading_time_parse(_messages(spark, base, "raw_messages"))


def flat_to_table(spark, base):
    """Flat messages decoded by key name into typed readings (the batch form of the table job)."""
    return messages.decode_flat_messages(_messages(spark, base, "flat_messages"))


def flat_to_table_compat(spark, base):
    return messages.decode_flat_messages_compat(_messages(spark, base, "flat_messages"))


def flat_message_violations(spark, base):
    return messages.flat_message_violations(_messages(spark, base, "flat_messages"))


def flat_topic_tail(spark, base, subscribed_at: str = "2024-05-15T00:00:00Z"):
    return topics.topic_tail(_read(spark, base, "flat_messages"), timestamp_literal(subscribed_at))


def _topics(spark, base):
    return {name: _read(spark, base, name) for name in ("raw_messages", "flat_messages", "test_messages")}


def _topics_spread(spark, base):
    return {name: _messages(spark, base, name) for name in ("raw_messages", "flat_messages", "test_messages")}


def topic_offset_gaps(spark, base):
    return topics.topic_offset_gaps(_topics(spark, base))


def topic_key_profile(spark, base):
    return topics.topic_key_profile(_topics_spread(spark, base))


def topic_throughput(spark, base):
    return topics.topic_throughput(_read(spark, base, "flat_messages"))


def test_message_parse(spark, base):
    return labels.test_message_parse(_read(spark, base, "test_messages"))


def label_audit(spark, base):
    return labels.label_audit(_read(spark, base, "test_messages"))


def status_threshold_learn(spark, base):
    return labels.status_threshold_learn(_read(spark, base, "test_messages"))


def fetch_error_rates(spark, base):
    return fetch.fetch_error_rates(_read(spark, base, "fetch_results"))


def fetch_latency_daily(spark, base):
    return fetch.fetch_latency_daily(_read(spark, base, "fetch_results"))


def approx_fetch_latency(spark, base):
    return approx.approx_fetch_latency(_read(spark, base, "fetch_results"))


def fetch_publish_reconcile(spark, base):
    return fetch.fetch_publish_reconcile(_read(spark, base, "fetch_results"), _read(spark, base, "raw_messages"))


def station_ingest_funnel(spark, base):
    """Per station and day, where polls are lost on their way to readings."""
    return fetch.station_ingest_funnel(_read(spark, base, "fetch_results"), _messages(spark, base, "raw_messages"))


def poll_period_drift(spark, base):
    """Per station, actual poll intervals against the registry's requested period."""
    return fetch.poll_period_drift(_read(spark, base, "fetch_results"), _read(spark, base, "gauge_stations"))
