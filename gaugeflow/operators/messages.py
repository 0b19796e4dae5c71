"""Flat reading messages: decode into the reading record, validate, and encode rows back.

A flat message is one JSON object with the ten reading keys.  Decoding reads
each key by name from one parsed variant: a missing key or JSON null gives
null, extra keys are ignored, and a message that is not a JSON object gives no
row (see ``flat_message_violations`` for the quarantine report).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions import jsonv as J
from gaugeflow.functions.timefmt import parse_relaxed_instant
from gaugeflow.schemas import READING_COLUMNS, TIMESTAMP_COLUMNS

TOPIC_KEY = ["topic_partition", "topic_offset"]


def json_members(messages: DataFrame) -> DataFrame:
    """Each message's top-level members as a map ``_m`` (null when it is not a JSON object), parsed once."""
    return messages.select(*TOPIC_KEY, J.as_map(J.parse(F.col("value"))).alias("_m"), F.col("value").alias("_json"))


def written_fields() -> Column:
    """The reading keys of the message text ``_json`` as they are written there."""
    return F.from_json("_json", ", ".join(f"{name} string" for name in READING_COLUMNS))


def json_objects(messages: DataFrame) -> DataFrame:
    """Messages that are JSON objects, with their members as a map ``_m``."""
    return J.keep_rows(json_members(messages), F.col("_m").isNotNull())


def decode_reading(members: Column) -> list[Column]:
    """The ten reading columns from a flat message's members (a map of variants)."""
    out = []
    for name in READING_COLUMNS:
        field = members[name]
        if name == "value":
            out.append(J.lenient_double(field).alias(name))
        elif name in TIMESTAMP_COLUMNS:
            text = F.when(J.json_type(field) == "string", F.try_variant_get(field, "$", "string"))
            out.append(parse_relaxed_instant(text).alias(name))
        else:
            out.append(J.lenient_text(field).alias(name))
    return out


def decode_flat_messages(messages: DataFrame) -> DataFrame:
    """Typed readings keyed by topic position, one per message that is a JSON object."""
    return json_objects(messages).select(*TOPIC_KEY, *decode_reading(F.col("_m")))


def decode_flat_messages_compat(messages: DataFrame) -> DataFrame:
    """Readings in the positional stored layout: ``f0``..``f9``, timestamps as text.

    Text columns read any JSON value the way a tree-model ``asText`` does (JSON
    null becomes the text ``null``, arrays and objects the empty string) and
    ``f7`` the way ``asDouble`` does (non-numbers become 0.0).
    """
    parsed = json_objects(messages).withColumn("_text", written_fields())
    cols = []
    for i, name in enumerate(READING_COLUMNS):
        field = F.col("_m")[name]
        coerced = J.coerce_double(field) if name == "value" else J.coerce_text(field, F.col("_text")[name])
        cols.append(coerced.alias(f"f{i}"))
    return parsed.select(*TOPIC_KEY, *cols)


def typed_readings(stored: DataFrame) -> DataFrame:
    """Rows of the positional stored layout (``f0``..``f9``) as typed readings, one for one.

    The text ``null`` stands for a missing text there and becomes null; times
    that cannot be read become null.  A 0.0 written for a missing number cannot be told from a true zero and stays.
    """
    cols = []
    for i, name in enumerate(READING_COLUMNS):
        field = F.col(f"f{i}")
        if name in TIMESTAMP_COLUMNS:
            field = parse_relaxed_instant(field)
        elif name != "value":
            field = F.when(field != "null", field)
        cols.append(field.alias(name))
    return stored.select(*cols)


# A timestamp a flat message must carry: date, T, time, optional fraction, Z or a +HH:MM offset.
STRICT_MESSAGE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"


def flat_message_violations(messages: DataFrame) -> DataFrame:
    """Flat messages that are malformed or off the reading record, with the first failure and field."""
    members = json_members(messages)
    m = F.col("_m")
    typed = members.select(
        *TOPIC_KEY,
        m.isNull().alias("_bad_json"),
        *[J.json_type(m[k]).alias(f"_t_{k}") for k in READING_COLUMNS],
        *[F.try_variant_get(m[k], "$", "string").alias(f"_s_{k}") for k in TIMESTAMP_COLUMNS],
    )

    def t(k: str) -> Column:
        return F.col(f"_t_{k}")

    def first_field(pred) -> Column:
        out = F.lit(None).cast("string")
        for name in reversed(READING_COLUMNS):
            out = F.when(pred(name), F.lit(name)).otherwise(out)
        return out

    missing = first_field(lambda k: t(k).isNull())
    bad_text = first_field(lambda k: F.lit(k != "value") & ~t(k).isin("string", "null"))
    bad_time = first_field(
        lambda k: F.lit(k in TIMESTAMP_COLUMNS)
        & (t(k) == "string")
        & ~F.col(f"_s_{k if k in TIMESTAMP_COLUMNS else TIMESTAMP_COLUMNS[0]}").rlike(STRICT_MESSAGE_TIME)
    )
    reason = (
        F.when(F.col("_bad_json"), F.struct(F.lit("bad_json").alias("r"), F.lit(None).cast("string").alias("f")))
        .when(missing.isNotNull(), F.struct(F.lit("missing_key").alias("r"), missing.alias("f")))
        .when(
            ~t("value").isin("integer", "decimal", "null"),
            F.struct(F.lit("bad_value").alias("r"), F.lit("value").alias("f")),
        )
        .when(bad_text.isNotNull(), F.struct(F.lit("bad_text").alias("r"), bad_text.alias("f")))
        .when(bad_time.isNotNull(), F.struct(F.lit("bad_time").alias("r"), bad_time.alias("f")))
    )
    found = J.keep_rows(typed.select(*TOPIC_KEY, reason.alias("_x")), F.col("_x").isNotNull())
    return found.select(*TOPIC_KEY, F.col("_x.r").alias("reason"), F.col("_x.f").alias("field"))


# Flat messages write timestamps as UTC text with six fraction digits and a Z.
MESSAGE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def encode_reading(cols: list[str] | None = None) -> Column:
    """A reading row as one flat JSON object: nulls written out, timestamps as UTC ISO text."""
    cols = cols or READING_COLUMNS
    options = {"ignoreNullFields": "false", "timestampFormat": MESSAGE_TIME_FORMAT, "timeZone": "UTC"}
    return F.to_json(F.struct(*[F.col(c) for c in cols]), options)


def readings_to_flat_messages(rows: DataFrame) -> DataFrame:
    """One flat message per committed row, keyed by the table and version that landed it."""
    return rows.select("table_name", "version", encode_reading().alias("value"))

