"""Station documents: validation, flattening to readings, and rebuilding documents.

A document is valid when it is a JSON object whose ``items`` object has
``stationReference``, ``riverName`` and a ``measures`` array of objects, each
with ``notation``, ``parameterName``, ``qualifier``, ``unitName`` and a
``latestReading`` object with ``@id``, ``value`` and ``dateTime``.  Text
leaves must be strings or null, ``value`` a number or null and ``dateTime`` a
strict ISO instant with an offset.  Other keys are ignored.

Each message is parsed once.  ``items``, every measure and every reading are
cast to maps once, in separate projections, and each measure is reduced to a
struct of flags and typed fields in one ``transform``; the document-level
flags come from one ``aggregate`` over those structs.  Validation and
flattening are therefore narrow (no shuffle): a few projections and one
``posexplode``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions import jsonv as J
from gaugeflow.functions.timefmt import parse_strict_offset_instant

ITEMS_KEYS = ["stationReference", "riverName", "measures"]
MEASURE_KEYS = ["notation", "parameterName", "qualifier", "unitName", "latestReading"]
READING_KEYS = ["@id", "value", "dateTime"]
ITEMS_TEXT = ["stationReference", "riverName"]
MEASURE_TEXT = ["notation", "parameterName", "qualifier", "unitName"]

# Reasons a document cannot be flattened, in the order they are tested.
REASONS = ["bad_json", "no_items", "bad_shape", "missing_key", "bad_type", "bad_datetime"]


OBJECT_TEXT = r"^\s*\{"


def _has_all(m: Column, keys: list[str]) -> Column:
    out = F.lit(True)
    for k in keys:
        out = out & F.map_contains_key(m, k)
    return out


def _all_text(m: Column, keys: list[str]) -> Column:
    out = F.lit(True)
    for k in keys:
        out = out & J.is_text_or_null(m[k])
    return out


def _measure_checks(s: Column) -> Column:
    """Per-measure flags and typed fields from ``struct(m: map, lr: map)``."""
    m, lr = s["m"], s["lr"]
    dt_value = lr["dateTime"]
    dt_text = F.when(F.schema_of_variant(dt_value) == "STRING", F.try_variant_get(dt_value, "$", "string"))
    text_ok = J.is_text_or_null(lr["@id"]) & J.is_number_or_null(lr["value"]) & _all_text(m, MEASURE_TEXT)
    return F.struct(
        (m.isNull() | (F.map_contains_key(m, "latestReading") & lr.isNull())).alias("bad_shape"),
        (~_has_all(m, MEASURE_KEYS) | (lr.isNotNull() & ~_has_all(lr, READING_KEYS))).alias("missing_key"),
        (~text_ok).alias("bad_type"),
        (m.isNotNull() & lr.isNotNull() & F.map_contains_key(lr, "dateTime")).alias("has_date_time"),
        dt_text.alias("date_time_text"),
        parse_strict_offset_instant(dt_text).alias("value_datatime"),
        *[F.try_variant_get(m[k], "$", "string").alias(c) for k, c in MEASURE_FIELDS],
        F.try_variant_get(lr["@id"], "$", "string").alias("value_id"),
        F.try_variant_get(lr["value"], "$", "double").alias("value"),
    )


MEASURE_FIELDS = [
    ("notation", "notation"),
    ("parameterName", "parameter_name"),
    ("qualifier", "qualifier"),
    ("unitName", "unitname"),
]


def checked_documents(messages: DataFrame, keep: list[str] | None = None, raw_measures: bool = False) -> DataFrame:
    """Each raw message with its violation ``reason`` (null when valid) and per-measure details.

    The document is parsed once; ``items`` and each measure and reading are
    turned into maps once, in separate projections, and every check reads
    those maps.  ``measures`` holds one struct per element with its flags and
    typed fields, which flattening explodes directly.  ``keep`` names input
    columns carried through unchanged; ``raw_measures`` also returns the
    measures array itself (``raw_measures``, variants).
    """
    key = ["topic_partition", "topic_offset", *(keep or [])]
    doc = messages.select(
        *key,
        J.parse(F.col("value")).alias("_doc"),
        F.coalesce(F.col("value").rlike(OBJECT_TEXT), F.lit(False)).alias("_obj_text"),
    )
    items = doc.select(
        *key,
        (F.col("_doc").isNotNull() & F.col("_obj_text")).alias("_is_object"),
        J.as_map(J.get(F.col("_doc"), "items")).alias("_items"),
    )
    raw = items.select(
        *key,
        "_is_object",
        "_items",
        F.try_variant_get(F.col("_items")["measures"], "$", "array<variant>").alias("_raw"),
    )
    shaped = raw.select(*key, "_is_object", "_items", "_raw", F.transform("_raw", lambda m: J.as_map(m)).alias("_ms"))
    paired = shaped.select(
        *key,
        "_is_object",
        "_items",
        "_raw",
        F.transform("_ms", lambda m: F.struct(m.alias("m"), J.as_map(m["latestReading"]).alias("lr"))).alias("_pairs"),
    )
    per_measure = paired.select(
        *key,
        "_is_object",
        "_items",
        "_raw",
        F.transform("_pairs", _measure_checks).alias("measures"),
    )
    it = F.col("_items")
    ms = F.col("measures")
    # One pass over the measures gathers every per-measure flag.
    flags = F.aggregate(
        ms,
        F.struct(*[F.lit(False).alias(n) for n in ("bad_shape", "missing_key", "bad_type", "bad_datetime")]),
        lambda acc, e: F.struct(
            (acc["bad_shape"] | e["bad_shape"]).alias("bad_shape"),
            (acc["missing_key"] | e["missing_key"]).alias("missing_key"),
            (acc["bad_type"] | e["bad_type"]).alias("bad_type"),
            (acc["bad_datetime"] | e["value_datatime"].isNull()).alias("bad_datetime"),
        ),
    )
    flagged = per_measure.select(*key, "_is_object", "_items", "_raw", "measures", flags.alias("_f"))
    f = F.col("_f")
    measures_present = F.map_contains_key(it, "measures")
    checks = [
        ~F.col("_is_object"),
        it.isNull(),
        (measures_present & ms.isNull()) | F.coalesce(f["bad_shape"], F.lit(False)),
        ~_has_all(it, ITEMS_KEYS) | F.coalesce(f["missing_key"], F.lit(False)),
        ~_all_text(it, ITEMS_TEXT) | F.coalesce(f["bad_type"], F.lit(False)),
        F.coalesce(f["bad_datetime"], F.lit(False)),
    ]
    reason = F.lit(None).cast("string")
    for name, check in reversed(list(zip(REASONS, checks))):
        reason = F.when(check, F.lit(name)).otherwise(reason)
    return flagged.select(
        *key,
        reason.alias("reason"),
        F.try_variant_get(it["stationReference"], "$", "string").alias("station_reference"),
        F.try_variant_get(it["riverName"], "$", "string").alias("river_name"),
        "measures",
        *([F.col("_raw").alias("raw_measures")] if raw_measures else []),
    )


def raw_document_violations(messages: DataFrame) -> DataFrame:
    """Every raw message that cannot be flattened, with the first reason that applies."""
    checked = checked_documents(messages).select("topic_partition", "topic_offset", "reason")
    return J.keep_rows(checked, F.col("reason").isNotNull())


def require_valid(checked: DataFrame) -> DataFrame:
    """``checked`` documents as they are, but the job fails at the first invalid one, naming its place and reason.

    The check decides which rows there are, so it also runs when none of the
    columns it looks at is selected.
    """
    place = F.concat_ws(", offset ", F.col("topic_partition").cast("string"), F.col("topic_offset").cast("string"))
    failure = F.raise_error(F.concat(F.lit("invalid document in partition "), place, F.lit(": "), F.col("reason")))
    kept = F.when(F.col("reason").isNull(), F.array(F.lit(True))).otherwise(failure.cast("array<boolean>"))
    return checked.select("*", F.explode(kept).alias("_kept")).drop("_kept")


def flatten_documents(messages: DataFrame, created_at: Column, strict: bool = False) -> DataFrame:
    """One typed reading per measure of each valid document.

    ``created_at`` is the processing stamp, evaluated once per document before
    the explode (pass ``F.current_timestamp()`` in a live job, a literal to
    reproduce a run).  Invalid documents give no rows; route them with
    ``raw_document_violations``.  With ``strict`` the first one fails the job.
    """
    return _outcomes(messages, created_at, strict, F.lit(None)).drop("reason")


def document_outcomes(messages: DataFrame, created_at: Column, strict: bool = False) -> DataFrame:
    """``flatten_documents`` and ``raw_document_violations`` from one parse.

    An invalid document gives one row with its ``reason`` and no reading; readings have none.
    """
    return _outcomes(messages, created_at, strict, F.array(F.lit(None)))


def _outcomes(messages: DataFrame, created_at: Column, strict: bool, of_invalid: Column) -> DataFrame:
    stamped = messages.select("topic_partition", "topic_offset", "value", created_at.alias("created_at"))
    checked = checked_documents(stamped, keep=["created_at"])
    if strict:
        checked = require_valid(checked)
    exploded = checked.select(
        F.col("topic_partition").alias("source_partition"),
        F.col("topic_offset").alias("source_offset"),
        "station_reference",
        "river_name",
        "created_at",
        "reason",
        F.posexplode(F.when(F.col("reason").isNull(), F.col("measures")).otherwise(of_invalid)).alias("measure_index", "_e"),
    )
    e = F.col("_e")
    return exploded.select(
        "source_partition",
        "source_offset",
        F.col("measure_index").cast("int"),
        "station_reference",
        "river_name",
        "created_at",
        e["notation"].alias("notation"),
        e["parameter_name"].alias("parameter_name"),
        e["qualifier"].alias("qualifier"),
        e["value_id"].alias("value_id"),
        e["value"].alias("value"),
        e["value_datatime"].alias("value_datatime"),
        e["unitname"].alias("unitname"),
        "reason",
    )


def reading_time_parse(messages: DataFrame) -> DataFrame:
    """Every measure's ``dateTime`` text and its strict UTC parse (null when non-conforming)."""
    checked = checked_documents(messages)
    indexed = F.filter(
        F.transform(
            "measures",
            lambda e, i: F.struct(
                i.alias("measure_index"),
                e["has_date_time"].alias("has"),
                e["date_time_text"].alias("date_time_text"),
                e["value_datatime"].alias("value_datatime"),
            ),
        ),
        lambda x: x["has"],
    )
    exploded = checked.select("topic_partition", "topic_offset", F.explode(indexed).alias("_e"))
    return exploded.select(
        "topic_partition",
        "topic_offset",
        F.col("_e.measure_index").cast("int").alias("measure_index"),
        F.col("_e.date_time_text").alias("date_time_text"),
        F.col("_e.value_datatime").alias("value_datatime"),
    )


def documents_from_readings(rows: DataFrame) -> DataFrame:
    """Rebuild one nested station document per ``(station_reference, created_at)``.

    A group is one station's readings from one processing stamp, so its size
    is bounded by the station's measures per poll.  Measures are ordered by
    notation, then value id (nulls last); nulls are written as JSON null and
    ``dateTime`` as ``yyyy-MM-ddTHH:mm:ssZ``.
    """
    measure = F.struct(
        F.col("notation").isNull().alias("_k1"),
        F.col("notation").alias("_k2"),
        F.col("value_id").isNull().alias("_k3"),
        F.col("value_id").alias("_k4"),
        F.struct(
            F.col("notation").alias("notation"),
            F.col("parameter_name").alias("parameterName"),
            F.col("qualifier").alias("qualifier"),
            F.col("unitname").alias("unitName"),
            F.struct(
                F.col("value_id").alias("@id"),
                F.col("value").alias("value"),
                F.col("value_datatime").alias("dateTime"),
            ).alias("latestReading"),
        ).alias("m"),
    )
    groups = (
        rows.where(F.col("station_reference").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("station_reference", "created_at")
        .agg(F.min("river_name").alias("river_name"), F.array_sort(F.collect_list(measure)).alias("_ms"))
    )
    doc = F.struct(
        F.struct(
            F.col("station_reference").alias("stationReference"),
            F.col("river_name").alias("riverName"),
            F.transform("_ms", lambda x: x["m"]).alias("measures"),
        ).alias("items")
    )
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'", "timeZone": "UTC"}
    return groups.select(
        "station_reference",
        "created_at",
        F.size("_ms").cast("int").alias("measure_count"),
        F.to_json(doc, options).alias("document"),
    )


def station_parse(messages: DataFrame, created_at: Column) -> DataFrame:
    """Each valid document unwrapped: station, river, processing stamp and how many measures it holds."""
    stamped = messages.select("topic_partition", "topic_offset", "value", created_at.alias("created_at"))
    checked = checked_documents(stamped, keep=["created_at"])
    kept = J.keep_rows(checked, F.col("reason").isNull())
    return kept.select(
        "topic_partition",
        "topic_offset",
        "station_reference",
        "river_name",
        "created_at",
        F.size("measures").cast("int").alias("measure_count"),
    )


def measures_explode(messages: DataFrame) -> DataFrame:
    """One row per measure of each valid document, with its parent station and river and the raw measure.

    ``measure`` is the measure object as compact JSON text, before any field
    is typed; ``flatten_documents`` is the typed step.
    """
    checked = checked_documents(messages, raw_measures=True)
    exploded = checked.select(
        "topic_partition",
        "topic_offset",
        "station_reference",
        "river_name",
        F.posexplode(F.when(F.col("reason").isNull(), F.col("raw_measures"))).alias("measure_index", "_m"),
    )
    return exploded.select(
        "topic_partition",
        "topic_offset",
        F.col("measure_index").cast("int"),
        "station_reference",
        "river_name",
        F.to_json(F.col("_m")).alias("measure"),
    )
