"""JSON helpers on Spark's VARIANT type.

Documents are parsed once with ``try_parse_json`` and then read with
``try_variant_get``.  Unlike ``from_json``, a variant keeps the difference
between a missing key (SQL NULL) and a JSON null (a variant null), and it
keeps each leaf's JSON type, which the validators need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(text: Column | str) -> Column:
    """Parse JSON text to a variant; null for null or malformed text, or if anything but white space follows the value.

    The parser ignores what comes after a complete value.  The text is therefore
    parsed as the first element of an array whose second is the text's own
    hash: text after the value, even with brackets of its own, displaces the hash.
    """
    text = _col(text)
    mark = F.xxhash64(text)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = lambda p: F.when(F.try_variant_get(p["both"], "$[1]", "bigint") == p["mark"], F.try_variant_get(p["both"], "$[0]", "variant"))
    # The lambda's argument is computed once; written out twice, the text would be parsed for each use.
    return F.transform(F.array(F.struct(both.alias("both"), mark.alias("mark"))), whole)[0]


def path(*keys: str) -> str:
    """A variant path selecting nested object keys, quoted so any key (``@id``) works."""
    return "$" + "".join("['" + k.replace("'", "\\'") + "']" for k in keys)


def get(v: Column, *keys: str, as_type: str = "variant") -> Column:
    """The value at ``keys`` (a variant, or cast to ``as_type``); SQL NULL when a key is absent."""
    return F.try_variant_get(v, path(*keys), as_type)


def is_object(v: Column) -> Column:
    """True when ``v`` is a JSON object; false for any other value or SQL NULL."""
    return F.coalesce(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), F.lit(False))


def json_type(v: Column) -> Column:
    """JSON type name: object, array, string, boolean, null, integer or decimal; SQL NULL if absent."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(s == "VOID", "null")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s.isin(*INTEGER_TYPES), "integer")
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .otherwise("decimal")
    )


def is_text_or_null(v: Column) -> Column:
    """A present value that is a JSON string or null."""
    return F.schema_of_variant(v).isin("STRING", "VOID")


def is_number_or_null(v: Column) -> Column:
    """A present value that is a JSON number or null."""
    s = F.schema_of_variant(v)
    return s.isin("VOID", "DOUBLE", "FLOAT", *INTEGER_TYPES) | s.startswith("DECIMAL")


# A string that is entirely a decimal number: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"


def lenient_text(v: Column) -> Column:
    """Text of a JSON value: strings as is, numbers and booleans as written, arrays and objects
    as compact JSON text; null for JSON null or a missing key."""
    return F.try_variant_get(v, "$", "string")


def lenient_double(v: Column) -> Column:
    """A JSON number, a string holding only a decimal number, or a boolean (1.0 / 0.0) as double."""
    t = json_type(v)
    text = F.try_variant_get(v, "$", "string")
    return (
        F.when(t.isin("integer", "decimal"), F.try_variant_get(v, "$", "double"))
        .when((t == "string") & text.rlike(DECIMAL_TEXT), text.try_cast("double"))
        .when(t == "boolean", F.when(F.try_variant_get(v, "$", "boolean"), 1.0).otherwise(0.0))
    )


def coerce_text(v: Column, written: Column) -> Column:
    """Text the way a tree-model ``asText`` reads any JSON value.

    Strings as is, JSON null as the text ``null``, numbers and booleans as
    they are ``written`` (``2.0`` stays ``2.0``; a parsed number no longer tells), arrays and objects as the empty string; a missing key
    stays SQL NULL.
    """
    t = json_type(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(t == "string", F.try_variant_get(v, "$", "string"))
        .when(t == "null", F.lit("null"))
        .when(t.isin("array", "object"), F.lit(""))
        .otherwise(written)
    )


def coerce_double(v: Column) -> Column:
    """Double the way a tree-model ``asDouble`` reads any JSON value.

    Numbers as themselves, decimal text parsed, ``true`` as 1.0, everything
    else (false, null, other text, arrays, objects) as 0.0; a missing key
    stays SQL NULL.
    """
    return F.when(v.isNull(), F.lit(None).cast("double")).otherwise(F.coalesce(lenient_double(v), F.lit(0.0)))


def as_map(v: Column) -> Column:
    """A variant object as a map of its members; null for any other value or SQL NULL."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows where ``condition`` holds, as a generator rather than a filter.

    A ``where`` on a column computed from parsed JSON is pushed down through
    the projections that compute it, which inlines the parse and every
    extraction into the filter and evaluates them twice.  Exploding a zero- or
    one-element array keeps the same rows while leaving those projections
    evaluated once.
    """
    return df.select("*", F.explode(F.when(condition, F.array(F.lit(True)))).alias("_keep")).drop("_keep")
