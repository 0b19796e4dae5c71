"""Plain-Python versions of the JSON jobs, written straight from their rules, row by row.

They are slow and single-process on purpose: tests run them on the small
tables and compare with the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import json
import re

MISSING = object()
UTC = dt.timezone.utc

ITEMS_KEYS = ["stationReference", "riverName", "measures"]
MEASURE_KEYS = ["notation", "parameterName", "qualifier", "unitName", "latestReading"]
READING_KEYS = ["@id", "value", "dateTime"]
READING_COLUMNS = [
    "station_reference", "river_name", "created_at", "notation", "parameter_name",
    "qualifier", "value_id", "value", "value_datatime", "unitname",
]

STRICT = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(Z|([+-])([0-9]{2}):?([0-9]{2}))")
RELAXED = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?(Z|([+-])([0-9]{2}):([0-9]{2}))?"
)
PLAIN = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?")
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
MESSAGE_TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})")


def loads(text):
    if text is None:
        return MISSING
    try:
        return json.loads(text)
    except ValueError:
        return MISSING


def is_text(x):
    return x is None or isinstance(x, str)


def is_number(x):
    return x is None or (isinstance(x, (int, float)) and not isinstance(x, bool))


def _instant(g, frac="", sign=None, hh="0", mm="0"):
    try:
        base = dt.datetime(int(g[0]), int(g[1]), int(g[2]), int(g[3]), int(g[4]), int(g[5]), tzinfo=UTC)
    except ValueError:
        return None
    micros = int((frac[1:] if frac else "0").ljust(6, "0"))
    off = dt.timedelta(hours=int(hh), minutes=int(mm))
    if off >= dt.timedelta(hours=18, minutes=1) or int(mm) > 59:
        return None
    if sign == "-":
        off = -off
    return (base + dt.timedelta(microseconds=micros) - off).replace(tzinfo=None)


def strict_instant(text):
    if not isinstance(text, str):
        return None
    m = STRICT.fullmatch(text)
    if not m:
        return None
    g = m.groups()
    if g[6] == "Z":
        return _instant(g)
    return _instant(g, "", g[7], g[8], g[9])


def relaxed_instant(text):
    if not isinstance(text, str):
        return None
    m = RELAXED.fullmatch(text)
    if not m:
        return None
    g = m.groups()
    if g[7] in (None, "Z"):
        return _instant(g, g[6] or "")
    return _instant(g, g[6] or "", g[8], g[9], g[10])


def plain_instant(text):
    if not isinstance(text, str):
        return None
    m = PLAIN.fullmatch(text)
    return _instant(m.groups(), m.group(7) or "") if m else None


def raw_reason(text):
    d = loads(text)
    if not isinstance(d, dict):
        return "bad_json"
    items = d.get("items", MISSING)
    if not isinstance(items, dict):
        return "no_items"
    ms = items.get("measures", MISSING)
    mlist = ms if isinstance(ms, list) else []
    if ms is not MISSING and not isinstance(ms, list):
        return "bad_shape"
    if any(not isinstance(m, dict) for m in mlist):
        return "bad_shape"
    if any("latestReading" in m and not isinstance(m["latestReading"], dict) for m in mlist):
        return "bad_shape"
    if any(k not in items for k in ITEMS_KEYS):
        return "missing_key"
    for m in mlist:
        if any(k not in m for k in MEASURE_KEYS) or any(k not in m["latestReading"] for k in READING_KEYS):
            return "missing_key"
    if not all(is_text(items[k]) for k in ("stationReference", "riverName")):
        return "bad_type"
    for m in mlist:
        lr = m["latestReading"]
        if not all(is_text(m[k]) for k in MEASURE_KEYS[:4]) or not is_text(lr["@id"]) or not is_number(lr["value"]):
            return "bad_type"
    for m in mlist:
        if strict_instant(m["latestReading"]["dateTime"]) is None:
            return "bad_datetime"
    return None


def raw_to_flat(rows, created_at):
    out = []
    for part, off, text in rows:
        if raw_reason(text) is not None:
            continue
        items = json.loads(text)["items"]
        for i, m in enumerate(items["measures"]):
            lr = m["latestReading"]
            v = lr["value"]
            out.append((
                part, off, i, items["stationReference"], items["riverName"], created_at, m["notation"],
                m["parameterName"], m["qualifier"], lr["@id"], None if v is None else float(v),
                strict_instant(lr["dateTime"]), m["unitName"],
            ))
    return out


def lenient_text(x):
    if x is MISSING or x is None:
        return None
    if isinstance(x, str):
        return x
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, (list, dict)):
        return json.dumps(x, separators=(",", ":"), sort_keys=True)
    return str(x)


def lenient_double(x):
    if isinstance(x, bool):
        return 1.0 if x else 0.0
    if isinstance(x, (int, float)):
        return float(x)
    if isinstance(x, str) and DECIMAL.fullmatch(x):
        return float(x)
    return None


def flat_to_table(rows):
    out = []
    for part, off, text in rows:
        d = loads(text)
        if not isinstance(d, dict):
            continue
        rec = []
        for c in READING_COLUMNS:
            x = d.get(c, MISSING)
            if c == "value":
                rec.append(lenient_double(x))
            elif c in ("created_at", "value_datatime"):
                rec.append(relaxed_instant(x))
            else:
                rec.append(lenient_text(x))
        out.append((part, off, *rec))
    return out


def flat_to_table_compat(rows):
    out = []
    for part, off, text in rows:
        d = loads(text)
        if not isinstance(d, dict):
            continue
        rec = []
        for c in READING_COLUMNS:
            x = d.get(c, MISSING)
            if x is MISSING:
                rec.append(None)
            elif c == "value":
                rec.append(lenient_double(x) if not (x is False) and lenient_double(x) is not None else 0.0)
            elif isinstance(x, str):
                rec.append(x)
            elif x is None:
                rec.append("null")
            elif isinstance(x, (list, dict)):
                rec.append("")
            else:
                rec.append(json.dumps(x))
        out.append((part, off, *rec))
    return out


def flat_violation(text):
    d = loads(text)
    if not isinstance(d, dict):
        return ("bad_json", None)
    for c in READING_COLUMNS:
        if c not in d:
            return ("missing_key", c)
    if not is_number(d["value"]):
        return ("bad_value", "value")
    for c in READING_COLUMNS:
        if c != "value" and not is_text(d[c]):
            return ("bad_text", c)
    for c in ("created_at", "value_datatime"):
        if isinstance(d[c], str) and not MESSAGE_TIME.fullmatch(d[c]):
            return ("bad_time", c)
    return None


def test_message(text):
    d = loads(text)
    if not isinstance(d, dict):
        return None
    td = d.get("test_data")
    rv = td.get("random_value") if isinstance(td, dict) else None
    if not (isinstance(rv, int) and not isinstance(rv, bool) and -(2**31) <= rv < 2**31):
        rv = None
    status = d.get("value_status")
    return rv, plain_instant(d.get("timestamp")), status if isinstance(status, str) else None


def json_profile(topics: dict[str, list[str | None]]) -> dict[tuple[str, str, str], tuple[int, int]]:
    """(topic, path, type) -> (messages holding such a value, occurrences), walking documents recursively."""
    out: dict[tuple[str, str, str], list[int]] = {}

    def kind(x) -> str:
        if isinstance(x, dict):
            return "object"
        if isinstance(x, list):
            return "array"
        if isinstance(x, str):
            return "string"
        if isinstance(x, bool):
            return "boolean"
        if x is None:
            return "null"
        return "integer" if isinstance(x, int) else "decimal"

    def visit(x, path: str, seen: dict):
        seen[(path, kind(x))] = seen.get((path, kind(x)), 0) + 1
        if isinstance(x, dict):
            for k, v in x.items():
                visit(v, f"{path}.{k}", seen)
        elif isinstance(x, list):
            for v in x:
                visit(v, f"{path}[*]", seen)

    for topic, values in topics.items():
        for text in values:
            doc = loads(text)
            seen: dict = {}
            if doc is MISSING:
                seen[("$", "unparseable")] = 1
            else:
                visit(doc, "$", seen)
            for (path, k), n in seen.items():
                acc = out.setdefault((topic, path, k), [0, 0])
                acc[0] += 1
                acc[1] += n
    return {key: (a, b) for key, (a, b) in out.items()}
