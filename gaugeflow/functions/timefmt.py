"""Timestamp functions.

Day and hour buckets are computed from epoch microseconds, so they are UTC
whatever the session time zone.  Parsing goes through ``try_to_timestamp``
with an explicit offset in the text, so the session zone never leaks into an
instant either.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def truncate_micros(ts: Column | str, step_micros: int) -> Column:
    """Timestamp rounded down to a multiple of ``step_micros`` since the epoch (UTC aligned)."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step_micros)))


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to its UTC hour."""
    return truncate_micros(ts, MICROS_PER_HOUR)


def micros_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole microseconds."""
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds with fractions."""
    return micros_between(later, earlier) / F.lit(float(MICROS_PER_SECOND))


def whole_minutes_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole minutes in ``later - earlier``, rounded down."""
    return F.floor(micros_between(later, earlier) / F.lit(MICROS_PER_MINUTE)).cast("long")


def epoch_millis_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds as an instant, keeping millisecond precision."""
    return F.timestamp_millis(_col(ms))


def epoch_millis_to_second(ms: Column | str) -> Column:
    """Epoch milliseconds cut down to the whole second, as an instant."""
    return F.timestamp_seconds(F.floor(_col(ms) / F.lit(1000)))


def timestamp_literal(value: str) -> Column:
    """A UTC instant literal from ISO text such as ``2024-06-01T00:00:00Z``."""
    text = value.replace("Z", "+00:00")
    return F.to_timestamp(F.lit(text), "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")


# Strict ISO-8601 instant with a required offset and no fraction, the form
# station documents use for a reading's dateTime.
STRICT_OFFSET_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:?\d{2})\z"


def parse_strict_offset_instant(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` followed by ``Z``, ``+HH:MM`` or ``+HHMM`` (or minus).

    Fields must be two digits (four for the year) and form a real date and
    time; the offset is subtracted to give the UTC instant.  Any other text,
    including a missing offset, a fraction or a two-digit offset, gives null.
    One regular expression checks the form; the parse checks the calendar.
    """
    t = _col(text)
    parsed = F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss[XXX][XX]"))
    return F.when(t.rlike(STRICT_OFFSET_PATTERN), parsed)


# Relaxed reading timestamp as written by the flat topic's producers: date,
# ``T`` or a space, time, an optional fraction of up to six digits and an
# optional ``Z`` or ``+HH:MM`` offset; no offset means UTC.
RELAXED_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"


def parse_relaxed_instant(text: Column | str) -> Column:
    """Parse a reading timestamp in the relaxed flat-message form, else null."""
    t = _col(text)
    has_zone = t.endswith("Z") | F.substring(t, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z")))
    parsed = F.try_to_timestamp(zoned, F.lit("yyyy-MM-dd['T'][ ]HH:mm:ss[.SSSSSS]XXX"))
    return F.when(t.rlike(RELAXED_PATTERN), parsed)


# Send time of a labelled generator message: date, a space, time and an
# optional fraction of one to six digits, in UTC.
PLAIN_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def parse_plain_utc(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.f…]`` (one to six fraction digits) as UTC, else null."""
    t = _col(text)
    parsed = F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"))
    return F.when(t.rlike(PLAIN_PATTERN), parsed)


def plain_text(ts: Column | str) -> Column:
    """Render ``yyyy-MM-dd HH:mm:ss`` plus ``.ffffff`` only when the fraction is not zero.

    This is the form Python's ``str(datetime)`` gives.  Uses the session time
    zone, which the jobs pin to UTC.
    """
    c = _col(ts)
    frac = F.pmod(F.unix_micros(c), F.lit(MICROS_PER_SECOND))
    base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.when(frac == 0, base).otherwise(F.concat(base, F.lit("."), F.lpad(frac.cast("string"), 6, "0")))
    )
