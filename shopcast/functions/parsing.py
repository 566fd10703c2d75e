"""Parsing of the export's text fields.

Exports carry numbers and times as text.  These helpers turn them into typed
columns with built-in expressions only, so they stay inside whole-stage
code generation and never raise on dirty input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal number text: optional sign, digits with an optional fraction,
# optional exponent, surrounding spaces allowed.  Thousands commas, words and
# Java-style suffixes ("2.0d") are rejected.
NUMBER_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Export creation times look like "2024-07-01 00:30:00 +0300".
EXPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss Z"

# Shop-local time is fixed UTC+2 without daylight saving.
SHOP_UTC_OFFSET_HOURS = 2

_MICROS_PER_SECOND = 1_000_000
_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Leading or trailing white space, including no-break and other Unicode spaces.
EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def trim_space(text: str | Column) -> Column:
    """Text without leading and trailing white space of any kind."""
    return F.regexp_replace(_col(text), EDGE_SPACE, "")


def parse_number(text: str | Column) -> Column:
    """Finite double from number text, else null.

    The text must look like a plain decimal number; the cast value must be
    finite (``abs`` of NaN or infinity is never below infinity).
    """
    t = _col(text)
    value = F.trim(t).try_cast("double")
    return F.when(t.rlike(NUMBER_TEXT) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_quantity(text: str | Column) -> Column:
    """Whole units from quantity text, truncated toward zero; null if unusable."""
    return parse_number(text).cast("bigint")


def finite(value: str | Column) -> Column:
    """The double itself when finite, else null."""
    v = _col(value)
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def parse_budget(text: str | Column) -> Column:
    """Budget text to a number: thousands commas removed, anything unusable 0."""
    return F.coalesce(parse_number(F.regexp_replace(_col(text), ",", "")), F.lit(0.0))


def parse_budget_or_null(text: str | Column) -> Column:
    """Budget text to a number, null when empty, unparsable or not finite."""
    return parse_number(F.regexp_replace(_col(text), ",", ""))


def parse_export_time(text: str | Column) -> Column:
    """Instant (TIMESTAMP) of an export time with its UTC offset; null if unparsable."""
    return F.try_to_timestamp(_col(text), F.lit(EXPORT_TIME_FORMAT))


def wall_time(ts: str | Column, offset_hours: int = SHOP_UTC_OFFSET_HOURS) -> Column:
    """Wall-clock time (TIMESTAMP_NTZ) of an instant at a fixed UTC offset.

    Computed from the epoch, so the result does not depend on the session
    time zone.
    """
    micros = F.unix_micros(_col(ts)) + F.lit(offset_hours * 3600 * _MICROS_PER_SECOND)
    seconds = (micros.cast("decimal(20,0)") / F.lit(_MICROS_PER_SECOND)).cast("decimal(18,6)")
    return F.expr(_EPOCH_NTZ) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def date_at_offset(ts: str | Column, offset_hours: int = SHOP_UTC_OFFSET_HOURS) -> Column:
    """Calendar date of an instant at a fixed UTC offset (0 gives the UTC date)."""
    seconds = F.unix_seconds(_col(ts)) + F.lit(offset_hours * 3600)
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def local_export_time(text: str | Column) -> Column:
    """Shop-local wall time of export time text."""
    return wall_time(parse_export_time(text))


def local_export_date(text: str | Column) -> Column:
    """Shop-local date of export time text."""
    return date_at_offset(parse_export_time(text))


def utc_export_date(text: str | Column) -> Column:
    """UTC date of export time text."""
    return date_at_offset(parse_export_time(text), 0)
