"""Strict parsing of feed text into typed values.

Feeds deliver times and numbers as text in many shapes.  Only the documented
shapes are accepted; anything else becomes NULL and is judged by the validity
rules downstream, never by a failing job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date, optionally followed by 'T' or one space and HH:mm:ss, an
# optional fraction and an optional zone 'Z' or +/-HH:MM.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?\z"

# Optional sign and decimal digits, surrounded by optional white space.
WHOLE_NUMBER_PATTERN = r"^\s*[+-]?\d+\s*\z"

# A text that starts with an ISO date, optionally followed by 'T' or a space and more.
DATE_PREFIX_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ].*)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_timestamp(c: Column | str) -> Column:
    """Time text to a timestamp; text without a zone is read as UTC.

    Requires the session time zone to be UTC (see ``tarmac.session.configure``).
    Day-first text, missing seconds, surrounding spaces, impossible dates, empty
    text and NULL all give NULL.
    """
    text = _col(c)
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(text))


def parse_whole_number(c: Column | str) -> Column:
    """Signed integer text to int; decimals, units, words and overflow give NULL."""
    text = _col(c)
    return F.when(
        text.rlike(WHOLE_NUMBER_PATTERN),
        F.regexp_replace(text, r"^\s+|\s+$", "").try_cast("int"),
    )


def parse_date_prefix(c: Column | str) -> Column:
    """Text starting ``yyyy-MM-dd`` to that date; other shapes give NULL."""
    text = _col(c)
    return F.when(
        text.rlike(DATE_PREFIX_PATTERN),
        F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"),
    )


def to_int(c: Column | str) -> Column:
    """Whole number to int; values outside the int range give NULL."""
    return _col(c).try_cast("int")


def to_int_truncated(c: Column | str) -> Column:
    """Double to int, truncating toward zero (0.25 -> 0, -0.5 -> 0, -1.0 -> -1)."""
    return _col(c).try_cast("int")


def to_long(c: Column | str) -> Column:
    return _col(c).try_cast("long")


def whole_minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end``, rounded down (toward minus infinity)."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(micros / F.lit(60_000_000)).cast("long")
