"""Column expressions shared by the operators; all run inside the JVM."""

from tarmac.functions.text import normalize_code, trim_spaces
from tarmac.functions.parse import (
    parse_date_prefix,
    parse_utc_timestamp,
    parse_whole_number,
    to_int,
    to_int_truncated,
    to_long,
    whole_minutes_between,
)
from tarmac.functions.numeric import half_up_percent, half_up_ratio

__all__ = [
    "half_up_percent",
    "half_up_ratio",
    "normalize_code",
    "parse_date_prefix",
    "parse_utc_timestamp",
    "parse_whole_number",
    "to_int",
    "to_int_truncated",
    "to_long",
    "trim_spaces",
    "whole_minutes_between",
]
