"""Column expressions shared by the sources and operators.

All of them are built-in Spark SQL expressions, so they run inside whole-stage
code generation; none evaluates Python per row.
"""

from tagpulse.functions.text import (
    ASCII_SPACE_CLASS,
    day_prefix,
    hour_of_timestamp_text,
    parse_int64,
    split_fields,
    tokenize,
    yyyymmdd_to_date,
)
from tagpulse.functions.time import utc_day, utc_year_minute_day, utc_window_start

__all__ = [
    "ASCII_SPACE_CLASS",
    "day_prefix",
    "hour_of_timestamp_text",
    "parse_int64",
    "split_fields",
    "tokenize",
    "utc_day",
    "utc_window_start",
    "utc_year_minute_day",
    "yyyymmdd_to_date",
]
