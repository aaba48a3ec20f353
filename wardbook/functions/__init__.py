"""Column expressions shared by the operators: all built-in Spark functions."""

from wardbook.functions.buckets import bucket_label, floor_bin
from wardbook.functions.numeric import finite_or_null, percent_of, round2, tidy_numbers
from wardbook.functions.parse import day_of, parse_datetime_text, parse_decimal_text, parse_loose_date
from wardbook.functions.text import blank_to_null, title_case, trim_ws

__all__ = [
    "blank_to_null",
    "bucket_label",
    "day_of",
    "finite_or_null",
    "floor_bin",
    "parse_datetime_text",
    "parse_decimal_text",
    "parse_loose_date",
    "percent_of",
    "round2",
    "tidy_numbers",
    "title_case",
    "trim_ws",
]
