"""Column expressions shared by every job."""

from panelkit.functions.parsing import (
    blank_to_null,
    clean_text,
    count_from_text,
    count_is_bad,
    count_text,
    count_text_is_bad,
    date_from_text,
    decimal_is_bad,
    directory_of,
    lookup_key,
    parse_count,
    parse_decimal,
    parse_report_date,
)
from panelkit.functions.ratios import (
    at_least_fraction,
    pct,
    per_capita,
    rounded_ratio,
)

__all__ = [
    "at_least_fraction",
    "blank_to_null",
    "clean_text",
    "count_from_text",
    "count_is_bad",
    "count_text",
    "count_text_is_bad",
    "date_from_text",
    "decimal_is_bad",
    "directory_of",
    "lookup_key",
    "parse_count",
    "parse_decimal",
    "parse_report_date",
    "pct",
    "per_capita",
    "rounded_ratio",
]
