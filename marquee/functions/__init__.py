"""Column expressions shared by every job. All run JVM-side inside codegen."""

from marquee.functions.dates import parse_sheet_date, require_sheet_date, sheet_date_is_iso
from marquee.functions.numbers import (
    percent_4,
    ratio,
    round_half_even,
    text_to_double,
    text_to_long,
    text_to_money,
)
from marquee.functions.times import business_day, parse_show_time, show_hour
from marquee.functions.titles import clean_title, format_tag, strip_white_space

__all__ = [
    "business_day",
    "clean_title",
    "format_tag",
    "parse_sheet_date",
    "parse_show_time",
    "percent_4",
    "ratio",
    "require_sheet_date",
    "round_half_even",
    "sheet_date_is_iso",
    "show_hour",
    "strip_white_space",
    "text_to_double",
    "text_to_long",
    "text_to_money",
]
