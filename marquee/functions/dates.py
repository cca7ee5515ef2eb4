"""Dates typed into competitor workbooks.

Accepted spellings: 'yyyy-MM-dd', 'yyyy/M/d', 'yyyyMMdd', 'yyyy-MM-dd 00:00:00'
and a five-digit workbook serial (days after 1899-12-30). The serial test comes
first, because a plain cast would read '45816' as the year 45816.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SERIAL_EPOCH = "1899-12-30"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
SLASH_DATE = r"^\d{4}/\d{1,2}/\d{1,2}$"
COMPACT_DATE = r"^\d{8}$"
MIDNIGHT_DATE = r"^\d{4}-\d{2}-\d{2} 00:00:00$"
SERIAL_DATE = r"^\d{5}$"


def parse_sheet_date(text: Column | str) -> Column:
    """Date spelled by the text, or null when no accepted spelling reads it."""
    t = F.col(text) if isinstance(text, str) else text
    return (
        F.when(t.rlike(SERIAL_DATE), F.date_add(F.lit(SERIAL_EPOCH).cast("date"), t.cast("int")))
        .when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(SLASH_DATE), F.try_to_date(t, "yyyy/M/d"))
        .when(t.rlike(COMPACT_DATE), F.try_to_date(t, "yyyyMMdd"))
        .when(t.rlike(MIDNIGHT_DATE), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))
    )


def require_sheet_date(text: Column | str, column_name: str) -> Column:
    """As parse_sheet_date, but a non-null text that no rule reads fails the job."""
    t = F.col(text) if isinstance(text, str) else text
    parsed = parse_sheet_date(t)
    message = F.concat(F.lit(f"unreadable {column_name}: '"), t, F.lit("'"))
    return F.when(t.isNotNull() & parsed.isNull(), F.raise_error(message).cast("date")).otherwise(
        parsed
    )


def sheet_date_is_iso(text: Column | str) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    return t.rlike(ISO_DATE)
