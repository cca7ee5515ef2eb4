"""Competitor sheets: keep tracked rivals, clean units and dates, pick snapshots.

Sheets arrive as text. Tracking is a semi join against the rival map, so a
rival listed for several own cinemas does not multiply rows; the map is a
small dimension and the join is planned as a broadcast of it.
"""

from __future__ import annotations

from collections.abc import Sequence
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import (
    clean_title,
    parse_sheet_date,
    require_sheet_date,
    text_to_double,
    text_to_long,
    text_to_money,
)

DASH = "-"
WAN = 10000


def tracked(sheet: DataFrame, rival_links: DataFrame) -> DataFrame:
    """Sheet rows whose code equals, exactly and untrimmed, a mapped rival code.

    Every other column depends on the matched link. Strict parsing of a column
    can therefore not be moved below the join, where it would also fail on
    values of rivals that nobody tracks.
    """
    links = rival_links.select(F.col("compete_cinema_code").alias("__link")).distinct()
    matched = F.col("__link") == F.col("compete_cinema_code")
    return sheet.join(links, matched).select(
        *[F.col(c) if c == "compete_cinema_code" else F.when(matched, F.col(c)).alias(c) for c in sheet.columns])


def untracked(sheet: DataFrame, rival_links: DataFrame) -> DataFrame:
    return sheet.join(rival_links.select("compete_cinema_code"), "compete_cinema_code", "left_anti")


def _date(name: str, strict: bool):
    return (require_sheet_date(name, name) if strict else parse_sheet_date(name)).alias(name)


def _dash(name: str):
    return F.col(name) == F.lit(DASH)


def clean_rival_film(sheet: DataFrame, strict: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Typed film-sheet rows: yuan, counts, dash-as-zero price and occupancy x 100.

    ``keep`` names extra sheet columns to carry along (e.g. ``source_file``).
    """
    return sheet.select(
        "compete_cinema_code",
        "compete_cinema_name",
        "film_name",
        text_to_money("bo_wan", WAN, "bo_wan", strict).alias("bo"),
        text_to_long("session", "session", strict).alias("session"),
        text_to_long("people", "people", strict).alias("people"),
        F.when(_dash("avg_price"), F.lit(0.0))
        .otherwise(text_to_double("avg_price", "avg_price", strict))
        .alias("avg_price"),
        F.when(_dash("occupancy"), F.lit(0.0))
        .otherwise(text_to_double("occupancy", "occupancy", strict) * F.lit(100.0))
        .alias("occupancy"),
        _date("film_date", strict),
        _date("fetch_date", strict),
        *keep,
    )


def clean_rival_total(sheet: DataFrame, strict: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    return sheet.select(
        "compete_cinema_code",
        "compete_cinema_name",
        text_to_long("session", "session", strict).alias("session"),
        _date("film_date", strict),
        _date("fetch_date", strict),
        *keep,
    )


def ingest_rival_film(
    sheet: DataFrame, rival_links: DataFrame, strict: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    return clean_rival_film(tracked(sheet, rival_links), strict, keep)


def ingest_rival_total(
    sheet: DataFrame, rival_links: DataFrame, strict: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    return clean_rival_total(tracked(sheet, rival_links), strict, keep)


def snapshot_for_run(rival_rows: DataFrame, date_rules: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Rows of exactly the run date's snapshot for the days it reports; no fallback."""
    d = F.lit(as_of).cast("date")
    days = date_rules.where(F.col("fetch_date") == d).select("film_date")
    return rival_rows.where(F.col("fetch_date") == d).join(days, "film_date", "left_semi")


def with_film_key(rival_rows: DataFrame) -> DataFrame:
    return rival_rows.withColumn("film_key", clean_title("film_name"))
