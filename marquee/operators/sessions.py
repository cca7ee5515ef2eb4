"""Session exports: typing, business days, open latest rows and per-day totals.

Every function is lazy and keeps the work on executors: filters on
``export_date`` reach the parquet scan, and the per-day totals are hash
aggregations with a map-side partial step, so a cinema or film holding a large
share of all rows only produces one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import business_day, clean_title, parse_show_time
from marquee.schemas import LATEST_YES, MONEY, STATUS_OPEN

EXPORT_COLUMNS = [
    "session_id", "export_date", "pos_cinema_name", "hall_name", "film_name", "show_time",
    "status", "is_latest", "bo", "people", "seats", "occupancy", "updated_at",
]


def with_show_time(exports: DataFrame) -> DataFrame:
    """Adds ``show_ts`` (null when unreadable) and its ``business_day``."""
    return exports.withColumn("show_ts", parse_show_time("show_time")).withColumn(
        "business_day", business_day("show_ts")
    )


def readable(exports: DataFrame) -> DataFrame:
    """Rows whose show time reads as a real date-time, with show_ts and business_day."""
    return with_show_time(exports).where(F.col("show_ts").isNotNull())


def is_open() -> Column:
    return F.col("status") == F.lit(STATUS_OPEN)


def is_open_latest() -> Column:
    """Exactly '开启' and exactly '是': no trimming, nulls fail."""
    return (F.col("status") == F.lit(STATUS_OPEN)) & (F.col("is_latest") == F.lit(LATEST_YES))


def select_export(exports: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The single daily export of a run date; no fallback to earlier exports."""
    return exports.where(F.col("export_date") == F.lit(as_of).cast("date"))


def typed_exports(exports: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed export rows: wall-clock show time, business day, exact money, validity.

    ``keep`` names extra columns to carry along.
    """
    e = with_show_time(exports)
    return e.select(
        "session_id", "export_date", "pos_cinema_name", "hall_name", "film_name", "status",
        "is_latest", "show_ts", "business_day", F.col("bo").cast(MONEY).alias("bo"), "people",
        "seats", "occupancy", "updated_at", F.col("show_ts").isNotNull().alias("valid"), *keep,
    )


def require_readable_show_times(exports: DataFrame) -> None:
    """Fail fast when any row of the given exports has an unreadable show time.

    The check scans only the rows it is given (callers pass one day's export)
    and stops at the first offender.
    """
    bad = (
        exports.where(parse_show_time("show_time").isNull())
        .select("session_id", "export_date", "show_time")
        .limit(1)
        .collect()
    )
    if bad:
        row = bad[0]
        raise ValueError(
            f"unreadable show_time {row['show_time']!r} in export {row['export_date']} "
            f"(session {row['session_id']})"
        )


def open_latest_rows(exports: DataFrame) -> DataFrame:
    """Readable open latest-version rows with business day and cleaned title."""
    return (
        readable(exports)
        .where(is_open_latest())
        .withColumn("film_key", clean_title("film_name"))
    )


def _sums() -> list[Column]:
    return [
        F.coalesce(F.sum(F.col("bo").cast(MONEY)), F.lit(0)).cast(MONEY).alias("bo"),
        F.coalesce(F.sum("people"), F.lit(0)).cast("long").alias("people"),
        F.coalesce(F.sum("seats"), F.lit(0)).cast("long").alias("seats"),
    ]


def open_latest_grouped(exports: DataFrame) -> DataFrame:
    """Open latest-version rows with business day and cleaned title, unreadable
    show times included (their business day is null).

    Grouped jobs keep these rows in a null-day group and drop that group after
    aggregating: a filter on the parsed time before grouping would be pushed
    below the projection and evaluate the parse a second time per row.
    """
    return with_show_time(exports).where(is_open_latest()).withColumn(
        "film_key", clean_title("film_name")
    )


def cinema_film_day_totals(exports: DataFrame) -> DataFrame:
    """Per export, business day, cinema and cleaned title: sums and screening count."""
    rows = open_latest_grouped(exports).where(
        F.col("pos_cinema_name").isNotNull() & F.col("film_name").isNotNull()
    )
    return rows.groupBy(
        "export_date", "business_day", "pos_cinema_name", F.col("film_key").alias("film_name")
    ).agg(*_sums(), F.count(F.lit(1)).alias("session")).where(F.col("business_day").isNotNull())


def cinema_day_session_counts(exports: DataFrame) -> DataFrame:
    """Per export, business day and cinema: open latest screenings of all films."""
    rows = open_latest_grouped(exports).where(F.col("pos_cinema_name").isNotNull())
    return rows.groupBy("export_date", "business_day", "pos_cinema_name").agg(
        F.count(F.lit(1)).alias("cinema_session")
    ).where(F.col("business_day").isNotNull())


def report_days(date_rules: DataFrame, run_dates: Sequence[dt.date | str] | None = None) -> DataFrame:
    """Distinct (fetch_date, film_date) rules, optionally for the given run dates."""
    rules = date_rules.select("fetch_date", "film_date")
    if run_dates is not None:
        rules = rules.where(F.col("fetch_date").isin([F.lit(d).cast("date") for d in run_dates]))
    return rules.distinct()


def kept_rows(exports: DataFrame, days: DataFrame) -> DataFrame:
    """Open latest rows whose (export date, business day) is a reported rule.

    ``days`` holds the reported (run date, business day) rules: a calendar,
    a handful of rows per run date. It is broadcast, so the export side is
    never shuffled on these few, heavily repeated keys. Rows whose show time
    cannot be read have a null business day and match no rule, so no
    separate filter (which would evaluate the parse once more) is needed.
    """
    rows = with_show_time(exports).where(is_open_latest()).withColumn(
        "film_key", clean_title("film_name")
    )
    return rows.join(
        F.broadcast(days.select(
            F.col("fetch_date").alias("export_date"), F.col("film_date").alias("business_day")
        )),
        ["export_date", "business_day"],
        "left_semi",
    )


def own_film_day_totals(kept: DataFrame, films: Sequence[str] | DataFrame) -> DataFrame:
    """Per run date, business day, cinema and target film: sums and screenings.

    ``films`` is a list of titles applied to every run date, or a table of
    (fetch_date, film_name) targets.
    """
    rows = kept.where(F.col("pos_cinema_name").isNotNull() & F.col("film_name").isNotNull())
    if isinstance(films, DataFrame):
        rows = rows.join(
            films.select(
                F.col("fetch_date").alias("export_date"), F.col("film_name").alias("film_key")
            ),
            ["export_date", "film_key"],
            "left_semi",
        )
    else:
        rows = rows.where(F.col("film_key").isin(list(dict.fromkeys(films))))
    return rows.groupBy(
        "export_date", "business_day", "pos_cinema_name", F.col("film_key").alias("film_name")
    ).agg(*_sums(), F.count(F.lit(1)).alias("session"))


def own_cinema_day_totals(kept: DataFrame) -> DataFrame:
    """Per run date, business day and cinema: kept screenings of any or no title."""
    return (
        kept.where(F.col("pos_cinema_name").isNotNull())
        .groupBy("export_date", "business_day", "pos_cinema_name")
        .agg(F.count(F.lit(1)).alias("cinema_session"))
    )


def own_daily_metrics(
    exports: DataFrame,
    date_rules: DataFrame,
    as_of: dt.date | str,
    films: Sequence[str],
    strict: bool = True,
) -> DataFrame:
    """Own cinemas' figures for the target films from the run date's export.

    With ``strict`` an unreadable show time anywhere in that export fails the
    run; otherwise such rows drop.
    """
    export = select_export(exports, as_of)
    if strict:
        require_readable_show_times(export)
    days = report_days(date_rules, [as_of])
    kept = kept_rows(export, days)
    film = own_film_day_totals(kept, films)
    cinema = own_cinema_day_totals(kept)
    return film.join(cinema, ["export_date", "business_day", "pos_cinema_name"], "inner").select(
        F.col("business_day").alias("film_date"), "pos_cinema_name", "film_name", "bo", "people",
        "seats", "session", "cinema_session",
    )
