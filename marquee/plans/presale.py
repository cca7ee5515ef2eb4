"""Daily pre-sale jobs: own figures, the comparison and its building blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import comparison as cmp
from marquee.operators import rivals as rv
from marquee.operators import sessions as ss
from marquee.plans.defaults import DEFAULT_AS_OF, DEFAULT_FILMS
from marquee.sources import read_table


def comparison_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    names = [
        "session_exports", "date_rules", "cinemas", "rival_links", "rival_film_sheet",
        "rival_total_sheet", "baselines",
    ]
    return {n: read_table(spark, data_dir, n) for n in names}


def presale_comparison(
    spark: SparkSession,
    data_dir: str,
    as_of: str = DEFAULT_AS_OF,
    films: Sequence[str] = DEFAULT_FILMS,
    strict: bool = False,
) -> DataFrame:
    """Each operating cinema and its rivals per target film and reported day."""
    t = comparison_inputs(spark, data_dir)
    return cmp.presale_comparison(
        t["session_exports"], t["date_rules"], t["cinemas"], t["rival_links"],
        t["rival_film_sheet"], t["rival_total_sheet"], t["baselines"], as_of, films, strict,
    )


def presale_comparison_all_films(spark: SparkSession, data_dir: str, rival_film: DataFrame | None = None) -> DataFrame:
    """The comparison for every run date of the rules and every film on sale that day.

    ``rival_film`` can give the film sheet's ingested rows, which are then not read again.
    """
    t = comparison_inputs(spark, data_dir)
    return cmp.presale_comparison_all_films(
        t["session_exports"], t["date_rules"], t["cinemas"], t["rival_links"],
        t["rival_film_sheet"], t["rival_total_sheet"], t["baselines"], rival_film,
    )


def own_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    as_of: str = DEFAULT_AS_OF,
    films: Sequence[str] = DEFAULT_FILMS,
    strict: bool = False,
) -> DataFrame:
    """Own cinemas' box office, tickets, seats and screenings for the target films."""
    return ss.own_daily_metrics(
        read_table(spark, data_dir, "session_exports"),
        read_table(spark, data_dir, "date_rules"),
        as_of, films, strict,
    )


def date_rules_for_run(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Business days a run date reports, with their distance from the run date."""
    days = ss.report_days(read_table(spark, data_dir, "date_rules"), [as_of])
    return days.select(
        "film_date",
        F.datediff("film_date", F.lit(as_of).cast("date")).cast("int").alias("days_ahead"),
    )


def active_cinema_date_spine(
    spark: SparkSession,
    data_dir: str,
    as_of: str = DEFAULT_AS_OF,
    films: Sequence[str] = DEFAULT_FILMS,
) -> DataFrame:
    """One row per operating cinema, target film and reported day."""
    return cmp.date_spine(
        read_table(spark, data_dir, "cinemas"), read_table(spark, data_dir, "date_rules"),
        as_of, films,
    )


def rival_pairs_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own-rival links whose own cinema operates."""
    return cmp.rival_pairs_active(
        read_table(spark, data_dir, "rival_links"), read_table(spark, data_dir, "cinemas")
    )


def rival_snapshot_for_run(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rival film rows of exactly the run date's snapshot for its reported days."""
    links = read_table(spark, data_dir, "rival_links")
    rows = rv.ingest_rival_film(read_table(spark, data_dir, "rival_film_sheet"), links)
    return rv.snapshot_for_run(rows, read_table(spark, data_dir, "date_rules"), as_of)
