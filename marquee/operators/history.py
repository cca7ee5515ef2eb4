"""Stored report history: guarded appends, cumulative unions and audits."""

from __future__ import annotations

from collections.abc import Sequence
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.schemas import REPORT_COLUMNS

RUN_KEYS = ["fetch_date", "film_name"]


def is_own_row() -> F.Column:
    return F.col("compete_cinema_code") == F.lit("")


def stored_films_on(history: DataFrame, as_of: dt.date | str, films: Sequence[str]) -> set[str]:
    """Films of the list already stored for the run date (a set no larger than the list)."""
    rows = (
        history.where((F.col("fetch_date") == F.lit(as_of).cast("date")) & F.col("film_name").isin(list(films)))
        .select("film_name")
        .distinct()
        .collect()
    )
    return {r.film_name for r in rows}


def stored_run_keys(history: DataFrame, run_dates: Sequence, films: Sequence[str]) -> set[tuple]:
    """(fetch_date, film_name) pairs already stored, among the given dates and films."""
    dates = [F.lit(d).cast("date") for d in run_dates]
    rows = (
        history.where(F.col("fetch_date").isin(dates) & F.col("film_name").isin(list(films)))
        .select(*RUN_KEYS)
        .distinct()
        .collect()
    )
    return {(r.fetch_date, r.film_name) for r in rows}


def cumulative_union(history: DataFrame, fresh: DataFrame, films: Sequence[str]) -> DataFrame:
    """Stored rows of the films, except run dates and films present in ``fresh``,
    plus every fresh row. Fresh rows replace stored ones; repeats stay as stored.

    The fresh (run date, film) keys number at most run dates x films, so they
    are broadcast: the growing history is filtered in place, never shuffled
    on a key with a handful of values.
    """
    kept = history.where(F.col("film_name").isin(list(films))).join(
        F.broadcast(fresh.select(*RUN_KEYS).distinct()), RUN_KEYS, "left_anti"
    )
    return kept.select(*REPORT_COLUMNS).unionByName(fresh.select(*REPORT_COLUMNS))


def snapshot_counts(history: DataFrame, as_of: dt.date | str) -> DataFrame:
    today = F.col("fetch_date") == F.lit(as_of).cast("date")
    return history.groupBy("film_name").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(today, F.lit(1))).alias("today_rows"),
        F.countDistinct("fetch_date").alias("run_dates"),
    ).withColumn("stored_today", F.col("today_rows") > 0)


def rerun_duplicates(history: DataFrame) -> DataFrame:
    copies = history.groupBy(*REPORT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return copies.groupBy(*RUN_KEYS).agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max("copies").alias("max_copies"),
    ).withColumn("repeated", F.col("max_copies") > 1)


def film_trend(history: DataFrame) -> DataFrame:
    own = history.where(is_own_row()).distinct()
    return own.groupBy("film_name", "film_date", "fetch_date").agg(
        F.countDistinct("cinema_code").alias("cinemas"),
        F.sum("bo").alias("bo"),
        F.sum("people").cast("long").alias("people"),
        F.sum("session").cast("long").alias("session"),
    ).withColumn("days_ahead", F.datediff("film_date", "fetch_date").cast("int")).select(
        "film_name", "film_date", "fetch_date", "days_ahead", "cinemas", "bo", "people", "session"
    )


def session_average(history: DataFrame) -> DataFrame:
    """Each cinema code's mean and largest daily all-film session count."""
    code = F.when(is_own_row(), F.col("cinema_code")).otherwise(F.col("compete_cinema_code"))
    rows = history.select(code.alias("code"), "film_date", "fetch_date", "cinema_session")
    # The greatest (fetch_date, cinema_session) pair: the newest run's largest count.
    day = rows.groupBy("code", "film_date").agg(
        F.max(F.struct("fetch_date", "cinema_session")).getField("cinema_session").alias("day_sessions")
    )
    return day.groupBy("code").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("day_sessions").alias("avg_session"),
        F.max("day_sessions").cast("long").alias("max_session"),
    )


def differing_runs(before: DataFrame, after: DataFrame) -> DataFrame:
    """(fetch_date, film_name) whose rows differ as a multiset, with counts and sums on both sides."""
    sides = before.select(*REPORT_COLUMNS, F.lit(1).alias("side")).unionByName(after.select(*REPORT_COLUMNS, F.lit(-1).alias("side")))
    old, new = F.col("side") == 1, F.col("side") == -1
    rows = sides.groupBy(*REPORT_COLUMNS).agg(F.count(F.when(old, 1)).alias("old"), F.count(F.when(new, 1)).alias("new"))
    total = lambda c, n, kind: F.coalesce(F.sum(F.col(c) * F.col(n)), F.lit(0)).cast(kind)
    return rows.groupBy("fetch_date", "film_name").agg(
        F.max(F.abs(F.col("old") - F.col("new"))).alias("apart"),
        F.sum("old").alias("rows_before"), F.sum("new").alias("rows_after"),
        total("people", "old", "long").alias("people_before"), total("people", "new", "long").alias("people_after"),
        total("bo", "old", "double").alias("bo_before"), total("bo", "new", "double").alias("bo_after")).where("apart > 0").drop("apart")


def report_outcomes(reported: DataFrame, final: DataFrame, cinemas: DataFrame) -> DataFrame:
    """Each pre-sale figure of an own cinema beside what it finally sold that day.

    ``final`` holds people and box office by sales name, cleaned title and business day.
    """
    key = ["fetch_date", "film_date", "film_name", "cinema_code"]
    told = reported.where(is_own_row()).groupBy(*key).agg(F.max("people").alias("presale_people"), F.max("bo").alias("presale_bo"))
    sold = final.join(cinemas.select("cinema_code", F.col("vista_cinema_name").alias("pos_cinema_name")), "pos_cinema_name").select(
        "cinema_code", "film_name", F.col("business_day").alias("film_date"), F.col("people").alias("final_people"), F.col("bo").alias("final_bo"))
    return told.join(sold, ["cinema_code", "film_name", "film_date"], "left").select(
        *key, F.datediff("film_date", "fetch_date").alias("days_ahead"), "presale_people", "presale_bo", "final_people", "final_bo",
        F.when(F.col("final_people") != 0, F.col("presale_people") / F.col("final_people")).alias("sold_share"))
