"""Analyses of screenings: current-state rollups, pre-sale curves and rankings.

Rollups over the current state start from ``latest_state`` with only the
columns they need, so the shuffle by ``session_id`` carries a narrow row.
Groupings are hash aggregations with partial aggregation; windows partition by
a cinema-day or film-day key whose size is bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import clean_title, format_tag, ratio, show_hour
from marquee.operators import sessions as ss
from marquee.operators.state import latest_state
from marquee.schemas import MONEY


def open_current(exports: DataFrame, columns: list[str]) -> DataFrame:
    """Current state rows that are open and readable, with business day and cleaned film."""
    need = list(dict.fromkeys(["show_time", "status", "film_name", *columns]))
    state = latest_state(exports, need)
    return (
        ss.readable(state)
        .where(ss.is_open())
        .withColumn("film", clean_title("film_name"))
    )


def open_current_grouped(exports: DataFrame, columns: list[str]) -> DataFrame:
    """As ``open_current`` but keeping unreadable show times (null business
    day), for jobs that group by business day and drop that group afterwards,
    so the parse runs once per row."""
    need = list(dict.fromkeys(["show_time", "status", "film_name", *columns]))
    state = latest_state(exports, need)
    return ss.with_show_time(state).where(ss.is_open()).withColumn("film", clean_title("film_name"))


def _money_sum(c: str = "bo") -> Column:
    return F.coalesce(F.sum(F.col(c).cast(MONEY)), F.lit(0)).cast(MONEY)


def _long_sum(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def hall_day_utilization(exports: DataFrame) -> DataFrame:
    rows = open_current_grouped(exports, ["pos_cinema_name", "hall_name", "people", "seats"])
    return (
        rows.where(F.col("pos_cinema_name").isNotNull())
        .groupBy("pos_cinema_name", "hall_name", "business_day")
        .agg(F.count(F.lit(1)).alias("screenings"), _long_sum("people").alias("people"),
             _long_sum("seats").alias("seats"))
        .where(F.col("business_day").isNotNull())
        .withColumn("occupancy", ratio("people", "seats"))
    )


def hourly_show_profile(exports: DataFrame) -> DataFrame:
    rows = open_current(exports, ["people"]).where(F.col("film_name").isNotNull())
    return (
        rows.groupBy(F.col("film").alias("film_name"), show_hour("show_ts").alias("show_hour"))
        .agg(F.count(F.lit(1)).alias("screenings"), F.sum("people").cast("long").alias("people"))
        .withColumn("avg_people", ratio("people", "screenings"))
    )


def film_format_mix(exports: DataFrame) -> DataFrame:
    rows = open_current(exports, []).where(F.col("film_name").isNotNull())
    counts = rows.groupBy(F.col("film").alias("film_name"), format_tag("film_name").alias("format")).agg(
        F.count(F.lit(1)).alias("screenings")
    )
    per_film = Window.partitionBy("film_name")
    return counts.withColumn("share", F.col("screenings") / F.sum("screenings").over(per_film))


def chain_film_day_totals(exports: DataFrame) -> DataFrame:
    rows = open_current_grouped(exports, ["pos_cinema_name", "bo", "people", "seats"])
    totals = film_day_totals(rows.where(F.col("film_name").isNotNull() & F.col("pos_cinema_name").isNotNull()))
    return totals.where(F.col("business_day").isNotNull())


def cinema_film_finals(exports: DataFrame) -> DataFrame:
    """Per cinema, film and business day: people and box office of each screening's latest version."""
    rows = open_current(exports, ["pos_cinema_name", "people", "bo"])
    return rows.groupBy("pos_cinema_name", F.col("film").alias("film_name"), "business_day").agg(_long_sum("people").alias("people"), _money_sum("bo").alias("bo"))


def film_day_totals(rows: DataFrame) -> DataFrame:
    """Per film and business day: cinemas, screenings, money and occupancy."""
    return (
        rows.groupBy(F.col("film").alias("film_name"), "business_day")
        .agg(
            F.countDistinct("pos_cinema_name").alias("cinemas"),
            F.count(F.lit(1)).alias("screenings"),
            _money_sum("bo").alias("bo"),
            _long_sum("people").alias("people"),
            _long_sum("seats").alias("seats"),
        )
        .withColumn("occupancy", ratio("people", "seats"))
    )


def sellout_sessions(exports: DataFrame) -> DataFrame:
    rows = open_current(exports, ["pos_cinema_name", "hall_name", "people", "seats"])
    return rows.where(
        (F.col("seats") > 0) & F.col("people").isNotNull() & (F.col("people") >= F.col("seats"))
    ).select("session_id", "pos_cinema_name", "hall_name", "business_day",
             F.col("film").alias("film_name"), "people", "seats")


def film_release_window(exports: DataFrame) -> DataFrame:
    rows = open_current(exports, ["pos_cinema_name"]).where(F.col("film_name").isNotNull())
    return rows.groupBy(F.col("film").alias("film_name")).agg(
        F.min("business_day").alias("first_day"),
        F.max("business_day").alias("last_day"),
        F.countDistinct("business_day").alias("days"),
        F.countDistinct("pos_cinema_name").alias("cinemas"),
        F.count(F.lit(1)).alias("screenings"),
    )


def own_presale_by_city(exports: DataFrame, cinemas: DataFrame) -> DataFrame:
    rows = open_current_grouped(exports, ["pos_cinema_name", "bo", "people", "seats"])
    operating = cinemas.where(F.col("op_status") == 1).select(
        F.col("vista_cinema_name").alias("pos_cinema_name"), "cinema_code", "city"
    )
    joined = rows.where(F.col("film_name").isNotNull()).join(operating, "pos_cinema_name")
    return (
        joined.groupBy("city", F.col("film").alias("film_name"), "business_day")
        .agg(
            F.countDistinct("cinema_code").alias("cinemas"),
            F.count(F.lit(1)).alias("screenings"),
            _money_sum("bo").alias("bo"),
            _long_sum("people").alias("people"),
            _long_sum("seats").alias("seats"),
        )
        .where(F.col("business_day").isNotNull())
        .withColumn("occupancy", ratio("people", "seats"))
    )


def occupancy_anomaly_scores(exports: DataFrame) -> DataFrame:
    """Each cinema-day's occupancy against that cinema's own mean and spread."""
    rows = open_current_grouped(exports, ["pos_cinema_name", "people", "seats"]).where(
        F.col("pos_cinema_name").isNotNull()
    )
    days = (
        rows.groupBy("pos_cinema_name", "business_day")
        .agg(F.sum("people").alias("people"), F.sum("seats").alias("seats"))
        .where(F.col("business_day").isNotNull() & (F.col("seats") != 0))
        .withColumn("occupancy", ratio("people", "seats"))
    )
    per_cinema = days.groupBy("pos_cinema_name").agg(
        F.avg("occupancy").alias("mean"), F.stddev_samp("occupancy").alias("sd")
    )
    return days.join(per_cinema, "pos_cinema_name").select(
        "pos_cinema_name", "business_day", "occupancy", "mean", "sd",
        F.when(F.col("sd") != 0, (F.col("occupancy") - F.col("mean")) / F.col("sd")).alias("z"),
    )


def top_films_per_cinema_day(exports: DataFrame, as_of: dt.date | str, k: int = 3) -> DataFrame:
    """Per cinema and business day, the k films with the most tickets in one export."""
    rows = ss.open_latest_grouped(ss.select_export(exports, as_of)).where(
        F.col("pos_cinema_name").isNotNull() & F.col("film_name").isNotNull()
    )
    per_film = rows.groupBy("business_day", "pos_cinema_name", F.col("film_key").alias("film_name")).agg(
        F.sum("people").cast("long").alias("people"), F.count(F.lit(1)).alias("session")
    ).where(F.col("business_day").isNotNull())
    order = Window.partitionBy("business_day", "pos_cinema_name").orderBy(
        F.col("people").desc_nulls_last(), F.col("film_name").asc()
    )
    return (
        per_film.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("business_day", "pos_cinema_name", "rank", "film_name", "people", "session")
    )


def presale_curve_by_days_ahead(exports: DataFrame) -> DataFrame:
    rows = ss.open_latest_grouped(exports).where(F.col("film_name").isNotNull())
    return rows.groupBy(
        F.col("film_key").alias("film_name"),
        "business_day",
        F.datediff("business_day", "export_date").cast("int").alias("days_ahead"),
    ).agg(
        _long_sum("people").alias("people"),
        _money_sum("bo").alias("bo"),
        F.countDistinct("session_id").alias("screenings"),
        F.countDistinct("pos_cinema_name").alias("cinemas"),
    ).where(F.col("business_day").isNotNull())


def presale_day_over_day_change(exports: DataFrame) -> DataFrame:
    totals = ss.cinema_film_day_totals(exports)
    order = Window.partitionBy("business_day", "pos_cinema_name", "film_name").orderBy("export_date")
    return totals.select(
        "export_date", "business_day", "pos_cinema_name", "film_name", "people",
        F.lag("export_date").over(order).alias("prev_export_date"),
        F.lag("people").over(order).alias("prev_people"),
    ).withColumn("change", F.col("people") - F.col("prev_people"))


def late_session_corrections(exports: DataFrame) -> DataFrame:
    """Screenings whose final version came from an export dated after the show.

    The business day is that of the newest version with a readable show time;
    the final figures come from the newest version of all.
    """
    rule = ["export_date", "is_latest", "updated_at"]
    readable = ss.with_show_time(exports).where(F.col("show_ts").isNotNull()).select(*exports.columns)
    day = ss.with_show_time(latest_state(readable, [*rule, "show_time"], counted=exports)).select("session_id", "business_day")
    final = latest_state(exports, [*rule, "people", "bo"]).join(day, "session_id").select(
        "session_id", "business_day", F.col("export_date").alias("late_export"),
        F.col("people").alias("people_after"), F.col("bo").alias("bo_after"),
    ).where(F.col("late_export") > F.col("business_day"))
    days = final.select("session_id", "business_day")
    early = exports.join(days, "session_id").where(F.col("export_date") <= F.col("business_day"))
    on_time = latest_state(early, ["export_date", "people", "bo", "is_latest", "updated_at"], counted=exports).select(
        "session_id", F.col("people").alias("people_before"), F.col("bo").alias("bo_before")
    )
    return final.join(on_time, "session_id").select(
        "session_id", "business_day", "late_export", "people_before", "people_after",
        (F.col("people_after") - F.col("people_before")).alias("people_change"),
        "bo_before", "bo_after",
    )


def presale_velocity(exports: DataFrame) -> DataFrame:
    """Tickets gained per day between consecutive exports, per cinema, film and day.

    From the per-export totals: the gain since the previous export that has a
    row for the same cinema, film and business day, divided by the days
    between the two exports. The first export of a cell has no velocity.
    """
    changes = presale_day_over_day_change(exports)
    gap = F.datediff("export_date", "prev_export_date")
    return changes.select(
        "export_date", "business_day", "pos_cinema_name", "film_name", "people",
        "prev_export_date", "change", gap.alias("days_between"),
        F.datediff("business_day", "export_date").cast("int").alias("days_ahead"),
        (F.col("change") / gap).alias("tickets_per_day"),
    )
