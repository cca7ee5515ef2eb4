"""Data-quality audits of the session exports, sheets, rival map and history.

Each audit is one aggregation over the table it checks; row-identity tests
(repeats, conflicting versions) hash whole rows inside the aggregation, so no
row list is ever gathered for a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import parse_sheet_date, parse_show_time, sheet_date_is_iso
from marquee.operators.sessions import EXPORT_COLUMNS
from marquee.schemas import LATEST_NO, LATEST_YES, STATUS_CLOSED, STATUS_OPEN


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def with_copies(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows over ``columns`` (nulls equal) with their number of occurrences."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_export_rows(exports: DataFrame) -> DataFrame:
    return (
        with_copies(exports, EXPORT_COLUMNS)
        .where(F.col("copies") >= 2)
        .select("session_id", "export_date", "updated_at", "is_latest", "people", "copies")
    )


def session_version_conflicts(exports: DataFrame) -> DataFrame:
    """Screenings flagged latest more than once in one export with differing rows."""
    latest = exports.where(F.col("is_latest") == F.lit(LATEST_YES))
    versions = with_copies(latest, EXPORT_COLUMNS)
    return (
        versions.groupBy("export_date", "session_id")
        .agg(
            F.sum("copies").alias("latest_rows"),
            F.count(F.lit(1)).alias("versions"),
            F.min("people").alias("people_min"),
            F.max("people").alias("people_max"),
        )
        .where(F.col("versions") >= 2)
    )


def unmatched_pos_cinemas(exports: DataFrame, cinemas: DataFrame) -> DataFrame:
    known = cinemas.where(F.col("vista_cinema_name").isNotNull()).select(
        F.col("vista_cinema_name").alias("pos_cinema_name")
    )
    return (
        exports.join(known, "pos_cinema_name", "left_anti")
        .groupBy("pos_cinema_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("session_id").alias("screenings"),
            F.min("export_date").alias("first_export"),
            F.max("export_date").alias("last_export"),
        )
    )


def session_quality_profile(exports: DataFrame, cinemas: DataFrame) -> DataFrame:
    """Per export: defects that make rows drop or mislead."""
    known = (
        cinemas.where(F.col("vista_cinema_name").isNotNull())
        .select(F.col("vista_cinema_name").alias("pos_cinema_name"))
        .distinct()
        .withColumn("known", F.lit(True))
    )
    copies = with_copies(exports, EXPORT_COLUMNS).join(known, "pos_cinema_name", "left")
    w = F.col("copies")

    def rows_if(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, w)), F.lit(0)).cast("long")

    status_ok = F.col("status").isin(STATUS_OPEN, STATUS_CLOSED)
    flag_ok = F.col("is_latest").isin(LATEST_YES, LATEST_NO)
    return copies.groupBy("export_date").agg(
        F.sum(w).cast("long").alias("rows"),
        (F.sum(w) - F.count(F.lit(1))).cast("long").alias("repeats"),
        rows_if(parse_show_time("show_time").isNull()).alias("bad_time"),
        rows_if(F.col("pos_cinema_name").isNull()).alias("null_cinema"),
        rows_if(F.col("pos_cinema_name").isNotNull() & F.col("known").isNull()).alias("unknown_cinema"),
        rows_if(F.col("film_name").isNull()).alias("null_title"),
        rows_if(~F.coalesce(status_ok, F.lit(False))).alias("odd_status"),
        rows_if(~F.coalesce(flag_ok, F.lit(False))).alias("odd_flag"),
        rows_if(F.col("bo").isNull()).alias("null_bo"),
        rows_if(F.col("people").isNull()).alias("null_people"),
        rows_if(F.col("seats") == 0).alias("zero_seats"),
    )


def export_row_lateness(exports: DataFrame) -> DataFrame:
    """How long after the sales system wrote them rows reach each daily export."""
    from marquee.functions import business_day

    midnight = F.col("export_date").cast("timestamp_ntz")
    lag_hours = F.timestamp_diff("MICROSECOND", F.col("updated_at"), midnight) / F.lit(3.6e9)
    show_ts = parse_show_time("show_time")
    previous_midnight = F.date_sub("export_date", 1).cast("timestamp_ntz")
    return exports.groupBy("export_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(lag_hours).alias("lag_hours_max"),
        F.avg(lag_hours).alias("lag_hours_avg"),
        _count_if(F.col("updated_at") < previous_midnight).alias("stale"),
        _count_if(show_ts.isNotNull() & (business_day(show_ts) < F.col("export_date"))).alias(
            "after_show"
        ),
    )


def rival_sheet_quality_profile(sheet: DataFrame, rival_links: DataFrame) -> DataFrame:
    """Per workbook: rows ingest drops, repeats, odd or unreadable dates, dashes, gaps."""
    codes = rival_links.select("compete_cinema_code").distinct().withColumn("tracked", F.lit(True))
    cols = sheet.columns
    copies = with_copies(sheet, cols).join(codes, "compete_cinema_code", "left")
    w = F.col("copies")

    def rows_if(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, w)), F.lit(0)).cast("long")

    def bad(c: str) -> Column:
        return F.col(c).isNotNull() & parse_sheet_date(c).isNull()

    def non_iso(c: str) -> Column:
        return ~F.coalesce(sheet_date_is_iso(c), F.lit(False))

    return copies.groupBy("source_file").agg(
        F.sum(w).cast("long").alias("rows"),
        (F.sum(w) - F.count(F.lit(1))).cast("long").alias("repeats"),
        rows_if(F.col("tracked").isNull()).alias("untracked"),
        rows_if(non_iso("film_date") | non_iso("fetch_date")).alias("non_iso_dates"),
        rows_if(bad("film_date") | bad("fetch_date")).alias("bad_dates"),
        rows_if(F.col("avg_price") == "-").alias("dash_price"),
        rows_if(F.col("occupancy") == "-").alias("dash_occupancy"),
        rows_if(F.col("bo_wan").isNull()).alias("null_bo"),
    )


def untracked_rival_rows(film_sheet: DataFrame, total_sheet: DataFrame, rival_links: DataFrame) -> DataFrame:
    codes = rival_links.select("compete_cinema_code")
    film = (
        film_sheet.join(codes, "compete_cinema_code", "left_anti")
        .groupBy("compete_cinema_code")
        .agg(F.count(F.lit(1)).alias("film_rows"))
    )
    total = (
        total_sheet.join(codes, "compete_cinema_code", "left_anti")
        .groupBy("compete_cinema_code")
        .agg(F.count(F.lit(1)).alias("total_rows"))
    )
    return film.join(total, "compete_cinema_code", "full").select(
        "compete_cinema_code",
        F.coalesce("film_rows", F.lit(0)).cast("long").alias("film_rows"),
        F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
    )


def rival_map_integrity(rival_links: DataFrame, cinemas: DataFrame, baselines: DataFrame) -> DataFrame:
    own = cinemas.select(F.col("cinema_code").alias("own_cinema_code"), "op_status")
    has_base = baselines.select(F.col("cinema_code").alias("compete_cinema_code")).distinct()
    has_base = has_base.withColumn("has_baseline", F.lit(True))
    pairs = with_copies(rival_links.select("compete_cinema_code", "own_cinema_code"),
                        ["compete_cinema_code", "own_cinema_code"]).join(own, "own_cinema_code", "left")
    per_code = pairs.groupBy("compete_cinema_code").agg(
        F.sum("copies").cast("long").alias("listings"),
        F.countDistinct("own_cinema_code").alias("own_cinemas"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("repeated_links"),
        F.countDistinct(F.when(F.col("op_status").isNull(), F.col("own_cinema_code"))).alias("unknown_owns"),
        F.countDistinct(
            F.when(F.col("op_status").isNotNull() & (F.col("op_status") != 1), F.col("own_cinema_code"))
        ).alias("inactive_owns"),
    )
    return per_code.join(has_base, "compete_cinema_code", "left").select(
        "compete_cinema_code", "listings", "own_cinemas", "repeated_links", "unknown_owns",
        "inactive_owns", F.coalesce("has_baseline", F.lit(False)).alias("has_baseline"),
    )


def rival_snapshot_coverage(rival_film: DataFrame, rival_total: DataFrame, rival_links: DataFrame) -> DataFrame:
    """Per snapshot day: tracked rivals present in each sheet or missing from both."""
    tracked = rival_links.select("compete_cinema_code").distinct()
    film = rival_film.select("fetch_date", "compete_cinema_code").distinct().withColumn("f", F.lit(1))
    total = (
        rival_total.select(F.col("fetch_date").alias("t_date"), F.col("compete_cinema_code").alias("t_code"))
        .distinct().withColumn("t", F.lit(1))
    )
    # A missing snapshot date is a day of its own, so keys match null-safely.
    present = film.join(
        total,
        film["fetch_date"].eqNullSafe(total["t_date"]) & (film["compete_cinema_code"] == total["t_code"]),
        "full",
    ).select(F.coalesce("fetch_date", "t_date").alias("fetch_date"), "f", "t")
    per_day = present.groupBy("fetch_date").agg(
        F.count("f").alias("in_film"), F.count("t").alias("in_total"),
        F.count(F.lit(1)).alias("in_either"),
    )
    n_tracked = tracked.agg(F.count(F.lit(1))).scalar()
    return per_day.select(
        "fetch_date",
        n_tracked.alias("tracked"),
        "in_film",
        "in_total",
        (n_tracked - F.col("in_either")).alias("missing_both"),
    )


def rival_total_consistency(rival_film: DataFrame, rival_total: DataFrame) -> DataFrame:
    keys = ["compete_cinema_code", "film_date", "fetch_date"]
    film = rival_film.distinct().groupBy(*keys).agg(F.sum("session").alias("film_sessions"))
    total = rival_total.distinct().groupBy(*keys).agg(F.max("session").alias("total_sessions"))
    # A missing date is a value of its own, so keys match null-safely.
    same = [F.col(f"f.{k}").eqNullSafe(F.col(f"t.{k}")) for k in keys]
    both = film.alias("f").join(total.alias("t"), same[0] & same[1] & same[2], "full")
    return both.select(
        *[F.coalesce(f"f.{k}", f"t.{k}").alias(k) for k in keys],
        F.col("film_sessions").cast("long").alias("film_sessions"),
        F.col("total_sessions").cast("long").alias("total_sessions"),
        (F.col("total_sessions") >= F.col("film_sessions")).alias("consistent"),
    )
