"""Jobs over the session exports: typing, state, totals, audits and curves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions import clean_title
from marquee.operators import audits, demand, planning, screenings, sessions as ss
from marquee.operators.near_titles import near_titles
from marquee.operators.state import latest_state, merge_state, version_history
from marquee.plans.defaults import DEFAULT_AS_OF
from marquee.plans.deliveries import load_files, rows_of_files, table_files
from marquee.schemas import SESSION_EXPORTS, SESSION_VERSIONS, TYPED_EXPORTS
from marquee.sinks.tables import AppendTable, VersionedTable, commit_once
from marquee.sources import read_table
from marquee.storage import store_location


# Files already merged into the stored state.
_MERGED = T.StructType([T.StructField("file", T.LongType(), True)])


def _file_key():
    """Names the file that a row was read from, as it was when read."""
    return F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")


def _exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_exports")


def select_export_by_date(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every row of the run date's export; nothing from other exports."""
    return ss.select_export(_exports(spark, data_dir), as_of)


def open_latest_sessions(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open, latest-version rows of the run date's export, all columns unchanged."""
    return ss.select_export(_exports(spark, data_dir), as_of).where(ss.is_open_latest())


def business_day_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct (screening, show time text) with its wall-clock time and business day."""
    pairs = _exports(spark, data_dir).select("session_id", "show_time").distinct()
    return ss.readable(pairs).select(
        "session_id", "show_time", "show_ts", "business_day",
        F.hour("show_ts").cast("int").alias("show_hour"),
    )


def film_title_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw title of exports and rival sheets with its cleaned form and row count."""
    titles = _exports(spark, data_dir).select("film_name").unionAll(
        read_table(spark, data_dir, "rival_film_sheet").select("film_name")
    )
    return (
        titles.where(F.col("film_name").isNotNull())
        .groupBy("film_name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("film_name", clean_title("film_name").alias("clean_title"), "rows")
    )


def cinema_film_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.cinema_film_day_totals(_exports(spark, data_dir))


def cinema_day_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.cinema_day_session_counts(_exports(spark, data_dir))


def load_session_exports(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Typed exports stored partitioned by export date, unreadable times quarantined.

    Each file of the input is typed and stored once; a later delivery reads
    and writes its own rows only. A changed file takes the place of its
    earlier rows, and rows of files that have been removed stay.
    """
    raw = _exports(spark, data_dir)

    def load(paths: Sequence[str]) -> dict[str, DataFrame]:
        rows = rows_of_files(raw, paths)
        unreadable = ss.with_show_time(rows).where(F.col("show_ts").isNull())
        # Writing by export date sorts what a task holds, so tasks get even shares of the days first.
        return {"typed": ss.typed_exports(rows, keep=["file"]).hint("rebalance", "export_date"), "quarantine": unreadable.select(*SESSION_EXPORTS.fieldNames(), "file")}

    return load_files(
        spark, store_location(spark, "load_session_exports", data_dir, location), table_files(spark, data_dir, "session_exports"),
        {"typed": TYPED_EXPORTS, "quarantine": SESSION_EXPORTS}, load, partition_by=["export_date"], keep_removed=True)["typed"]


def current_session_state(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """One current row per screening, kept as a stored table upserted export by export.

    Each file already merged is recorded by its path, size and time of change;
    files not yet merged are applied in one upsert that writes the next state
    version. Merging a file again changes nothing.
    """
    root = store_location(spark, "current_session_state", data_dir, location)
    state = VersionedTable(spark, f"{root}/state", SESSION_EXPORTS)
    merged = AppendTable(spark, f"{root}/merged_files", _MERGED)
    exports = _exports(spark, data_dir).select("*", _file_key().alias("file"))
    new = exports.select("file").distinct().join(merged.read(), "file", "left_anti").checkpoint()
    previous = state.latest_version()
    if previous is None or not new.isEmpty():
        pending = exports.join(new, "file", "left_semi").drop("file")
        before = spark.createDataFrame([], SESSION_EXPORTS) if previous is None else state.read(previous)
        state.write(merge_state(before, pending), 0 if previous is None else previous + 1)
        merged.append(new)
    return state.read()


def session_version_history(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Every screening's versions over all exports, stored; later exports extend them.

    The rows of each file are stored once. The versions are derived from the
    state that these rows give each screening in each export, and derived again
    only after a delivery. Rows are shuffled once, by screening.
    """
    root = store_location(spark, "session_version_history", data_dir, location)
    raw, files = _exports(spark, data_dir), table_files(spark, data_dir, "session_exports")
    rows = load_files(spark, f"{root}/delivered", files, {"rows": SESSION_EXPORTS}, lambda paths: {"rows": rows_of_files(raw, paths)}, keep_removed=True)["rows"]
    delivered = files.agg(F.sum(F.col("version").cast("decimal(38,0)"))).first()[0]
    return commit_once(
        spark, f"{root}/versions/files-{delivered}", lambda: version_history(latest_state(rows, keys=["export_date", "session_id"])), SESSION_VERSIONS)


def hall_double_bookings(spark: SparkSession, data_dir: str, gap_minutes: int = 60) -> DataFrame:
    """Screenings that one hall can't all hold because they start too close together."""
    return planning.hall_double_bookings(_exports(spark, data_dir), gap_minutes)


def hall_programme_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Halls that should trade programmes on a coming day, so that demand meets seats."""
    return planning.hall_programme_swaps(_exports(spark, data_dir))


def schedule_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """A coming day's screenings shared out among a cinema's films by tickets sold."""
    return planning.schedule_reallocation(_exports(spark, data_dir))


def film_cinema_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a film draws more or fewer people than film and cinema generally do."""
    return demand.film_cinema_affinity(_exports(spark, data_dir))


def presale_share_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a film's share of the chain's pre-sold tickets moves to a new level."""
    return demand.presale_share_shifts(_exports(spark, data_dir))


def film_title_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles of exports and rival sheets that probably name one film."""
    return near_titles(_exports(spark, data_dir), read_table(spark, data_dir, "rival_film_sheet"))


def late_session_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return screenings.late_session_corrections(_exports(spark, data_dir))


def duplicate_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_export_rows(_exports(spark, data_dir))


def session_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.session_version_conflicts(_exports(spark, data_dir))


def unmatched_pos_cinemas(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.unmatched_pos_cinemas(_exports(spark, data_dir), read_table(spark, data_dir, "cinemas"))


def session_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.session_quality_profile(_exports(spark, data_dir), read_table(spark, data_dir, "cinemas"))


def export_row_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.export_row_lateness(_exports(spark, data_dir))


def hall_day_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return screenings.hall_day_utilization(_exports(spark, data_dir))


def hourly_show_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return screenings.hourly_show_profile(_exports(spark, data_dir))


def film_format_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return screenings.film_format_mix(_exports(spark, data_dir))


def chain_film_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return screenings.chain_film_day_totals(_exports(spark, data_dir))


def sellout_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return screenings.sellout_sessions(_exports(spark, data_dir))


def film_release_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return screenings.film_release_window(_exports(spark, data_dir))


def own_presale_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return screenings.own_presale_by_city(_exports(spark, data_dir), read_table(spark, data_dir, "cinemas"))


def occupancy_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return screenings.occupancy_anomaly_scores(_exports(spark, data_dir))


def top_films_per_cinema_day(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, k: int = 3) -> DataFrame:
    return screenings.top_films_per_cinema_day(_exports(spark, data_dir), as_of, k)


def presale_curve_by_days_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    return screenings.presale_curve_by_days_ahead(_exports(spark, data_dir))


def presale_day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return screenings.presale_day_over_day_change(_exports(spark, data_dir))


def latest_screening_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current state computed directly from the exports, without storing it."""
    return latest_state(_exports(spark, data_dir))


def presale_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets gained per day between consecutive exports, per cinema, film and day."""
    return screenings.presale_velocity(_exports(spark, data_dir))
