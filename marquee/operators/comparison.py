"""The pre-sale comparison: every operating cinema and its rivals, per target
film and reported business day.

Plan shape. The heavy input, session exports, is filtered to the reported
(run date, business day) pairs and aggregated before any join, so everything
joined afterwards is small: per-cinema-day totals, the rival tables for the
run dates, and the dimensions. Report keys (run date, film, business day) are
a calendar-sized set; each cinema and each rival pair expands into them with
``explode`` over the run dates and an equi-join, so there is no cartesian
product and the expansion is linear in the output. Figures, sessions and
baselines are joined while there is still one row per cinema and day; only then
does a row become one per film, so the rows of the report are never shuffled.

Multiplicities are those of a bag join: a rival with two matching sheet rows
gives two report rows, and a code listed twice in the baselines doubles its
rows. Missing figures become 0 and missing names ''.
"""

from __future__ import annotations

from collections.abc import Sequence
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import percent_4, ratio, round_half_even
from marquee.operators import rivals as rv
from marquee.operators import sessions as ss
from marquee.schemas import MONEY, REPORT_COLUMNS


def active_cinemas(cinemas: DataFrame) -> DataFrame:
    return cinemas.where(F.col("op_status") == 1)


def rival_pairs_active(rival_links: DataFrame, cinemas: DataFrame) -> DataFrame:
    """Own-rival links whose own cinema operates; names as the map spells them."""
    active_codes = active_cinemas(cinemas).select(F.col("cinema_code").alias("own_cinema_code"))
    return rival_links.join(active_codes, "own_cinema_code", "left_semi").select(
        F.col("own_cinema_code").alias("cinema_code"),
        F.col("own_cinema_name").alias("cinema_name"),
        "compete_cinema_code",
        "compete_cinema_name",
    )


def report_keys(targets: DataFrame, days: DataFrame) -> DataFrame:
    """(fetch_date, film_name, film_date): each target film for each reported day."""
    return targets.distinct().join(days.distinct(), "fetch_date")


def run_dates_column(targets: DataFrame) -> Column:
    """Array of the targets' run dates, evaluated once as a scalar subquery."""
    return targets.agg(F.array_sort(F.collect_set("fetch_date"))).scalar()


def expand_to_keys(dim: DataFrame, keys: DataFrame, run_dates: Column, slices: int | None = None) -> DataFrame:
    """Each dimension row once per report key of every run date.

    With ``slices``, cinemas are dealt into that many slices and rows are
    placed by run date and slice before they expand. The number of partitions
    is set here because the rows are tiny until then: sized by their bytes,
    they would all go to one or two tasks.
    """
    dated = dim.withColumn("fetch_date", F.explode(run_dates))
    if slices is None:
        return dated.join(keys, "fetch_date")
    parts = int(dim.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = dated.withColumn("__slice", F.pmod(F.xxhash64("cinema_code"), F.lit(slices)).cast("int"))
    copied = keys.withColumn("__slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    return placed.repartition(parts, "fetch_date", "__slice").join(copied, ["fetch_date", "__slice"]).drop("__slice")


def one_row_per_film(days: DataFrame, code: str) -> DataFrame:
    """Turn each row into one per figure in ``shown`` and one per other title in ``films``, whose figures are null.

    Rows are dealt out first, into a set number of partitions: they are small
    until they expand, and sized by their bytes they would all go to one or two tasks.
    """
    parts = int(days.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = days.schema["shown"].dataType
    shown = F.coalesce("shown", F.array().cast(kind))
    blank = [F.lit(None).cast(f.dataType).alias(f.name) for f in kind.elementType.fields if f.name != "film_name"]
    others = F.transform(F.array_except("films", F.transform(shown, lambda s: s["film_name"])), lambda f: F.struct(f.alias("film_name"), *blank))
    kept = [c for c in days.columns if c not in ("shown", "films")]
    return days.repartition(parts, "fetch_date", "film_date", code).select(*kept, F.inline(F.concat(shown, others)))


def date_spine(
    cinemas: DataFrame, date_rules: DataFrame, as_of: dt.date | str, films: Sequence[str]
) -> DataFrame:
    """Every operating cinema x target film x reported day, with or without sales."""
    keys = literal_keys(date_rules, as_of, films)
    run_dates = F.array(F.lit(as_of).cast("date"))
    return expand_to_keys(
        active_cinemas(cinemas).select("cinema_code", "cinema_name", "vista_cinema_name"),
        keys,
        run_dates,
    ).select("film_name", "film_date", "cinema_code", "cinema_name", "vista_cinema_name")


def _metrics(rows: DataFrame) -> DataFrame:
    """Fill missing values and derive price and schedule share."""
    filled = rows.select(
        "fetch_date",
        "film_date",
        F.coalesce("cinema_code", F.lit("")).alias("cinema_code"),
        F.coalesce("cinema_name", F.lit("")).alias("cinema_name"),
        F.coalesce("compete_cinema_code", F.lit("")).alias("compete_cinema_code"),
        F.coalesce("compete_cinema_name", F.lit("")).alias("compete_cinema_name"),
        "film_name",
        F.coalesce(F.col("bo").cast("double"), F.lit(0.0)).alias("bo"),
        F.coalesce(F.col("people").cast("long"), F.lit(0)).cast("long").alias("people"),
        F.coalesce(F.col("session").cast("long"), F.lit(0)).cast("long").alias("session"),
        F.coalesce(F.col("occupancy").cast("double"), F.lit(0.0)).alias("occupancy"),
        F.coalesce(F.col("cinema_session").cast("long"), F.lit(0)).cast("long").alias(
            "cinema_session"
        ),
        F.coalesce(F.col("avg_session").cast("double"), F.lit(0.0)).alias("avg_session"),
    )
    return filled.withColumns(
        {
            "avg_price": F.coalesce(round_half_even(ratio("bo", "people"), 2), F.lit(0.0)),
            "session_percent": F.coalesce(
                percent_4(ratio("session", "cinema_session")), F.lit(0.0)
            ),
        }
    ).select(*REPORT_COLUMNS)


def literal_keys(date_rules: DataFrame, as_of: dt.date | str, films: Sequence[str]) -> DataFrame:
    """(fetch_date, film_name, film_date) for one run date and a list of films."""
    days = ss.report_days(date_rules, [as_of])
    film_array = F.array(*[F.lit(f) for f in dict.fromkeys(films)]).cast("array<string>")
    return days.select("fetch_date", F.explode(film_array).alias("film_name"), "film_date")


def title_day_totals(kept: DataFrame) -> DataFrame:
    """One pass over the kept export rows: per run date, day, cinema and title
    (null titles form their own group), the sums and screening count.

    Both the film figures and the all-film cinema counts derive from this
    aggregate, so the export is scanned and shuffled once. Rows without a
    cinema name keep a null-cinema group: they never match a cinema, but
    their titles still count as films on sale.
    """
    title = F.when(F.col("film_name").isNotNull(), F.col("film_key"))
    return kept.groupBy(
        F.col("export_date").alias("fetch_date"),
        F.col("business_day").alias("film_date"),
        F.col("pos_cinema_name").alias("vista_cinema_name"),
        title.alias("film_name"),
    ).agg(
        F.sum(F.col("bo").cast(MONEY)).alias("bo"),
        F.sum("people").alias("people"),
        F.sum("seats").alias("seats"),
        F.count(F.lit(1)).alias("session"),
    )


def compare(
    exports: DataFrame,
    date_rules: DataFrame,
    cinemas: DataFrame,
    rival_links: DataFrame,
    rival_film: DataFrame,
    rival_total: DataFrame,
    baselines: DataFrame,
    keys: DataFrame,
    run_dates: Column,
    run_date_list: Sequence[dt.date | str] | None = None,
) -> DataFrame:
    """Comparison rows for a table of (fetch_date, film_name, film_date) report keys.

    ``rival_film`` and ``rival_total`` are ingested (typed, tracked) rows.
    ``run_dates`` is an array column of the keys' run dates; ``run_date_list``,
    when known up front, prunes every scan to those dates.
    """
    days = keys.select("fetch_date", "film_date").distinct()
    if run_date_list is not None:
        dates = [F.lit(d).cast("date") for d in run_date_list]
        exports = exports.where(F.col("export_date").isin(dates))
        rival_film = rival_film.where(F.col("fetch_date").isin(dates))
        rival_total = rival_total.where(F.col("fetch_date").isin(dates))

    totals = materialised(title_day_totals(ss.kept_rows(exports, days)))
    return assemble(totals, cinemas, rival_links, rival_film, rival_total, baselines, keys, run_dates)


def materialised(totals: DataFrame) -> DataFrame:
    """Write the per-title day totals once to the shared checkpoint folder.

    They feed several branches (film figures, all-film counts, films on
    sale) whose pushed-down filters differ, so Spark would otherwise scan and
    aggregate the exports once per branch. The totals are small: one row per
    run date, day, cinema and title.
    """
    return totals.checkpoint(eager=True)


def assemble(
    totals: DataFrame,
    cinemas: DataFrame,
    rival_links: DataFrame,
    rival_film: DataFrame,
    rival_total: DataFrame,
    baselines: DataFrame,
    keys: DataFrame,
    run_dates: Column,
) -> DataFrame:
    """Comparison rows from per-title day totals and the report keys."""
    day = ["fetch_date", "film_date"]
    titles = F.broadcast(keys.select(*day, "film_name").distinct().withColumn("wanted", F.lit(True)))
    day_titles = F.broadcast(keys.groupBy(*day).agg(F.collect_set("film_name").alias("films")))
    base = baselines.select("cinema_code", "avg_session")

    def shown(*figures: str) -> Column:
        return F.collect_list(F.when(F.col("wanted"), F.struct("film_name", *figures))).alias("shown")

    own_days = totals.where(F.col("vista_cinema_name").isNotNull()).join(titles, [*day, "film_name"], "left").groupBy(
        *day, "vista_cinema_name").agg(F.sum("session").alias("cinema_session"), shown("bo", "people", "seats", "session"))
    own = one_row_per_film(
        expand_to_keys(active_cinemas(cinemas).select("cinema_code", "cinema_name", "vista_cinema_name"), day_titles, run_dates)
        .join(own_days, [*day, "vista_cinema_name"], "left")
        .join(base, "cinema_code", "left"),
        "cinema_code",
    ).select(
        *day, "cinema_code", "cinema_name",
        F.lit("").alias("compete_cinema_code"), F.lit("").alias("compete_cinema_name"),
        "film_name",
        F.coalesce("bo", F.lit(0)).alias("bo"),
        F.coalesce("people", F.lit(0)).alias("people"),
        "session",
        percent_4(ratio("people", "seats")).alias("occupancy"),
        "cinema_session", "avg_session",
    )

    rival_days = rv.with_film_key(rival_film).select(
        "compete_cinema_code", *day, F.col("film_key").alias("film_name"), "bo", "people", "session", "occupancy",
    ).join(titles, [*day, "film_name"]).groupBy("compete_cinema_code", *day).agg(shown("bo", "people", "session", "occupancy"))
    total_rows = rival_total.select("compete_cinema_code", *day, F.col("session").alias("cinema_session"))
    rival = one_row_per_film(
        expand_to_keys(rival_pairs_active(rival_links, cinemas), day_titles, run_dates)
        .join(rival_days, ["compete_cinema_code", *day], "left")
        .join(total_rows, ["compete_cinema_code", *day], "left")
        .join(base.withColumnRenamed("cinema_code", "compete_cinema_code"), "compete_cinema_code", "left"),
        "compete_cinema_code",
    ).select(
        *day, "cinema_code", "cinema_name", "compete_cinema_code", "compete_cinema_name", "film_name",
        "bo", "people", "session", "occupancy", "cinema_session", "avg_session",
    )
    return _metrics(own.unionByName(rival))


def presale_comparison(
    exports: DataFrame,
    date_rules: DataFrame,
    cinemas: DataFrame,
    rival_links: DataFrame,
    rival_film_sheet: DataFrame,
    rival_total_sheet: DataFrame,
    baselines: DataFrame,
    as_of: dt.date | str,
    films: Sequence[str],
    strict: bool = False,
) -> DataFrame:
    """Comparison for one run date and a list of target films."""
    spark = exports.sparkSession
    export = ss.select_export(exports, as_of)
    if strict:
        ss.require_readable_show_times(export)
    return compare(
        export,
        date_rules,
        cinemas,
        rival_links,
        rv.ingest_rival_film(rival_film_sheet, rival_links),
        rv.ingest_rival_total(rival_total_sheet, rival_links),
        baselines,
        literal_keys(date_rules, as_of, films),
        F.array(F.lit(as_of).cast("date")),
        [as_of],
    )


def selling_films(exports: DataFrame, date_rules: DataFrame) -> DataFrame:
    """(fetch_date, film_name): cleaned titles ('' excluded) with a reported open
    latest screening in the run date's own export."""
    kept = ss.kept_rows(exports, ss.report_days(date_rules))
    return (
        kept.where(F.col("film_key").isNotNull() & (F.col("film_key") != F.lit("")))
        .select(F.col("export_date").alias("fetch_date"), F.col("film_key").alias("film_name"))
        .distinct()
    )


def presale_comparison_all_films(
    exports: DataFrame,
    date_rules: DataFrame,
    cinemas: DataFrame,
    rival_links: DataFrame,
    rival_film_sheet: DataFrame,
    rival_total_sheet: DataFrame,
    baselines: DataFrame,
    rival_film: DataFrame | None = None,
) -> DataFrame:
    """The comparison for every run date of the rules and every film on sale, from raw sheets.

    ``rival_film`` can give the film sheet's ingested rows where the caller has them.
    """
    return compare_all_films(
        exports, date_rules, cinemas, rival_links,
        rv.ingest_rival_film(rival_film_sheet, rival_links) if rival_film is None else rival_film,
        rv.ingest_rival_total(rival_total_sheet, rival_links),
        baselines,
    )


def compare_all_films(
    exports: DataFrame,
    date_rules: DataFrame,
    cinemas: DataFrame,
    rival_links: DataFrame,
    rival_film: DataFrame,
    rival_total: DataFrame,
    baselines: DataFrame,
) -> DataFrame:
    """The comparison for every run date of the rules and every film on sale, in one plan.

    The films on sale each run date are read off the same per-title aggregate
    that feeds the figures, so the exports are scanned once.
    """
    days = ss.report_days(date_rules)
    totals = materialised(title_day_totals(ss.kept_rows(exports, days)))
    targets = (
        totals.where(F.col("film_name").isNotNull() & (F.col("film_name") != F.lit("")))
        .select("fetch_date", "film_name")
        .distinct()
    )
    return assemble(
        totals,
        cinemas,
        rival_links,
        rival_film,
        rival_total,
        baselines,
        report_keys(targets, days),
        run_dates_column(date_rules.select("fetch_date")),
    )
