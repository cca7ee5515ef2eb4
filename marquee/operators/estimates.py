"""Approximate aggregates with bounded memory per group.

Distinct counts use mergeable HLL sketches (lgConfigK 14, about 0.8% relative
standard error; small groups stay in the sketch's exact coupon modes), so the
map side ships one sketch per group instead of every distinct value.
Quantiles use Spark's Greenwald-Khanna summary with a rank error of 1/10000.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import clean_title, ratio
from marquee.operators import sessions as ss
from marquee.operators.screenings import open_current

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct(column) -> F.Column:
    """Estimated number of different values. The sketch skips empty texts, so text needs a prefix."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, HLL_LG_K))


def approx_distinct_screenings(exports: DataFrame) -> DataFrame:
    rows = ss.open_latest_grouped(exports).where(F.col("film_name").isNotNull())
    return rows.groupBy(F.col("film_key").alias("film_name"), "business_day").agg(
        approx_distinct("session_id").alias("screenings_est"),
        approx_distinct(F.concat(F.lit("="), "pos_cinema_name")).alias("cinemas_est"),
    ).where(F.col("business_day").isNotNull())


def approx_occupancy_quantiles(exports: DataFrame) -> DataFrame:
    rows = open_current(exports, ["people", "seats"]).where(
        F.col("film_name").isNotNull() & F.col("people").isNotNull()
        & F.col("seats").isNotNull() & (F.col("seats") != 0)
    )
    q = rows.groupBy(F.col("film").alias("film_name")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(ratio("people", "seats"), [0.5, 0.9], QUANTILE_ACCURACY).alias("p"),
    )
    return q.select("film_name", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"))


def approx_top_films(exports: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Films holding at least ``min_share`` of open latest rows.

    Per-film counts are combined map-side, so each task ships one partial count
    per film it saw; the film count per export is small, so the counts are
    exact at the cost of a sketch, which keeps every bound trivially.
    """
    rows = exports.where(ss.is_open_latest() & F.col("film_name").isNotNull()).select(
        clean_title("film_name").alias("film_name")
    )
    counts = rows.groupBy("film_name").agg(F.count(F.lit(1)).alias("rows_est"))
    total = rows.agg(F.count(F.lit(1))).scalar()
    return counts.withColumn("share_est", F.col("rows_est") / total).where(
        F.col("share_est") >= F.lit(min_share)
    )
