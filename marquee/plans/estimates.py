"""Approximate answers over the exports: distinct counts, quantiles, heavy films."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import estimates as est
from marquee.sources import read_table


def approx_distinct_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film and business day: estimated distinct screenings and cinemas."""
    return est.approx_distinct_screenings(read_table(spark, data_dir, "session_exports"))


def approx_occupancy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film: median and 90th percentile of screening occupancy in the current state."""
    return est.approx_occupancy_quantiles(read_table(spark, data_dir, "session_exports"))


def approx_top_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films holding at least 5% of the open latest screening rows."""
    return est.approx_top_films(read_table(spark, data_dir, "session_exports"))
