"""Market structure jobs: rival-graph components, cinema clusters, forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import markets as mk
from marquee.sources import read_table


def competition_market_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own and rival cinemas grouped into local markets by their links."""
    return mk.market_components(read_table(spark, data_dir, "rival_links"))


def film_demand_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Operating cinemas clustered by pre-sale curve shape and film mix.

    The features, one row per cinema, are stored before fitting, which reads
    them many times.
    """
    exports = read_table(spark, data_dir, "session_exports")
    cinemas = read_table(spark, data_dir, "cinemas")
    features = mk.demand_features(exports, cinemas).checkpoint()
    clusters = mk.cluster_cinemas(features, k=k).select("cinema_code", "cluster")
    return cinemas.select("cinema_code", "cinema_name", "city").join(clusters, "cinema_code")


def presale_final_bo_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final box office per cinema, film and business day forecast from pre-sales.

    A chain-ladder model: for each number of days ahead, the factor from
    pre-sale to final box office is fitted on the days whose final figure is
    known; every cell is forecast from its latest pre-sale snapshot, and known
    cells also carry their actual final figure for comparison.
    """
    exports = read_table(spark, data_dir, "session_exports")
    # Both are small aggregates used twice below; materialising them in the
    # shared checkpoint folder keeps the exports from being scanned again.
    triangle = mk.snapshot_triangle(exports).checkpoint(eager=True)
    final = mk.final_box_office(exports).checkpoint(eager=True)
    factors = mk.development_factors(triangle, final)
    forecast = mk.forecast_final_box_office(triangle, factors)
    return forecast.join(final, ["pos_cinema_name", "film_name", "business_day"], "left").withColumn(
        "final_known", F.col("final_bo").isNotNull()
    )


def forecast_backtest(spark: SparkSession, data_dir: str, holdout_days: int = 7) -> DataFrame:
    """Per horizon, how well the pre-sale forecast predicts held-out final box office.

    The last ``holdout_days`` business days with a known final figure are held
    out; factors are fitted on the days before them.
    """
    exports = read_table(spark, data_dir, "session_exports")
    triangle = mk.snapshot_triangle(exports).checkpoint(eager=True)
    final = mk.final_box_office(exports).checkpoint(eager=True)
    last_known = final.agg(F.max("business_day")).scalar()
    cutoff = F.date_sub(last_known, holdout_days - 1)
    return mk.backtest(triangle, final, cutoff)
