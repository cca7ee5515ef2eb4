"""Local markets, cinema clusters and a pre-sale box-office forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators import sessions as ss
from marquee.operators.components import components


def market_components(rival_links: DataFrame) -> DataFrame:
    """Connected components of the own-rival graph, labelled by least own code.

    Own cinemas sort before rivals, so the least node of a component is its
    least own cinema.
    """
    own, rival = F.concat(F.lit("o"), "own_cinema_code"), F.concat(F.lit("r"), "compete_cinema_code")
    found = components(rival_links.select(own.alias("a"), rival.alias("b")))
    nodes = found.select(
        F.when(F.col("node").startswith("o"), "own").otherwise("rival").alias("kind"),
        F.substring("node", 2, 1 << 30).alias("code"), F.substring("component", 2, 1 << 30).alias("market"),
    )
    sizes = nodes.groupBy("market").agg(F.count(F.lit(1)).alias("size"))
    return nodes.join(sizes, "market").select("kind", "code", "market", "size")


def snapshot_triangle(exports: DataFrame) -> DataFrame:
    """Per cinema, film and business day: pre-sale box office in each export before it."""
    totals = ss.cinema_film_day_totals(exports)
    return totals.select(
        "pos_cinema_name", "film_name", "business_day", "export_date",
        F.datediff("business_day", "export_date").cast("int").alias("days_ahead"),
        F.col("bo").cast("double").alias("bo"),
    ).where(F.col("days_ahead") >= 0)


def final_box_office(exports: DataFrame) -> DataFrame:
    """Final box office per cinema, film and business day, from each screening's
    latest version, for days before the newest export (so the day is over and
    its late corrections have had an export to arrive in)."""
    from marquee.operators.screenings import open_current

    last_export = exports.agg(F.max("export_date")).scalar()
    rows = open_current(exports, ["pos_cinema_name", "bo"]).where(
        F.col("pos_cinema_name").isNotNull() & F.col("film_name").isNotNull()
    )
    return (
        rows.where(F.col("business_day") < last_export)
        .groupBy("pos_cinema_name", F.col("film").alias("film_name"), "business_day")
        .agg(F.sum("bo").alias("final_bo"))
    )


def development_factors(triangle: DataFrame, final: DataFrame) -> DataFrame:
    """Chain-ladder factors: total final box office over total pre-sale, per days
    ahead, fitted on the cells whose final figure is known."""
    pairs = triangle.join(final, ["pos_cinema_name", "film_name", "business_day"])
    return pairs.groupBy("days_ahead").agg(
        F.sum("final_bo").alias("final_sum"), F.sum("bo").alias("presale_sum"),
        F.count(F.lit(1)).alias("cells"),
    ).where(F.col("presale_sum") > 0).select(
        "days_ahead", (F.col("final_sum") / F.col("presale_sum")).alias("factor"), "cells"
    )


def with_factor(cells: DataFrame, factors: DataFrame) -> DataFrame:
    """Cells with the ``factor`` of their days ahead.

    A horizon without a factor of its own takes that of the longest fitted
    horizon: its snapshot is at least as early as any that was fitted.
    """
    longest = factors.agg(F.max_by("factor", "days_ahead")).scalar()
    return cells.join(factors.select("days_ahead", "factor"), "days_ahead", "left").withColumn("factor", F.coalesce("factor", longest))


def forecast_final_box_office(triangle: DataFrame, factors: DataFrame) -> DataFrame:
    """Forecast from each cell's latest pre-sale snapshot times its days-ahead factor."""
    latest = triangle.groupBy("pos_cinema_name", "film_name", "business_day").agg(
        F.min_by(F.struct("export_date", "days_ahead", "bo"), "days_ahead").alias("s")
    ).select("pos_cinema_name", "film_name", "business_day", "s.export_date", "s.days_ahead",
             F.col("s.bo").alias("presale_bo"))
    return with_factor(latest, factors).withColumn(
        "forecast_bo", F.col("presale_bo") * F.col("factor")
    ).select("pos_cinema_name", "film_name", "business_day", "export_date", "days_ahead",
             "presale_bo", "factor", "forecast_bo")


def demand_features(exports: DataFrame, cinemas: DataFrame, curve_width: int = 32, film_width: int = 64) -> DataFrame:
    """Per operating cinema: its pre-sale curve and film mix, as points to compare.

    Curve: the share of tickets recorded each number of days ahead, pooled over
    films and days. Mix: the share of screenings of each film. However many
    horizons and films there are, all take part: every one has a direction of
    random signs, drawn from its hash, and a cinema's point is the sum of these
    weighted by its shares. Distances between points come close to those
    between the full lists of shares.
    """
    rows = ss.open_latest_rows(exports).where(F.col("pos_cinema_name").isNotNull()).join(
        cinemas.where(F.col("op_status") == 1).select(
            F.col("vista_cinema_name").alias("pos_cinema_name"), "cinema_code"
        ),
        "pos_cinema_name",
    )
    ahead = F.datediff("business_day", "export_date")
    cells = rows.groupBy("cinema_code", "film_key", ahead.alias("ahead")).agg(
        F.coalesce(F.sum("people"), F.lit(0)).alias("tickets"),
        F.when(F.col("ahead") >= 0, F.count(F.lit(1))).otherwise(0).alias("shows"),
    )
    # Exports after the day hold its final figures, as one on the day does.
    cells = cells.withColumns({
        "__curve": F.xxhash64(F.greatest("ahead", F.lit(0))), "__film": F.xxhash64("film_key"),
    })

    def point(name: str, bits: str, weight: str, width: int) -> list[Column]:
        total = F.greatest(F.sum(weight), F.lit(1)) * width**0.5
        sign = lambda i: F.getbit(bits, F.lit(i)) * 2 - 1
        return [(F.sum(sign(i) * F.col(weight)) / total).alias(f"{name}_{i}") for i in range(width)]

    return cells.groupBy("cinema_code").agg(
        *point("ahead", "__curve", "tickets", curve_width), *point("film", "__film", "shows", film_width)
    )


def cluster_cinemas(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """k-means over the feature columns (Spark ML, distributed)."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    cols = [c for c in features.columns if c != "cinema_code"]
    vectors = VectorAssembler(inputCols=cols, outputCol="features").transform(features)
    n = max(1, min(k, vectors.count()))
    model = KMeans(k=n, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    return model.transform(vectors).select("cinema_code", F.col("cluster").cast("int"), *cols)


def backtest(triangle: DataFrame, final: DataFrame, cutoff: Column) -> DataFrame:
    """Held-out error of the chain-ladder forecast, per days ahead.

    Factors are fitted on business days before ``cutoff``; every known cell
    from ``cutoff`` on is forecast from its snapshot at each horizon and scored
    against its final figure, beside the naive forecast (the pre-sale figure
    itself).
    """
    train_final = final.where(F.col("business_day") < cutoff)
    factors = development_factors(triangle.where(F.col("business_day") < cutoff), train_final)
    held = with_factor(triangle.join(
        final.where(F.col("business_day") >= cutoff), ["pos_cinema_name", "film_name", "business_day"]
    ), factors)
    model_err = F.abs(F.col("bo") * F.col("factor") - F.col("final_bo"))
    naive_err = F.abs(F.col("bo") - F.col("final_bo"))
    return held.groupBy("days_ahead").agg(
        F.count(F.lit(1)).alias("cells"),
        F.first("factor").alias("factor"),
        F.avg(model_err).alias("model_mae"),
        F.avg(naive_err).alias("naive_mae"),
        (F.sum(model_err) / F.sum("final_bo")).alias("model_wape"),
        (F.sum(naive_err) / F.sum("final_bo")).alias("naive_wape"),
    )
