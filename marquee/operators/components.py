"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of ``edges``: the least node it reaches.

    Stars are rebuilt in turn around each node's least neighbour, first for
    its larger neighbours and then for its smaller ones, until nothing
    changes. Long chains shrink by half or more in each round, so the number
    of rounds grows with the logarithm of the longest one. Every round is
    checkpointed to the shared folder. Edges with a null end are left out; a
    node linked only to itself is its own component.
    """
    known = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(F.col(a).alias("u"), F.col(b).alias("v"))
    alone = known.where(F.col("u") == F.col("v")).select("u")
    links = known.where(F.col("u") != F.col("v")).select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    state = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    rest = alone.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct()
    return stars.unionByName(roots).unionByName(rest).groupBy("node").agg(F.min("component").alias("component"))
