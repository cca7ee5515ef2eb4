"""Mix sources to target weights by Pareto order sampling.

A source whose target is r times its size gives every document ``floor(r)``
certain copies. The rest is an unequal-probability sample of fixed size:
documents are ranked by the odds of a random number divided by the odds of
their inclusion probability ``r - floor(r)``, and the first of them are taken
until the source's remaining words are reached. The random number is a hash of
the document, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.stages import keep
from marquee.operators.report import with_position

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), total_share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, take the ``weights`` in turn and
    share ``total_share`` of all sizes by weight. No target exceeds ``most``
    times its source's size; what lies above is shared again by weight among
    the others, until none is above. If all sources reach that limit, each
    keeps it.
    """
    placed = with_position(sizes.withColumn("__last", F.col("source").isNull()), ["__last", "source"])
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.col("position") - 1) % len(weights) + 1).cast("int"))
    weighed = keep(placed.select("source", "source_size", turn.alias("weight"), (most * F.col("source_size")).alias("limit")))
    total = (weighed.agg(F.sum("source_size")).first()[0] or 0) * total_share
    level = 0.0
    while True:  # the level only rises, and each round but the last puts another source at its limit
        over = F.col("limit") <= level * F.col("weight")
        spent, rest = weighed.agg(F.sum(F.when(over, F.col("limit"))), F.sum(F.when(~over, F.col("weight")))).first()
        if not rest or (new := (total - (spent or 0)) / rest) <= level:
            break
        level = new
    return weighed.select("source", "source_size", F.least("limit", level * F.col("weight")).alias("target"))


def mix(docs: DataFrame, size: Column, key: tuple[str, ...] = ("doc_id",), seed: int = 17, rows_per_step: int = 2000,
        **targets) -> DataFrame:
    """Adds ``size``, ``source_size``, ``target`` and ``copies`` (0, 1 or 2) to every document.

    ``docs`` has a ``source``; null is a source of its own. Columns of the same
    names are replaced. ``key`` names the columns hashed into the random number;
    repeated rows draw the same number and are taken one after another.
    Documents of size 0 may be taken but add nothing.

    Ranks are not sorted as a whole: documents are counted in steps of the
    rank, the step in which a source reaches its target is found from the
    sums, and only that step's documents are shuffled and put in order. ``docs``
    is read four times; keep it as a table if its columns cost much.
    """
    added = ["size", "source_size", "target", "copies"]
    held = docs.withColumn("size", size).drop(*added[1:])
    sizes = held.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("__n"))
    sizes = keep(sizes)
    aims = source_targets(sizes.drop("__n"), **targets)
    most = sizes.agg(F.max("__n")).first()[0] or 0
    steps = max(16, int((most * 16) ** 0.5), most // rows_per_step if most < 10**7 else 0)

    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11).cast("double") + 0.5) / float(1 << 53)
    chance = F.greatest(F.least(F.col("__share") - F.floor("__share"), F.lit(1 - 1e-12)), F.lit(1e-12))
    odds = (F.col("__draw") / (1 - F.col("__draw"))) / (F.col("__chance") / (1 - F.col("__chance")))
    ranked = (
        held.join(aims.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source")), "left").drop("__source")
        .withColumn("__share", share)
        .withColumn("__draw", draw).withColumn("__chance", chance)
        .withColumn("__odds", odds)
        .withColumn("__step", F.floor(F.col("__odds") / (1 + F.col("__odds")) * steps))
    )
    # Words that the sample still has to bring, by source and step.
    sums = ranked.groupBy("source", "__step").agg(
        F.sum("size").alias("__words"),
        F.first(F.col("target") - F.floor("__share") * F.col("source_size")).alias("__open"))
    upto = Window.partitionBy("source").orderBy("__step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    crossed = keep(
        sums.withColumn("__upto", F.sum("__words").over(upto)).where(F.col("__upto") >= F.col("__open"))
        .groupBy("source").agg(F.min(F.struct("__step", (F.col("__open") - F.col("__upto") + F.col("__words")).alias("__left"))).alias("__at"))
        .select(F.col("source").alias("__source"), F.col("__at.__step").alias("__last_step"), F.col("__at.__left").alias("__left"))
    )
    placed = ranked.join(crossed, F.col("source").eqNullSafe(F.col("__source")), "left").drop("__source")
    inside = F.coalesce(F.col("__step") == F.col("__last_step"), F.lit(False))
    order = Window.partitionBy("source").orderBy("__odds", *key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.sum("size").over(order) - F.col("size")
    # The document that crosses the target is taken if that ends nearer to it.
    last = placed.where(inside).withColumn("__taken", (before + F.col("size") / 2 < F.col("__left")).cast("long"))
    rest = placed.where(~inside).withColumn(
        "__taken", (F.col("__last_step").isNull() | (F.col("__step") < F.col("__last_step"))).cast("long"))
    whole = F.floor("__share")
    copies = whole + F.when(F.col("__share") > whole, F.col("__taken")).otherwise(F.lit(0))
    return rest.unionByName(last).withColumn("copies", copies.cast("long")).select(*[c for c in docs.columns if c not in added], *added)
