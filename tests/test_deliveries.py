"""Stored tables take up what arrives later, and write nothing when nothing new came."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import functions as F
from pyspark.sql import types as T
import pytest

from marquee.operators import rivals as rv
from marquee.operators.components import components
from marquee.sinks.tables import AppendTable
from marquee.sources import read_table
from tests.compare import rows_of_spark


def same(a, b):
    left, right = (sorted(map(str, rows_of_spark(x.select(*a.columns), a.columns))) for x in (a, b))
    assert left == right


SPLIT = ("session_exports", "rival_film_sheet", "rival_total_sheet")


@pytest.fixture
def arriving(spark, sf001, scratch_dir):
    """A data folder whose exports and sheets first hold half of their rows; call it to deliver the rest."""
    folder = f"{scratch_dir}/data"
    os.makedirs(folder)  # not copied as a whole, which would take over a read-only mode
    halves = {}
    for entry in os.listdir(sf001):
        name = entry.removesuffix(".parquet")
        if name in SPLIT:
            rows = read_table(spark, sf001, name)
            part = F.pmod(F.xxhash64(*rows.columns), F.lit(2))
            halves[name] = [rows.where(part == i) for i in (0, 1)]
            halves[name][0].write.parquet(f"{folder}/{entry}")
        elif os.path.isfile(f"{sf001}/{entry}"):
            shutil.copyfile(f"{sf001}/{entry}", f"{folder}/{entry}")

    def deliver():
        for name, (_, rest) in halves.items():
            rest.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")

    return folder, deliver


def test_many_batches_are_read_in_one_scan(spark, scratch_dir):
    schema = T.StructType([T.StructField("value", T.LongType()), T.StructField("day", T.DateType())])
    table = AppendTable(spark, f"{scratch_dir}/table", schema, ["day"])
    day = F.when(F.col("id") > 0, F.date_add(F.lit("2025-06-01").cast("date"), F.col("id").cast("int")))
    for name in ("one", "1e5", "2025-06-01", "film=x%"):
        table.append(spark.range(3).select(F.col("id").alias("value"), day.alias("day")), name)
    rows = table.read()
    assert rows.schema == schema and rows.count() == 12 and rows.where("day is null").count() == 4
    plan = rows.where("day = '2025-06-02'")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan parquet") == 1 and "Union" not in plan and "PartitionFilters: [isnotnull(day" in plan


def test_bad_date_fails_only_for_tracked_rivals(spark, sf001):
    sheet = read_table(spark, sf001, "rival_film_sheet").limit(1).withColumn("film_date", F.lit("no date"))
    code = F.lit("made-up code")
    links = read_table(spark, sf001, "rival_links")
    untracked = rv.ingest_rival_film(sheet.withColumn("compete_cinema_code", code), links)
    assert untracked.where(F.col("film_date") == F.lit("2025-06-14").cast("date")).count() == 0
    tracked = rv.ingest_rival_film(sheet.withColumn("compete_cinema_code", code), links.withColumn("compete_cinema_code", code))
    with pytest.raises(Exception, match="film_date"):
        tracked.collect()


def test_components_of_a_long_chain(spark):
    edges = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).unionByName(
        spark.createDataFrame([(1000, 1000), (2000, 2001), (2001, 2000), (None, 5)], "a long, b long"))
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == {**{i: 0 for i in range(301)}, 1000: 1000, 2000: 2000, 2001: 2000}
