"""Jobs checked against brute-force versions, round trips and rerun rules."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from marquee.operators import comparison as cmp
from marquee.operators import sessions as ss
from marquee.plans import estimates, markets, presale, sessions
from marquee.sources import read_table
from tests.compare import diff, rows_of_spark


def _same_rows(a, b):
    cols = a.columns
    ra, rb = rows_of_spark(a, cols), rows_of_spark(b.select(*cols), cols)
    only_a, only_b = diff(ra, rb)
    assert len(ra) == len(rb) and not only_a and not only_b, (len(ra), len(rb), only_a, only_b)


def _per_date_comparisons(spark, folder, films_by_date):
    out = None
    for d, films in films_by_date.items():
        part = presale.presale_comparison(spark, folder, as_of=str(d), films=films)
        out = part if out is None else out.unionByName(part)
    return out


def test_all_films_equals_union_of_single_runs(spark, sf001):
    exports = read_table(spark, sf001, "session_exports")
    rules = read_table(spark, sf001, "date_rules")
    targets = cmp.selling_films(exports, rules).collect()
    films_by_date: dict = {}
    for r in targets:
        films_by_date.setdefault(r.fetch_date, []).append(r.film_name)
    # Only a few dates, to keep the brute force quick.
    sample = dict(sorted(films_by_date.items())[:3])
    got = presale.presale_comparison_all_films(spark, sf001).where(
        F.col("fetch_date").isin(list(sample))
    )
    _same_rows(got, _per_date_comparisons(spark, sf001, sample))


def test_approx_distinct_within_bounds(spark, sf01):
    est = estimates.approx_distinct_screenings(spark, sf01)
    rows = ss.open_latest_rows(read_table(spark, sf01, "session_exports")).where(F.col("film_name").isNotNull())
    exact = rows.groupBy(F.col("film_key").alias("film_name"), "business_day").agg(
        F.countDistinct("session_id").alias("s"), F.countDistinct("pos_cinema_name").alias("c"))
    joined = exact.join(est, ["film_name", "business_day"], "full").collect()
    assert all(r.s is not None and r.screenings_est is not None for r in joined)
    for r in joined:
        for e, x in ((r.screenings_est, r.s), (r.cinemas_est, r.c)):
            if x <= 100:
                assert e == x
            else:
                assert abs(e - x) <= 0.05 * x


def test_approx_quantiles_rank_bounds(spark, sf01):
    from marquee.operators.screenings import open_current

    got = {r.film_name: r for r in estimates.approx_occupancy_quantiles(spark, sf01).collect()}
    rows = open_current(read_table(spark, sf01, "session_exports"), ["people", "seats"]).where(
        F.col("film_name").isNotNull() & F.col("people").isNotNull() & (F.col("seats") != 0))
    values = rows.groupBy(F.col("film").alias("film_name")).agg(
        F.sort_array(F.collect_list(F.col("people") / F.col("seats"))).alias("xs")).collect()
    assert set(got) == {v.film_name for v in values}
    for v in values:
        xs, n, g = v.xs, len(v.xs), got[v.film_name]
        assert g.n == n
        for p, q in ((0.5, g.p50), (0.9, g.p90)):
            if n <= 100:
                assert q == xs[math.ceil(p * n) - 1]
            else:
                lo = xs.index(q)
                hi = n - 1 - xs[::-1].index(q)
                target = p * n
                assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n


def test_forecast_beats_presale_on_held_out_days(spark, sf01):
    from marquee.operators import markets as mk

    exports = read_table(spark, sf01, "session_exports")
    triangle = mk.snapshot_triangle(exports)
    final = mk.final_box_office(exports)
    cut = F.lit("2025-06-18").cast("date")
    train, test = final.where(F.col("business_day") < cut), final.where(F.col("business_day") >= cut)
    factors = mk.development_factors(triangle.where(F.col("business_day") < cut), train)
    ahead = triangle.where(F.col("days_ahead") == 2)
    scored = ahead.join(test, ["pos_cinema_name", "film_name", "business_day"]).join(factors, "days_ahead")
    errs = scored.select(
        F.abs(F.col("bo") * F.col("factor") - F.col("final_bo")).alias("model"),
        F.abs(F.col("bo") - F.col("final_bo")).alias("naive"),
    ).agg(F.sum("model").alias("model"), F.sum("naive").alias("naive")).collect()[0]
    assert errs.model < 0.6 * errs.naive


def test_clusters_cover_operating_cinemas(spark, sf01):
    clusters = markets.film_demand_clusters(spark, sf01).collect()
    active = read_table(spark, sf01, "cinemas").where("op_status = 1").count()
    assert 0 < len(clusters) <= active and len({c.cinema_code for c in clusters}) == len(clusters)
    assert {c.cluster for c in clusters} <= set(range(4))


def test_every_film_and_horizon_counts_in_demand_features(spark):
    from marquee.operators.markets import demand_features

    schema = ("session_id long, export_date date, pos_cinema_name string, hall_name string, film_name string, show_time string, "
                   "status string, is_latest string, bo double, people long, seats long, occupancy double, updated_at timestamp")
    cinemas = spark.createDataFrame([("001", "Alpha", 1)], "cinema_code string, vista_cinema_name string, op_status int")

    def shares(films, day="2020-08-14"):
        """Made-up screenings of one cinema: one for each film, and its features."""
        shows = [(i, dt.date(2020, 8, 1), "Alpha", "1", f, f"{day} 12:00:00", "开启", "是", 1.0, 10, 100, 0.1, None)
                 for i, f in enumerate(films)]
        exports = spark.createDataFrame(shows, schema)
        row = demand_features(exports, cinemas).collect()[0].asDict()
        return {k: v for k, v in row.items() if k != "cinema_code"}

    films = [f"film{i}" for i in range(9)] * 2
    base, other = shares(films), shares([*films[:-1], "film9"])
    distance = lambda a, b, part: sum((a[k] - b[k]) ** 2 for k in a if k.startswith(part)) ** 0.5
    assert distance(base, other, "ahead") == 0
    # One screening of 18 moved from one film to another: the shares lie sqrt(2)/18 apart.
    assert distance(base, other, "film") == pytest.approx(2**0.5 / 18, rel=0.4)
    assert distance(shares(films, "2020-08-10"), base, "ahead") > 0.5  # nine and thirteen days ahead


def test_all_films_expand_in_many_tasks(spark):
    """Made-up cinemas and report keys of a single run date."""
    dim = spark.range(400).select(F.format_string("%08d", "id").alias("cinema_code"))
    keys = spark.range(50).select(F.lit("2020-08-01").cast("date").alias("fetch_date"), F.col("id").alias("film_name"))
    dates = F.array(F.lit("2020-08-01").cast("date"))
    spread = cmp.expand_to_keys(dim, keys, dates, slices=32)
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) >= 6 and sum(sizes) == 20_000 and max(sizes) < 10_000
    assert spread.columns == cmp.expand_to_keys(dim, keys, dates).columns
    _same_rows(spread, cmp.expand_to_keys(dim, keys, dates))


def test_load_session_exports_store(spark, sf01, scratch_dir):
    typed = sessions.load_session_exports(spark, sf01, location=scratch_dir)
    raw = read_table(spark, sf01, "session_exports")
    assert typed.count() == raw.count()
    bad = spark.read.parquet(f"{scratch_dir}/quarantine")
    assert bad.count() == typed.where(~F.col("valid")).count() > 0
    _same_rows(typed, ss.typed_exports(raw))


def test_velocity_matches_changes(spark, sf01):
    v = sessions.presale_velocity(spark, sf01)
    bad = v.where(F.col("prev_export_date").isNotNull() & (
        F.abs(F.col("tickets_per_day") * F.col("days_between") - F.col("change")) > 1e-9))
    assert bad.count() == 0
    assert v.count() == sessions.presale_day_over_day_change(spark, sf01).count()


def test_comparison_row_count_and_session_bounds(spark, sf01):
    rows = presale.presale_comparison(spark, sf01)
    own = rows.where(F.col("compete_cinema_code") == "")
    assert own.where(F.col("session") > F.col("cinema_session")).count() == 0
    cinemas = read_table(spark, sf01, "cinemas").where("op_status = 1")
    links = read_table(spark, sf01, "rival_links").join(
        cinemas.select(F.col("cinema_code").alias("own_cinema_code")), "own_cinema_code", "left_semi")
    days = read_table(spark, sf01, "date_rules").where("fetch_date = DATE'2025-06-14'").select("film_date").distinct().count()
    base = read_table(spark, sf01, "baselines").groupBy("cinema_code").count()
    own_weight = cinemas.join(base, "cinema_code", "left").select(F.coalesce("count", F.lit(1)).alias("w"))
    # With unique baselines and sheet rows the count is days x (cinemas + pairs);
    # repeated baselines multiply, so the own part is weighted by them.
    assert own.count() == days * own_weight.agg(F.sum("w")).collect()[0][0]
    assert rows.where(F.col("compete_cinema_code") != "").count() >= days * links.count()


def test_kmeans_recovers_planted_groups(spark):
    from marquee.operators.markets import cluster_cinemas

    # Made-up feature rows: two well separated groups of cinemas.
    rows = [(f"A{i}", 0.9, 0.1, 0.8 + i * 0.001) for i in range(6)] + \
           [(f"B{i}", 0.1, 0.9, 0.1 + i * 0.001) for i in range(6)]
    features = spark.createDataFrame(rows, "cinema_code string, ahead_0 double, ahead_1 double, film_1 double")
    got = {r.cinema_code: r.cluster for r in cluster_cinemas(features, k=2).collect()}
    assert len({got[f"A{i}"] for i in range(6)}) == 1
    assert len({got[f"B{i}"] for i in range(6)}) == 1
    assert got["A0"] != got["B0"]


def test_backtest_keeps_horizons_without_a_factor(spark):
    """A held-out day 5 days ahead is scored though only 1 and 3 days ahead were fitted."""
    from marquee.operators import markets as mk

    day = F.date_add(F.lit("2025-06-01").cast("date"), F.col("day"))
    cells = lambda rows, names: spark.createDataFrame([("c", "f", *r) for r in rows], f"pos_cinema_name string, film_name string, day int, {names}").withColumn("business_day", day)
    triangle = cells([(0, 1, 50.0), (0, 3, 20.0), (9, 1, 40.0), (9, 5, 10.0)], "days_ahead int, bo double")
    got = mk.backtest(triangle, cells([(0, 100.0), (9, 90.0)], "final_bo double"), F.lit("2025-06-05").cast("date")).collect()
    assert {r.days_ahead: (r.factor, r.model_mae) for r in got} == {1: (2.0, 10.0), 5: (5.0, 40.0)}


def test_forecast_backtest_beats_naive(spark, sf01):
    rows = {r.days_ahead: r for r in markets.forecast_backtest(spark, sf01).collect()}
    assert rows and all(r.cells > 0 for r in rows.values())
    # Three days ahead, the pre-sale figure is a small part of the final one.
    assert rows[3].model_wape < rows[3].naive_wape
