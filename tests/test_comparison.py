"""The comparison against the hand-derived fixture result."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.operators import comparison as cmp
from tests import fixtures as fx


def _run(spark, as_of=fx.AS_OF, films=(fx.FILM,)):
    t = fx.tables(spark)
    return cmp.presale_comparison(
        t["session_exports"], t["date_rules"], t["cinemas"], t["rival_links"],
        t["rival_film_sheet"], t["rival_total_sheet"], t["baselines"], as_of, list(films),
    )


def test_golden_rows(spark):
    rows = _run(spark).orderBy("film_date", "cinema_code", "compete_cinema_code").collect()
    got = [
        (str(r.film_date), r.cinema_code, r.cinema_name, r.compete_cinema_code,
         r.compete_cinema_name, r.bo, r.people, r.session, r.occupancy, r.avg_price,
         r.cinema_session, r.session_percent, r.avg_session)
        for r in rows
    ]
    assert got == fx.EXPECTED
    assert {str(r.fetch_date) for r in rows} == {fx.AS_OF}
    assert {r.film_name for r in rows} == {fx.FILM}


def test_run_date_without_rules_is_empty_with_full_schema(spark):
    df = _run(spark, as_of="2020-08-12")
    assert df.count() == 0
    assert len(df.columns) == 15


def test_no_python_in_plan(spark):
    plan = _run(spark)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_multi_date_equals_union_of_single_dates(spark):
    t = fx.tables(spark)
    targets = spark.createDataFrame(
        [("2020-08-11", fx.FILM), ("2020-08-10", fx.FILM)], "fetch_date string, film_name string"
    ).select(F.col("fetch_date").cast("date"), "film_name")
    from marquee.operators import rivals as rv
    from marquee.operators import sessions as ss

    both = cmp.compare(
        t["session_exports"], t["date_rules"], t["cinemas"], t["rival_links"],
        rv.ingest_rival_film(t["rival_film_sheet"], t["rival_links"]),
        rv.ingest_rival_total(t["rival_total_sheet"], t["rival_links"]),
        t["baselines"], cmp.report_keys(targets, ss.report_days(t["date_rules"])),
        cmp.run_dates_column(targets),
    )
    single = _run(spark).unionByName(_run(spark, as_of="2020-08-10"))
    assert sorted(both.collect()) == sorted(single.collect())


def test_ingest_fails_on_unreadable_tracked_values(spark):
    import pytest

    from marquee import schemas as S
    from marquee.operators import rivals as rv

    t = fx.tables(spark)
    # Made-up sheet rows with a date and a count no rule can read.
    bad_date = spark.createDataFrame(
        [("901", "North", "八佰", "0.1", "1", "2", "3", "0.1", "2020/13/40", "2020-08-11", "w9")],
        S.RIVAL_FILM_SHEET)
    bad_count = spark.createDataFrame(
        [("901", "North", "八佰", "0.1", "many", "2", "3", "0.1", "2020-08-14", "2020-08-11", "w9")],
        S.RIVAL_FILM_SHEET)
    untracked = spark.createDataFrame(
        [("999", "Elsewhere", "八佰", "0.1", "1", "2", "3", "0.1", "not a date", "2020-08-11", "w9")],
        S.RIVAL_FILM_SHEET)
    for sheet in (bad_date, bad_count):
        with pytest.raises(Exception, match="unreadable"):
            rv.ingest_rival_film(sheet, t["rival_links"]).collect()
    assert rv.ingest_rival_film(untracked, t["rival_links"]).count() == 0


def test_strict_mode_fails_on_unreadable_show_time(spark):
    import datetime as dt

    import pytest

    from marquee import schemas as S
    from marquee.operators import sessions as ss

    t = fx.tables(spark)
    broken = spark.createDataFrame(
        [(99, dt.date(2020, 8, 11), "POS-A", "H1", "八佰", "25:10", "关闭", "是", 1.0, 1, 10, 0.1,
          dt.datetime(2020, 8, 10, 12, 0, 0))], S.SESSION_EXPORTS)
    exports = t["session_exports"].unionByName(broken)
    with pytest.raises(ValueError, match="unreadable show_time"):
        ss.own_daily_metrics(exports, t["date_rules"], fx.AS_OF, [fx.FILM], strict=True)
    lenient = ss.own_daily_metrics(exports, t["date_rules"], fx.AS_OF, [fx.FILM], strict=False)
    assert lenient.count() == ss.own_daily_metrics(
        t["session_exports"], t["date_rules"], fx.AS_OF, [fx.FILM], strict=False).count()
