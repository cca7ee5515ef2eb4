"""Physical-plan properties of the main jobs: pushdown, pruning, no Python."""

from __future__ import annotations

import re

from marquee.plans import presale, sessions


def _plan(df) -> str:
    """The physical plan as text, with scan details written out in full."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def _export_scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "session_exports.parquet" in line and "FileScan" in line]


def _export_aggregate(spark, folder, run_dates):
    """The one plan in the comparison that reads the exports."""
    from pyspark.sql import functions as F

    from marquee.operators import comparison as cmp
    from marquee.operators import sessions as ss
    from marquee.sources import read_table

    exports = read_table(spark, folder, "session_exports").where(
        F.col("export_date").isin([F.lit(d).cast("date") for d in run_dates])
    )
    days = ss.report_days(read_table(spark, folder, "date_rules"), run_dates)
    return cmp.title_day_totals(ss.kept_rows(exports, days))


def test_comparison_pushes_the_run_date_and_prunes_columns(spark, sf01):
    plan = _plan(_export_aggregate(spark, sf01, ["2025-06-14"]))
    scans = _export_scans(plan)
    assert len(scans) == 1
    for scan in scans:
        assert re.search(r"PushedFilters: \[[^\]]*export_date", scan), scan
        schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
        for unused in ("hall_name", "updated_at", "session_id"):
            assert unused not in schema, scan
    full = _plan(presale.presale_comparison(spark, sf01))
    assert "BatchEvalPython" not in full and "ArrowEvalPython" not in full
    # The comparison itself reads the exports only through the materialised totals.
    assert not _export_scans(full)


def test_own_metrics_stay_in_the_jvm(spark, sf01):
    df = presale.own_daily_metrics(spark, sf01)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert "isFinalPlan=true" in plan and "*(" in plan


def test_state_rollups_aggregate_partially(spark, sf01):
    plan = _plan(sessions.chain_film_day_totals(spark, sf01))
    assert plan.count("HashAggregate") + plan.count("SortAggregate") + plan.count("ObjectHashAggregate") >= 2
