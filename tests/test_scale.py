"""Work is dealt out evenly, and rows are shuffled no more often than needed."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from marquee.operators import markets, screenings, state
from marquee.operators.state import latest_state, merge_state_noting_changes, version_history
from marquee.plans import presale, sessions
from marquee.sources import read_table
from marquee.streaming import exports as streamed


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_comparison_rows_come_from_many_tasks(spark, sf01):
    rows = presale.presale_comparison_all_films(spark, sf01)
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) >= 12 and max(sizes) < sum(sizes) / 4


def test_latest_state_sorts_only_what_one_task_keeps(spark, sf01):
    text = plan(latest_state(read_table(spark, sf01, "session_exports")))
    assert text.count("Exchange") == 1 and "Sort" not in text.rsplit("Exchange", 1)[1]


def test_latest_state_of_large_exports_comes_from_more_tasks(spark, sf01, monkeypatch):
    exports = read_table(spark, sf01, "session_exports")
    monkeypatch.setattr(state, "ROWS_PER_TASK", exports.count() // 40, raising=False)
    sizes = [r["count"] for r in latest_state(exports).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) >= 40 and max(sizes) < sum(sizes) / 20


def test_final_box_office_of_large_exports_sorts_small_parts(spark, sf01, monkeypatch):
    exports = read_table(spark, sf01, "session_exports")
    monkeypatch.setattr(state, "ROWS_PER_TASK", exports.count() // 40, raising=False)
    assert re.search(r"hashpartitioning\(session_id#\d+L?, 4\d\)", plan(markets.final_box_office(exports)))


def test_version_history_takes_one_shuffle(spark, sf01):
    states = latest_state(read_table(spark, sf01, "session_exports"), keys=["export_date", "session_id"])
    assert plan(version_history(states)).count("Exchange") == 1


def test_a_large_day_is_written_by_several_tasks(spark, sf01, scratch_dir):
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
    before = {k: spark.conf.get(k) for k in sizes}
    read_table(spark, sf01, "session_exports").repartition(6).write.parquet(f"{scratch_dir}/in/session_exports.parquet")
    try:
        for k, v in sizes.items():
            spark.conf.set(k, v)
        typed = sessions.load_session_exports(spark, f"{scratch_dir}/in", location=f"{scratch_dir}/stored")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    files = typed.select("export_date", F.input_file_name().alias("file")).distinct().groupBy("export_date").count()
    assert files.agg(F.max("count")).first()[0] > 1


def test_running_totals_shuffle_the_state_once(spark, sf01, scratch_dir):
    """The merge notes the days that a batch changed, also the day that a moved screening left."""
    rows = read_table(spark, sf01, "session_exports").where("show_time IS NOT NULL")
    moved = rows.where("session_id % 3 = 0").withColumn("export_date", F.date_add("export_date", 60)).withColumn("show_time", F.lit("2030-1-2 12:0:0"))
    for part in (rows, moved):
        part.write.mode("append").parquet(f"{scratch_dir}/landing")
        streamed.maintain_state(spark, f"{scratch_dir}/landing", f"{scratch_dir}/store", with_totals=True)
    want = screenings.chain_film_day_totals(rows.unionByName(moved))
    got = streamed.read_totals(spark, f"{scratch_dir}/store")
    assert want.count() == got.count() and want.exceptAll(got.select(*want.columns)).isEmpty()
    noted = merge_state_noting_changes(rows, moved)
    assert plan(noted).count("Exchange") == 1
    assert noted.where("arrived AND time_before IS NOT NULL AND time_before <> show_time").count() > 0
