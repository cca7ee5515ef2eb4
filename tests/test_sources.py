"""Round trips for the CSV export reader and file selection, and SQL views."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from marquee.schemas import SESSION_CSV_HEADERS
from marquee.sources import jdbc
from tests import fixtures as fx


def _write_csv(spark, folder, name, rows_df):
    """Write one export file under the point-of-sale's Chinese headers."""
    mapping = {v: k for k, v in SESSION_CSV_HEADERS.items()}
    out = os.path.join(folder, "tmp-" + name)
    rows_df.select(*[F.col(c).cast("string").alias(mapping[c]) for c in SESSION_CSV_HEADERS.values()]) \
        .coalesce(1).write.option("header", True).csv(out)
    part = [f for f in os.listdir(out) if f.startswith("part-")][0]
    os.rename(os.path.join(out, part), os.path.join(folder, name))


def test_sql_over_views_with_parameters(spark):
    t = fx.tables(spark)
    import datetime as dt

    out = jdbc.run_sql(
        spark, "SELECT film_date FROM rules WHERE fetch_date = :d ORDER BY film_date",
        {"rules": t["date_rules"]}, d=dt.date(2020, 8, 11),
    )
    assert [str(r.film_date) for r in out.collect()] == ["2020-08-14", "2020-08-15"]
