"""Alerts for screenings that fill up before their day, from exports as they arrive.

Every micro-batch appends what its own rows say about a screening, under the
batch's number, so a replayed batch is stored once and no stored row is ever
rewritten. Readers merge a screening's few entries; the result doesn't depend
on the order in which exports arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators import sessions as ss
from marquee.schemas import struct
from marquee.sinks.tables import AppendTable
from marquee.streaming.exports import read_export_stream

ALERTS = struct(("session_id", T.LongType()), ("first_export", T.DateType()), ("people", T.LongType()), ("days_ahead", T.IntegerType()))


def filling(exports: DataFrame, fill: float) -> DataFrame:
    """Open latest rows of coming screenings with at least the share ``fill`` of their seats sold."""
    rows = ss.readable(exports).where(ss.is_open_latest() & (F.col("business_day") > F.col("export_date")) & (F.col("seats") > 0))
    return rows.where(F.col("people") / F.col("seats") >= fill).select(
        "session_id", F.col("export_date").alias("first_export"), "people", F.datediff("business_day", "export_date").alias("days_ahead"))


def earliest(alerts: DataFrame) -> DataFrame:
    """One alert per screening: that of its first export, with the greatest figures it had there."""
    exports = alerts.groupBy("session_id", "first_export").agg(F.max("people").alias("people"), F.max("days_ahead").alias("days_ahead"))
    return exports.groupBy("session_id").agg(F.min(F.struct("first_export", "people", "days_ahead")).alias("first")).select("session_id", "first.*")


def watch_filling(spark: SparkSession, landing: str, store: str, fill: float = 0.5, files_per_batch: int | None = None) -> None:
    """Take in everything that has landed, then stop; progress is kept in ``store``."""
    table = AppendTable(spark, f"{store}/alerts", ALERTS)
    query = (
        filling(read_export_stream(spark, landing, files_per_batch), fill).writeStream
        .foreachBatch(lambda batch, number: table.append(earliest(batch), batch=f"{number}") and None)
        .option("checkpointLocation", f"{store}/_checkpoints/alerts").trigger(availableNow=True).start())
    query.awaitTermination()


def read_alerts(spark: SparkSession, store: str) -> DataFrame:
    return earliest(AppendTable(spark, f"{store}/alerts", ALERTS).read())
