"""Streaming ingest of session export files and the screening state they update.

Inputs are files in a landing folder read under the declared export schema.
The typed table and the quarantine use Spark's file sink, which commits each
micro-batch through its metadata log: a restarted query neither loses nor
repeats rows. State and totals are replaced per micro-batch as numbered
versions, so a replayed batch rewrites the same version with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators import sessions as ss
from marquee.operators.screenings import film_day_totals
from marquee.operators.state import merge_state, merge_state_noting_changes
from marquee.functions import clean_title
from marquee.schemas import SESSION_EXPORTS, TYPED_EXPORTS
from marquee.sinks.tables import VersionedTable

# Stored beside each screening's state when totals are kept: what the last batch changed.
_CHANGES = [T.StructField("arrived", T.BooleanType()), T.StructField("time_before", T.StringType())]

CHAIN_TOTALS_SCHEMA = (
    "film_name string, business_day date, cinemas bigint, screenings bigint, "
    "bo decimal(18,2), people bigint, seats bigint, occupancy double"
)


def read_export_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SESSION_EXPORTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def ingest_exports(
    spark: SparkSession, landing: str, store: str, files_per_batch: int | None = None
) -> None:
    """Run the ingest over everything that has landed, then stop.

    Typed rows go to ``store/typed`` partitioned by export date; rows whose
    show time cannot be read also go, raw, to ``store/quarantine``.
    """
    stream = read_export_stream(spark, landing, files_per_batch)
    typed = ss.typed_exports(stream)
    quarantine = ss.with_show_time(stream).where(F.col("show_ts").isNull()).select(
        *SESSION_EXPORTS.fieldNames()
    )
    queries = [
        typed.writeStream.format("parquet").partitionBy("export_date")
        .option("checkpointLocation", f"{store}/_checkpoints/typed")
        .option("path", f"{store}/typed").trigger(availableNow=True).start(),
        quarantine.writeStream.format("parquet").partitionBy("export_date")
        .option("checkpointLocation", f"{store}/_checkpoints/quarantine")
        .option("path", f"{store}/quarantine").trigger(availableNow=True).start(),
    ]
    for q in queries:
        q.awaitTermination()


def read_typed(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(TYPED_EXPORTS).parquet(f"{store}/typed").select(*TYPED_EXPORTS.fieldNames())


def _state_table(spark: SparkSession, store: str, with_changes: bool = False) -> VersionedTable:
    return VersionedTable(spark, f"{store}/state", T.StructType(SESSION_EXPORTS.fields + _CHANGES * with_changes))


def _totals_table(spark: SparkSession, store: str) -> VersionedTable:
    from pyspark.sql.types import _parse_datatype_string

    return VersionedTable(spark, f"{store}/chain_totals", _parse_datatype_string(CHAIN_TOTALS_SCHEMA))


def maintain_state(
    spark: SparkSession, landing: str, store: str, files_per_batch: int | None = None,
    with_totals: bool = False,
) -> None:
    """Upsert each micro-batch of export rows into the stored screening state.

    With ``with_totals`` the chain totals per film and business day are also
    republished after every batch: only the business days touched by the batch
    (through a new row or the version it replaces) are recomputed from the
    new state; other days keep their previous totals. The merge itself notes
    which screenings a batch changed, and the days are a calendar, small enough
    to broadcast: the state is shuffled once per batch.
    """
    state = _state_table(spark, store, with_totals)
    totals = _totals_table(spark, store)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        previous = state.latest_version(below=batch_id)
        old = state.read(previous) if previous is not None else spark.createDataFrame([], SESSION_EXPORTS)
        state.write((merge_state_noting_changes if with_totals else merge_state)(old, batch), batch_id)
        if not with_totals:
            return
        fresh = state.read(batch_id)
        times = fresh.where("arrived").select(F.explode(F.array("show_time", "time_before")).alias("show_time"))
        days = F.broadcast(ss.readable(times).select("business_day").distinct().checkpoint())
        prior_version = totals.latest_version(below=batch_id)
        prior = totals.read(prior_version) if prior_version is not None else None
        recomputed = chain_totals(_rows_on_days(fresh, days))
        kept = prior.join(days, "business_day", "left_anti") if prior is not None else None
        out = recomputed if kept is None else kept.unionByName(recomputed)
        totals.write(out, batch_id)

    query = (
        read_export_stream(spark, landing, files_per_batch).writeStream
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{store}/_checkpoints/state")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _rows_on_days(state: DataFrame, days: DataFrame) -> DataFrame:
    return ss.readable(state).join(days, "business_day", "left_semi")


def chain_totals(readable_state: DataFrame) -> DataFrame:
    """Chain totals from readable state rows (open, titled, with a cinema)."""
    rows = readable_state.where(
        ss.is_open() & F.col("film_name").isNotNull() & F.col("pos_cinema_name").isNotNull()
    ).withColumn("film", clean_title("film_name"))
    return film_day_totals(rows)


def read_state(spark: SparkSession, store: str) -> DataFrame:
    return _state_table(spark, store).read()


def read_totals(spark: SparkSession, store: str) -> DataFrame:
    return _totals_table(spark, store).read()
