"""Streaming ingest of competitor film rows, exactly once per delivered row.

Delivered sheet rows (one file per workbook) are cleaned, filtered to the
tracked rivals with a stream-static semi join against the rival map, and
appended through the file sink, whose commit log makes restarts safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import rivals as rv
from marquee.schemas import RIVAL_FILM, RIVAL_FILM_SHEET


def ingest_rival_film_stream(
    spark: SparkSession, landing: str, rival_links: DataFrame, store: str,
    files_per_batch: int | None = None,
) -> None:
    reader = spark.readStream.schema(RIVAL_FILM_SHEET)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = rv.ingest_rival_film(reader.parquet(landing), rival_links)
    query = (
        rows.writeStream.format("parquet").partitionBy("fetch_date")
        .option("checkpointLocation", f"{store}/_checkpoints/rival_film")
        .option("path", f"{store}/rival_film").trigger(availableNow=True).start()
    )
    query.awaitTermination()


def read_rival_film(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(RIVAL_FILM).parquet(f"{store}/rival_film").select(*RIVAL_FILM.fieldNames())
