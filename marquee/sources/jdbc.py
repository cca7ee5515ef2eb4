"""Relational sources through Spark's JDBC connector, and SQL over views.

``read_jdbc`` pushes filters and column pruning to the database; with a
numeric or date ``partition_column`` it splits the read into parallel range
queries, one per partition, instead of one connection reading everything.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: str | None = None,
    upper_bound: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if table is not None:
        reader = reader.option("dbtable", table)
        if partition_column:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", lower_bound)
                .option("upperBound", upper_bound)
                .option("numPartitions", num_partitions or 8)
            )
    else:
        reader = reader.option("query", query)
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Append rows to a database table (created from the DataFrame if absent)."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode("append")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def run_sql(spark: SparkSession, sql: str, views: Mapping[str, DataFrame], **args) -> DataFrame:
    """Run SQL over DataFrames registered as temporary views, with bound parameters."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or None)
