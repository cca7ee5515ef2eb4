"""Read the input tables of a data directory under their declared schemas.

Each table is ``<data_dir>/<name>.parquet`` (a file or a folder of parts,
possibly partitioned). The schema is declared, never inferred, so a column
that changes type upstream fails loudly at read time instead of drifting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
