"""Stored parquet tables with commit markers.

A table folder holds committed runs ``run-<id>/`` (or appended part files) and
marker files naming them. Spark's file commit protocol makes each write
all-or-nothing per run, so a job killed part-way leaves only an uncommitted
folder that readers ignore, and a restart simply writes again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
import functools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.storage import list_dirs, path_exists, read_marker, write_marker

COMMITTED = "_COMMITTED"


def _read_marker(spark: SparkSession, path: str) -> str:
    return read_marker(spark, path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def commit_once(
    spark: SparkSession,
    folder: str,
    build: Callable[[], DataFrame],
    schema: T.StructType,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``build()`` once into ``folder``; later calls read the committed rows."""
    marker = f"{folder}/{COMMITTED}"
    if not path_exists(spark, marker):
        run = f"run-{uuid.uuid4().hex}"
        writer = build().select(*schema.fieldNames()).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{folder}/{run}")
        write_marker(spark, marker, run)
    return read_parquet(spark, f"{folder}/{_read_marker(spark, marker)}", schema).select(
        *schema.fieldNames()
    )


class AppendTable:
    """An append-only table: each append is one committed batch folder.

    Appends are recorded by batch name, so re-running an append with the same
    ``batch`` name after a crash writes it at most once. Columns can't be
    called ``batch`` or ``attempt``.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType,
                 partition_by: Sequence[str] = ()):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)

    def _batches(self) -> list[str]:
        return [d for d in list_dirs(self.spark, self.folder) if d.startswith("batch=")]

    def committed(self) -> list[str]:
        return [
            b for b in self._batches()
            if path_exists(self.spark, f"{self.folder}/{b}/{COMMITTED}")
        ]

    def has_batch(self, batch: str) -> bool:
        return path_exists(self.spark, f"{self.folder}/batch={batch}/{COMMITTED}")

    def append(self, df: DataFrame, batch: str | None = None) -> bool:
        """Append ``df`` as one batch; returns False when that batch is already stored."""
        name = batch or uuid.uuid4().hex
        if self.has_batch(name):
            return False
        target = f"{self.folder}/batch={name}/attempt={uuid.uuid4().hex}"
        writer = df.select(*self.schema.fieldNames()).write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(target)
        write_marker(self.spark, f"{self.folder}/batch={name}/{COMMITTED}",
                     target.rsplit("/", 1)[1])
        return True

    def read(self) -> DataFrame:
        paths = []
        for b in self.committed():
            data = _read_marker(self.spark, f"{self.folder}/{b}/{COMMITTED}")
            paths.append(f"{self.folder}/{b}/{data}")
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        # One scan, however many batches there are: batch and attempt are partitions of one table.
        return self.spark.read.schema(self.schema).option("basePath", self.folder).parquet(*paths).select(*self.schema.fieldNames())


def null_safe_anti_join(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of ``left`` with no row of ``right`` equal in all columns (nulls equal)."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") for c in columns]).distinct()
    cond = functools.reduce(
        lambda a, b: a & b, [left[c].eqNullSafe(r[f"__r_{c}"]) for c in columns]
    )
    return left.join(r, cond, "left_anti")


class VersionedTable:
    """A table replaced as a whole by numbered versions ``v=<n>/``.

    ``write(df, n)`` stores version n; the latest committed version is the
    table. Writing version n again (after a crash) goes to a new attempt folder
    and the marker names the attempt that completed, so replays are safe.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType,
                 partition_by: Sequence[str] = ()):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)

    def versions(self) -> list[int]:
        out = []
        for d in list_dirs(self.spark, self.folder):
            if d.startswith("v=") and path_exists(self.spark, f"{self.folder}/{d}/{COMMITTED}"):
                out.append(int(d[2:]))
        return sorted(out)

    def latest_version(self, below: int | None = None) -> int | None:
        vs = [v for v in self.versions() if below is None or v < below]
        return vs[-1] if vs else None

    def read(self, version: int | None = None) -> DataFrame:
        v = self.latest_version() if version is None else version
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        attempt = _read_marker(self.spark, f"{self.folder}/v={v}/{COMMITTED}")
        return read_parquet(self.spark, f"{self.folder}/v={v}/{attempt}", self.schema).select(
            *self.schema.fieldNames()
        )

    def write(self, df: DataFrame, version: int) -> None:
        attempt = f"attempt-{uuid.uuid4().hex}"
        writer = df.select(*self.schema.fieldNames()).write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.folder}/v={version}/{attempt}")
        write_marker(self.spark, f"{self.folder}/v={version}/{COMMITTED}", attempt)
