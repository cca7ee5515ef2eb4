"""Intermediate tables that several later steps read, and the memory of workers between steps."""

from __future__ import annotations

from collections.abc import Callable
import ctypes
import inspect
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.storage import shared_root


def keep(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    This cuts the lineage, outlives lost executors, and gives Spark the
    table's true size, on which it bases its choice of broadcast joins.
    """
    path = f"{shared_root(df.sparkSession).rstrip('/')}/marquee-llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def give_back_memory() -> None:
    """Return freed memory to the system. Spark keeps a Python worker for later stages, and with it all that it once held."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def tidy(function: Callable[..., pa.Table]) -> Callable[..., pa.Table]:
    """A function for one group of rows, or for two side by side, that gives back the memory of each."""

    def one(table: pa.Table) -> pa.Table:
        try:
            return function(table)
        finally:
            give_back_memory()

    def two(left: pa.Table, right: pa.Table) -> pa.Table:
        try:
            return function(left, right)
        finally:
            give_back_memory()

    return two if len(inspect.signature(function).parameters) == 2 else one
