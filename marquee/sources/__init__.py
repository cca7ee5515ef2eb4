"""Readers: parquet tables under declared schemas, CSV exports, workbooks, JDBC."""

from marquee.sources.tables import read_table

__all__ = ["read_table"]
