"""Composed jobs. Each takes ``(spark, data_dir, **params)`` and returns a lazy
DataFrame; ``data_dir`` holds the input tables as ``<name>.parquet``."""
