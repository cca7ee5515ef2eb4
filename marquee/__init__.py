"""Cinema pre-sale analytics on Spark.

Screening-level sales exports from the point-of-sale system and competitor
snapshots from workbooks become a daily comparison of every operating cinema
with its designated rivals: box office, admissions, sessions, occupancy,
ticket price and share of the schedule, per business day, kept as a history
that is safe to rerun.

Layout:

- ``functions``  column expressions (titles, show times, sheet dates, rounding)
- ``sources``    declared-schema readers for tables, CSV exports, workbooks, JDBC
- ``sinks``      appends, guarded appends, idempotent merges, upserts, workbooks
- ``operators``  DataFrame -> DataFrame building blocks of the report and audits
- ``plans``      composed jobs; each takes ``(spark, data_dir, **params)``
- ``streaming``  Structured Streaming ingest and continuously updated state
"""

__version__ = "0.1.0"
