"""Current state of each screening: its latest delivered version.

For each ``session_id`` the candidates are the rows of its greatest
``export_date``; among them a row flagged exactly '是' wins, then the greatest
``updated_at``. The choice is one ``max`` over a struct that leads with that
order and carries the row, so no group is ever materialised as a list. Rows are
dealt out by screening first: Spark sorts rows to take such a ``max``, and would
otherwise sort every part of the input as a whole before it deals them out. Large
inputs are dealt into more parts, so that what one task sorts doesn't grow with them.
"""

from __future__ import annotations

from collections.abc import Sequence
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.sessions import EXPORT_COLUMNS
from marquee.schemas import LATEST_YES


# Order of the versions of one screening: newest export, then a row flagged
# exactly '是', then the newest write; remaining ties go by the other columns,
# so the choice is deterministic (only exact repeats stay tied, and they are
# the same row). Inside a struct Spark orders null before any value.
VERSION_ORDER = [
    "export_date", "__latest", "updated_at", "people", "bo", "seats", "occupancy", "status",
    "is_latest", "show_time", "film_name", "hall_name", "pos_cinema_name",
]


#: Rows that one task sorts; each takes about 350 bytes of its memory.
ROWS_PER_TASK = 500_000


def dealt_by_screening(rows: DataFrame, counted: DataFrame) -> DataFrame:
    """Rows placed by screening, in more parts than ``spark.sql.shuffle.partitions`` where ``counted`` has too many rows for these."""
    parts = math.ceil(counted.count() / ROWS_PER_TASK)
    if parts > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartition(parts, "session_id")
    return rows.repartition("session_id")


def latest_state(
    exports: DataFrame, columns: Sequence[str] | None = None, keys: Sequence[str] = ("session_id",), greatest: Sequence[str] = (),
    counted: DataFrame | None = None,
) -> DataFrame:
    """One row per session_id: the chosen version, with the requested columns.

    ``keys`` may name further columns, such as ``export_date`` for one row per
    screening and export. Columns in ``greatest`` are added with their greatest
    value among all versions, chosen or not. The rows are counted to deal them
    out; where they come from a filter or join, ``counted`` can name the table
    behind them, which is no smaller and quick to count.

    One ``max`` over a struct whose leading fields are the version order and
    whose fields are also the row itself, so each shuffled row carries every
    column once.
    """
    cols = list(columns or EXPORT_COLUMNS)
    flagged = exports.select(
        *dict.fromkeys([*keys, *EXPORT_COLUMNS, *greatest]),
        F.coalesce(F.col("is_latest") == F.lit(LATEST_YES), F.lit(False)).alias("__latest"),
    )
    best = F.max(F.struct(*VERSION_ORDER)).alias("v")
    return dealt_by_screening(flagged, exports if counted is None else counted).groupBy(*keys).agg(best, *[F.max(c).alias(c) for c in greatest]).select(
        *[c if c in keys else f"v.{c}" for c in dict.fromkeys(["session_id", *cols])], *greatest)


def merge_state(state: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert: the state after applying newly delivered export rows to it.

    Associative and idempotent, so replaying a batch, or applying batches in
    any order, gives the same state.
    """
    return latest_state(state.select(*EXPORT_COLUMNS).unionByName(incoming.select(*EXPORT_COLUMNS)))


def merge_state_noting_changes(state: DataFrame, incoming: DataFrame) -> DataFrame:
    """As ``merge_state``, also with ``arrived``, true for screenings among the new
    rows, and ``time_before``, the show time that the state had for a screening."""
    before = state.select(*EXPORT_COLUMNS, F.lit(False).alias("arrived"), F.col("show_time").alias("time_before"))
    new = incoming.select(*EXPORT_COLUMNS, F.lit(True).alias("arrived"), F.lit(None).cast("string").alias("time_before"))
    return latest_state(before.unionByName(new), greatest=["arrived", "time_before"])


#: What a screening's version consists of.
CONTENT = ["pos_cinema_name", "hall_name", "film_name", "show_time", "status", "bo", "people", "seats"]


def version_history(days: DataFrame) -> DataFrame:
    """Versions of each screening from its state in every export that held it.

    A version lasts until the next export with other content; exports without
    the screening end nothing. Windows hold one screening's exports.
    """
    screening = Window.partitionBy("session_id").orderBy("export_date")
    content = F.struct(*CONTENT)
    begins = F.when(F.lag("export_date").over(screening).isNull() | ~content.eqNullSafe(F.lag(content).over(screening)), 1).otherwise(0)
    versions = days.withColumn("begins", begins).withColumn("version", F.sum("begins").over(screening)).groupBy("session_id", "version").agg(
        F.min("export_date").alias("valid_from"), F.count("*").alias("exports"), F.first(content).alias("content"))
    return versions.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("session_id").orderBy("version"))).select(
        "session_id", "valid_from", "valid_to", "exports", "content.*")
