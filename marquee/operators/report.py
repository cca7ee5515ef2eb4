"""Report presentation: deterministic order, labels, file names and mailing."""

from __future__ import annotations

from collections.abc import Sequence
import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import report_file_name, report_subject
from marquee.schemas import REPORT_COLUMNS, REPORT_LABELS

REPORT_ORDER = ["fetch_date", "film_date", "film_name", "cinema_code", "compete_cinema_code"]
WHITE_EDGES = r"^(?U)[\s\x{1c}-\x{1f}]+|(?U)[\s\x{1c}-\x{1f}]+$"


def with_position(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Adds a gapless 1-based ``position`` in ascending order of ``keys``.

    Distributed: rows are range-partitioned on the keys and sorted inside each
    partition, where ``monotonically_increasing_id`` numbers them in order
    (its high bits are the partition, its low bits the row's place in it). The
    numbered rows are checkpointed to the shared folder, so the partition
    sizes and the row numbers come from the same materialised rows. Each
    row's position is its place in its partition plus the sizes of all
    earlier partitions; only one count per partition meets in one task.
    Rows tied on every key take their tied places in any order. Text orders
    by code point.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    numbered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("__id", F.monotonically_increasing_id())
        .withColumn("__part", F.shiftright("__id", 33))
        .withColumn("__rank", F.col("__id").bitwiseAND(F.lit((1 << 33) - 1)) + F.lit(1))
        .drop("__id")
        .checkpoint(eager=True)
    )
    sizes = numbered.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__size").over(
                Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("__part", "__offset")
    return (
        numbered.join(F.broadcast(offsets), "__part")
        .withColumn("position", (F.col("__offset") + F.col("__rank")).cast("long"))
        .drop("__part", "__rank", "__offset")
    )


def report_order(rows: DataFrame) -> DataFrame:
    """Rows with their report position. Rows tied on the report keys are
    ordered by their remaining columns, so a rerun numbers them the same way."""
    tiebreak = [c for c in REPORT_COLUMNS if c not in REPORT_ORDER]
    return with_position(rows.select(*REPORT_COLUMNS), REPORT_ORDER + tiebreak).select(
        "position", *REPORT_COLUMNS
    )


def labelled(rows: DataFrame) -> DataFrame:
    """Report columns in order under their Chinese export labels."""
    return rows.select(*[F.col(c).alias(REPORT_LABELS[c]) for c in REPORT_COLUMNS])


def active_recipients(recipients: DataFrame) -> DataFrame:
    return recipients.where(F.col("active"))


def mail_manifest(recipients: DataFrame, as_of: dt.date | str, films: Sequence[str]) -> DataFrame:
    """One row per film: report file, mail subject and comma-joined recipients.

    The address list is one bounded aggregate (a mailing list), joined with
    ',' in code-point order; repeats and spellings are kept as stored.
    """
    run_date = F.lit(as_of).cast("date")
    addresses = active_recipients(recipients).agg(
        F.array_sort(F.collect_list("mail_addr")).alias("addrs")
    )
    return addresses.select(
        F.explode(F.array(*[F.lit(f) for f in dict.fromkeys(films)])).alias("film_name"), "addrs"
    ).select(
        "film_name",
        report_file_name("film_name", run_date).alias("file_name"),
        report_subject("film_name", run_date).alias("subject"),
        F.array_join("addrs", ",").alias("recipients"),
        F.size("addrs").cast("long").alias("recipient_count"),
    )


def clean_address(addr: F.Column) -> F.Column:
    """Trim white space at both ends and lower-case ASCII letters only."""
    trimmed = F.regexp_replace(addr, WHITE_EDGES, "")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(trimmed, upper, upper.lower())


def recipient_list_clean(recipients: DataFrame) -> DataFrame:
    return (
        active_recipients(recipients)
        .groupBy(clean_address(F.col("mail_addr")).alias("addr"))
        .agg(F.countDistinct("mail_addr").alias("variants"), F.count(F.lit(1)).alias("rows"))
    )
