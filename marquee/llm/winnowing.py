"""Document fingerprints by winnowing, in DataFrame functions only.

Every run of ``k`` words is hashed. Of each ``window`` neighbouring hashes the
smallest is kept, the rightmost on ties, together with its place. Two texts
that share a run of ``k + window - 1`` words or more therefore share a mark.
Short texts have hardly such a run left once a part of them is edited. They
also keep the hash of every two neighbouring words.
Words end at ASCII white space; signs of scripts written without spaces count
as words of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Thai to Myanmar, Khmer, and the Chinese and Japanese blocks; ranges match much faster than script names.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u2E80-\uA4CF\uF900-\uFAFF]"
#: A mark is one long: 32 bits of hash, then the place counted down, so that the least long is the rightmost least hash.
PLACES = (1 << 31) - 1


def add_words(df: DataFrame, text: str, words: str) -> DataFrame:
    """Add the array ``words`` of a text; null and white texts have none."""
    spaced = F.when(F.col(text).rlike(UNSPACED), F.regexp_replace(text, f"({UNSPACED})", " $1 ")).otherwise(F.col(text))
    # A column of its own, so that it is worked out once though it is used twice.
    df = df.withColumn("__text", F.btrim(F.coalesce(spaced, F.lit("")), F.lit(" \t\n\x0b\x0c\r")))
    none = F.array().cast("array<string>")
    return df.withColumn(words, F.when(F.col("__text") == "", none).otherwise(F.split("__text", r"[\x20\x09-\x0D]+"))).drop("__text")


def add_marks(df: DataFrame, text: str, marks: str, k: int = 5, window: int = 8) -> DataFrame:
    """Add ``marks``: an array of long, read by ``mark_hash`` and ``mark_place``.

    A text of fewer than ``k`` words is one run; one with fewer runs than the
    window has one mark of such a run. Texts of fewer than twice the guaranteed
    ``k + window - 1`` words then list the marks of all their word pairs. A
    longer text that loses less than half of its words at one end needs none.
    Null texts and texts without words have no marks. Equal texts have equal
    marks. ``window`` is a power of two. A column named like the result is
    replaced.
    """
    if window & (window - 1):
        raise ValueError("window must be a power of two")
    df = add_words(df, text, "__words")
    n = F.size("__words")
    held = lambda i, j: F.get(F.col("__words"), i + j)
    code = lambda width: lambda _, i: F.shiftleft(F.shiftrightunsigned(F.xxhash64(*[held(i, j) for j in range(width)]), 32), 31).bitwiseOR(
        (F.lit(PLACES) - i).cast("long"))
    pairs = F.when((n > 2) & (n < 2 * (k + window - 1)), F.transform(F.slice("__words", 1, n - 1), code(2)))
    least = F.transform(F.slice("__words", 1, F.greatest(n - (k - 1), F.least(n, F.lit(1)))), code(k))
    df = df.withColumns({"__least": least, "__pairs": pairs}).drop("__words")
    reach = 1
    while reach < window:  # least of 2, 4, 8 ... neighbours
        shorter = F.greatest(F.size("__least") - reach, F.lit(0))
        paired = F.zip_with(F.slice("__least", 1, shorter), F.slice("__least", reach + 1, shorter), lambda a, b: F.least(a, b))
        df = df.withColumn("__least", F.when(shorter > 0, paired).otherwise(F.slice(F.array_sort("__least"), 1, 1)))
        reach *= 2
    found = F.array_distinct("__least")
    return df.withColumn(marks, F.when(F.col("__pairs").isNull(), found).otherwise(F.array_union(found, "__pairs"))).drop("__least", "__pairs")


def mark_hash(mark: Column) -> Column:
    return F.shiftright(mark, 31)


def mark_place(mark: Column) -> Column:
    """Number of the run's first word, from 0."""
    return F.lit(PLACES) - mark.bitwiseAND(F.lit(PLACES))


def as_text(marks: Column) -> Column:
    """``hash:place`` of every mark, hashes in hexadecimal, joined by spaces."""
    return F.array_join(F.transform(marks, lambda m: F.concat_ws(":", F.lower(F.hex(mark_hash(m))), mark_place(m))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes of two fingerprints as a part of all their hashes; 1 for two empty ones."""
    left, right = F.transform(a, mark_hash), F.transform(b, mark_hash)
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(
        F.size(F.array_intersect(left, right)) / F.greatest(F.size(F.array_union(left, right)), F.lit(1))).cast("double")


def compare(df: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add ``name: likeness`` for each ``name: (marks, marks)``."""
    return df.withColumns({name: likeness(F.col(a), F.col(b)) for name, (a, b) in pairs.items()})
