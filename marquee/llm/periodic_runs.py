"""Find and collapse passages that repeat themselves, such as a sentence said ten times.

A run is a stretch of words in which every word equals the one a fixed number
of words (the period) further on, and which no neighbouring word extends. Long
documents are cut into overlapping tiles, larger ones for longer periods.
Periods are searched by octave: any run of a period from P to 2P - 1 holds one
of every P words as a boundary, so it is enough to ask how far the words after
(and before) each boundary agree with those one period on. These agreements
are the boundary's Z-functions. Fragments of one document and period meet in a
shuffle, where they are stitched to whole runs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.word_hash import mixed

_STEP = np.random.default_rng(5).integers(1, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def tiles(n: int, size: int) -> Iterator[tuple[int, int, int, int]]:
    """``(start, stop, low, high)``: the words of each tile and the periods to look for there.

    Tiles overlap by half, more than two of their longest periods.
    """
    low = 1
    while low <= n // 2:
        if n <= size:
            yield 0, n, low, n // 2 + 1
            return
        high = size // 4
        for start in range(0, n - size // 2, size // 2):
            yield start, min(n, start + size), low, high
        low, size = high, size * 2


class Windows:
    """Hashes of all windows of 1, 2, 4, ... words of a tile."""

    def __init__(self, codes: np.ndarray):
        self.n = len(codes)
        self.levels = [mixed(codes.astype(np.uint64) + np.uint64(1))]

    def level(self, j: int) -> np.ndarray:
        while len(self.levels) <= j:
            last, width = self.levels[-1], 1 << (len(self.levels) - 1)
            both = last[:max(0, len(last) - width)] * _STEP[len(self.levels)]
            both += last[width:]
            both ^= both >> np.uint64(31)
            self.levels.append(both)
        return self.levels[j]

    def after(self, i: np.ndarray, j: np.ndarray, top: int) -> np.ndarray:
        """How many words from places i and j on agree (less than twice ``2 ** top``); i < j."""
        length = np.zeros(len(i), np.int64)
        for level in range(top, -1, -1):
            hashes = self.level(level)
            fits = np.flatnonzero(j + length < len(hashes))
            fits = fits[hashes[i[fits] + length[fits]] == hashes[j[fits] + length[fits]]]
            length[fits] += 1 << level
        return length

    def before(self, i: np.ndarray, j: np.ndarray, top: int) -> np.ndarray:
        """How many words just before places i and j agree; i < j."""
        length = np.zeros(len(i), np.int64)
        for level in range(top, -1, -1):
            hashes = self.level(level)
            fits = np.flatnonzero((i - length >= 1 << level) & (j - length - (1 << level) < len(hashes)))
            a, b = i[fits] - length[fits] - (1 << level), j[fits] - length[fits] - (1 << level)
            length[fits[hashes[a] == hashes[b]]] += 1 << level
        return length


def fragments(codes: np.ndarray, low: int, high: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(period, start, stop)`` of all stretches of a tile that keep a period from ``low`` to ``high - 1``.

    They are as long as the tile allows, and at least two periods and
    ``least`` words long. A stretch also shows up under multiples of its period.
    """
    windows, n = Windows(codes), len(codes)
    found = [np.zeros((3, 0), np.int64)]
    for octave in range(low.bit_length() - 1, (min(high, n // 2 + 1) - 1).bit_length()):
        period = 1 << octave
        # A run agrees with itself over this many words at least, half of them on one side of the boundary.
        agree = min(max(q, least - q) for q in range(period, min(2 * period, period + least)))
        level = (max(1, (agree + 1) // 2)).bit_length() - 1
        hashes, width = windows.level(level), 1 << level
        rows = n // period + 1
        hit = np.zeros((rows - 1, period), bool)
        for shift in (0, width):  # the words after the boundary, then those before it
            lined = np.zeros(rows * period, np.uint64)
            part = hashes[:rows * period - shift]
            lined[shift:shift + len(part)] = part
            lined = lined.reshape(rows, period)
            hit |= lined[1:] == lined[:-1, :1]
        row, more = np.nonzero(hit)
        at, q = row * period, period + more
        inside = (q >= low) & (q < high) & (at + q < n)
        at, q = at[inside], q[inside]
        top = max(octave, least.bit_length() - 1)
        ahead, back = windows.after(at, at + q, top), windows.before(at, at + q, top)
        long = ahead + back >= np.maximum(q, least - q)
        found.append(np.array([q, at - back, at + q + ahead])[:, long])
    period, start, stop = np.concatenate(found, axis=1)
    order = np.lexsort((start, period))
    period, start, stop = period[order], start[order], stop[order]
    first = np.ones(len(order), bool)
    first[1:] = (period[1:] != period[:-1]) | (start[1:] > stop[:-1] - period[1:])
    heads = np.flatnonzero(first)
    return period[heads], start[heads], np.maximum.reduceat(stop, heads) if len(heads) else stop


def words_of(text: bytes | None) -> list[bytes]:
    """Words end at ASCII white space."""
    return (text or b"").split()


def _solve(batches: Iterator[pa.RecordBatch], size: int, least: int) -> Iterator[pa.RecordBatch]:
    """Fragments of all documents of a partition; short documents share a tile."""

    def emit(keys: list[tuple[int, int]], owner: np.ndarray, period: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({
            "__one": pa.array([keys[o][0] for o in owner.tolist()], pa.int64()), "__two": pa.array([keys[o][1] for o in owner.tolist()], pa.int32()),
            "period": pa.array(period, pa.int64()), "start": pa.array(start, pa.int64()), "stop": pa.array(stop, pa.int64())})

    def shared(keys: list[tuple[int, int]], texts: list[np.ndarray]) -> pa.RecordBatch:
        lengths = np.array([len(t) for t in texts])
        begins = np.cumsum(lengths) - lengths
        period, start, stop = fragments(np.concatenate(texts), 1, int(lengths.max()) // 2 + 1, least)
        owner = np.searchsorted(begins, start, "right") - 1
        return emit(keys, owner, period, start - begins[owner], stop - begins[owner])

    number = count()
    codes: defaultdict[bytes, int] = defaultdict(number.__next__)
    keys, texts, held = [], [], 0
    for batch in batches:
        for one, two, text in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            words = words_of(text)
            if len(words) < least:
                continue
            coded = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
            if len(words) > size:
                for start, stop, low, high in tiles(len(words), size):
                    period, a, b = fragments(coded[start:stop], low, high, least)
                    yield emit([(one, two)], np.zeros(len(a), np.int64), period, a + start, b + start)
                continue
            keys.append((one, two))
            texts.append(np.append(coded, next(number)))  # a word that occurs once parts the documents
            held += len(words)
            if held >= size:
                yield shared(keys, texts)
                keys, texts, held = [], [], 0
                codes.clear()
    if keys:
        yield shared(keys, texts)


def _collapse(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """Put the words outside the repeats in place of each text; the runs are in the last column."""
    for batch in batches:
        kept = []
        for raw, runs in zip(batch.column(text).cast(pa.binary()).to_pylist(), batch.column(batch.num_columns - 1).to_pylist(), strict=True):
            words = words_of(raw)
            if runs:
                edges = np.zeros(len(words) + 1, np.int64)
                for run in runs:
                    edges[run["start"] + run["period"]] += 1
                    edges[run["start"] + run["length"]] -= 1
                words = [w for w, inside in zip(words, np.cumsum(edges).tolist(), strict=False) if not inside]
            kept.append(b" ".join(words))
        yield batch.set_column(text, batch.schema.field(text), pa.array(kept, pa.binary()).cast(batch.schema.field(text).type))


def collapse_runs(docs: DataFrame, least: int = 12, tile_words: int = 1 << 17) -> DataFrame:
    """All columns of ``docs`` with ``text`` collapsed, and its ``runs``.

    ``runs`` lists ``start, length, period`` (in words from 0) of every run of
    at least ``least`` words and two periods, by start and period. Each run
    has its smallest period. The text keeps the words that lie in no run, or
    only in the first period of one, joined by single spaces.

    Null and empty texts become empty and have no runs. Rows without an id and
    repeated rows are handled like any other. An empty table gives an empty
    one. A column of ``docs`` called ``runs`` is replaced.
    """
    docs = docs.drop("runs")
    keyed = docs.withColumn("__one", F.xxhash64("doc_id", "text")).withColumn("__two", F.hash("doc_id", "text"))
    document = ["__one", "__two"]
    pieces = keyed.select(*document, F.col("text").cast("binary")).mapInArrow(
        lambda batches: _solve(batches, tile_words, least), "__one long, __two int, period long, start long, stop long")
    order = Window.partitionBy(*document, "period").orderBy("start")
    reached = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    stitched = (
        pieces.withColumn("opens", F.when(F.col("start") <= reached - F.col("period"), 0).otherwise(1)).withColumn("number", F.sum("opens").over(order))
        .groupBy(*document, "period", "number").agg(F.min("start").alias("start"), F.max("stop").alias("stop")))
    # A run shows up again under the multiples of its period, from the same start to the same stop.
    runs = stitched.groupBy(*document, "start", "stop").agg(F.min("period").alias("period")).groupBy(*document).agg(
        F.sort_array(F.collect_list(F.struct("start", "period", (F.col("stop") - F.col("start")).alias("length")))).alias("found"))
    listed = F.transform(F.coalesce("found", F.array()), lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period")))
    joined = keyed.join(runs, document, "left").select(*docs.columns, listed.alias("runs"))
    at = docs.columns.index("text")
    return joined.mapInArrow(lambda batches: _collapse(batches, at), joined.schema)
