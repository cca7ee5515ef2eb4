"""Byte-pair encoding and decoding of whole texts with a given vocabulary file.

The vocabulary is a ``tokenizers`` JSON file of the word-end kind: text is
composed (NFC), lower-cased and cut into words; each word's bytes become
symbols, the last one marked as the word's end. It is never trained here.

Encoding works on a batch of documents at once. The batch's distinct new words
are laid out in one symbol list with a *pair occurrence index*: each mergeable
pair maps to all its positions. Active ranks are applied in ascending order,
and every merge updates the position lists of the pairs it creates. Words met
before, with any punctuation around them, come from a table kept by the worker,
which is emptied when it passes ``MAX_KNOWN_WORDS`` (that costs time, never
results).
"""

from __future__ import annotations

from collections.abc import Iterator
import functools
import heapq
import json
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T
import regex

from marquee.llm.stages import give_back_memory

MAX_KNOWN_WORDS = 1_000_000
#: Code points of text handled together, which bounds a worker's memory.
CHUNK_CHARS = 250_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {b: chr(b) for b in plain}
    spare = iter(range(256, 512))
    return [table[b] if b in table else chr(next(spare)) for b in range(256)]


def lower_each(text: str) -> str:
    """Lower-case code point by code point: a capital sigma has one lower form."""
    return text.lower() if "Σ" not in text else "σ".join(p.lower() for p in text.split("Σ"))


class Vocabulary:
    """Merges, ids and special tokens read from one vocabulary file."""

    def __init__(self, text: str):
        spec = json.loads(text)
        ids = spec["model"]["vocab"]
        end = spec["model"]["end_of_word_suffix"]
        symbols = byte_symbols()
        self.inner = np.array([ids[s] for s in symbols], np.int64)
        self.last = np.array([ids[s + end] for s in symbols], np.int64)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = [""] * (1 + max([*ids.values(), *self.special.values()]))
        for name, i in [*ids.items(), *self.special.items()]:
            self.names[i] = name
        self.pairs = [(ids[a], ids[b], ids[a + b]) for a, b in spec["model"]["merges"]]
        self.rank = {(a << 20) | b: r for r, (a, b, _) in enumerate(self.pairs)}
        keys = np.fromiter(self.rank.keys(), np.int64, len(self.rank))
        ranks = np.fromiter(self.rank.values(), np.int64, len(self.rank))
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], ranks[order]
        self.words = regex.compile(next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}

    def runs(self, text: str) -> list[str]:
        """The text's runs between white space, in order; a special token stays whole."""
        if self.specials is None or not any(s in text for s in self.special):
            parts = [text]
        else:
            parts = self.specials.split(text)
        out = []
        for part in parts:
            if part in self.special:
                out.append(part)
                continue
            part = lower_each(unicodedata.normalize("NFC", part))
            # str.split also cuts at these four controls, which are no white space here.
            out += self.words.findall(part) if any(c in part for c in "\x1c\x1d\x1e\x1f") else part.split()
        return out

    def learn(self, words: list[str]) -> None:
        """Encode words not yet known and keep their ids."""
        raw = [w.encode("utf-8", "replace") for w in words]
        ends = np.cumsum([len(w) for w in raw])
        data = np.frombuffer(b"".join(raw), np.uint8)
        first = self.inner[data]
        first[ends - 1] = self.last[data[ends - 1]]
        symbols = merge_symbols(first, ends, self)
        alive = symbols >= 0
        upto = np.cumsum(alive)[ends - 1]
        packed = symbols[alive].astype("<u4").tobytes()
        start = 0
        for word, stop in zip(words, (upto * 4).tolist(), strict=True):
            self.known[word] = packed[start:stop]
            start = stop

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > MAX_KNOWN_WORDS:
            self.known.clear()
        if not self.known:
            self.known.update({s: i.to_bytes(4, "little") for s, i in self.special.items()})
        cut = [self.runs(t or "") for t in texts]
        new = {run: self.words.findall(run) for run in set().union(*cut).difference(self.known)}
        words = set().union(*new.values()).difference(self.known)
        if words:
            self.learn(list(words))
        self.known.update({run: b"".join(map(self.known.__getitem__, parts)) for run, parts in new.items()})
        return [b"".join(map(self.known.__getitem__, words)) for words in cut]

    def decode(self, ids: bytes) -> str:
        """The tokens' names joined by single spaces."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def merge_symbols(first: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Apply all merges to the words laid out in ``first``; merged-away places hold -1."""
    n = len(first)
    pair = (first[:-1] << 20) | first[1:]
    at = np.minimum(np.searchsorted(vocabulary.keys, pair), len(vocabulary.keys) - 1)
    inside = np.ones(max(n - 1, 0), bool)
    inside[ends[:-1] - 1] = False
    places = np.flatnonzero((vocabulary.keys[at] == pair) & inside)
    ranks = vocabulary.ranks[at[places]]
    order = np.argsort(ranks, kind="stable")
    active, starts = np.unique(ranks[order], return_index=True)
    index: dict[int, list[int]] = {}
    for r, some in zip(active.tolist(), np.split(places[order], starts[1:]), strict=True):
        index[r] = some.tolist()
    heap = active.tolist()

    after = np.arange(1, n + 1)
    after[ends - 1] = -1
    before = np.arange(-1, n - 1)
    before[0] = -1
    before[ends[:-1]] = -1
    symbol, after, before = first.tolist(), after.tolist(), before.tolist()
    rank_of, pairs = vocabulary.rank.get, vocabulary.pairs
    while heap:
        r = heapq.heappop(heap)
        a, b, merged = pairs[r]
        todo = sorted(index.pop(r, ()))
        for k, p in enumerate(todo):
            q = after[p]
            if symbol[p] != a or q < 0 or symbol[q] != b:
                continue
            symbol[p], symbol[q] = merged, -1
            right = after[p] = after[q]
            left, lower = before[p], False
            if right >= 0:
                before[right] = p
                new = rank_of((merged << 20) | symbol[right])
                if new is not None:
                    if new in index:
                        index[new].append(p)
                    else:
                        heapq.heappush(heap, new)
                        index[new] = [p]
                    lower = new < r
            if left >= 0:
                new = rank_of((symbol[left] << 20) | merged)
                if new is not None:
                    if new in index:
                        index[new].append(left)
                    else:
                        heapq.heappush(heap, new)
                        index[new] = [left]
                    lower = lower or new < r
            if lower:  # a pair of lower rank appeared: it goes first
                index[r] = todo[k + 1:]
                heapq.heappush(heap, r)
                break
    return np.array(symbol, np.int64)


@functools.lru_cache(maxsize=2)
def _vocabulary(name: str) -> Vocabulary:
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        return Vocabulary(f.read())


def _ship(df: DataFrame, vocabulary_file: str) -> str:
    """Send the vocabulary file to the executors; its name there."""
    df.sparkSession.sparkContext.addFile(vocabulary_file)
    return vocabulary_file.rstrip("/").rsplit("/", 1)[-1]


def _chunks(sizes: list[int], limit: int) -> Iterator[tuple[int, int]]:
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def _with_columns(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    kept = [n for n in batch.schema.names if n not in columns]
    return pa.RecordBatch.from_arrays(
        [*[batch.column(batch.schema.names.index(n)) for n in kept], *columns.values()], [*kept, *columns]
    )


def _schema(df: DataFrame, added: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([*[f for f in df.schema.fields if f.name not in added], *[T.StructField(k, v) for k, v in added.items()]])


def encode(df: DataFrame, vocabulary_file: str, text: str = "text", ids: str = "token_ids", count: str = "n_tokens") -> DataFrame:
    """Add ``ids`` (binary: little-endian unsigned 32-bit integers) and their ``count``.

    Every row is kept with its other columns; a column already named like an
    added one is replaced. A null text encodes like an empty one: no ids.
    """
    name = _ship(df, vocabulary_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back_memory()  # of an earlier stage
        vocabulary = _vocabulary(name)
        for batch in batches:
            texts = batch.column(batch.schema.names.index(text))
            sizes = [len(t) if (t := x.as_py()) else 0 for x in texts]
            for start, stop in _chunks(sizes, CHUNK_CHARS):
                found = vocabulary.encode(texts.slice(start, stop - start).to_pylist())
                yield _with_columns(batch.slice(start, stop - start), {
                    ids: pa.array(found, pa.binary()), count: pa.array([len(x) // 4 for x in found], pa.int64()),
                })

    return df.mapInArrow(run, _schema(df, {ids: T.BinaryType(), count: T.LongType()}))


def decode(df: DataFrame, vocabulary_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add ``text``: the names of the tokens in ``ids``, joined by spaces (null ids: empty)."""
    name = _ship(df, vocabulary_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(name)
        for batch in batches:
            packed = batch.column(batch.schema.names.index(ids))
            sizes = [len(x.as_buffer()) if x.is_valid else 0 for x in packed]
            for start, stop in _chunks(sizes, CHUNK_CHARS):
                texts = [vocabulary.decode(x or b"") for x in packed.slice(start, stop - start).to_pylist()]
                yield _with_columns(batch.slice(start, stop - start), {text: pa.array(texts, pa.string())})

    return df.mapInArrow(run, _schema(df, {text: T.StringType()}))
