"""Drop lines that many documents share: page furniture, notices, licences.

Two Bloom filters tell which lines may occur in more than one document: one
holds the hashes seen once, the other those seen twice. Both are cut into
parts by hash, so that each task holds a small part of them however large the
corpus grows. Documents are handled in blocks: a block sends the hashes of its
different lines and gets one bit back for each. Only lines under suspicion are
then shuffled with their text, which confirms them exactly and, if wanted,
finds the first occurrence that stays.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.word_hash import mixed, pack, unpack

#: Slots of each filter for every hash that it is asked to hold.
SLOTS = 8


def line_keys(text: bytes | None) -> list[bytes]:
    """What the lines of a text are compared by: ASCII white space around them and the case of A-Z don't count."""
    return [line.strip() for line in (text or b"").lower().split(b"\n")]


def hashes(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join([blake2b(k, digest_size=8).digest() for k in keys]), np.uint64)


def shared_keys(texts: pa.ChunkedArray, least_chars: int) -> dict[bytes, int]:
    """In how many of the texts each line occurs, for lines of at least ``least_chars`` characters."""
    counts: dict[bytes, int] = {}
    for text in texts.cast(pa.binary()).to_pylist():
        for key in set(line_keys(text)):
            counts[key] = counts.get(key, 0) + 1
    return {k: n for k, n in counts.items() if len(k) >= least_chars and (len(k) >= 4 * least_chars or len(k.decode()) >= least_chars)}


def seen_twice(blocks: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """For each block's hashes (and whether each is repeated inside it): may another text hold it too?"""
    bits = max(6, int(SLOTS * sum(len(keys) for keys, _ in blocks)).bit_length())
    once, twice = np.zeros(1 << bits, bool), np.zeros(1 << bits, bool)
    places = lambda keys: [(mixed(keys + np.uint64(i)) >> np.uint64(64 - bits)).astype(np.int64) for i in (1, 2)]
    for keys, repeated in blocks:
        one, two = places(keys)
        again = repeated | (once[one] & once[two])
        once[one] = once[two] = True
        twice[one[again]] = twice[two[again]] = True
    return [twice[one] & twice[two] for one, two in (places(keys) for keys, _ in blocks)]


def drop_shared_lines(docs: DataFrame, least_docs: int = 10, least_chars: int = 1, keep_first: bool = False,
                      block_bytes: int = 16_000_000, part_lines: int = 2_000_000) -> DataFrame:
    """All columns of ``docs`` with ``text`` cleaned, and ``n_lines`` (before) and ``n_dropped``.

    A line goes from every document if at least ``least_docs`` rows hold it,
    compared without the white space around it and the case of A-Z. Lines of
    fewer than ``least_chars`` characters always stay. With ``keep_first`` one
    occurrence stays: the first one in the row of the least ``doc_id`` (null
    last; rows that share this id and line number all keep it).

    A null text counts as empty, which is one empty line, and returns as an
    empty text. Rows without an id and repeated rows count like any other. An
    empty table gives an empty one. Columns of ``docs`` that are called
    ``n_lines`` or ``n_dropped`` are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped")
    breaks = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n")))
    size, lines = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.coalesce(F.sum(breaks + 1), F.lit(0))).first()
    blocks, parts = 1 + max(size // block_bytes, lines // part_lines), 1 + lines // part_lines
    placed = docs.withColumn("__block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def ask(table: pa.Table) -> pa.Table:
        counts = shared_keys(table["text"], least_chars)
        keys = hashes(list(counts))
        order = np.argsort(keys)
        keys, repeated = keys[order], np.fromiter(counts.values(), np.int64, len(counts))[order] > 1
        part = (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        cuts = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
        used = [i for i in range(parts) if cuts[i + 1] > cuts[i]]
        return pa.table({
            "part": pa.array(used, pa.int64()), "__block": pa.array([table["__block"][0].as_py()] * len(used), pa.int64()),
            "keys": pa.array([pack(keys[cuts[i]:cuts[i + 1]]) for i in used], pa.binary()),
            "flags": pa.array([np.packbits(repeated[cuts[i]:cuts[i + 1]]).tobytes() for i in used], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        asked = [unpack(k) for k in table["keys"].to_pylist()]
        flags = [np.unpackbits(np.frombuffer(f, np.uint8), count=len(k)).astype(bool) for f, k in zip(table["flags"].to_pylist(), asked, strict=True)]
        told = seen_twice(list(zip(asked, flags, strict=True)))
        return pa.table({"__block": table["__block"], "suspects": pa.array([pack(k[t]) for k, t in zip(asked, told, strict=True)], pa.binary())})

    def suspects(table: pa.Table, answers: pa.Table) -> pa.Table:
        counts = shared_keys(table["text"], least_chars)
        suspected = np.sort(np.concatenate([np.zeros(0, np.uint64), *[unpack(s) for s in answers["suspects"].to_pylist()]]))
        own = hashes(list(counts))
        at = np.minimum(np.searchsorted(suspected, own), max(len(suspected) - 1, 0))
        known = suspected[at] == own if len(suspected) else np.zeros(len(own), bool)
        held = {k: n for (k, n), s in zip(counts.items(), known.tolist(), strict=True) if s}
        first: dict[bytes, tuple] = {}
        if keep_first and held:
            for row, text in zip(table["doc_id"].to_pylist(), table["text"].cast(pa.binary()).to_pylist(), strict=True):
                for i, key in enumerate(line_keys(text)):
                    place = (row is None, row, i)
                    if key in held and (key not in first or place[0] < first[key][0] or place[0] == first[key][0] and (row is None or place[1:] < first[key][1:])):
                        first[key] = place
        places = [first.get(k, (None, None, None)) for k in held]
        return pa.table({
            "__block": pa.array([table["__block"][0].as_py()] * len(held) if held else [], pa.int64()),
            "key": pa.array(list(held), pa.binary()), "docs": pa.array(list(held.values()), pa.int64()),
            "no_id": pa.array([p[0] for p in places], pa.bool_()), "first_id": pa.array([p[1] for p in places], table.schema.field("doc_id").type),
            "first_line": pa.array([p[2] for p in places], pa.int64())})

    def clean(table: pa.Table, shared: pa.Table) -> pa.Table:
        dropped = dict(zip(shared["key"].to_pylist(), shared["first"].to_pylist(), strict=True))
        kept, before, after = [], [], []
        for row, text in zip(table["doc_id"].to_pylist(), table["text"].cast(pa.binary()).to_pylist(), strict=True):
            lines = (text or b"").split(b"\n")
            stay = [
                line for i, (line, key) in enumerate(zip(lines, line_keys(text), strict=True))
                if key not in dropped or keep_first and (dropped[key]["first_id"], dropped[key]["first_line"]) == (row, i)]
            kept.append(b"\n".join(stay))
            before.append(len(lines))
            after.append(len(lines) - len(stay))
        at = table.schema.get_field_index("text")
        out = table.set_column(at, "text", pa.array(kept, pa.binary()).cast(pa.string())).drop_columns(["__block"])
        return out.append_column("n_lines", pa.array(before, pa.int64())).append_column("n_dropped", pa.array(after, pa.int64()))

    # All three passes group the same rows, so Spark shuffles the texts once.
    asked = placed.groupBy("__block").applyInArrow(ask, "part long, __block long, keys binary, flags binary")
    answers = asked.groupBy("part").applyInArrow(answer, "__block long, suspects binary")
    found = placed.groupBy("__block").cogroup(answers.groupBy("__block")).applyInArrow(
        suspects, f"__block long, key binary, docs long, no_id boolean, first_id {kind}, first_line long")
    everywhere = Window.partitionBy("key")
    shared = (
        found.withColumn("all", F.sum("docs").over(everywhere)).withColumn("first", F.min(F.struct("no_id", "first_id", "first_line")).over(everywhere))
        .where(F.col("all") >= least_docs).select("__block", "key", "first"))
    shape = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return placed.groupBy("__block").cogroup(shared.groupBy("__block")).applyInArrow(clean, f"{shape}, n_lines long, n_dropped long")
