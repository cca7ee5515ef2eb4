"""Join documents whose sets of word runs overlap: a size-aware heavy-light join.

Two documents link when their sets' Jaccard similarity reaches a threshold.
Small sets are joined by enumerating their subsets of the sizes that such a
pair must share. Large sets are joined through inverted lists of their rarest
members. The boundary is where the total cost of both is least.

How often a member occurs is counted over all documents, by blocks: each block
of documents asks about its distinct members once and gets the counts back, so
neither documents nor counts pass through the driver or a broadcast. Members
that no other document holds never leave their block.

Documents that share a subset or a list form candidate clusters. Inside these,
exact overlaps are counted by scanning inverted lists, block against block, and
only the links' spanning forest and each document's number of links are kept.
A group of near copies therefore costs work, but no rows for its pairs.
"""

from __future__ import annotations

from hashlib import blake2b
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.stages import keep, tidy
from marquee.llm.word_hash import distinct, joined, mixed, pack, run_hashes, unpack, word_hashes
from marquee.operators.components import components
from marquee.schemas import struct

#: Largest set for which subsets are considered at all.
MOST_LIGHT = 12
#: Bits of a member's hash by which its occurrences are counted; a clash only makes it look more frequent.
COUNT_BITS = 40


def text_sets(texts: pa.ChunkedArray, width: int) -> list[np.ndarray]:
    """The sorted set of hashed word runs of every text."""
    words, first = word_hashes(*joined(texts))
    return [distinct(run_hashes(words[a:b], width)) for a, b in zip(first[:-1], first[1:], strict=True)]


def least_overlap(n: int, percent: int) -> int:
    """Members that a set of size ``n`` shares with any set that it links to, at least."""
    return -(-n * percent // 100)


def subset_keys(members: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of all subsets that this set and a linked one of similar size must share."""
    n = len(members)
    sizes = {least_overlap(m, percent) for m in range(n, n * 100 // percent + 1)}
    keys = [np.array(list(combinations(members.tolist(), k)), np.uint64) for k in sorted(sizes) if k <= n]
    return np.concatenate([mixed((mixed(k) + np.uint64(k.shape[1])).sum(axis=1, dtype=np.uint64)) for k in keys])


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + total // block_bytes))), 1 + total // (4 * block_bytes)


def with_rare_members(docs: DataFrame, width: int, percent: int, block_bytes: int = 6_000_000) -> DataFrame:
    """For each document: ``n`` (size of its set) and, if it may link to another,
    ``members`` (the packed set), ``lists`` and ``subsets`` (keys to meet others by)
    and ``scanned`` (how many entries its lists hold)."""
    docs, parts = _blocks(docs.select("doc_id", "text"), block_bytes)
    shift = np.uint64(64 - COUNT_BITS)
    edges = np.array([(i << COUNT_BITS) // parts for i in range(1, parts)], np.uint64)

    def ask(table: pa.Table) -> pa.Table:
        sets = text_sets(table["text"], width)
        keys, n = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]) >> shift, return_counts=True)
        cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
        used = [i for i in range(parts) if cuts[i + 1] > cuts[i]]
        return pa.table({
            "part": pa.array(used, pa.int32()), "block": pa.array([table["block"][0].as_py()] * len(used), pa.int64()),
            "keys": pa.array([pack(keys[cuts[i]:cuts[i + 1]]) for i in used], pa.binary()),
            "counts": pa.array([np.minimum(n[cuts[i]:cuts[i + 1]], 65535).astype("<u2").tobytes() for i in used], pa.binary()),
        })

    def answer(table: pa.Table) -> pa.Table:
        # Keys are unpacked block by block, since all of them with their places would take several times the memory.
        blocks = [k.as_buffer() for k in table["keys"]]
        every = distinct(np.concatenate([unpack(k) for k in blocks]))
        total = np.zeros(len(every), np.int64)
        for k, n in zip(blocks, table["counts"], strict=True):
            total[np.searchsorted(every, unpack(k))] += np.frombuffer(n.as_buffer(), "<u2")
        # Logarithmic steps fit a byte and keep the order; 0 means a single document.
        level = np.minimum(np.ceil(8 * np.log2(total)), 255).astype(np.uint8)
        return pa.table({
            "block": table["block"], "part": table["part"],
            "levels": pa.array([level[np.searchsorted(every, unpack(k))].tobytes() for k in blocks], pa.binary())})

    def choose(table: pa.Table, answers: pa.Table) -> pa.Table:
        sets = text_sets(table["text"], width)
        keys = distinct(np.concatenate([*sets, np.zeros(0, np.uint64)]) >> shift)
        parts_in_order = np.argsort(np.asarray(answers["part"].combine_chunks()))
        stored = answers["levels"].to_pylist()
        levels = np.frombuffer(b"".join(stored[i] for i in parts_in_order), np.uint8)
        rows = []
        for members in sets:
            row = {"n": len(members), "members": None, "lists": None, "subsets": None, "scanned": 0, "class": None}
            rows.append(row)
            reach = len(members) - least_overlap(len(members), percent) + 1
            level = levels[np.searchsorted(keys, members >> shift)]
            if not len(members) or (level == 0).sum() >= reach:
                continue  # more members of its own than any link allows
            rare = np.lexsort((members, level))[:reach]
            rare = rare[level[rare] > 0]
            row["members"] = members.tobytes()
            row["class"] = int.from_bytes(blake2b(row["members"], digest_size=8).digest(), "little", signed=True)
            row["lists"] = members[rare].view(np.int64)
            row["scanned"] = int((2.0 ** (level[rare] / 8)).sum())
            if len(members) <= MOST_LIGHT:
                row["subsets"] = subset_keys(members, percent).view(np.int64)
        return pa.table({
            "doc_id": table["doc_id"], "n": pa.array([r["n"] for r in rows], pa.int64()), "class": pa.array([r["class"] for r in rows], pa.int64()),
            "members": pa.array([r["members"] for r in rows], pa.binary()), "scanned": pa.array([r["scanned"] for r in rows], pa.int64()),
            **{c: pa.array([r[c] for r in rows], pa.list_(pa.int64())) for c in ("lists", "subsets")}})

    number = T.LongType()
    shape = struct(("doc_id", docs.schema["doc_id"].dataType), ("n", number), ("class", number), ("members", T.BinaryType()),
                   ("scanned", number), ("lists", T.ArrayType(number)), ("subsets", T.ArrayType(number)))
    asked = docs.groupBy("block").applyInArrow(tidy(ask), "part int, block long, keys binary, counts binary")
    answers = asked.groupBy("part").applyInArrow(tidy(answer), "block long, part int, levels binary")
    return docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        tidy(choose), shape)


def light_boundary(found: DataFrame) -> int:
    """The set size up to which enumerating subsets costs less than scanning lists."""
    costs = {n: (light, heavy) for n, light, heavy in found.where((F.col("n") <= MOST_LIGHT) & F.col("lists").isNotNull()).groupBy("n").agg(
        F.sum(F.size("subsets")), F.sum("scanned")).collect()}
    total = lambda b: sum(light if n <= b else heavy for n, (light, heavy) in costs.items())
    return min(range(MOST_LIGHT + 1), key=lambda b: (total(b), b))


def overlaps(table: pa.Table, percent: int) -> pa.Table:
    """Links inside a block, or between two: each class's root in their forest and its number of linked documents."""
    ids = np.asarray(table["class"].combine_chunks())
    side = np.asarray(table["side"].combine_chunks())
    copies = np.asarray(table["copies"].combine_chunks())
    sets = [np.frombuffer(m, np.uint64) for m in table["members"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    members, code = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(code, kind="stable")
    entries = owner[order]  # the inverted lists, one after another
    length = np.bincount(code, minlength=len(members))
    start = np.cumsum(length) - length
    ends = np.cumsum(sizes)
    root = np.arange(len(sets))
    links = np.zeros(len(sets), np.int64)

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    two = side.min() != side.max()
    for i in range(len(sets)):
        own = code[ends[i] - sizes[i]:ends[i]]
        own = own[length[own] > 1]
        if two and side[i] or not len(own):
            continue
        n = length[own]
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(start[own], n)
        shared = np.bincount(entries[at], minlength=len(sets))
        linked = np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes - shared))
        linked = linked[(side[linked] == 1) if two else (linked > i)]
        links[i] += copies[linked].sum()
        links[linked] += copies[i]
        for j in linked.tolist():
            a, b = top(i), top(j)
            root[max(a, b)] = min(a, b)
    return pa.table({"class": pa.array(ids), "root": pa.array(ids[[top(i) for i in range(len(sets))]]), "links": pa.array(links)})


def join(docs: DataFrame, width: int = 5, percent: int = 80, block_docs: int = 400) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, n_links, component_id``.

    Two documents link when ``100 * shared >= percent * all`` over their
    distinct runs of ``width`` words (fewer words: the whole sequence).
    ``component_id`` is the least ``doc_id`` reachable by links. Texts that are
    null or without words have no runs and link with nothing. Equal texts
    always link; they are compared as one. Rows without an id take part, but
    name no component unless all its rows lack one.
    """
    found = keep(with_rare_members(docs, width, percent))
    boundary = light_boundary(found)
    classes = keep(
        found.where(F.col("class").isNotNull()).groupBy("class").agg(
            F.min("doc_id").alias("least_id"), F.count("*").alias("copies"), F.first("n").alias("n"),
            F.first("members").alias("members"), F.first("lists").alias("lists"), F.first("subsets").alias("subsets")))
    light = F.col("n") <= boundary
    heavy_reach = F.floor(F.col("n") * 100 / percent) > boundary  # it may link to a large set
    none = F.array().cast("array<long>")
    keys = F.concat(F.when(light, F.coalesce("subsets", none)).otherwise(none), F.when(~light | heavy_reach, F.col("lists")).otherwise(none))
    entries = classes.select("class", F.explode(keys).alias("key"))
    hubs = entries.groupBy("key").agg(F.min("class").alias("hub"), F.count("*").alias("__n")).where(F.col("__n") > 1)
    near = entries.join(hubs, "key").where(F.col("class") != F.col("hub")).select(F.col("class").alias("a"), F.col("hub").alias("b")).distinct()
    clusters = keep(components(near).select(F.col("node").alias("class"), F.col("component").alias("cluster")))

    # Large clusters are cut into blocks, and every block meets every other; small ones share a task.
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / block_docs).cast("int").alias("cuts"))
    groups = 1 + clusters.count() // block_docs
    placed = clusters.join(sizes, "cluster").withColumn("own", F.pmod(F.xxhash64("class"), F.col("cuts")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
    meeting = placed.select(
        "class", F.when(F.col("cuts") == 1, F.pmod(F.xxhash64("cluster"), F.lit(groups))).otherwise(F.col("cluster")).alias("cluster"),
        (F.col("cuts") == 1).alias("small"), F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"),
        (F.col("own") > F.col("other")).cast("int").alias("side"))
    links = keep(
        meeting.join(classes.select("class", "copies", "members"), "class").groupBy("cluster", "small", "one", "two")
        .applyInArrow(tidy(lambda t: overlaps(t, percent)), "class long, root long, links long"))

    tied = components(links.where(F.col("class") != F.col("root")).select(F.col("class").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("class").agg(F.sum("links").alias("links"))
    joined_classes = classes.select("class", "least_id", "copies").join(counts, "class", "left").join(
        tied.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    least = joined_classes.groupBy("component").agg(F.min("least_id").alias("component_id"))
    ends = joined_classes.join(least, "component").select(
        "class", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return found.select("doc_id", F.col("n").alias("n_shingles"), "class").join(ends, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one(docs: DataFrame, **options) -> DataFrame:
    """One row of every group of linked ones: that of the least ``doc_id`` (null last), then of any text.

    Rows are told apart by id and text, so an id that stands at several texts
    costs none of them. Rows that link with nothing all stay; rows alike in id
    and text become one.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text"))
    spare = join(docs.select(row.alias("doc_id"), "text"), **options).where(F.col("component_id") != F.col("doc_id"))
    rest = docs.withColumn("__row", row).join(spare.select(F.col("doc_id").alias("__row")), "__row", "left_anti")
    return rest.drop_duplicates(["__row"]).drop("__row")
