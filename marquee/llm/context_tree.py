"""Score texts by context-tree weighting over bytes.

Every byte is predicted as eight binary decisions. Each decision has a tree of
contexts, the last 0 to ``depth`` bytes, and each context a Krichevsky-Trofimov
estimate from the training texts. The weighting mixes the estimates of all
depths by how well each subtree would have coded the training texts. A context
never met in training defers to the next shorter one.

Neither the counts nor the model are held in one place. Blocks of documents
ask about their distinct runs of ``depth + 1`` bytes; the runs are counted and
scored where all runs after the same two bytes meet, and the scores go back to
the blocks that asked. Only the tree's top, contexts of up to two bytes, is
gathered on the driver (at most 2**24 counts); its weights are those of a tree
that ends there.

A text is read as the sequence of its words, A-Z lower-cased, with one space
between them and an end sign.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.word_hash import SPACE, distinct, joined, mixed, pack, places, unpack, word_hashes

END = 10
LOG_HALF = np.log(0.5)


def stream(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts with single spaces and end signs, and each text's first place (and the end)."""
    space = SPACE[data]
    after = space & ~np.concatenate([[True], space[:-1]])
    # The end sign of a text is its last kept space, or its last byte if it has no words.
    lasts = starts[1:] - 1
    kept_upto = np.cumsum(~space | after)
    none = kept_upto[lasts] == np.concatenate([[0], kept_upto[lasts[:-1]]])
    keep = ~space | after
    keep[lasts[none]] = True
    out = np.where(space, 32, data)[keep].astype(np.uint64)
    upto = np.cumsum(keep)
    ends = upto[lasts]
    out[ends - 1] = END
    return out, np.concatenate([[0], ends])


def runs(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """For each byte its context, nearest byte first, and the byte itself, as one number."""
    out = np.zeros(len(data), np.uint64)
    for j in range(1, depth + 1):
        before = np.concatenate([np.full(j, END, np.uint64), data])[:len(data)]
        opening = (starts[:-1, None] + np.arange(j)).ravel()
        before[opening[opening < len(data)]] = END  # nothing comes before a text
        out = (out << np.uint64(8)) | before
    return (out << np.uint64(8)) | data


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x >= 0.5, by Stirling's series."""
    y = x + 8
    below = np.log(x * (x + 1) * (x + 2) * (x + 3)) + np.log((x + 4) * (x + 5) * (x + 6) * (x + 7))
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - below


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of such counts, in any order, under the Krichevsky-Trofimov estimate."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def weighted(context: dict[int, np.ndarray], byte: np.ndarray, counts: np.ndarray, top: np.ndarray | None) -> np.ndarray:
    """Log10 probability of every run.

    ``context`` maps each depth to a number per run that names its context.
    ``top`` holds, for each run and bit, the prediction of all shallower
    contexts as columns ``weight, estimate``, outermost first.
    """
    total = np.zeros(len(byte))
    depths = sorted(context)
    seen_bytes = counts > 0
    orders = {d: np.argsort((context[d] << np.uint64(8)) | byte, kind="stable") for d in depths}
    for bit in range(8):
        prefix = byte >> np.uint64(8 - bit)
        one = ((byte >> np.uint64(7 - bit)) & np.uint64(1)).astype(bool)
        node, levels = {}, {}
        inner = None
        for d in reversed(depths):  # from the longest context up
            order = orders[d]
            c, p = context[d][order], prefix[order]
            new = np.concatenate([[True], (c[1:] != c[:-1]) | (p[1:] != p[:-1])])
            node[d] = np.empty(len(byte), np.int64)
            node[d][order] = np.cumsum(new) - 1
            n = int(new.sum())
            ones = np.bincount(node[d][one], counts[one], n)
            zeros = np.bincount(node[d][~one], counts[~one], n)
            own = log_estimate(zeros, ones)
            if inner is None:
                whole = own
            else:
                deeper, values = inner
                parent = np.zeros(len(values), np.int64)
                parent[node[deeper]] = node[d]
                whole = np.logaddexp(own, np.bincount(parent, values, n)) + LOG_HALF
            levels[d] = (np.exp(np.minimum(own + LOG_HALF - whole, 0)), zeros, ones)
            inner = (d, whole)
        q = np.full(len(byte), np.nan)
        for d in reversed(depths):
            weight, zeros, ones = (x[node[d]] for x in levels[d])
            estimate = (np.where(one, ones, zeros) + 0.5) / (zeros + ones + 1)
            met = zeros + ones > 0
            q = np.where(met, np.where(np.isnan(q), estimate, weight * estimate + (1 - weight) * q), q)
        if top is not None:
            for weight, estimate in top[:, bit]:
                q = np.where(np.isnan(q), estimate, weight * estimate + (1 - weight) * q)
        total += np.log10(np.where(np.isnan(q), 0.5, q))
    return total


class Top:
    """Weights and estimates of contexts of one byte and of none, for every bit and byte."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        byte, one_byte = keys & 255, keys >> 16
        table = np.zeros((256, 256))
        np.add.at(table, (one_byte, byte), counts)
        pairs = np.unique(keys >> 8)
        leaf = np.zeros((len(pairs), 256))
        leaf[np.searchsorted(pairs, keys >> 8), byte] = counts
        self.levels = []
        for bit in range(8):
            split = lambda t: t.reshape(len(t), 1 << bit, 2, 128 >> bit).sum(3)
            inner = log_estimate(*np.moveaxis(split(leaf), 2, 0))
            below = np.zeros((256, 1 << bit))
            np.add.at(below, pairs >> 8, inner)
            c1, c0 = split(table), split(table.sum(0, keepdims=True))
            own1, own0 = log_estimate(*np.moveaxis(c1, 2, 0)), log_estimate(*np.moveaxis(c0, 2, 0))
            whole1 = np.logaddexp(own1, below) + LOG_HALF
            whole0 = np.logaddexp(own0, whole1.sum(0, keepdims=True)) + LOG_HALF
            self.levels.append(((np.exp(own1 + LOG_HALF - whole1), c1), (np.exp(own0 + LOG_HALF - whole0), c0)))

    def predict(self, context: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """For each depth (1, then 0), bit and (weight, estimate): a value per run."""
        out = np.empty((2, 8, 2, len(byte)))
        for bit in range(8):
            prefix, one = byte >> (8 - bit), (byte >> (7 - bit)) & 1
            for i, (weight, counts) in enumerate(self.levels[bit]):
                at = context if i == 0 else np.zeros_like(context)
                n = counts[at, prefix]
                met = n.sum(1) > 0
                out[i, bit, 0] = np.where(met, weight[at, prefix], 0 if i == 0 else 1)
                out[i, bit, 1] = (n[np.arange(len(byte)), one] + 0.5) / (n.sum(1) + 1)
        return out


def score(docs: DataFrame, training: Column, depth: int = 5, block_bytes: int = 6_000_000) -> DataFrame:
    """Score every text with a model of those for which ``training`` holds.

    ``docs`` has ``doc_id`` and ``text``. Returns per document ``doc_id,
    held_out, n_tokens`` (words and one end), ``n_known`` (tokens met in
    training), ``train_tokens, base_score`` (log10 probability under single
    token counts with half a count added) and ``score`` (log10 probability of
    the text under the tree). A null text is an empty one: an end alone. With
    no training text every byte has probability 1/256.
    """
    if not 3 <= depth <= 7:
        raise ValueError("depth must be from 3 to 7")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("train"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, run_parts, word_parts = 1 + size // block_bytes, 1 + size // (6 * block_bytes), 1 + size // (12 * block_bytes)
    edges = np.array([(i << 64) // word_parts for i in range(1, word_parts)], np.uint64)

    def count_top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                data, starts = stream(*joined(batch.column(0).slice(at, 1000)))
                keys, n = np.unique(runs(data, starts, 2), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(n)], ["key", "n"])

    gathered = docs.where("train").select("text").mapInArrow(count_top, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toPandas()
    top = Top(gathered["key"].to_numpy(np.int64), gathered["n"].to_numpy(float))

    def part_of(keys: np.ndarray) -> np.ndarray:
        return mixed(keys >> np.uint64(8 * (depth - 1))) % np.uint64(run_parts)

    def ask(table: pa.Table) -> pa.Table:
        train = np.asarray(table["train"].combine_chunks().cast(pa.int8())).astype(bool)
        data, starts = joined(table["text"])
        words, first = word_hashes(data, starts)
        text, begins = stream(data, starts)
        rows = []

        def send(keys: np.ndarray, use: np.ndarray, parts: int) -> None:
            known, n = np.unique(keys[use], return_counts=True)
            every = distinct(np.concatenate([known, keys[~use]]))
            counts = np.zeros(len(every), np.uint32)
            counts[np.searchsorted(every, known)] = n
            if parts:
                cuts = [0, *np.searchsorted(every, edges).tolist(), len(every)]
                groups = [(run_parts + i, slice(cuts[i], cuts[i + 1])) for i in range(parts) if cuts[i + 1] > cuts[i]]
            else:
                part = part_of(every)
                groups = [(i, np.flatnonzero(part == i)) for i in np.unique(part).tolist()]
            rows.extend((i, pack(every[g]), counts[g].tobytes()) for i, g in groups)

        send(runs(text, begins, depth), np.repeat(train, np.diff(begins)), 0)
        send(words, np.repeat(train, np.diff(first)), word_parts)
        part, keys, counts = zip(*rows, strict=True)
        return pa.table({"part": pa.array(part, pa.int32()), "block": pa.array([table["block"][0].as_py()] * len(rows), pa.int64()),
                         "keys": pa.array(keys, pa.binary()), "counts": pa.array(counts, pa.binary())})

    def merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
        keys = [unpack(k) for k in table["keys"].to_pylist()]
        counts = np.concatenate([np.frombuffer(c, np.uint32) for c in table["counts"].to_pylist()])
        every, place = np.unique(np.concatenate(keys), return_inverse=True)
        return every, np.bincount(place, counts, len(every)), place, np.cumsum([0, *map(len, keys)]).tolist()

    def answer(table: pa.Table) -> pa.Table:
        every, counts, place, ends = merged(table)
        if table["part"][0].as_py() < run_parts:
            byte = every & np.uint64(255)
            context = {d: every >> np.uint64(8 * (depth - d + 1)) for d in range(2, depth + 1)}
            nearest = (every >> np.uint64(8 * depth)).astype(np.int64)
            counts = weighted(context, byte, counts, top.predict(nearest, byte.astype(np.int64)))
        values = counts.astype(np.float32)[place]
        return pa.table({"block": table["block"], "part": table["part"],
                         "values": pa.array([values[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())})

    def add_up(table: pa.Table, answers: pa.Table) -> pa.Table:
        order = np.argsort(np.asarray(answers["part"].combine_chunks()))
        parts, stored = answers["part"].to_pylist(), answers["values"].to_pylist()
        get = lambda words: np.frombuffer(b"".join(stored[i] for i in order if (parts[i] >= run_parts) == words), np.float32)
        data, starts = joined(table["text"])
        text, begins = stream(data, starts)
        keys = runs(text, begins, depth)
        every = distinct(keys)
        values = np.empty(len(every))
        values[np.argsort(part_of(every), kind="stable")] = get(False)
        words, first = word_hashes(data, starts)
        _, which = np.unique(words, return_inverse=True)
        counts = get(True).astype(float)[which] if len(words) else np.zeros(0)
        sums = lambda x, cuts: np.diff(np.concatenate([[0.0], np.cumsum(x)])[cuts])
        return pa.table({
            "doc_id": table["doc_id"], "train": table["train"], "n_words": pa.array(np.diff(first)),
            "known_words": pa.array(np.round(sums(counts > 0, first)).astype(np.int64)),
            "word_sum": pa.array(sums(np.log10(counts + 0.5), first)), "score": pa.array(sums(values[places(keys, every)], begins))})

    def vocabulary(table: pa.Table) -> pa.Table:
        _, counts, _, _ = merged(table)
        return pa.table({"distinct": pa.array([int((counts > 0).sum())]), "tokens": pa.array([int(counts.sum())])})

    placed = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    asked = placed.groupBy("block").applyInArrow(ask, "part int, block long, keys binary, counts binary")
    answers = asked.groupBy("part").applyInArrow(answer, "block long, part int, values binary")
    summed = placed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        add_up, "doc_id long, train boolean, n_words long, known_words long, word_sum double, score double")
    ends = docs.where("train").count()  # every training text has one end
    totals = asked.where(F.col("part") >= run_parts).groupBy("part").applyInArrow(vocabulary, "distinct long, tokens long").agg(
        F.coalesce(F.sum("distinct"), F.lit(0)).alias("distinct"), F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"))
    tokens, known = totals.select("tokens").scalar() + ends, totals.select("distinct").scalar() + (1 if ends else 0)
    level = F.log10(F.col("train_tokens") + 0.5 * (F.col("distinct") + 1))
    return summed.withColumn("train_tokens", tokens).withColumn("distinct", known).select(
        "doc_id", (~F.col("train")).alias("held_out"), (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("known_words") + (1 if ends else 0)).cast("long").alias("n_known"), F.col("train_tokens").cast("long").alias("train_tokens"),
        (F.col("word_sum") + F.log10(F.lit(ends + 0.5)) - (F.col("n_words") + 1) * level).alias("base_score"), "score")
