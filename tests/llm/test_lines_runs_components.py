"""Shared lines, repeated passages and whitened vectors against plain versions, on small made-up rows."""

from __future__ import annotations

from collections import Counter
import random

import numpy as np
import pytest

from marquee.llm import line_dedup, periodic_runs, whitening

SPACE = " \t\n\v\f\r"


def documents(spark, texts, first=0):
    """Rows with clashing column names and, at the end, a repeated row and two without an id."""
    rows = [(i + first, t, "kept", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, texts[-1], "kept", -1), (None, None, "kept", -1)], "doc_id long, text string, source string, n_lines int")


def line_key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines_equal_brute_force(spark, keep_first):
    random.seed(1)
    pool = ["Subscribe now", " subscribe NOW\t", "©", "", "Ärger", "ärger", "one", "two", "a b", " a b", "x" * 5000]
    texts = ["\n".join(random.choice([*pool, f"own {random.random()}"]) for _ in range(random.randint(1, 6))) for _ in range(200)] + ["", "\n\n", None]
    docs = documents(spark, texts)
    got = line_dedup.drop_shared_lines(docs, least_docs=30, keep_first=keep_first, block_bytes=9000, part_lines=150)
    assert got.columns == ["doc_id", "text", "source", "n_lines", "n_dropped"]
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    held = Counter(k for _, t in rows for k in {line_key(x) for x in (t or "").split("\n")} if k)
    order = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))
    first = {}
    for doc, text in order:
        for i, line in enumerate((text or "").split("\n")):
            first.setdefault(line_key(line), (doc, i))
    want = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for i, x in enumerate(lines) if held[line_key(x)] < 30 or keep_first and first[line_key(x)] == (doc, i)]
        want.append((doc, "\n".join(kept), "kept", len(lines), len(lines) - len(kept)))
    assert Counter(map(tuple, got.collect())) == Counter(want)
    assert any(r[4] for r in want)


def test_few_suspects_that_only_one_text_holds():
    keys = [np.unique(np.random.default_rng(i).integers(0, 1 << 63, 3000, np.uint64)) for i in range(4)]
    keys[3] = np.unique(np.concatenate([keys[3], keys[0][:500]]))
    told = line_dedup.seen_twice([(k, np.zeros(len(k), bool)) for k in keys])
    assert told[0][:500].all() and told[3][np.isin(keys[3], keys[0])].all()
    assert sum(t.sum() for t in told) < 1000 + 0.1 * 12000


def plain_runs(words, least):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - q + 1):
            if i < len(words) - q and words[i] == words[i + q]:
                start = i if start is None else start
            elif start is not None:
                if i + q - start >= max(least, 2 * q):
                    found.setdefault((start, i + q), q)
                start = None
    return sorted((s, e - s, q) for (s, e), q in found.items())


def periodic_texts():
    random.seed(9)
    texts = [None, "", "one", "a " * 11, "a " * 12, "a " * 300, "a b " * 90 + "b a " * 90, "A a " * 7]
    for n in (20, 60, 150, 400):
        for letters in ("ab", "abc", "abcdefgh"):
            texts.append(" ".join(random.choices(letters, k=n)))
            passage = random.choices(letters, k=random.randint(3, n // 4))
            texts.append(" ".join([*random.choices("xyz", k=n // 3), *(passage * 9)[:n], *random.choices("xyz", k=5)]))
    word, other = "a", "b"  # Fibonacci words hold as many runs as any text of their length
    for _ in range(11):
        word, other = word + other, word
    return [*texts, " ".join(word), "\n".join("abba" * 3) + "\t" + " ".join("cd" * 50)]


@pytest.mark.parametrize("tile_words", [32, 1 << 17])
def test_runs_equal_brute_force(spark, tile_words):
    docs = documents(spark, periodic_texts())
    got = periodic_runs.collapse_runs(docs, tile_words=tile_words).collect()
    assert len(got) == docs.count() and got[0].__fields__ == [*docs.columns, "runs"]
    want = {}
    for doc, text, *_ in docs.collect():
        words = (text or "").split()
        runs = plain_runs(words, 12)
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        want[doc, " ".join(w for i, w in enumerate(words) if i not in dropped)] = runs
    assert {(r.doc_id, r.text): [(x.start, x.length, x.period) for x in r.runs] for r in got} == want


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "kept") for i, v in enumerate(rows)], "vec_id int, vector array<long>, component string")


def test_whitening_equals_dense_algebra(spark):
    random.seed(3)
    draw = np.random.default_rng(4)
    points = (draw.standard_normal((300, 7)) * [90, 60, 60, 20, 5, 1, 0] @ np.linalg.qr(draw.standard_normal((7, 7)))[0]).round().astype(int).tolist()
    rows = [*points, *points[:1] * 400, points[5][:5], None]
    got = whitening.whiten(vectors(spark, rows), 4).collect()
    padded = np.array([r + [0] * (7 - len(r)) for r in rows if r is not None])
    fitted = np.unique(padded, axis=0)
    centred = fitted - fitted.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fitted))
    want = (padded - fitted.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(got) == 4 * (len(rows) - 1)
    n, total = len(fitted), fitted.sum(axis=0)
    sign = {}
    for r in got:
        value = want[r.vec_id, r.component - 1]
        sign.setdefault(r.component, np.sign(value * r.whitened))
        assert r.whitened == pytest.approx(sign[r.component] * value, abs=1e-8)
        assert (r.n, int(r.deviation)) == (n, int(((n * padded[r.vec_id] - total) ** 2).sum()))
        assert r.explained == pytest.approx(values[::-1][r.component - 1] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-10


def test_equal_eigenvalues_give_vectors_at_right_angles():
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((40, 40)))[0]
    wanted = np.array([9, 9, 9, 8.9999999, *[1] * 36], float)
    for symmetric in (turn * wanted @ turn.T, np.diag(wanted), np.eye(40)):
        values, axes = whitening.components((symmetric + symmetric.T) / 2, 5)
        assert np.allclose(axes.T @ axes, np.eye(5), atol=1e-12)
        assert np.allclose(symmetric @ axes, axes * values, atol=1e-11)


def test_empty_tables_and_alike_vectors(spark):
    none = documents(spark, ["x"]).where("false")
    assert line_dedup.drop_shared_lines(none).count() == periodic_runs.collapse_runs(none).count() == 0
    for rows in ([None], [[1, 2]] * 5, [[]]):
        assert whitening.whiten(vectors(spark, rows)).count() == 0
