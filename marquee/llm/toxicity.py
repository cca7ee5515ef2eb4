"""Toxicity by a classifier chain of linear models.

The categories are predicted one after another. Each model sees the words of a
document, their beginnings and the symbols around them, and the probabilities
of all earlier categories. While fitting, those probabilities come from models
that did not see the document (out-of-fold), so that later models learn how
far to trust them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6, 7, 8)
#: Features a model may use: those most unevenly spread over its two classes.
MAX_FEATURES = 3000


def features(run: str) -> tuple[str, ...]:
    """Features of one lower-case run between white space."""
    words = WORD.findall(run)
    around = WORD.sub("", run)
    return (*words, *{f"{w[:n]}*" for w in words for n in BEGINNINGS if len(w) > n}, *([f"~{around}"] if around else []))


def runs(text: str | None) -> set[str]:
    return set((text or "").lower().split())


@dataclass
class Linear:
    """A logistic model over text features and the logits of earlier categories."""

    weights: dict[str, float]
    bias: float
    earlier: np.ndarray


@dataclass
class Chain:
    """The fitted models in order, and the least probability that counts as the last category."""

    categories: list[str]
    models: list[Linear]
    threshold: float


class Cells:
    """Documents as (row, feature, in how many different runs) triples, at most 3 runs counted."""

    def __init__(self, texts: Sequence[str | None]):
        names: dict[str, int] = {}
        of_run: dict[str, np.ndarray] = {}
        rows, columns, values = [], [], []
        for row, text in enumerate(texts):
            parts = []
            for run in runs(text):
                if run not in of_run:
                    of_run[run] = np.array([names.setdefault(f, len(names)) for f in features(run)], np.int32)
                parts.append(of_run[run])
            column, n = np.unique(np.concatenate(parts) if parts else np.zeros(0, np.int32), return_counts=True)
            rows.append(np.full(len(column), row, np.int32))
            columns.append(column)
            values.append(np.minimum(n, 3).astype(np.float32))
        self.n, self.names = len(texts), list(names)
        self.row, self.column, self.value = (np.concatenate(x) for x in (rows, columns, values))


def fit_linear(cells: Cells, use: np.ndarray, y: np.ndarray, earlier: np.ndarray, steps: int = 200, penalty: float = 2e-4) -> tuple[Linear, np.ndarray]:
    """Logistic regression on the rows in ``use``, and its logits for all rows.

    It sees the features that differ most between the classes (chi-squared).
    """
    width = len(cells.names)
    seen = use[cells.row]
    total = np.bincount(cells.column[seen], minlength=width)
    a = np.bincount(cells.column[seen & (y[cells.row] == 1)], minlength=width)
    ones, n = max(1, int(y[use].sum())), int(use.sum())
    expected = total * (ones / n)
    score = np.where(total >= 3, (a - expected) ** 2 / np.maximum(expected * (1 - ones / n), 1e-9), 0)
    names = np.argsort(-score, kind="stable")[:MAX_FEATURES]
    names = names[score[names] > 0]
    place = np.full(width, -1)
    place[names] = np.arange(len(names))
    mine = place[cells.column] >= 0
    row, column, value = cells.row[mine], place[cells.column[mine]], cells.value[mine].astype(float)

    k = len(names)
    w, mean, square = (np.zeros(k + earlier.shape[1] + 1) for _ in range(3))
    w[-1] = np.log(ones / max(1, n - ones))
    logits = lambda: np.bincount(row, value * w[column], cells.n) + earlier @ w[k:-1] + w[-1]
    for step in range(1, steps + 1):  # Adam over all rows at once
        error = np.where(use, 1 / (1 + np.exp(-np.clip(logits(), -30, 30))) - y, 0) / n
        gradient = np.concatenate([np.bincount(column, value * error[row], k), earlier.T @ error, [error.sum()]])
        gradient[:-1] += penalty * w[:-1]
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        w -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Linear({cells.names[f]: float(x) for f, x in zip(names, w, strict=False)}, float(w[-1]), w[k:-1].copy()), logits()


def fit_chain(texts: Sequence[str | None], labels: np.ndarray, categories: Sequence[str], folds: int = 3) -> Chain:
    """Fit one model per column of ``labels`` (0 or 1), in order."""
    cells = Cells(texts)
    fold = np.arange(cells.n) % folds
    earlier = np.zeros((cells.n, 0))
    models = []
    for j in range(len(categories)):
        y = labels[:, j].astype(float)
        models.append(fit_linear(cells, np.ones(cells.n, bool), y, earlier)[0])
        unseen = np.zeros(cells.n)
        for k in range(folds if cells.n > folds else 0):
            unseen[fold == k] = fit_linear(cells, fold != k, y, earlier)[1][fold == k]
        earlier = np.hstack([earlier, np.clip(unseen, -10, 10)[:, None] / 10])
    # The threshold with the fewest mistakes on documents that their model had not seen.
    p = 1 / (1 + np.exp(-np.clip(unseen, -30, 30)))
    grid = np.linspace(0.05, 0.95, 19)
    wrong = np.array([int(((p >= t) != (labels[:, -1] == 1)).sum()) for t in grid])
    best = np.flatnonzero(wrong == wrong.min())
    return Chain(list(categories), models, float(grid[best[0]]))


def fit(docs: DataFrame, labels: DataFrame, categories: Sequence[str], sample: int = 6_000, key: str = "doc_id", text: str = "text") -> Chain:
    """Fit a chain on at most about ``sample`` labelled documents, chosen by a hash of their key.

    ``labels`` has ``key`` and a 0/1 column per category. Rows with a null take
    no part; of repeated labels the higher counts. Without any labelled
    document the chain predicts a probability near 0.
    """
    known = labels.select(key, *categories).dropna().groupBy(key).agg(*[F.max(c).alias(c) for c in categories])
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = docs.select(key, text).join(F.broadcast(chosen), key).drop_duplicates([key]).orderBy(key).toPandas()
    if rows.empty:
        return Chain(list(categories), [Linear({}, -10.0, np.zeros(j)) for j in range(len(categories))], 0.5)
    return fit_chain(rows[text].tolist(), rows[list(categories)].to_numpy(), categories)


def predict(df: DataFrame, chain: Chain, text: str = "text") -> DataFrame:
    """Add ``p_<category>`` for each category and ``is_<last category>``.

    Null and empty texts are judged by the models' base rates. Columns named
    like an added one are replaced; all rows and other columns stay.
    """
    added = {**{f"p_{c}": T.DoubleType() for c in chain.categories}, f"is_{chain.categories[-1]}": T.BooleanType()}
    kept = [c for c in df.columns if c not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[str, ...]] = {}  # the used features of each run
        used = {f: np.array([m.weights.get(f, 0.0) for m in chain.models]) for m in chain.models for f in m.weights}
        none = np.zeros(len(chain.models))

        def weigh(value: str | None) -> np.ndarray:
            met: Counter = Counter()
            for r in runs(value):
                if (found := known.get(r)) is None:
                    if len(known) > 500_000:
                        known.clear()
                    found = known[r] = tuple(f for f in features(r) if f in used)
                if found:
                    met.update(found)
            return sum((used[f] * min(n, 3) for f, n in met.items()), none)

        for batch in batches:
            own = np.array([weigh(t.as_py()) for t in batch.column(batch.schema.names.index(text))]).reshape(-1, len(chain.models))
            earlier = np.zeros((len(own), 0))
            for j, model in enumerate(chain.models):
                z = own[:, j] + model.bias + earlier @ model.earlier
                earlier = np.hstack([earlier, np.clip(z, -10, 10)[:, None] / 10])
            p = 1 / (1 + np.exp(-10 * earlier))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(batch.schema.names.index(c)) for c in kept], *[pa.array(p[:, j]) for j in range(p.shape[1])], pa.array(p[:, -1] >= chain.threshold)],
                [*kept, *added])

    return df.mapInArrow(run, T.StructType([*[df.schema[c] for c in kept], *[T.StructField(k, v) for k, v in added.items()]]))
