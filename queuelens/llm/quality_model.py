"""A quality classifier for documents: naive Bayes features in a linear support vector machine.

A text becomes a set of n-gram indicators.  Each indicator is scaled by its class
log-count ratio, as naive Bayes would weigh it; on the scaled indicators a linear
hinge-loss model is fitted by dual coordinate descent, and its margin is turned into
a probability.

N-grams are taken over words and over word *shapes* (the run of character classes in a
white-space separated token, as ``Aa.`` or ``A!!``), because layout noise shows in shapes
whatever the words are.  Bucketed shares of repeated tokens and trigrams are indicators too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from queuelens.llm.annotate import annotate
from queuelens.llm.text_blocks import hash_words, runs, span_hashes, text_blocks, window_hashes

#: Indicators are hashed to this many bits; half of the space is for words, half for shapes.
FEATURE_BITS = 18
#: Labelled rows that the model is fitted on, chosen by a hash of their id.
TRAINING_ROWS = 8_000
#: Score from which a document counts as good.
GOOD_SCORE = 0.3

_HALF = 1 << (FEATURE_BITS - 1)
_SPACE = np.arange(256) <= 0x20
#: Edges of the buckets for the share of repeated tokens and trigrams.
_SHARES = np.array([0.002, 0.02, 0.1, 0.3, 0.6])


def _character_classes() -> np.ndarray:
    """Lower-case and other letters, capitals and digits are a class each; any other byte is its own."""
    table = np.arange(1, 257, dtype=np.uint64)
    table[ord("a") : ord("z") + 1] = table[0x80:] = 1000
    table[ord("A") : ord("Z") + 1] = 1001
    table[ord("0") : ord("9") + 1] = 1002
    return table


_CLASS = _character_classes()


def _shares(repeated: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """For each row, the bucket that its share of repeated items falls into."""
    total = np.bincount(rows, minlength=n_rows)
    share = np.bincount(rows, weights=repeated, minlength=n_rows) / np.maximum(total, 1)
    return np.searchsorted(_SHARES, share, side="right")


def indicators(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(row, feature)`` pairs of a block of texts, ordered by row."""
    n_rows = len(offsets) - 1
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def add(rows: np.ndarray, hashes: np.ndarray, shapes: bool) -> None:
        found.append((rows, (hashes >> np.uint64(64 - FEATURE_BITS + 1)).astype(np.int64) + _HALF * shapes))

    def windows(values: np.ndarray, rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        hashes = window_hashes(values, length)
        inside = rows[: len(hashes)] == rows[length - 1 :] if len(hashes) else np.empty(0, dtype=bool)
        return rows[: len(hashes)][inside], hashes[inside]

    words, first = hash_words(data, offsets)
    word_rows = np.repeat(np.arange(n_rows), np.diff(first))
    for length in (1, 2):
        add(*windows(words, word_rows, length), shapes=False)

    starts, ends = runs(~_SPACE[data], offsets)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    classes = _CLASS[data]
    changes = np.concatenate(([True], classes[1:] != classes[:-1]))[: len(classes)]
    changes[starts] = True
    at = np.flatnonzero(changes)
    shapes = span_hashes(classes[at], np.searchsorted(at, starts), np.searchsorted(at, ends))
    for length in (1, 2, 3):
        add(*windows(shapes, rows, length), shapes=True)

    tokens = span_hashes(classes * np.uint64(257) + data, starts, ends)
    again = np.concatenate(([False], (tokens[1:] == tokens[:-1]) & (rows[1:] == rows[:-1])))[: len(tokens)]
    trigram_rows, trigrams = windows(tokens, rows, 3)
    order = np.lexsort((trigrams, trigram_rows))
    a, b = trigrams[order], trigram_rows[order]
    seen = np.concatenate(([False], (a[1:] == a[:-1]) & (b[1:] == b[:-1])))[: len(a)]
    every = np.arange(n_rows)
    for k, bucket in enumerate((_shares(again, rows, n_rows), _shares(seen, b, n_rows))):
        found.append((every, 2 * _HALF + k * (len(_SHARES) + 1) + bucket))

    pairs = np.unique(np.concatenate([r.astype(np.int64) << 32 | f for r, f in found]))
    return pairs >> 32, pairs & 0xFFFFFFFF


N_FEATURES = 2 * _HALF + 2 * (len(_SHARES) + 1)


def _scales(rows: np.ndarray, features: np.ndarray, n_rows: int) -> np.ndarray:
    """The value of each indicator: words and the rest of a row each have length one."""
    group = 2 * rows + (features >= _HALF)
    return 1 / np.sqrt(np.bincount(group, minlength=2 * n_rows)[group])


@dataclass(frozen=True)
class QualityModel:
    """Feature weights, with slope and offset of the logistic curve from margin to score."""

    weights: np.ndarray
    slope: float
    offset: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Scores between 0 and 1 of whole texts; null counts as empty."""
        margins = np.zeros(len(texts))
        for row, data, offsets in text_blocks(texts):
            n = len(offsets) - 1
            rows, features = indicators(data, offsets)
            values = self.weights[features] * _scales(rows, features, n)
            margins[row : row + n] = np.bincount(rows, weights=values, minlength=n)
        return _logistic(self.slope * margins + self.offset)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_features: int, cost: float, sweeps: int
) -> np.ndarray:
    """Weights minimising ``|w|**2 / 2 + cost * sum(hinge losses)``; one dual variable is solved at a time."""
    weights, dual = np.zeros(n_features), np.zeros(len(rows))
    norms = np.array([values @ values for _, values in rows])
    order = np.random.default_rng(0)
    for _ in range(sweeps):
        moved = 0.0
        for i in order.permutation(len(rows)):
            features, values = rows[i]
            if not norms[i]:
                continue
            gradient = labels[i] * (weights[features] @ values) - 1
            new = min(max(dual[i] - gradient / norms[i], 0.0), cost)
            if step := new - dual[i]:
                weights[features] += step * labels[i] * values
                dual[i] = new
                moved = max(moved, abs(step))
        if moved < 1e-3 * cost:
            break
    return weights


def _fit_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the labels, by Newton's method with a weak prior."""
    x = np.column_stack((margins, np.ones(len(margins))))
    fit = np.array([1.0, 0.0])
    for _ in range(50):
        p = _logistic(x @ fit)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (good - p) - 0.01 * (fit - [1.0, 0.0]))
        fit = fit + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return max(float(fit[0]), 0.0), float(fit[1])


def fit(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0, sweeps: int = 30) -> QualityModel:
    """Fit the model on rows of features with 0/1 labels.

    A fifth of the rows is held back from the support vector machine to fit the curve
    from margins to scores.  Without rows of both classes every text scores the mean label.
    """
    if len(set(good.tolist())) < 2 or min(np.bincount(good)) < 5:
        mean = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(N_FEATURES), 1.0, float(np.log(mean / (1 - mean))))
    held = np.arange(len(rows)) % 5 == 0
    counts = np.ones((2, N_FEATURES))
    for features, label, out in zip(rows, good, held, strict=True):
        if not out:
            counts[label, features] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    scaled = [(f, ratios[f] * _scales(np.zeros(len(f), dtype=np.int64), f, 1)) for f in rows]
    fitted = [row for row, out in zip(scaled, held, strict=True) if not out]
    weights = _dual_coordinate_descent(fitted, 2.0 * good[~held] - 1, N_FEATURES, cost, sweeps)
    margins = np.array([weights[f] @ v for f, v in scaled])
    return QualityModel(weights * ratios, *_fit_curve(margins[held], good[held]))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit the model on the texts of labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null ignored).  At most
    ``max_rows`` of its rows are used, those with the smallest hash of their id, so that
    what is sent to the tasks and gathered from them is bounded.
    """
    chosen = (
        labels.filter("quality IS NOT NULL")
        .select("doc_id", F.col("quality").cast("long").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    added = T.StructType([T.StructField("features", T.ArrayType(T.IntegerType()))])

    def features(column: pa.Array) -> list[pa.Array]:
        parts = []
        for _, data, offsets in text_blocks(column):
            rows, found = indicators(data, offsets)
            ends = np.searchsorted(rows, np.arange(len(offsets)))
            parts.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found, pa.int32())))
        return [pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))]

    rows = annotate(texts, "text", ["doc_id", "quality"], added, features).select("row.*", "features").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    found = [row.values.to_numpy() for row in rows["features"]]
    return fit(found, rows["quality"].to_numpy())


def score(docs: DataFrame, model: QualityModel, kept: list[str], text_col: str = "text") -> DataFrame:
    """``row`` (a struct of the kept columns) and the ``score`` of each whole text.

    Null and empty texts get the score of a text without n-grams.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = T.StructType([T.StructField("score", T.DoubleType())])
    return annotate(docs, text_col, kept, added, lambda texts: [pa.array(shared.value.scores(texts))])


def keep_good(docs: DataFrame, labels: DataFrame, min_score: float = GOOD_SCORE) -> DataFrame:
    """The documents that score ``min_score`` or more under a model fitted on ``labels``, columns unchanged."""
    scored = score(docs, train(docs, labels), docs.columns)
    return scored.filter(F.col("score") >= min_score).select("row.*")
