"""Text quality by a generalised additive model with pairwise interactions.

A text becomes a few numbers about its characters, words and lines. The model
is a sum: one lookup table for each number, cut into bins, and one small
two-way table for each pair of numbers that explains more together. Boosting
visits the tables in turn and adds a shallow tree to each, so every table can
be printed and read. Scoring is one bin search and one addition per table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.labels import fold, labelled_sample
from platewise.llm.stores import Stores

FEATURES = ["words", "capitals", "digits", "marks", "symbols", "beyond_ascii", "word_length", "long_words",
            "distinct_words", "top_word", "repeated_next", "distinct_lines", "line_words"]

_CLASSES = np.zeros((5, 256), np.float32)
for _row, _chars in enumerate([b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:!?'\"()-", b"#*$%&|<>=_{}[]~^@/\\+",
                               bytes(range(128, 256))]):
    _CLASSES[_row, list(_chars)] = 1


def features(text: str | None) -> np.ndarray:
    """The numbers of :data:`FEATURES` for one whole text."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return np.zeros(len(FEATURES), np.float32)
    n, size = len(words), sum(map(len, words))
    shares = _CLASSES @ np.bincount(np.frombuffer(raw, np.uint8), minlength=256).astype(np.float32) / size
    counts = Counter(words)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return np.array([np.log1p(n), *shares, size / n, sum(len(w) * c for w, c in counts.items() if len(w) > 14) / size,
                     len(counts) / n, max(counts.values()) / n, sum(map(bytes.__eq__, words, words[1:])) / n,
                     len(set(lines)) / len(lines), np.log1p(n / len(lines))], np.float32)


@dataclass
class AdditiveModel:
    """Bin edges, one table per feature, and two-way tables per pair of features."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(x), self.base)
        for i, (edges, values) in enumerate(zip(self.edges, self.tables)):
            total += values[np.searchsorted(edges, x[:, i], side="right")]
        for (i, j), values in self.pairs.items():
            total += values[np.searchsorted(self.coarse[i], x[:, i], side="right"),
                            np.searchsorted(self.coarse[j], x[:, j], side="right")]
        return 1 / (1 + np.exp(-total))


def _leaves(gradient: np.ndarray, weight: np.ndarray, depth: int, smooth: float) -> np.ndarray:
    """A tree over ordered bins: the step for each bin after ``depth`` levels of splits."""
    value = gradient.sum() / (weight.sum() + smooth)
    if depth and len(gradient) > 1:
        g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = g**2 / (w + smooth) + (gradient.sum() - g) ** 2 / (weight.sum() - w + smooth)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > gradient.sum() * value + 1e-9:
            return np.concatenate([_leaves(gradient[:cut], weight[:cut], depth - 1, smooth),
                                   _leaves(gradient[cut:], weight[cut:], depth - 1, smooth)])
    return np.full(len(gradient), value)


def fit(x: np.ndarray, y: np.ndarray, bins: int = 32, coarse_bins: int = 6, rounds: int = 150, rate: float = 0.1,
        n_pairs: int = 8, smooth: float = 5.0) -> AdditiveModel:
    """Fit on features ``x`` and labels ``y``. Without both labels the score is constant."""
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))

    def cuts(k: int) -> list[np.ndarray]:
        return [np.unique(np.quantile(c, np.arange(1, k) / k)) if len(c) else np.empty(0) for c in x.T]

    edges, coarse = cuts(bins), cuts(coarse_bins)
    model = AdditiveModel(base, edges, [np.zeros(len(e) + 1) for e in edges], coarse, {})
    if len(set(y.tolist())) < 2:
        return model
    total = np.full(len(y), base)
    placed = [np.searchsorted(e, c, side="right") for e, c in zip(edges, x.T)]

    def slope() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for table, where in zip(model.tables, placed):
            g, w = slope()
            step = rate * _leaves(np.bincount(where, g, len(table)), np.bincount(where, w, len(table)), 2, smooth)
            table += step
            total += step[where]

    rough = [np.searchsorted(e, c, side="right") for e, c in zip(coarse, x.T)]

    def cells(i: int, j: int) -> tuple[np.ndarray, tuple[int, int]]:
        shape = (len(coarse[i]) + 1, len(coarse[j]) + 1)
        return rough[i] * shape[1] + rough[j], shape

    g, w = slope()
    gains = {}
    for i, j in combinations(range(x.shape[1]), 2):
        where, shape = cells(i, j)
        size = shape[0] * shape[1]
        gains[i, j] = (np.bincount(where, g, size) ** 2 / (np.bincount(where, w, size) + smooth)).sum()
    for pair in sorted(gains, key=gains.get, reverse=True)[:n_pairs]:
        model.pairs[pair] = np.zeros(cells(*pair)[1])
    for _ in range(rounds // 3):
        for pair, table in model.pairs.items():
            where, shape = cells(*pair)
            g, w = slope()
            g, w = (np.bincount(where, v, table.size).reshape(shape) for v in (g, w))
            # One split of the first feature, then a tree over the second on either side.
            top = _leaves(g.sum(axis=1), w.sum(axis=1), 1, smooth)
            cut = int(np.argmax(top != top[0])) or shape[0]
            step = np.empty(shape)
            for rows in (slice(0, cut), slice(cut, None)):
                step[rows] = rate * _leaves(g[rows].sum(axis=0), w[rows].sum(axis=0), 1, smooth)
            table += step
            total += step.reshape(-1)[where]
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, most_rows: int = 50_000,
                   threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``.

    Fits on at most about ``most_rows`` documents with a quality label outside
    fold ``held_out`` (see :func:`platewise.llm.labels.fold`), then scores every
    whole text. NULL and empty texts are scored like any other, by features of
    zero. Without usable labels all documents get one and the same score.
    """
    spark = docs.sparkSession

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([features(t.as_py()).tobytes() for t in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "features"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = Stores(spark, "quality-model").keep(
        docs.select("doc_id", "text").mapInArrow(measured, f"doc_id {kind}, features binary"))
    sample = labelled_sample(rows, labels.where(fold("doc_id", folds) != held_out), "quality", most_rows)
    # Sorted, so that the order in which tasks end does not matter.
    chosen = sorted((bytes(r.features), r.label) for r in sample.select("features", "label").collect())
    x = np.frombuffer(b"".join(f for f, _ in chosen), np.float32).reshape(-1, len(FEATURES))
    model = spark.sparkContext.broadcast(fit(x, np.array([label for _, label in chosen], np.float64)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.float32).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.value.score(x))], ["doc_id", "score"])

    return rows.mapInArrow(scored, f"doc_id {kind}, score double").select(
        "doc_id", F.coalesce(fold("doc_id", folds) == held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
