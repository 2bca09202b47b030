"""Toxicity by logistic regression over hashed word n-grams and skip-grams.

Words, their stems (insults inflect too), pairs of neighbours and pairs with
one word between them are hashed to coordinates; a text has one or not. FTRL-proximal learning gives each
coordinate its own rate and keeps a weight at exactly zero until the evidence
passes the L1 penalty, so a few thousand weights remain to broadcast.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.labels import fold, labelled_sample

BITS = 20
STEMS = (5, 6, 7, 8)  # bytes at the beginning of a word
# For each byte of UTF-8: itself, its small letter, or a space between words.
BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def coordinates(text: str | None) -> np.ndarray:
    """Hashed words, stems, neighbouring pairs and pairs around one word, repeats included."""
    words = (text or "").encode().translate(BYTES).split()
    h = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    mixed = h * np.uint32(0x9E3779B1)
    pairs = (mixed[:-1] ^ (mixed[:-1] >> np.uint32(15))) + h[1:] * np.uint32(0x85EBCA6B)
    around = (mixed[:-2] ^ (mixed[:-2] >> np.uint32(13))) + h[2:] * np.uint32(0xC2B2AE35)
    stems = [np.fromiter((zlib.crc32(w[:size], size) for w in words if len(w) > size), np.uint32) for size in STEMS]
    return np.concatenate([h, pairs, around, *stems]) >> np.uint32(32 - BITS)


def fit(examples: list[np.ndarray], labels: np.ndarray, alpha: float = 1.0, beta: float = 1.0, l1: float = 6.0,
        l2: float = 1.0, epochs: int = 4, seed: int = 7) -> tuple[float, np.ndarray, np.ndarray]:
    """FTRL-proximal over ``examples`` (distinct coordinates each): bias, coordinates, weights."""
    z, n = np.zeros(2**BITS), np.zeros(2**BITS)
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias = float(np.log(share / (1 - share)))

    def weights(i: np.ndarray | slice) -> np.ndarray:
        over = np.maximum(np.abs(z[i]) - l1, 0)
        return -np.sign(z[i]) * over / ((beta + np.sqrt(n[i])) / alpha + l2)

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for k in order.permutation(len(examples)):
            i = examples[k]
            w = weights(i)
            g = 1 / (1 + np.exp(-np.clip(bias + w.sum(), -30, 30))) - labels[k]
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
            bias -= 0.02 * g
    w = weights(slice(None))
    used = np.flatnonzero(w)
    return bias, used.astype(np.uint32), w[used].astype(np.float32)


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2, most_rows: int = 12_000,
                    threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``.

    Fits on at most about ``most_rows`` documents with a toxicity label outside
    fold ``held_out``, then scores every whole text. NULL and empty texts get
    the score of a text without evidence. Without usable labels that is the
    score of all texts.
    """
    spark = docs.sparkSession

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([np.unique(coordinates(t.as_py())).tobytes() for t in batch.column(0)], pa.binary())
            yield pa.RecordBatch.from_arrays([found, batch.column(1)], ["found", "label"])

    sample = labelled_sample(docs.select("doc_id", "text"), labels.where(fold("doc_id", folds) != held_out), "toxic", most_rows)
    # Sorted, so that the order in which tasks end does not matter.
    rows = sorted((bytes(r.found), r.label) for r in sample.select("text", F.col("label").cast("int").alias("label"))
                  .mapInArrow(hashed, "found binary, label int").collect())
    bias, used, weights = fit([np.frombuffer(f, np.uint32) for f, _ in rows], np.array([y for _, y in rows], np.float64))
    model = spark.sparkContext.broadcast((bias, used, weights))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bias, used, values = model.value
        table = np.zeros(2**BITS, np.float32)
        table[used] = values
        for batch in batches:
            totals = []
            for text in batch.column(1):
                found = coordinates(text.as_py())
                found = np.unique(found[table[found] != 0])
                totals.append(bias + float(table[found].sum(dtype=np.float64)))
            scores = 1 / (1 + np.exp(-np.clip(np.array(totals, np.float64), -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double").select(
        "doc_id", F.coalesce(fold("doc_id", folds) == held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
