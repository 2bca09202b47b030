"""Draws documents that resemble a target collection, by importance resampling.

Every text is taken as a bag of hashed features: its words, pairs and triples of
neighbouring words, each in the bucket of its CRC-32. A bucket's gain is the log
ratio of its share in the target texts to its share in all documents; the gains
of a document's features add up to its weight. Adding Gumbel noise to
the weights and taking the highest sums draws without replacement, with chances
in proportion to the exponential of the weight.

Hashing is the work here. A CRC continues from the state before, so a pair costs
no more than its second word. The states of frequent words and the buckets and states
of pairs of the most frequent ones are sent to all tasks and looked up; features with any
other word are hashed directly. Both give the same buckets, so the vocabulary
decides only about speed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.stores import Stores

BUCKETS = 10_000
# For each byte of UTF-8: itself in a word (digits, letters, all beyond ASCII), A-Z as small letter, else a space.
BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
ROWS_AT_ONCE, WORDS_AT_ONCE = 256, 200_000


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(BYTES).split()


class Head(dict):
    """Frequent words, most frequent first, and the CRC states of words and pairs."""

    def __init__(self, words: list[bytes], paired: int = 1024):
        super().__init__((w, i) for i, w in enumerate(words))
        self.states = np.array([crc32(w) for w in words] + [0], np.uint32)
        first = words[:paired]
        self.paired = len(first)
        self.pairs = np.array([[crc32(b" " + w, crc32(v)) for w in first] for v in first], np.uint32).reshape(len(first), len(first))

    def __missing__(self, word: bytes) -> int:
        return -1

    def features(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Buckets of all words, pairs and triples, each at its first word."""
        ids = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        one = self.states[ids]
        for i in np.flatnonzero(ids < 0):
            one[i] = crc32(words[i])
        spaced = [b" " + w for w in words]
        both = (ids >= 0) & (ids < self.paired)
        both = both[:-1] & both[1:]
        two = np.zeros(max(len(words) - 1, 0), np.uint32)
        two[both] = self.pairs[ids[:-1][both], ids[1:][both]]
        rest = np.flatnonzero(~both)
        two[rest] = np.fromiter(map(crc32, map(spaced.__getitem__, (rest + 1).tolist()), one[rest].tolist()), np.uint32, len(rest))
        three = np.fromiter(map(crc32, spaced[2:], two.tolist()), np.uint32, max(len(words) - 2, 0))
        return one % BUCKETS, two % BUCKETS, three % BUCKETS


def _groups(texts: pa.Array) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Words of some texts after one another, and how many each text has."""
    words, sizes = [], []
    for text in texts:
        own = words_of(text.as_py())
        words.append(own)
        sizes.append(len(own))
        if len(sizes) >= ROWS_AT_ONCE or sum(sizes) > WORDS_AT_ONCE:
            yield list(chain.from_iterable(words)), np.array(sizes)
            words, sizes = [], []
    if sizes:
        yield list(chain.from_iterable(words)), np.array(sizes)


def _inside(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text of each word, and how many words of its text follow it."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.repeat(np.cumsum(sizes), sizes) - np.arange(len(owner)) - 1


def frequent_words(docs: DataFrame, most: int = 16_384, kept: int = 65_536) -> list[bytes]:
    """About the ``most`` frequent words over all texts; each task reports its ``kept`` most frequent."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(words_of(text.as_py()))
                if len(counts) > 8 * kept:
                    counts = Counter(dict(counts.most_common(kept)))
        top = counts.most_common(kept)
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.binary()), pa.array([n for _, n in top], pa.int64())], ["word", "n"])

    top = (docs.select("text").mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "word").limit(most))
    return [bytes(r.word) for r in top.collect()]


def bucket_totals(docs: DataFrame, head) -> np.ndarray:
    """How many features of all texts fall into each bucket. ``head`` is a broadcast :class:`Head`."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for words, sizes in _groups(batch.column(0)):
                _, after = _inside(sizes)
                for size, found in enumerate(head.value.features(words)):
                    totals += np.bincount(found[after[:len(found)] >= size], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(totals)], ["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for r in docs.select("text").mapInArrow(summed, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the source."""
    s_all, t_all = float(source.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((float(t) + 1) * s_all / ((float(s) + 1) * t_all))) for s, t in zip(source, target)], np.int64)


def ranked(rows: DataFrame, where: str, stores: Stores) -> DataFrame:
    """``rows`` with ``rank``: 1, 2, 3 ... by falling ``score``, then ``doc_id``, among those that fulfil ``where``.

    Rows are dealt out in ranges of that order, so no task ranks more than its range.
    """
    order = [F.desc("score"), F.asc("doc_id")]
    dealt = stores.keep(rows.withColumn("in", F.coalesce(F.expr(where), F.lit(False))).repartitionByRange(*order)
                        .withColumn("range", F.spark_partition_id()))
    # One row per range, that is per task.
    before = (dealt.groupBy("range").agg(F.count(F.when(F.col("in"), 1)).alias("own"))
              .withColumn("before", F.sum("own").over(Window.orderBy("range")) - F.col("own")).drop("own"))
    place = F.row_number().over(Window.partitionBy("range", "in").orderBy(*order))
    return (dealt.join(F.broadcast(before), "range").withColumn("rank", F.when(F.col("in"), F.col("before") + place))
            .drop("range", "in", "before"))


def resampled(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    ``percent`` of the documents with at least ``least_words`` words are drawn and
    ranked; the others have a NULL ``rank``. Only ``text`` of ``target`` is
    used. NULL and empty texts have no features and weight 0; a NULL id counts as
    an empty one. Repeated rows count again, share a score and take ranks of their
    own. The noise depends on ``seed`` and the id alone, so reruns agree.
    """
    spark = docs.sparkSession
    stores = Stores(spark, "resampling")
    head = spark.sparkContext.broadcast(Head(frequent_words(docs)))
    gain = spark.sparkContext.broadcast(gains(bucket_totals(docs, head), bucket_totals(target, head)))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for words, sizes in _groups(batch.column(1)):
                owner, after = _inside(sizes)
                total = np.zeros(len(sizes))
                for size, found in enumerate(head.value.features(words)):
                    whole = after[:len(found)] >= size
                    # Sums stay far below 2**53, so doubles hold them exactly.
                    total += np.bincount(owner[:len(found)][whole], gain.value[found[whole]], len(sizes))
                weights.append(total.astype(np.int64))
                counts.append(sizes)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(counts)), pa.array(np.concatenate(weights))],
                                             ["doc_id", "n_words", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    n = F.col("n_words")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h = F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))
    scored = stores.keep(docs.select("doc_id", "text").mapInArrow(weighed, f"doc_id {kind}, n_words long, weight long").select(
        "doc_id", (n + F.greatest(n - 1, F.lit(0)) + F.greatest(n - 2, F.lit(0))).alias("n_features"), "weight",
        (F.col("weight") + noise).alias("score"), "n_words"))
    drawn = percent * scored.where(n >= least_words).count() // 100
    return ranked(scored, f"n_words >= {least_words}", stores).select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
