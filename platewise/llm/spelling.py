"""Groups spelling variants: words that differ by one letter, under the most frequent of them.

Two words are near if one letter inserted, deleted or replaced turns one into
the other. To find the near words of a word in a vocabulary, the vocabulary is
held as bit sets: for each position and letter, the set of words with that
letter there. Reading a word letter by letter, three sets are carried along, 64
vocabulary words to an operation: those that agree so far, those with one letter
replaced, and those with one letter more, whose letters are compared one
position further on.

One error leaves the first or the last half of the shorter word intact, so only
words that share such a half are compared. Spark deals the vocabulary out by
halves; a half that very many words share is split, its words being looked up in
each of the parts. Lookups return totals per word, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.stores import Stores

RUN = r"[a-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LOOKED_UP = 256  # words in one pass over the bit sets


def vocabulary(docs: DataFrame, least_length: int = 5, least_count: int = 3, typo_every: int | None = 97) -> DataFrame:
    """``word`` and its number of occurrences ``n`` over all texts.

    With ``typo_every``, one in so many different words of a document (by a hash
    of document id and word) is read with one letter missing: known errors to
    judge the grouping by.
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(F.translate("text", CAPITALS, SMALL), F.lit(RUN), F.lit(0))).alias("word"))
    runs = runs.where(F.char_length("word") >= least_length)
    if typo_every:
        h = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), "word").cast("binary"))
        at = (h % F.char_length("word")).cast("int")
        short = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.char_length("word")))
        runs = runs.select(F.when(h % typo_every == 0, short).otherwise(F.col("word")).alias("word")).where(F.char_length("word") >= least_length)
    return runs.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _letters(words: list[str], width: int) -> np.ndarray:
    """Code points of words, a row each, filled with zeros."""
    return np.array(words, f"<U{width}").view("<u4").reshape(len(words), width)


class PositionIndex:
    """For each position and letter, the set of words that have it there."""

    def __init__(self, letters: np.ndarray):
        self.alphabet = np.unique(letters)
        self.sets = np.zeros((letters.shape[1], len(self.alphabet) + 1, -(-len(letters) // 64) * 8), np.uint8)
        for position, column in enumerate(letters.T):
            packed = np.packbits(column == self.alphabet[:, None], axis=1, bitorder="little")
            self.sets[position, :-1, :packed.shape[1]] = packed
        self.sets = self.sets.view("<u8")
        self.lengths = (letters != 0).sum(1)

    def of_length(self, length: int) -> np.ndarray:
        own = np.packbits(self.lengths == length, bitorder="little")
        return np.pad(own, (0, self.sets.shape[2] * 8 - len(own))).view("<u8")

    def near(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row of ``words``, indexed word) one error apart. ``words`` all fill their row; indexed
        words are as long or one letter longer."""
        size = words.shape[1]
        place = np.searchsorted(self.alphabet, words)
        known = self.alphabet[np.minimum(place, len(self.alphabet) - 1)] == words
        place[~known] = len(self.alphabet)  # no indexed word has this letter
        same = np.full((len(words), self.sets.shape[2]), ~np.uint64(0))
        replaced, longer = np.zeros_like(same), np.zeros_like(same)
        for i in range(size):
            here, further = self.sets[i][place[:, i]], self.sets[i + 1][place[:, i]]
            longer = (longer | same) & further
            replaced = (replaced & here) | (same & ~here)
            same &= here
        found = (replaced & self.of_length(size)) | ((longer | same) & self.of_length(size + 1))
        row, block = np.nonzero(found)
        hit, bit = np.nonzero(found[row, block][:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1))
        return row[hit], block[hit] * 64 + bit


def _near_totals(group: pa.Table) -> pa.Table:
    """Near words within one group: per word their number and the most frequent of them."""
    size, last_half = group["size"][0].as_py(), group["last_half"][0].as_py()
    words, n = np.array(group["word"].to_pylist(), object), group["n"].to_numpy()
    letters = _letters(list(words), size + 1)
    indexed, asked = np.flatnonzero(group["indexed"]), np.flatnonzero(letters[:, size] == 0)
    pairs = []
    if len(indexed) and len(asked):
        index = PositionIndex(letters[indexed])
        for part in np.array_split(asked, -(-len(asked) // LOOKED_UP)):
            row, found = index.near(letters[part, :size])
            pairs.append((part[row], indexed[found]))
    a, b = (np.concatenate([p[i] for p in pairs]) if pairs else np.empty(0, int) for i in (0, 1))
    # A group holds several halves; and what shares its first half is found there, not by its last half too.
    first = (letters[a, :size // 2] == letters[b, :size // 2]).all(1)
    longer = (letters[b, size] != 0).astype(int)
    ends = np.arange(size // 2, size)
    last = (letters[a][:, ends] == letters[b[:, None], ends + longer[:, None]]).all(1)
    keep = last & ~first if last_half else first
    a, b, longer = a[keep], b[keep], longer[keep].astype(bool)
    # Words of one length find each other; a longer one is only found.
    word, near = np.concatenate([a, b[longer]]), np.concatenate([b, a[longer]])
    order = np.empty(len(words), int)
    order[np.argsort(words)] = np.arange(len(words))
    rank = np.lexsort((order[near], -n[near], word))
    word, near = word[rank], near[rank]
    word, start, count = np.unique(word, return_index=True, return_counts=True)
    return pa.table({"word": pa.array(words[word], pa.string()), "n_near": pa.array(count, pa.int64()),
                     "near": pa.array(words[near[start]], pa.string()), "near_n": pa.array(n[near[start]], pa.int64())})


def near_words(words: DataFrame, stores: Stores, together: int = 4096, most: int = 16_384) -> DataFrame:
    """For each of ``words(word, n)`` that has near words: ``n_near`` and the most frequent one, ``near`` and
    ``near_n`` (ties: the first in code-point order).

    Halves are compared in groups of about ``together`` words; one that more than
    ``most`` words share is split.
    """
    length = F.char_length("word")

    def half(size: Column, last: int) -> Column:
        first = F.floor(size / 2).cast("int")
        return F.right("word", size - first) if last else F.left("word", first)

    # A word is compared with words of its length, and once as the longer one.
    sizes = words.select("*", F.explode(F.array(length, length - 1)).alias("size")).where("size > 0")
    halves = stores.keep(sizes.select("word", "n", "size", F.explode(F.array(*[
        F.struct(F.lit(bool(i)).alias("last_half"), half(F.col("size"), i).alias("half")) for i in (0, 1)])).alias("h"))
        .select("word", "n", "size", "h.*"))
    key = ["size", "last_half", "half"]
    crowded = halves.groupBy(*key).count().where(F.col("count") > most).withColumn("parts", F.ceil(F.col("count") / most).cast("int"))
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("word"), parts)
    dealt = (halves.join(crowded.drop("count"), key, "left")
             .select("word", "n", "size", "last_half", "half", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
             .withColumn("indexed", F.col("own") == F.col("part")).where(F.col("indexed") | (F.char_length("word") == F.col("size"))))
    groups = max(1, words.count() // together)
    found = (dealt.withColumn("group", F.pmod(F.xxhash64("half", "part"), F.lit(groups)))
             .groupBy("size", "last_half", "part", "group").applyInArrow(_near_totals, "word string, n_near long, near string, near_n long"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", "best.near", (-F.col("best.less")).alias("near_n")))


def roots(forms: DataFrame, stores: Stores) -> DataFrame:
    """Follow ``forms(word, form)`` from each word to the last form.

    Each round doubles the steps taken; as forms at least double in frequency, a few rounds do.
    """
    now = stores.keep(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        now = stores.keep(now.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if now.where("moved").isEmpty():
            return now.select("word", "root")
        now = now.select("word", "root")


def spelling_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, times: int = 2, typo_every: int | None = 97) -> DataFrame:
    """Every word with its more frequent spelling.

    Words are runs of Latin letters of at least ``least_length`` letters and
    ``least_count`` occurrences; only A-Z are lower-cased. ``form`` is the most
    frequent near word (ties: first in code-point order) if it occurs at least ``times``
    as often as the word, else NULL; ``root`` is the end of the chain of forms.
    NULL and empty texts have no words; repeated rows count again; a NULL id
    counts as an empty one. An empty table has no words.
    """
    stores = Stores(docs.sparkSession, "spelling")
    words = stores.keep(vocabulary(docs, least_length, least_count, typo_every))
    known = words.join(near_words(words, stores), "word", "left")
    form = F.when(F.col("near_n") >= times * F.col("n"), F.col("near"))
    named = stores.keep(known.select("word", form.alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
                                     F.when(form.isNotNull(), F.col("near_n")).alias("form_n")))
    return (named.join(roots(named.where("form IS NOT NULL"), stores), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
