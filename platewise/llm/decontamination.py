"""Finds passages of benchmark questions and answers inside documents.

Texts are compared as words: runs of ASCII letters and digits and of any
characters beyond ASCII, with capitals lowered. Every run of ``window`` words
of a benchmark item is a pattern of one Aho-Corasick automaton, so a document
is read once however many items there are. Matches come back as word numbers
and as character offsets into the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.stores import Stores

ORIGINAL_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# For each byte of UTF-8: itself, its small letter, or a space between words.
BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

PASSAGES = "array<struct<first_word:bigint,last_word:bigint,start:bigint,end:bigint>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(BYTES).split()


def patterns(items: list[tuple[str | None, str | None]], window: int) -> dict[str, tuple[int, list[str]]]:
    """Each word window as text, with its length in words and the ids of its items."""
    found: dict[str, tuple[int, set[str]]] = defaultdict(lambda: (0, set()))
    for item, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            key = f" {b' '.join(words[i: i + size]).decode()} "
            found[key] = (size, found[key][1] | ({item} if item is not None else set()))
    return {k: (n, sorted(ids)) for k, (n, ids) in found.items()}


def automaton(windows: dict[str, tuple[int, list[str]]]) -> ahocorasick.Automaton:
    built = ahocorasick.Automaton()
    for key, value in windows.items():
        built.add_word(key, value)
    if windows:
        built.make_automaton()
    return built


def scan(text: str | None, found: ahocorasick.Automaton, known: list[dict]) -> tuple[int, list[dict], set[str]]:
    """Number of words, merged passages (with those ``known`` from other items), and items found."""
    words = words_of(text)
    line = f" {b' '.join(words).decode()} "
    matches = list(found.iter(line)) if len(found) and words else []
    if not matches:
        return len(words), known, set()
    spaces = np.flatnonzero(np.frombuffer(line.encode("utf-32-le"), np.uint32) == 32)
    last = np.searchsorted(spaces, [end for end, _ in matches])  # one more than the last word's number
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, last - [size for _, (size, _) in matches], 1)
    np.add.at(change, last, -1)
    for p in known:
        change[p["first_word"]] += 1
        change[p["last_word"] + 1] -= 1
    hit = np.append(np.cumsum(change[:-1]) > 0, False)
    edges = np.flatnonzero(np.diff(np.append(False, hit)))
    spans = [m.span() for m in ORIGINAL_WORD.finditer(text)]
    passages = [{"first_word": int(a), "last_word": int(b) - 1, "start": spans[a][0], "end": spans[b - 1][1]}
                for a, b in zip(edges[::2], edges[1::2])]
    return len(words), passages, {i for _, (_, ids) in matches for i in ids}


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, most_chars: int = 1_000_000) -> DataFrame:
    """Scan ``docs(text, ...)`` for passages of ``items(item_id, text)``.

    Returns one row per row of ``docs``: its columns packed in ``doc`` (so no
    name can clash), ``n_words``, ``passages`` (merged, in order) and
    ``items`` (ids as text, sorted). Items of fewer than ``window`` words match
    as a whole; items and texts without words match nothing. Repeated item ids
    count once, and an item without an id marks words but is not listed.

    One automaton holds at most about ``most_chars`` characters of items
    (roughly 60 times as many nodes); a larger benchmark is dealt into several,
    and the documents pass each in turn.
    """
    spark = docs.sparkSession
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("n")).first().n
    parts = max(1, ceil(size / most_chars))
    stores = Stores(spark, "decontamination")
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), F.lit(0).cast("bigint").alias("n_words"),
                         F.array().cast(PASSAGES).alias("passages"), F.array().cast("array<string>").alias("items"))
    schema = packed.schema
    numbered = items.select(F.col("item_id").cast("string"), "text")
    place = docs.columns.index("text")
    for part in range(parts):
        rows = numbered.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        shared = spark.sparkContext.broadcast([(r.item_id, r.text) for r in rows])

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            built = automaton(patterns(shared.value, window))
            for batch in batches:
                doc, _, known, items = batch.columns
                found = [scan(t.as_py(), built, k) for t, k in zip(doc.field(place), known.to_pylist())]
                listed = [sorted(new | set(old)) for (_, _, new), old in zip(found, items.to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [doc, pa.array([n for n, _, _ in found], pa.int64()), pa.array([p for _, p, _ in found], known.type),
                     pa.array(listed, items.type)], batch.schema.names)

        packed = packed.mapInArrow(run, schema)
        if part < parts - 1:
            packed = stores.keep(packed)
    return packed


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Counts per document: words, words inside any passage, items found (and
    the SHA-256 of their ids, sorted as text and comma-joined), ``contaminated``."""
    found = find_passages(docs.select("doc_id", "text"), items, window)
    n_hit = F.aggregate("passages", F.lit(0).cast("bigint"),
                        lambda n, p: n + p.last_word - p.first_word + 1)
    return found.select("doc.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def without_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` in which no passage of a benchmark item occurs."""
    return find_passages(docs, items, window).where(F.size("passages") == 0).select("doc.*")
