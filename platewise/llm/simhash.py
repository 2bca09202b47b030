"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set if more than half of the text's word
shingles have it set in their hash. Documents link when their fingerprints
differ in few bits, and a group is everything reachable over links.

Finding the links takes three steps, none of which compares all pairs:

1. Equal fingerprints collapse to one row, so exact copies cost nothing more.
2. Fingerprints that differ in at most ``r`` of 64 bits agree on at least
   ``k - r`` of any ``k`` blocks of bits. Each choice of ``k - r`` blocks is a
   bucket key; groups too large for one task are keyed again by their
   remaining bits until they fit, which keeps the search exact.
3. Inside a bucket a table of distances to reference fingerprints (pivots)
   discards pairs: two fingerprints differ in at least as many bits as any
   pivot tells them apart. Survivors are compared bit by bit, and the bucket
   returns only the links of a spanning forest, at most one per member.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.components import connected_components
from platewise.llm.stores import Stores

SEED = 42
# Reference fingerprints, drawn once from a fixed seed.
PIVOTS = np.random.default_rng(64).integers(0, 2**64, 24, dtype=np.uint64)
LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of one text; zero when it has no words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    joined = b" ".join(words)
    if len(words) <= shingle:
        hashes = np.array([xxhash.xxh64_intdigest(joined, SEED)], np.uint64)
    else:
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = [0, *(ends[: n - 1] + 1).tolist()]
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle - 1:].tolist())),
                             np.uint64, n)
    # Bit counts of eight bytes side by side; 255 hashes fill a byte at most.
    ones = np.zeros((8, 8), np.int64)
    starts = np.arange(0, n, 255)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & LANES, starts)
        ones[bit] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    bits = (2 * ones > n).T.reshape(-1)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, carry: list[str] | None = None) -> DataFrame:
    """Each row of ``docs(text, ...)`` packed in ``doc`` (or only the columns
    named in ``carry``) with its fingerprint as a signed long (``bits``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc", "bits"])

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns if c in (carry or docs.columns)]).alias("doc"), "text")
    return rows.mapInArrow(run, rows.select("doc", F.lit(0).cast("bigint").alias("bits")).schema)


def _block_masks(mask: int, blocks: int, distance: int) -> list[int]:
    """Masks of ``blocks - distance`` blocks each, over the bits of ``mask``."""
    places = [i for i in range(64) if mask >> i & 1]
    parts = [sum(1 << i for i in part) for part in np.array_split(places, blocks) for part in [part.tolist()]]
    return [sum(chosen) for chosen in combinations(parts, blocks - distance)]


def _signed(x: int) -> int:
    return x - 2**64 if x >= 2**63 else x


def _survivors(table: np.ndarray, bits: np.ndarray, i: np.ndarray, j: np.ndarray, distance: int) -> np.ndarray:
    """Which of the pairs ``(i, j)`` differ in at most ``distance`` bits. Each
    row of ``table`` has one pivot's distances; a pair that any pivot sets
    further apart than ``distance`` needs no look at its bits."""
    left = np.arange(len(i))
    for row in table:
        if not len(left):
            break
        left = left[np.abs(row[i[left]] - row[j[left]]) <= distance]
    return left[np.bitwise_count(bits[i[left]] ^ bits[j[left]]) <= distance]


def _forest(bits: np.ndarray, distance: int) -> np.ndarray:
    """Links of a spanning forest over one large bucket of fingerprints."""
    table = np.bitwise_count(PIVOTS[:, None] ^ bits[None, :]).astype(np.int8)
    group, links = np.arange(len(bits)), []
    for i in range(len(bits) - 1):
        # Later members that are not connected to this one yet.
        near = np.flatnonzero(group[i + 1:] != group[i]) + i + 1
        near = near[_survivors(table, bits, np.full(len(near), i), near, distance)]
        for j in near:
            if group[j] != group[i]:
                links.append((bits[i], bits[j]))
                group[group == group[j]] = group[i]
    return np.array(links, np.uint64).reshape(-1, 2)


def _bucket_links(start: np.ndarray, bits: np.ndarray, distance: int, small: int = 48) -> np.ndarray:
    """Links inside buckets that lie one after another, beginning at ``start``."""
    size = np.diff(np.append(start, len(bits)))
    links = [_forest(bits[a: a + n], distance) for a, n in zip(start[size > small], size[size > small])]
    table = np.bitwise_count(PIVOTS[:, None] ^ bits[None, :]).astype(np.int8)
    rest = np.repeat(np.where(size > small, 0, size), size) - (np.arange(len(bits)) - np.repeat(start, size))
    for step in range(1, small):
        i = np.flatnonzero(rest > step)
        if not len(i):
            break
        i = i[_survivors(table, bits, i, i + step, distance)]
        links.append(np.stack([bits[i], bits[i + step]], axis=1))
    return np.concatenate(links) if links else np.empty((0, 2), np.uint64)


def near_links(distinct: DataFrame, distance: int, stores: Stores, most: int = 4096) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``distance`` bits.

    ``distinct`` has one column, ``bits``. Buckets hold at most ``most`` rows.
    """
    n = distinct.count()
    # More blocks give longer keys: enough that random fingerprints rarely share one.
    blocks = next((b for b in range(distance + 2, 2 * distance + 3)
                   if 64 * (b - distance) // b >= np.log2(max(n, 2)) - 3), 2 * distance + 2)
    whole = 2**64 - 1
    masked = [(_signed(m), m) for m in _block_masks(whole, blocks, distance)]

    def keyed(df: DataFrame, masks: Column) -> DataFrame:
        return df.select("bits", F.explode(masks).alias("mask")).select(
            "bits", "mask", F.col("bits").bitwiseAND(F.col("mask")).alias("part"))

    def linked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in chain(frames, [None]):
            last = frame is None
            frame = held if last else frame if held is None else pd.concat([held, frame])
            if frame is None or not len(frame):
                continue
            keys = frame[["mask", "part"]].to_numpy()
            start = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
            end = len(frame) if last else start[-1]  # the last bucket may go on in the next batch
            held = frame.iloc[end:]
            links = _bucket_links(start[start < end], frame["bits"].to_numpy()[:end].view(np.uint64), distance)
            yield pd.DataFrame(links.view(np.int64), columns=["a", "b"])

    rows = keyed(distinct, F.array(*[F.lit(s) for s, _ in masked]))
    found = None
    while True:
        large = stores.keep(rows.groupBy("mask", "part").agg(F.count("*").alias("size"))
                            # Twelve free bits leave 4,096 fingerprints at most.
                            .where((F.col("size") > most) & (F.bit_count("mask") < 52)))
        masks = {r.mask for r in large.select("mask").distinct().collect()}  # a few block choices, not rows
        fitting = rows.join(large, ["mask", "part"], "left_anti") if masks else rows
        links = (fitting.repartition("mask", "part").sortWithinPartitions("mask", "part")
                 .mapInPandas(linked, "a bigint, b bigint"))
        found = links if found is None else found.unionByName(links)
        if not masks:
            return found
        finer = []
        for mask in sorted(masks):
            left = whole & ~(mask & whole)
            pieces = min(distance + 2, bin(left).count("1"))
            finer.append((mask, [_signed(mask & whole | m) for m in _block_masks(left, pieces, distance)]))
        choose = F.create_map(*[x for mask, ms in finer for x in (F.lit(mask), F.array(*map(F.lit, ms)))])
        rows = stores.keep(keyed(rows.join(large, ["mask", "part"], "left_semi"), choose[F.col("mask")]).distinct())


def _with_groups(rows: DataFrame, groups: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` joined with ``groups(key, n, ...)``. Groups that hold over a ten-thousandth
    of the ``total``, at most 10,000, are broadcast, so no task receives one whole."""
    large, small = (groups.where(c).drop("n") for c in (F.col("n") * 10_000 > total, F.col("n") * 10_000 <= total))
    rest = rows.join(F.broadcast(large.select(key)), key, "left_anti")
    return rows.join(F.broadcast(large), key).unionByName(rest.join(small, key))


def _grouped(docs: DataFrame, shingle: int, distance: int, carry: list[str] | None) -> tuple[DataFrame, DataFrame, int]:
    """The fingerprinted rows, numbered; the group of each fingerprint as ``bits, n,
    component_id, keeper`` (its rows, and the row that stands for the group); the number of rows."""
    stores = Stores(docs.sparkSession, "simhash")
    marked = stores.keep(fingerprints(docs, shingle, carry).withColumn("row", F.monotonically_increasing_id()))
    first = F.min(F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", "row"))
    distinct = stores.keep(marked.groupBy("bits").agg(first.alias("first"), F.count("*").alias("rows")))
    links = stores.keep(near_links(distinct.select("bits"), distance, stores))
    groups = connected_components(links, stores)
    placed = stores.keep(distinct.join(groups.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "rows", "first", F.coalesce("component", "bits").alias("component")))
    named = stores.keep(placed.groupBy("component").agg(F.min("first").alias("keeper"), F.count("*").alias("n")))
    groups = stores.keep(_with_groups(placed, named, "component", placed.count()).select(
        "bits", F.col("rows").alias("n"), F.col("keeper.doc_id").alias("component_id"), F.col("keeper.row").alias("keeper")))
    stores.keep_only(marked, groups)
    return marked, groups, marked.count()


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` reachable over links of ``distance`` bits or fewer.

    One row per row of ``docs``. Texts without words (NULL, empty or blank)
    share fingerprint zero and link like any other. Repeated ids give repeated
    rows; a NULL id names a group only where no member has an id. An empty
    table gives an empty result.
    """
    marked, groups, total = _grouped(docs, shingle, distance, ["doc_id"])
    return _with_groups(marked, groups, "bits", total).select(
        "doc.doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, the one with the smallest ``doc_id``."""
    marked, groups, total = _grouped(docs, shingle, distance, None)
    spare = _with_groups(marked.select("bits", "row"), groups, "bits", total).where("row <> keeper").select("row")
    return marked.join(spare, "row", "left_anti").select("doc.*")
