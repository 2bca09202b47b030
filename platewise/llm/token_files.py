"""Token ids of a corpus as compressed blocks that decode in parallel.

A folder of token files holds two Parquet tables, so any store Spark writes to
will do, and a retried task leaves no half-written file:

* ``frequencies(id, frequency)``: how often each id occurs in the corpus,
  scaled to a sum of 2**20. One table serves all blocks.
* ``blocks``: documents in ascending ``doc_id`` order. ``part`` and ``block``
  give the order, ``first`` the ids of the part before the block, ``doc_ids``
  and ``lengths`` the documents, and ``data`` their ids in one rANS stream
  (range asymmetric numeral system).

A block deals its ids to interleaved lanes, each with a 64-bit state, so that
numpy codes a whole row of ids at once. ``data`` keeps the states at regular
checkpoints, from which decoding can start, and a checksum.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.llm.stores import Stores
from platewise.llm.subwords import shared_encoder

SCALE = 20                       # frequencies sum to 2**SCALE
FLOOR = np.uint64(2**31)         # states stay in [2**31, 2**63)
WORD, MASK = np.uint64(32), np.uint64(2**SCALE - 1)
LANES, CHECKPOINT = 2048, 256    # lanes of a full block; rows between checkpoints
BLOCK_IDS = 2**20                # ids after which a block is closed (documents stay whole)
HEADER = struct.Struct("<4sIQIIQ")  # mark, checksum, ids, lanes, checkpoints, 32-bit words
MARK = b"RANS"

BLOCKS = ("part int, block int, first bigint, n_ids bigint, doc_ids array<bigint>, "
          "lengths array<bigint>, data binary")


def scaled(counts: dict[int, int]) -> dict[int, int]:
    """``counts`` scaled to a sum of exactly 2**SCALE, each at least 1."""
    total, room = sum(counts.values()), 2**SCALE - len(counts)
    if room < 0:
        raise ValueError(f"{len(counts)} different ids do not fit a table of 2**{SCALE}")
    found = {i: 1 + room * n // total for i, n in counts.items()}
    if found:
        found[max(found, key=lambda i: (found[i], -i))] += 2**SCALE - sum(found.values())
    return found


class Coder:
    """Encodes and decodes blocks with one frequency table."""

    def __init__(self, frequencies: dict[int, int]):
        size = max(frequencies, default=0) + 1
        self.frequency = np.zeros(size, np.uint64)
        self.frequency[list(frequencies)] = list(frequencies.values())
        self.start = np.cumsum(self.frequency) - self.frequency
        self.symbol = np.repeat(np.arange(size, dtype=np.uint32), self.frequency.astype(np.int64))

    def encode(self, ids: np.ndarray) -> bytes:
        lanes = int(np.clip(len(ids) // CHECKPOINT, 1, LANES))
        rows = -(-len(ids) // lanes)
        x = np.full(lanes, FLOOR)
        words, states = [], []
        for row in range(rows - 1, -1, -1):
            part = ids[row * lanes: (row + 1) * lanes]
            frequency, now = self.frequency[part], x[: len(part)]
            full = now >= frequency << np.uint64(63 - SCALE)
            words.append((now[full] & np.uint64(2**32 - 1)).astype("<u4"))
            now = np.where(full, now >> WORD, now)
            high, low = np.divmod(now, frequency)
            x[: len(part)] = (high << np.uint64(SCALE)) + low + self.start[part]
            if row % CHECKPOINT == 0:
                states.append((sum(map(len, words)) if row else 0, x.copy()))
        stream = np.concatenate(words[::-1]) if words else np.empty(0, "<u4")
        # From the front of the stream: words before each checkpoint, then its states.
        marks = b"".join(struct.pack("<Q", len(stream) - after if row else 0) + x.astype("<u8").tobytes()
                         for row, (after, x) in enumerate(reversed(states)))
        body = marks + stream.tobytes()
        return HEADER.pack(MARK, zlib.crc32(body), len(ids), lanes, len(states), len(stream)) + body

    def decode(self, data: bytes, checkpoint: int = 0, rows: int | None = None) -> np.ndarray:
        """The ids of a block, or of ``rows`` rows from a checkpoint on."""
        mark, checksum, n, lanes, marks, size = HEADER.unpack_from(data)
        body = memoryview(data)[HEADER.size:]
        if mark != MARK or zlib.crc32(body) != checksum:
            raise ValueError("damaged block of token ids")
        if not n:
            return np.empty(0, np.uint32)
        at = checkpoint * (8 + 8 * lanes)
        place = struct.unpack_from("<Q", body, at)[0]
        x = np.frombuffer(body, "<u8", lanes, at + 8).astype(np.uint64)
        stream = np.frombuffer(body, "<u4", size, marks * (8 + 8 * lanes)).astype(np.uint64)
        first = checkpoint * CHECKPOINT
        last = -(-n // lanes) if rows is None else min(first + rows, -(-n // lanes))
        ids = np.empty(min(last * lanes, n) - first * lanes, np.uint32)
        for row in range(last - first):
            part = ids[row * lanes: (row + 1) * lanes]
            now = x[: len(part)]
            slot = now & MASK
            part[:] = self.symbol[slot]
            now = self.frequency[part] * (now >> np.uint64(SCALE)) + slot - self.start[part]
            low = np.flatnonzero(now < FLOOR)
            now[low] = (now[low] << WORD) | stream[place: place + len(low)]
            place += len(low)
            x[: len(part)] = now
        return ids


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode every text of ``docs(doc_id, text)`` and write the folder ``path``.

    Each document ends with ``end_id``; NULL and empty texts hold nothing else.
    Documents lie in ascending ``doc_id`` order, NULL ids first; rows with the
    same id stay separate documents, in the order of their ids. An empty table
    gives empty tables.
    """
    spark = docs.sparkSession
    stores = Stores(spark, "token-files")
    tokenizer = spark.sparkContext.broadcast(tokenizer_json)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer.value)
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            ids = pa.array([encoder.encode(t.as_py()) + end for t in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), ids, pa.array([np.dtype(encoder.dtype).itemsize] * len(ids), pa.int32())],
                ["doc_id", "ids", "width"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids, width in zip(batch.column(0), batch.column(1)):
                found = np.bincount(np.frombuffer(ids.as_buffer(), f"<u{width.as_py()}"), minlength=len(total))
                found[: len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    ids = stores.keep(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        encoded, "doc_id bigint, ids binary, width int"))
    # One row for each id of the vocabulary at most.
    counts = ids.select("ids", "width").mapInArrow(counted, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    table = scaled({r.id: r.n for r in counts.collect()})
    (spark.createDataFrame(sorted(table.items()), "id bigint, frequency bigint").coalesce(1)
     .write.parquet(f"{path}/frequencies"))
    frequencies = spark.sparkContext.broadcast(table)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = Coder(frequencies.value), TaskContext.get().partitionId()
        names, held, size, block, first = [], [], 0, 0, 0

        def row() -> pa.RecordBatch:
            values = [part, block, first, size, names, [len(x) for x in held], coder.encode(np.concatenate(held))]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(values, kinds)],
                ["part", "block", "first", "n_ids", "doc_ids", "lengths", "data"])

        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        for batch in batches:
            for doc, ids, width in zip(batch.column(0), batch.column(1), batch.column(2)):
                names.append(doc.as_py())
                held.append(np.frombuffer(ids.as_buffer(), f"<u{width.as_py()}"))
                size += len(held[-1])
                if size >= BLOCK_IDS:
                    yield row()
                    names, held, size, block, first = [], [], 0, block + 1, first + size
        if held:
            yield row()

    (ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids").mapInArrow(packed, BLOCKS)
     .write.option("compression", "none").parquet(f"{path}/blocks"))
    stores.drop_all_but()


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Documents of a folder of token files: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers) and, on request, ``ids``."""
    table = {r.id: r.frequency for r in spark.read.parquet(f"{path}/frequencies").collect()}
    frequencies = spark.sparkContext.broadcast(table)
    blocks = spark.read.parquet(f"{path}/blocks")
    fields = "part int, doc_id bigint, place bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies.value)
        for batch in batches:
            for part, first, docs, lengths, data in zip(*(c.to_pylist() for c in batch.columns)):
                ids = coder.decode(data)
                ends = np.cumsum(lengths)
                each = [ids[a: b] for a, b in zip(ends - lengths, ends)]
                columns = [pa.array([part] * len(docs), pa.int32()), pa.array(docs, pa.int64()),
                           pa.array(first + ends - lengths, pa.int64()), pa.array(lengths, pa.int64()),
                           pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in each], pa.int64())]
                if with_ids:
                    columns.append(pa.array(each, pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in fields.split(", ")])

    # One row for each file part.
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", before.alias("before"))
    docs = blocks.select("part", "first", "doc_ids", "lengths", "data").mapInArrow(unpacked, fields)
    return docs.join(parts, "part").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)
