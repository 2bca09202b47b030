"""The inspections and violations feeds as Spark sources.

Three ways in:

* :func:`read_feed_pages` reads pages already landed as JSON arrays of flat
  records, with the fixed all-text schema of the feed kind;
* :func:`page_records` reads a table of stored replies, pull by pull;
* :func:`feed_source` builds a Python data source that reads the live feed
  for a date range: one input partition per day, each paging through that
  day's records with an injected ``fetch`` function (which holds any URL,
  key or HTTP client). A reply other than 200 fails the read with a clear
  error, and an unknown feed kind is refused before any request.

A record lacking a declared field gets NULL; values are kept as delivered
text, so typing stays in one place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from platewise.functions.json import parse_whole
from platewise.sources import schemas as S

# Declared fields per feed kind.
FEED_KINDS = {"inspections": S.FEED_FIELDS, "violations": S.VIOLATION_FEED_FIELDS}
PAGE_SIZE = 1000

# fetch(kind, day, offset, limit) -> (http_status, list of record dicts)
Fetch = Callable[[str, dt.date, int, int], tuple[int, list[dict]]]


class FeedError(RuntimeError):
    """The feed could not be read: unknown kind or an unsuccessful reply."""


def feed_fields(kind: str) -> list[str]:
    if kind not in FEED_KINDS:
        raise FeedError(f"unknown feed kind {kind!r}; expected one of {sorted(FEED_KINDS)}")
    return FEED_KINDS[kind]


def read_feed_pages(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Landed feed pages (files holding JSON arrays of records) as all-text rows."""
    return (spark.read.schema(S.text_schema(feed_fields(kind)))
            .option("multiLine", True).json(path))


def page_records(pages: DataFrame, kind: str) -> DataFrame:
    """Records of stored feed replies (``pull_id, pulled_at, body``), as a landed feed table.

    A body is a JSON array of flat objects. Fields an object leaves out are NULL, unknown
    ones are ignored, an empty array has no records. An unreadable body gives one
    record with an impossible date, which fails its pull as any bad value does.
    """
    fields = feed_fields(kind)
    schema = T.ArrayType(S.text_schema(fields))
    readable = F.coalesce(F.schema_of_variant(parse_whole("body")).startswith("ARRAY"), F.lit(False))
    unreadable = F.array(F.struct(*[F.lit("unreadable page" if f == "date" else None).cast("string").alias(f) for f in fields]))
    return (pages.select("pull_id", "pulled_at", F.explode(F.when(readable, F.from_json("body", schema)).otherwise(unreadable)).alias("r"))
            .select("pull_id", "pulled_at", "r.*"))


class _Day(InputPartition):
    def __init__(self, day: str):
        super().__init__(day)
        self.day = day


class _FeedReader(DataSourceReader):
    def __init__(self, options: dict, fetch: Fetch):
        self.kind = options.get("kind", "")
        self.fields = feed_fields(self.kind)
        self.start = dt.date.fromisoformat(options["start"])
        self.end = dt.date.fromisoformat(options["end"])
        self.page_size = int(options.get("page_size", PAGE_SIZE))
        self.fetch = fetch

    def partitions(self) -> list[InputPartition]:
        days = (self.end - self.start).days + 1
        return [_Day((self.start + dt.timedelta(days=i)).isoformat()) for i in range(days)]

    def read(self, partition: _Day) -> Iterator[tuple]:
        day = dt.date.fromisoformat(partition.day)
        offset = 0
        while True:
            status, records = self.fetch(self.kind, day, offset, self.page_size)
            if status != 200:
                raise FeedError(f"{self.kind} feed for {day}: HTTP {status} at offset {offset}")
            for rec in records:
                yield tuple(None if rec.get(f) is None else str(rec.get(f)) for f in self.fields)
            if not records:  # a server may give fewer records than asked, so a short page is not the end
                return
            offset += len(records)


def feed_source(fetch: Fetch, name: str = "inspection_feed_api") -> type[DataSource]:
    """A data source class reading the live feed through ``fetch``.

    Register it with ``spark.dataSource.register(cls)`` and read with
    ``spark.read.format(name).option("kind", "inspections")
    .option("start", "2024-01-01").option("end", "2024-01-23").load()``.
    """
    class FeedSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self):
            return S.text_schema(feed_fields(self.options.get("kind", "")))

        def reader(self, schema) -> DataSourceReader:
            return _FeedReader(self.options, fetch)

    return FeedSource


def read_feed(spark: SparkSession, fetch: Fetch, kind: str, start: dt.date,
              end: dt.date, page_size: int = PAGE_SIZE) -> DataFrame:
    """The feed of ``kind`` for the days ``start``..``end`` (both included)."""
    feed_fields(kind)
    source = feed_source(fetch)
    spark.dataSource.register(source)
    return (spark.read.format(source.name()).option("kind", kind)
            .option("start", start.isoformat()).option("end", end.isoformat())
            .option("page_size", str(page_size)).load())


def as_pull(records: DataFrame, pull_id: int, pulled_at: dt.datetime) -> DataFrame:
    """Stamp freshly read feed records as one landed pull (``pull_id``, ``pulled_at`` first)."""
    from platewise.functions.typing import timestamp_literal
    return records.select(F.lit(pull_id).cast("long").alias("pull_id"),
                          timestamp_literal(pulled_at).alias("pulled_at"), "*")
