"""From raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

Each stage is a function of ``(spark, docs, folder)``; its result is written as
Parquet and read again as the next one's documents, so a stage can be rerun
from what stands before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.llm import decontamination, mixing, queries, quality_rules, simhash
from platewise.llm.stores import Stores, table


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents the quality rules keep."""
    return quality_rules.without_rejected(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the folder's benchmark."""
    return decontamination.without_contaminated(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the documents, and their index."""
    return queries.tokenized(spark, docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token files", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns the token index."""
    docs = table(spark, folder, "documents")
    stores = Stores(spark, "corpus")
    for _, stage in STAGES:
        docs = stores.keep(stage(spark, docs, folder))
    stores.drop_all_but(-1)
    return docs
