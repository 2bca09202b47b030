"""The operators applied to the tables of a data folder."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from platewise.llm import (chat, decontamination, licenses, mixing, personal_data, quality_model, quality_rules, resampling,
                           simhash, spelling, token_files, toxicity)
from platewise.llm.stores import table
from platewise.session import work_dir
from platewise.sources import files

# Ends a document in token files.
END_ID = 2


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Content of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the training mix takes of every document."""
    return mixing.mix_report(table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    judged = quality_rules.judge(table(spark, folder, "documents"), carry=["doc_id"])
    return judged.select("doc.doc_id", *[c for c in judged.columns if c != "doc"])


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files and lists what reading them back gives."""
    return tokenized(spark, table(spark, folder, "documents"))


def tokenized(spark: SparkSession, docs: DataFrame) -> DataFrame:
    path = f"{work_dir(spark)}/platewise/tokens-{uuid.uuid4().hex}"
    token_files.write_token_files(docs, path, tokenizer_file(), END_ID)
    return token_files.read_token_files(spark, path)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learnt quality score of every document."""
    return quality_model.quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learnt toxicity score of every document."""
    return toxicity.toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def chat_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the side of each participant."""
    return chat.rotated(table(spark, folder, "conversations"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences and licence notices in every document; a table ``licenses`` of the folder replaces the usual list."""
    known = table(spark, folder, "licenses") if files.exists(spark, f"{folder.rstrip('/')}/licenses.parquet") else None
    return licenses.find_licenses(table(spark, folder, "documents"), known)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_report(table(spark, folder, "documents"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words of all documents under their most frequent spelling."""
    return spelling.spelling_variants(table(spark, folder, "documents"))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A ranked sample of the documents that resembles the benchmark texts."""
    return resampling.resampled(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
