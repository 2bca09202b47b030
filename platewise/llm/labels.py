"""Samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """A fold number that depends on the id alone."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def labelled_sample(inputs: DataFrame, labels: DataFrame, label: str, most_rows: int) -> DataFrame:
    """Rows of ``inputs(doc_id, ...)`` with their ``label``, about ``most_rows`` at most.

    Above that number each row stays with equal chance, by a hash of its id, so
    a rerun fits on the same rows. NULL labels are left out; an id labelled
    twice counts once for each different label.
    """
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label")).distinct()
    n = known.count()
    if n > most_rows:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(10**6)) < F.lit(int(10**6 * most_rows / n)))
    return inputs.join(F.broadcast(known), "doc_id")  # bounded above
