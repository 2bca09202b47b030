"""Tables that a job writes once and reads several times.

They lie in the shared folder named by ``spark.checkpoint.dir``, so a lost
executor costs a re-read, never a recomputation of what stands before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from platewise.session import work_dir
from platewise.sources import files


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Stores:
    """Intermediate tables of one job, each in a folder of its own."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = f"{work_dir(spark)}/platewise/{label}-{uuid.uuid4().hex}"
        self._made: list[str] = []
        self._read: list[DataFrame] = []

    def keep(self, df: DataFrame, codec: str = "zstd") -> DataFrame:
        """Write ``df`` as Parquet and return it as read back."""
        path = f"{self.root}/{len(self._made)}"
        df.write.option("compression", codec).parquet(path)
        self._made.append(path)
        self._read.append(self.spark.read.parquet(path))
        return self._read[-1]

    def keep_only(self, *needed: DataFrame) -> None:
        """Remove this job's tables except those that ``keep`` returned as ``needed``."""
        self.drop_all_but(*[i for i, df in enumerate(self._read) if any(df is n for n in needed)])

    def drop_all_but(self, *last: int) -> None:
        """Remove this job's tables except the numbered ones (-1 is the newest)."""
        spare = {self._made[i] for i in last}
        for path in self._made:
            if path not in spare:
                files.delete_own(self.spark, path)
