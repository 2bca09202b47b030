"""Readers and writers of the landed tables and the keyed tables.

Every landed table is read with its fixed schema, so Parquet column pruning
and filter pushdown apply and a drifting source cannot change a type.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from platewise.sources import schemas as S

# Fixed schema of each landed table, by table name.
LANDED_SCHEMAS = {
    "inspection_feed": S.INSPECTION_FEED_SCHEMA,
    "violation_feed": S.VIOLATION_FEED_SCHEMA,
    "inspection_history": S.INSPECTION_HISTORY_SCHEMA,
    "violation_history": S.VIOLATION_HISTORY_SCHEMA,
    "saved_geocodes": S.SAVED_GEOCODES_SCHEMA,
    "geocoder_replies": S.GEOCODER_REPLIES_SCHEMA,
    "score_requests": S.SCORE_REQUESTS_SCHEMA,
}


# CSV files keep every text as it is. NULL is an empty field and empty text is
# "" in quotes. The reader tells them apart by a mark that stands for an empty
# field while it parses; no text can hold only that control character.
_CSV = {"header": True, "escape": '"', "multiLine": True, "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_CSV_WRITE = _CSV | {"nullValue": "", "emptyValue": '""'}
_CSV_READ = _CSV | {"nullValue": "\x01", "emptyValue": "", "maxCharsPerColumn": -1}


def landed_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table (``<folder>/<name>.parquet``) with its fixed schema.

    The session gets the settings the jobs rely on first (see
    :data:`platewise.session.SESSION_SETTINGS`).
    """
    from platewise.session import apply_settings
    apply_settings(spark)
    return spark.read.schema(LANDED_SCHEMAS[name]).parquet(landed_path(folder, name))


def read_delivery(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the CSV files of one landed table with its fixed schema."""
    return spark.read.schema(LANDED_SCHEMAS[name]).options(**_CSV_READ).csv(path)


def write_delivery(df: DataFrame, path: str, name: str) -> None:
    """Write one landed table as a folder of CSV files with header rows.

    :func:`read_delivery` gives the same rows back.
    """
    df.select(*LANDED_SCHEMAS[name].fieldNames()).write.mode("overwrite").options(**_CSV_WRITE).csv(path)


def read_geocodes_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a geocode snapshot written by :func:`write_geocodes_csv`."""
    return read_delivery(spark, path, "saved_geocodes")


def write_geocodes_csv(df: DataFrame, path: str) -> None:
    """Write a geocode snapshot as a delivery of saved geocodes."""
    write_delivery(df, path, "saved_geocodes")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write (replace) a table folder as Parquet."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def try_read_table(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read a table folder, or return None when it does not exist yet."""
    try:
        return read_table(spark, path, schema)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


class _Scratch(threading.local):
    """Scratch folders written by :func:`materialize` in this thread, oldest
    first, so that jobs in parallel threads leave each other's alone."""

    def __init__(self):
        self.paths: list[str] = []


_SCRATCH = _Scratch()


def materialize(df: DataFrame, spark: SparkSession, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared work folder and read it back.

    Cuts the lineage like a checkpoint, but computes the plan only once. The
    folder is recorded so :func:`drop_scratch` can remove it once the result
    built on it has been written.
    """
    import uuid

    from platewise.session import work_dir
    path = f"{work_dir(spark)}/platewise/scratch/{label}-{uuid.uuid4().hex}"
    write_table(df, path)
    _SCRATCH.paths.append(path)
    return spark.read.parquet(path)


def scratch_mark() -> int:
    """Position in the scratch record; pass it to :func:`drop_scratch` later."""
    return len(_SCRATCH.paths)


def drop_scratch(spark: SparkSession, mark: int) -> None:
    """Remove the scratch folders this thread made since ``mark``."""
    from platewise.sources import files
    for path in _SCRATCH.paths[mark:]:
        files.delete_own(spark, path)
    del _SCRATCH.paths[mark:]


def _bucketed_name(path: str) -> str:
    import hashlib
    return "platewise_" + hashlib.sha256(path.encode()).hexdigest()[:16]


def write_bucketed(df: DataFrame, path: str, key: list[str], buckets: int) -> None:
    """Write a keyed table hash-bucketed (and sorted) on ``key`` at ``path``.

    Joins and aggregations on ``key`` then read the table already
    partitioned, so only the other side is shuffled. The table is registered
    in the session catalog under a name derived from the path. Rows are dealt by
    bucket first, so each bucket is one file.
    """
    spark = df.sparkSession
    name = _bucketed_name(path)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    (df.repartition(buckets, *key).write.mode("overwrite").bucketBy(buckets, *key).sortBy(*key)
       .option("path", path).format("parquet").saveAsTable(name))


def read_bucketed(spark: SparkSession, path: str, key: list[str], buckets: int,
                  schema) -> DataFrame:
    """Read a table written by :func:`write_bucketed`, registering it when this
    session has not seen it (for example after a restart)."""
    name = _bucketed_name(path)
    if not spark.catalog.tableExists(name):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        keys = ", ".join(f"`{k}`" for k in key)
        spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet "
                  f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets} BUCKETS "
                  f"LOCATION '{path}'")
    return spark.table(name)
