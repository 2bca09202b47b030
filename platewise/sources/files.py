"""File-system helpers that work for any Hadoop-compatible path (HDFS, object
stores, local) through the session's Hadoop configuration."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, table_path: str) -> bool:
    """True when a Spark write to ``table_path`` committed (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{table_path.rstrip('/')}/_SUCCESS")


def signature(spark: SparkSession, paths: list[str], salt: str = "") -> str:
    """Short digest of the paths' sizes and modification times.

    Materialized tables are stored under this digest, so changed inputs give
    a new folder instead of stale results.
    """
    h = hashlib.sha256(salt.encode())
    for path in paths:
        fs, p = _fs_path(spark, path)
        h.update(path.encode())
        if fs.exists(p):
            summary = fs.getContentSummary(p)
            status = fs.getFileStatus(p)
            h.update(f"{summary.getLength()}:{summary.getFileCount()}:"
                     f"{status.getModificationTime()}".encode())
    return h.hexdigest()[:16]


def name_digest(path: str) -> str:
    """Short digest of a path's name alone, whatever lies there."""
    return hashlib.sha256(path.encode()).hexdigest()[:16]


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created in the same run (for example a
    partly written commit that is being redone)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Sub-folders of ``path`` (empty when ``path`` does not exist), sorted by name."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically: to a hidden name, then rename."""
    fs, p = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), "." + p.getName() + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise OSError(f"could not rename {tmp.toString()} to {path}")


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Visible files directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    names = (str(s.getPath().toString()) for s in fs.listStatus(p) if s.isFile())
    return sorted(n for n in names if not n.rsplit("/", 1)[-1].startswith((".", "_")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, p = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
