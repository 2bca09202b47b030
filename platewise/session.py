"""Spark session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: strict (ANSI) casts, wall-clock timestamps read
# as written, and adaptive execution for partition sizing and skewed joins.
SESSION_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # JSON objects with a repeated key keep the last value, as JSON readers do.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app_name: str = "platewise",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with :data:`SESSION_SETTINGS` applied.

    ``master`` is only needed outside a cluster launcher (for example
    ``local[8]`` in tests).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session (only those that differ)."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def allow_repeated_json_keys(spark: SparkSession) -> None:
    """JSON parsed into variants keeps the last value of a repeated key.

    The parser takes this setting when an expression is built, so operators
    that parse JSON call this first.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for materialized tables, pull logs and stream state.

    It is the folder the cluster names in ``spark.checkpoint.dir``; jobs never
    fall back to a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store or a mounted share) before running the jobs")
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")
