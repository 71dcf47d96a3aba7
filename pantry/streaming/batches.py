"""Exactly-once micro-batch output for ``foreachBatch`` sinks.

Structured Streaming replays a micro-batch after a failure with the same batch
id and the same input. Each batch's output goes to its own folder
``<table>/batch_id=<id>/attempt=<uuid>``; a write job commits by leaving
``_SUCCESS`` in its attempt folder. A replayed batch whose output already
committed is skipped, and readers take exactly one committed attempt per batch,
so every batch counts once however often it ran. Nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def committed_attempts(spark: SparkSession, table: str) -> dict[int, str]:
    """batch id -> path of one committed attempt of that batch (one listing per batch folder)."""
    found: dict[int, str] = {}
    for name in _list_dirs(spark, table):
        if not name.startswith("batch_id="):
            continue
        batch = int(name.split("=", 1)[1])
        path = committed_attempts_of(spark, table, batch)
        if path is not None:
            found[batch] = path
    return found


def committed_attempts_of(spark: SparkSession, table: str, batch_id: int) -> str | None:
    """Path of one committed attempt of one batch, or None."""
    batch_dir = f"{table}/batch_id={batch_id}"
    for attempt in sorted(_list_dirs(spark, batch_dir)):
        fs, success = _fs(spark, f"{batch_dir}/{attempt}/{SUCCESS}")
        if fs.exists(success):
            return f"{batch_dir}/{attempt}"
    return None


def is_committed(spark: SparkSession, table: str, batch_id: int) -> bool:
    return committed_attempts_of(spark, table, batch_id) is not None


def write_batch(df: DataFrame, table: str, batch_id: int) -> bool:
    """Write one batch's rows unless that batch already committed; True when written."""
    spark = df.sparkSession
    if is_committed(spark, table, batch_id):
        return False
    df.write.mode("errorifexists").parquet(f"{table}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")
    return True


def read_batches(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """All committed rows of ``table`` with their ``batch_id``; only batches below ``before`` if given."""
    attempts = committed_attempts(spark, table)
    paths = [p for b, p in sorted(attempts.items()) if before is None or b < before]
    if not paths:
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("long"))
    # One scan over every committed attempt; batch_id comes from the folder names.
    full_schema = f"{schema}, batch_id long, attempt string"
    return spark.read.schema(full_schema).option("basePath", table).parquet(*paths).drop("attempt")


def latest_per_key(changes: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """The newest emitted row per key: the one from the highest batch id."""
    row = F.struct(*[F.col(c) for c in columns])
    return changes.groupBy(*key).agg(F.max_by(row, F.col("batch_id")).alias("_r")).select(*key, *[
        F.col(f"_r.{c}").alias(c) for c in columns if c not in key
    ])
