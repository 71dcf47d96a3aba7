"""Session helpers: the shared checkpoint folder and fresh working folders inside it.

Every job that cuts lineage or writes intermediate tables uses the folder the
cluster names in ``spark.checkpoint.dir``. It must be shared storage (HDFS, S3,
a network file system) so that a lost executor never takes written state with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; fails when the cluster names none."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        current = sc.getCheckpointDir()
        if current:
            return current
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_name(label: str) -> str:
    """A name that no folder has yet."""
    return f"{label}-{uuid.uuid4().hex[:12]}"


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint folder, for one job's tables."""
    return f"{checkpoint_root(spark)}/{fresh_name(label)}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system its path names."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def create_note(spark: SparkSession, path: str, note: str) -> bool:
    """Write a small new file; false if it is there already, so that of several callers just one succeeds."""
    files, hadoop_path = _file_system(spark, path)
    try:
        out = files.create(hadoop_path, False)
    except Exception:
        if files.exists(hadoop_path):
            return False
        raise
    try:
        out.write(bytearray(note, "UTF-8"))
    finally:
        out.close()
    return True


def read_notes(spark: SparkSession, folder: str) -> dict[str, str]:
    """The small files in a folder by name; those that are just being written have an empty text."""
    files, hadoop_path = _file_system(spark, folder)
    if not files.exists(hadoop_path):
        return {}
    found = {}
    for status in files.listStatus(hadoop_path):
        stream = files.open(status.getPath())
        try:
            found[status.getPath().getName()] = bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
    return found
