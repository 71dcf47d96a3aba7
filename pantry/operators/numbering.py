"""Gap-free global numbering without funnelling every row through one task.

A plain ``row_number().over(Window.orderBy(...))`` moves the whole table into a
single partition. Here rows are range-partitioned on the sort keys (plus a
per-row salt, so that even one huge group of equal keys is split across
partitions), sorted inside each partition and given a local index. The
partitioned table is stored as Parquet in the checkpoint folder, so that the counts
and the rows see the same buckets and later steps read only the columns they
use; the per-bucket counts (one per
partition, so bounded by the partition count, not the data) are read once and
enter the plan as a literal array of offsets.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.session import checkpoint_root, fresh_folder

_PID = "_bucket"
_LOCAL = "_local_index"
_SALT = "_salt"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the session's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table as Parquet under the checkpoint folder and read it back: cut lineage, prunable columns."""
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _num_buckets(spark: SparkSession, buckets: int | None) -> int:
    if buckets:
        return buckets
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def number_rows(
    df: DataFrame,
    order: list[Column],
    id_col: str,
    *,
    buckets: int | None = None,
    id_type: str = "int",
    start: int = 1,
) -> DataFrame:
    """Append ``id_col`` = start..start+N-1 following ``order``.

    Rows tied on every key take consecutive ids in any order. The result is
    stored, so the ids stay fixed across later actions and task retries.
    """
    spark = df.sparkSession
    n = _num_buckets(spark, buckets)
    # Range partitioning samples its input in one job and reads it again in the next;
    # keep the input so that costly upstream work (parsing, joins) runs once.
    salted = df.withColumn(_SALT, F.monotonically_increasing_id()).persist(StorageLevel.MEMORY_AND_DISK)
    keys = order + [F.col(_SALT).asc()]
    local = (
        salted.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33))
    )
    local = stored(local, "numbered")
    salted.unpersist()
    # One count per bucket: a result bounded by the partition count, read once.
    counts = dict(local.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n")).collect())
    offsets, running = [], 0
    for b in range(n):
        offsets.append(running)
        running += counts.get(b, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col(_PID) + 1)
    numbered = local.withColumn(id_col, (offset + F.col(_LOCAL) + F.lit(start)).cast(id_type))
    return numbered.drop(_PID, _LOCAL, _SALT)
