"""Mixing of sources to target weights by a low-discrepancy schedule.

The mix is a row of slots of nearly equal size. Slot i has the point i times the golden ratio,
without its whole part, and the source whose stretch of the cumulative weights holds that point:
points of this kind lie so evenly that every part of the mix has nearly the target weights. The
slots of a source are ranked, and the r-th takes the r-th block of its documents, which lie
shuffled in a row; where the row ends, it begins anew.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pantry.operators.numbering import materialize

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
SLOT_WORDS = 16384
_GOLDEN = 0.6180339887498949
_WORD = r"[^ \t-\r]+"
_CELLS = 1024


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source: ``source``, ``source_size`` and the ``target`` that it gets of all sizes together.

    Sources in order of their names, null last, have the weights in turn. A target ends at
    ``max_repeats`` times the source's size, and what is left over is shared by weight among the
    others. Sources that fill up first are those with the least size for their weight, so one pass
    in that order finds the level at which all is shared. ``sizes`` has one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1)).withColumn("most", F.col("source_size") * max_repeats)
    by_need = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything, before = Window.partitionBy(), by_need.rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum("most").over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    # The share for each unit of weight if all sources before this one are full.
    level = (F.sum("source_size").over(everything) - full) / weight_left
    ranked = ranked.withColumn("level", level).withColumn("fills", F.col("most") <= F.col("level") * F.col("weight"))
    common = F.min(F.when(~F.col("fills"), F.struct(F.col("most") / F.col("weight"), F.col("level").alias("level")))).over(everything)["level"]
    target = F.when(F.col("fills"), F.col("most")).otherwise(common * F.col("weight")).cast("double")
    return ranked.select("source", "source_size", target.alias("target"))


def _running(rows: DataFrame, bucket: str, order: list[str], value: str, out: str, facts: DataFrame | None = None) -> DataFrame:
    """Add the sum of ``value`` over the rows of the same ``name`` before this one, by bucket and order.

    Only buckets are summed up in one go, so a source may hold most of all rows. ``facts``, a row
    per name, come along the same way.
    """
    sums = rows.groupBy("name", bucket).agg(F.sum(value).alias("_sum"))
    earlier = F.sum("_sum").over(Window.partitionBy("name").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1))
    offsets = sums.select("name", bucket, F.coalesce(earlier, F.lit(0)).alias("_offset"))
    offsets = offsets if facts is None else offsets.join(facts, "name")
    inside = F.sum(value).over(Window.partitionBy("name", bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    placed = rows.withColumn("_inside", F.coalesce(inside, F.lit(0))).join(offsets, ["name", bucket])
    return placed.withColumn(out, F.col("_inside") + F.col("_offset")).drop("_inside", "_offset", bucket)


def schedule(targets: DataFrame, slot_words: int = SLOT_WORDS) -> DataFrame:
    """One row per slot of the mix: ``slot``, the ``name`` of its source, and its ``rank`` among the source's slots.

    ``targets`` has name and target. A source too small for any point gets one slot at the end.
    """
    spark = targets.sparkSession
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    count = math.ceil(total / slot_words)
    upto = F.sum("target").over(Window.orderBy("name"))
    shares = targets.where("target > 0").select("name", (upto / total).alias("high"), ((upto - F.col("target")) / total).alias("low"))
    cells = F.sequence(F.floor(F.col("low") * _CELLS), F.least(F.floor(F.col("high") * _CELLS), F.lit(_CELLS - 1)))
    shares = materialize(shares.withColumn("cell", F.explode(cells)))
    point = F.pmod((F.col("id") + 1) * F.lit(_GOLDEN), F.lit(1.0))
    slots = spark.range(count).select(F.col("id").alias("slot"), point.alias("point")).withColumn("cell", F.floor(F.col("point") * _CELLS))
    slots = slots.join(shares, "cell").where("low <= point and point < high").select("name", "slot")
    missed = shares.select("name").distinct().join(slots.select("name").distinct(), "name", "left_anti")
    slots = slots.union(missed.select("name", F.lit(count).cast("long")))
    slots = slots.withColumn("one", F.lit(1)).withColumn("bucket", F.floor(F.col("slot") / max(1, math.isqrt(count))))
    return materialize(_running(slots, "bucket", ["slot"], "one", "rank").select("name", "slot", "rank"))


def mix(
    sizes: DataFrame,
    *,
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    slot_words: int = SLOT_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Mix documents given as doc_id, source and size (words); returns the documents and their pieces.

    Documents have row, doc_id, source, size, source_size and target. Pieces have row, slot, epoch
    (how often the source began anew) and words, what the slot takes of the document. The
    words taken of a source are its target without the fraction, and none of a document are taken more
    than ``max_repeats`` times. The same input always gives the same mix. Null is a source of its own,
    empty documents are never taken, and repeated rows count each time.
    """
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    rows = materialize(sizes.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", name.alias("name"), "size", F.xxhash64("doc_id", "size").alias("shuffled")))
    sources = rows.groupBy("source", "name").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    sources = materialize(sources)
    count = sources.agg(F.sum("n")).first()[0] or 0
    targets = source_targets(sources.select("source", "source_size"), weights, max_repeats).withColumn("name", name)
    targets = materialize(targets.select("name", "source_size", "target"))
    slots = schedule(targets, slot_words)
    # A source's words are dealt evenly to its slots.
    blocks = slots.groupBy("name").agg(F.count(F.lit(1)).alias("slots"))
    blocks = targets.join(blocks, "name", "left").withColumn("all", F.floor("target")).withColumn("block", F.ceil(F.col("all") / F.col("slots")))

    rows = rows.withColumn("bucket", F.pmod("shuffled", F.lit(max(1, math.isqrt(count)))))
    placed = materialize(_running(rows, "bucket", ["shuffled", "doc_id", "row"], "size", "at", blocks))
    epochs = F.expr("sequence(0L, (`all` - 1 - at) div source_size)")
    taken = placed.where("size > 0 and at < `all`").select("*", F.explode(epochs).alias("epoch"))
    taken = taken.withColumn("first", F.col("at") + F.col("epoch") * F.col("source_size")).withColumn("end", F.least(F.col("first") + F.col("size"), "all"))
    taken = taken.withColumn("rank", F.explode(F.expr("sequence(first div block, (end - 1) div block)")))
    words = F.least("end", (F.col("rank") + 1) * F.col("block")) - F.greatest("first", F.col("rank") * F.col("block"))
    pieces = taken.withColumn("words", words).join(slots, ["name", "rank"]).select("row", "slot", "epoch", "words")
    return placed.select("row", "doc_id", "source", "size", "source_size", "target"), pieces


def with_size(docs: DataFrame, text: str = "text", out: str = "size") -> DataFrame:
    """``docs`` with the number of words of each text, 0 for null."""
    return docs.withColumn(out, F.coalesce(F.regexp_count(F.col(text), F.lit(_WORD)), F.lit(0)).cast("long"))


def mixed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The documents of the mix, whole, in the order of its slots, each as often as it is taken.

    A copy is kept if the mix takes at least half of it. Rows that share key and source are
    taken together. Columns stay as they are.
    """
    sized = with_size(docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"), F.col(text).alias("text")))
    laid, pieces = mix(sized.groupBy("doc_id", "source").agg(F.sum("size").alias("size")), **options)
    copies = pieces.groupBy("row", "epoch").agg(F.sum("words").alias("words"), F.min("slot").alias("_slot"))
    copies = copies.join(laid, "row").where("2 * words >= size").select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), "_slot")
    whole = docs.select(F.struct("*").alias("_doc"))
    joined = whole.join(copies, F.col("_doc")[key].eqNullSafe(F.col("_id")) & F.col("_doc")[source].eqNullSafe(F.col("_source")))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = joined.repartitionByRange(parts, "_slot", "_id").sortWithinPartitions("_slot", F.xxhash64("_id"))
    return ordered.select("_doc.*")
