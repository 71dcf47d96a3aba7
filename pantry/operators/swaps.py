"""For each product that a diet rules out, the most similar product that the diet allows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.operators.diets import Thresholds, keto_condition, lowcarb_condition
from pantry.operators.numbering import materialize, stored
from pantry.schemas import KETO, LOWCARB

#: Categories of the longest set that is looked up by its parts, of which it has 255.
SHORT = 8


def category_set(categories: F.Column) -> F.Column:
    """The distinct categories of a comma-separated list, without surrounding white space, in a fixed order."""
    pieces = F.transform(F.split(categories, ","), lambda c: F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    return F.array_sort(F.array_distinct(F.filter(pieces, lambda c: c != "")))


def _subsets(sets: DataFrame) -> DataFrame:
    """Each row once for every non-empty part of its category set, as ``part``."""
    masks = F.explode(F.expr("sequence(1L, shiftleft(1L, size(cats)) - 1)"))
    return sets.withColumn("_mask", masks).withColumn("part", F.expr("filter(cats, (c, i) -> getbit(_mask, i) = 1)")).drop("_mask")


def _by_parts(outside: DataFrame, pool: DataFrame) -> DataFrame:
    """For short sets: two share n categories exactly when some part of n categories lies in both.

    So each part keeps its best pool product, and each set looks its own parts up: no pair of sets
    is formed, however common a category.
    """
    best = _subsets(pool).groupBy("diet", "part").agg(F.min("best").alias("best"))
    return _subsets(outside).join(best, ["diet", "part"]).select("set_id", F.struct((-F.size("part")).alias("fewer"), "best").alias("swap"))


def _by_index(outside: DataFrame, pool: DataFrame) -> DataFrame:
    """For long sets, whose parts are too many: count what two sets share by an index from category to sets."""
    left = outside.select("diet", "set_id", F.explode("cats").alias("category"))
    right = pool.select("diet", F.col("set_id").alias("pool_id"), "best", F.explode("cats").alias("category"))
    shared = left.join(right, ["diet", "category"]).groupBy("set_id", "pool_id").agg(F.count(F.lit(1)).cast("int").alias("n"), F.first("best").alias("best"))
    return shared.select("set_id", F.struct((-F.col("n")).alias("fewer"), "best").alias("swap"))


def diet_swaps(catalogue: DataFrame, t: Thresholds) -> DataFrame:
    """One row per diet and product outside its pool: diet, product_id, swap_id and shared.

    The swap shares the most categories; among equals the lowest nutriscore_score and then the
    lowest product_id wins. Without a shared category swap_id is null and shared is 0.

    Equal category sets are looked up once. Sets of up to ``SHORT`` categories, which most products
    have, meet by their parts; a longer one meets the sets that share a category with it.
    """
    inside = {KETO: keto_condition(t), LOWCARB: lowcarb_condition(t)}
    diets = F.explode(F.array(*[F.struct(F.lit(d).alias("diet"), c.alias("inside")) for d, c in inside.items()]))
    rows = catalogue.select("product_id", "nutriscore_score", category_set(F.col("categories")).alias("cats"), diets.alias("_d"))
    rows = rows.select("product_id", "nutriscore_score", "cats", "_d.*")

    rows = stored(rows, "category-sets")
    filled = rows.filter(F.size("cats") > 0)
    pool = filled.filter("inside").groupBy("diet", "cats").agg(F.min(F.struct("nutriscore_score", "product_id")).alias("best"))
    pool = materialize(pool.withColumn("set_id", F.monotonically_increasing_id()))
    outside = materialize(filled.filter("NOT inside").select("diet", "cats").distinct().withColumn("set_id", F.monotonically_increasing_id()))
    short = F.size("cats") <= SHORT
    found = _by_parts(outside.filter(short), pool.filter(short))
    found = found.union(_by_index(outside.filter(~short), pool)).union(_by_index(outside.filter(short), pool.filter(~short)))
    swaps = found.groupBy("set_id").agg(F.min("swap").alias("swap")).join(outside, "set_id").select("diet", "cats", "swap")
    return rows.filter("NOT inside").join(swaps, ["diet", "cats"], "left").select(
        "diet",
        "product_id",
        F.col("swap.best.product_id").alias("swap_id"),
        F.coalesce(-F.col("swap.fewer"), F.lit(0)).alias("shared"),
    )
