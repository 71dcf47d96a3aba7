"""Diet rules and the product pools they define.

The rule file gives each diet an exclusive carbohydrate maximum; the first line
naming a diet exactly wins. Keto also needs more than 15 g fat, a constant of
the planner. Every other diet falls back to the whole catalogue ('All').

Thresholds are a bounded result (one row per diet the planner knows), so they
are read once as scalars and enter the pool filters as literals: the filters
then run as plain, fully pipelined predicates over the catalogue.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pantry.functions.parsing import parse_threshold, threshold_sql
from pantry.operators.catalogue import PRODUCT_CATALOGUE_SQL
from pantry.operators.numbering import number_rows
from pantry.schemas import ALL_POOL, CATALOGUE_COLUMNS, DIETS, KETO, KETO_MIN_FAT, LOWCARB, POOLS


class MissingRule(Exception):
    """A diet the planner needs has no line in the rule file."""


@dataclass(frozen=True)
class Thresholds:
    """Carbohydrate maxima read from the rule file; None means no usable bound (empty pool)."""

    keto_max_carbs: float | None
    lowcarb_max_carbs: float | None
    keto_line: int
    lowcarb_line: int
    keto_min_fat: float = KETO_MIN_FAT


def diet_thresholds(rules: DataFrame, diets: list[str] = DIETS) -> DataFrame:
    """One row per diet: the first exactly matching rule line and its maximum as a float.

    Fails at evaluation when a diet has no rule line.
    """
    spark = rules.sparkSession
    wanted = spark.createDataFrame([(d, i) for i, d in enumerate(diets)], "diet string, _order int")
    first = (
        rules.filter(F.col("DietType").isin(diets))
        .groupBy(F.col("DietType").alias("diet"))
        .agg(F.min_by(F.struct("line_no", "MaxCarbohydrates_100g"), F.col("line_no")).alias("_rule"))
    )
    joined = wanted.join(F.broadcast(first), "diet", "left")
    rule_line = F.when(
        F.col("_rule").isNull(),
        F.raise_error(F.concat(F.lit("diet rule file has no line for "), F.col("diet"))),
    ).otherwise(F.col("_rule.line_no"))
    return joined.orderBy("_order").select(
        "diet",
        rule_line.cast("bigint").alias("rule_line"),
        parse_threshold(F.col("_rule.MaxCarbohydrates_100g")).alias("max_carbs"),
        F.when(F.col("diet") == KETO, F.lit(KETO_MIN_FAT)).cast("float").alias("min_fat"),
    )


def read_thresholds(rules: DataFrame) -> Thresholds:
    """Collect the two-row threshold table; raises MissingRule when a diet has no line."""
    first = (
        rules.filter(F.col("DietType").isin(DIETS))
        .groupBy("DietType")
        .agg(F.min_by(F.struct("line_no", "MaxCarbohydrates_100g"), F.col("line_no")).alias("_rule"))
        .select("DietType", "_rule.line_no", parse_threshold(F.col("_rule.MaxCarbohydrates_100g")).alias("max_carbs"))
    )
    found = {r["DietType"]: r for r in first.collect()}
    missing = [d for d in DIETS if d not in found]
    if missing:
        raise MissingRule("diet rule file has no line for " + ", ".join(missing))
    return Thresholds(
        keto_max_carbs=found[KETO]["max_carbs"],
        lowcarb_max_carbs=found[LOWCARB]["max_carbs"],
        keto_line=int(found[KETO]["line_no"]),
        lowcarb_line=int(found[LOWCARB]["line_no"]),
    )


def _f(value: float) -> F.Column:
    return F.lit(value).cast("float")


def keto_condition(t: Thresholds) -> F.Column:
    """Carbohydrates strictly below the Keto maximum and fat strictly above the minimum."""
    if t.keto_max_carbs is None:
        return F.lit(False)
    return (F.col("carbohydrates_100g") < _f(t.keto_max_carbs)) & (F.col("fat_100g") > _f(t.keto_min_fat))


def lowcarb_condition(t: Thresholds) -> F.Column:
    """Carbohydrates strictly below the LowCarb maximum."""
    if t.lowcarb_max_carbs is None:
        return F.lit(False)
    return F.col("carbohydrates_100g") < _f(t.lowcarb_max_carbs)


def keto_products(catalogue: DataFrame, t: Thresholds) -> DataFrame:
    return catalogue.filter(keto_condition(t))


def lowcarb_products(catalogue: DataFrame, t: Thresholds) -> DataFrame:
    return catalogue.filter(lowcarb_condition(t))


def diet_pools(
    catalogue: DataFrame, t: Thresholds, columns: list[str] | None = None, pools: list[str] = POOLS
) -> DataFrame:
    """One row per (pool, product) with ``columns`` of the catalogue (default: product_id).

    Each row is tagged with the pools it belongs to and repeated per tag: one scan, no join, no shuffle.
    """
    conditions = {KETO: keto_condition(t), LOWCARB: lowcarb_condition(t), ALL_POOL: F.lit(True)}
    tags = F.filter(F.array(*[F.when(conditions[p], F.lit(p)) for p in pools]), lambda tag: tag.isNotNull())
    return catalogue.select(F.explode(tags).alias("pool"), *(columns or ["product_id"]))


def stored_products(catalogue: DataFrame, t: Thresholds) -> DataFrame:
    """Rows the run appends to the products table: every Keto pool row and every LowCarb pool row."""
    return diet_pools(catalogue, t, CATALOGUE_COLUMNS, DIETS).drop("pool")


def double_stored_products(catalogue: DataFrame, t: Thresholds) -> DataFrame:
    """Products in both diet pools, which the products table therefore holds twice."""
    return catalogue.filter(keto_condition(t) & lowcarb_condition(t)).select("product_id", "product_name")


# Consecutive product ids ranked together. Ids have 32 bits, so a pool has at most 524,288 blocks.
ID_BLOCK = 4096


def pool_positions(
    catalogue: DataFrame, t: Thresholds, columns: list[str] | None = None, first: int | None = None
) -> DataFrame:
    """Pool products with their position ``pos`` 1..n by product_id; only the ``first`` positions if given.

    A window over whole pools would sort each pool in one task. Instead the
    members are counted per block of consecutive ids (partial counts combine
    map-side), a running sum over those counts says how many products precede
    each block, and rows are ranked within their block only.
    """
    columns = list(dict.fromkeys(["product_id", *(columns or [])]))
    pools = diet_pools(catalogue, t, columns).withColumn("_block", F.expr(f"(product_id - 1) div {ID_BLOCK}"))
    earlier = Window.partitionBy("pool").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        pools.groupBy("pool", "_block")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("pool", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    )
    if first is not None:
        blocks = blocks.filter(F.col("_before") < first)
    rank = F.row_number().over(Window.partitionBy("pool", "_block").orderBy("product_id"))
    placed = pools.join(blocks, ["pool", "_block"]).withColumn("pos", F.col("_before") + rank)
    if first is not None:
        placed = placed.filter(F.col("pos") <= first)
    return placed.select("pool", *columns, "pos")


def pool_heads(catalogue: DataFrame, t: Thresholds, k: int, columns: list[str] | None = None) -> DataFrame:
    """The k lowest product ids of each pool with their position ``pos`` 1..k."""
    return pool_positions(catalogue, t, columns, first=k)


def rank_by_nutriscore(catalogue: DataFrame, t: Thresholds) -> DataFrame:
    """Each pool's products ranked 1..n from healthiest (lowest score) on, ties by product_id.

    All pools are numbered together, pool after pool, without a task per pool;
    a pool's first number (one row per pool) turns that into its own ranks.
    """
    columns = ["product_id", "product_name", "nutriscore_score"]
    order = [F.col(c).asc() for c in ["pool", "nutriscore_score", "product_id"]]
    numbered = number_rows(diet_pools(catalogue, t, columns), order, "_number", id_type="bigint")
    firsts = numbered.groupBy("pool").agg(F.min("_number").alias("_first"))
    rank = (F.col("_number") - F.col("_first") + 1).cast("int").alias("rank")
    return numbered.join(F.broadcast(firsts), "pool").select("pool", rank, *columns)


def rules_audit(rules: DataFrame) -> DataFrame:
    """Each rule line with whether the run uses it and why it has no effect otherwise."""
    w = Window.partitionBy("DietType")
    known = F.col("DietType").isin(DIETS)
    first_line = F.min("line_no").over(w)
    used = known & (F.col("line_no") == first_line)
    unreadable = parse_threshold(F.col("MaxCarbohydrates_100g")).isNull()
    issue = (
        F.when(~known | F.col("DietType").isNull(), F.lit("unknown diet"))
        .when(~used, F.lit("shadowed"))
        .when(unreadable, F.lit("unreadable threshold"))
    )
    return rules.select(
        "line_no", "DietType", "MaxCarbohydrates_100g", F.coalesce(used, F.lit(False)).alias("used"), issue.alias("issue")
    )


def on_threshold_products(catalogue: DataFrame, t: Thresholds) -> DataFrame:
    """Catalogue rows sitting exactly on a diet bound, one row per bound hit."""
    bounds = []
    if t.keto_max_carbs is not None:
        bounds.append(("keto carbohydrates", KETO, "carbohydrates_100g", t.keto_max_carbs))
    if t.lowcarb_max_carbs is not None:
        bounds.append(("lowcarb carbohydrates", LOWCARB, "carbohydrates_100g", t.lowcarb_max_carbs))
    bounds.append(("keto fat", KETO, "fat_100g", t.keto_min_fat))
    hits = F.array(
        *[
            F.when(
                F.col(col) == _f(value),
                F.struct(F.lit(name).alias("bound"), F.lit(pool).alias("pool"), F.col(col).alias("value")),
            )
            for name, pool, col, value in bounds
        ]
    )
    return (
        catalogue.select("product_id", F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("h"))
        .select("product_id", "h.bound", "h.pool", "h.value")
    )


def threshold_sweep(catalogue: DataFrame, max_t: int = 40, min_fat: float = KETO_MIN_FAT) -> DataFrame:
    """Keto and LowCarb pool sizes for every whole-gram maximum 0..max_t, in one pass.

    Each product counts for every t above its carbohydrates, so the per-t counts
    are a running sum over a histogram of ceil-style buckets (at most max_t + 2 rows).
    """
    spark = catalogue.sparkSession
    carbs = F.col("carbohydrates_100g")
    # smallest whole t with carbs < t; products with carbs >= max_t (or NaN) never count
    first_t = F.when(carbs < F.lit(0.0), F.lit(0)).when(carbs < F.lit(float(max_t)), (F.floor(carbs) + 1).cast("int"))
    hist = (
        catalogue.select(first_t.alias("t0"), (F.col("fat_100g") > F.lit(min_fat).cast("float")).alias("fatty"))
        .filter(F.col("t0").isNotNull())
        .groupBy("t0")
        .agg(F.count_if("fatty").alias("k"), F.count(F.lit(1)).alias("l"))
    )
    ts = spark.range(0, max_t + 1).select(F.col("id").cast("int").alias("max_carbs"))
    w = Window.orderBy("max_carbs").rowsBetween(Window.unboundedPreceding, 0)
    return (
        ts.join(F.broadcast(hist), ts.max_carbs == hist.t0, "left")
        .select(
            "max_carbs",
            F.sum(F.coalesce("k", F.lit(0))).over(w).cast("bigint").alias("keto_products"),
            F.sum(F.coalesce("l", F.lit(0))).over(w).cast("bigint").alias("lowcarb_products"),
        )
    )


# --- DuckDB check SQL (tables registered as views under their names) ---------------

# Each known diet with its first rule line and maximum.
DIET_THRESHOLDS_SQL = (
    "SELECT d.diet, r.line_no AS rule_line, "
    f"{threshold_sql('r.MaxCarbohydrates_100g')} AS max_carbs, "
    f"CASE WHEN d.diet = '{KETO}' THEN CAST({KETO_MIN_FAT} AS FLOAT) END AS min_fat "
    f"FROM (VALUES ('{KETO}', 0), ('{LOWCARB}', 1)) d(diet, o) "
    "LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY DietType ORDER BY line_no) AS rn FROM diet_rules) r "
    "ON r.DietType = d.diet AND r.rn = 1 ORDER BY d.o"
)

# WITH clause defining catalogue, thresholds and pools (pool plus the 14 catalogue columns).
POOLS_WITH_SQL = (
    f"WITH catalogue AS ({PRODUCT_CATALOGUE_SQL}), thresholds AS ({DIET_THRESHOLDS_SQL}), "
    "pools AS ("
    f"SELECT '{KETO}' AS pool, c.* FROM catalogue c WHERE c.carbohydrates_100g < "
    f"(SELECT max_carbs FROM thresholds WHERE diet = '{KETO}') AND c.fat_100g > CAST({KETO_MIN_FAT} AS FLOAT) "
    f"UNION ALL SELECT '{LOWCARB}', c.* FROM catalogue c WHERE c.carbohydrates_100g < "
    f"(SELECT max_carbs FROM thresholds WHERE diet = '{LOWCARB}') "
    f"UNION ALL SELECT '{ALL_POOL}', c.* FROM catalogue c) "
)
_CAT = ", ".join(CATALOGUE_COLUMNS)

DIET_POOLS_SQL = POOLS_WITH_SQL + "SELECT pool, product_id FROM pools"
KETO_PRODUCTS_SQL = POOLS_WITH_SQL + f"SELECT {_CAT} FROM pools WHERE pool = '{KETO}'"
LOWCARB_PRODUCTS_SQL = POOLS_WITH_SQL + f"SELECT {_CAT} FROM pools WHERE pool = '{LOWCARB}'"
STORED_PRODUCTS_SQL = POOLS_WITH_SQL + f"SELECT {_CAT} FROM pools WHERE pool IN ('{KETO}', '{LOWCARB}')"
DOUBLE_STORED_PRODUCTS_SQL = POOLS_WITH_SQL + (
    f"SELECT product_id, product_name FROM pools WHERE pool = '{KETO}' "
    f"INTERSECT SELECT product_id, product_name FROM pools WHERE pool = '{LOWCARB}'"
)
POOL_HEADS_SQL = POOLS_WITH_SQL + (
    "SELECT pool, CAST(rank AS INTEGER) AS rank, product_id, product_name FROM ("
    "SELECT pool, product_id, product_name, row_number() OVER (PARTITION BY pool ORDER BY product_id) AS rank "
    "FROM pools) WHERE rank <= 5"
)
ON_THRESHOLD_PRODUCTS_SQL = (
    f"WITH catalogue AS ({PRODUCT_CATALOGUE_SQL}), thresholds AS ({DIET_THRESHOLDS_SQL}) "
    "SELECT product_id, 'keto carbohydrates' AS bound, 'Keto' AS pool, carbohydrates_100g AS value FROM catalogue "
    f"WHERE carbohydrates_100g = (SELECT max_carbs FROM thresholds WHERE diet = '{KETO}') "
    "UNION ALL SELECT product_id, 'lowcarb carbohydrates', 'LowCarb', carbohydrates_100g FROM catalogue "
    f"WHERE carbohydrates_100g = (SELECT max_carbs FROM thresholds WHERE diet = '{LOWCARB}') "
    "UNION ALL SELECT product_id, 'keto fat', 'Keto', fat_100g FROM catalogue "
    f"WHERE fat_100g = CAST({KETO_MIN_FAT} AS FLOAT)"
)
KETO_THRESHOLD_SWEEP_SQL = (
    f"WITH catalogue AS ({PRODUCT_CATALOGUE_SQL}) "
    "SELECT CAST(t AS INTEGER) AS max_carbs, "
    f"COUNT(c.product_id) FILTER (WHERE c.fat_100g > CAST({KETO_MIN_FAT} AS FLOAT)) AS keto_products, "
    "COUNT(c.product_id) AS lowcarb_products "
    "FROM range(0, 41) r(t) LEFT JOIN catalogue c ON c.carbohydrates_100g < CAST(r.t AS FLOAT) GROUP BY t"
)
RULES_AUDIT_SQL = (
    "SELECT line_no, DietType, MaxCarbohydrates_100g, "
    f"COALESCE(DietType IN ('{KETO}', '{LOWCARB}') AND rn = 1, false) AS used, "
    f"CASE WHEN DietType IS NULL OR DietType NOT IN ('{KETO}', '{LOWCARB}') THEN 'unknown diet' "
    "WHEN rn > 1 THEN 'shadowed' "
    f"WHEN ({threshold_sql('MaxCarbohydrates_100g')}) IS NULL THEN 'unreadable threshold' END AS issue "
    "FROM (SELECT *, row_number() OVER (PARTITION BY DietType ORDER BY line_no) AS rn FROM diet_rules)"
)
