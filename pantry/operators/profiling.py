"""Profiles and quality reports over the export and the catalogue.

Each report is a single aggregation pass (wide aggregates are pivoted to rows
afterwards), so it costs one scan whatever the number of columns checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.functions.parsing import DECIMAL_PATTERN, INTEGER_PATTERN, strip_space
from pantry.operators.catalogue import PRODUCT_CATALOGUE_SQL
from pantry.operators.diets import POOLS_WITH_SQL as _POOLS_WITH
from pantry.operators.diets import Thresholds, diet_pools
from pantry.operators.users import POOL_SQL
from pantry.schemas import CATALOGUE_VALUE_COLUMNS, MEASURE_COLUMNS, POOLS

GRAM_MEASURES = [
    "fat_100g",
    "saturated_fat_100g",
    "carbohydrates_100g",
    "sugars_100g",
    "fiber_100g",
    "proteins_100g",
    "salt_100g",
]


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: ordinal, name, short type name and the table's row count."""
    spark = df.sparkSession
    cols = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    schema = spark.createDataFrame(cols, "ordinal int, column_name string, data_type string")
    count = df.agg(F.count(F.lit(1)).alias("row_count")).collect()[0]["row_count"]
    return schema.withColumn("row_count", F.lit(count).cast("bigint"))


def infer_column_types(df: DataFrame) -> DataFrame:
    """Narrowest type (int, bigint, double, string) that every non-empty value of each text column fits."""
    text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    aggs = []
    for c in text_cols:
        v = strip_space(F.col(c))
        present = v.isNotNull() & (v != "")
        is_int = v.rlike(INTEGER_PATTERN)
        lowered = F.lower(v)
        is_double = v.rlike(DECIMAL_PATTERN) | lowered.rlike(r"\A[+-]?(nan|infinity)\z")
        aggs += [
            F.count_if(present).alias(f"{c}__n"),
            F.count_if(present & ~(is_int & v.try_cast("int").isNotNull())).alias(f"{c}__not_int"),
            F.count_if(present & ~(is_int & v.try_cast("bigint").isNotNull())).alias(f"{c}__not_bigint"),
            F.count_if(present & ~is_double).alias(f"{c}__not_double"),
        ]
    if not text_cols:
        return df.sparkSession.createDataFrame([], "column_name string, inferred_type string")
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.when(F.col(f"{c}__n") == 0, F.lit("string"))
                .when(F.col(f"{c}__not_int") == 0, F.lit("int"))
                .when(F.col(f"{c}__not_bigint") == 0, F.lit("bigint"))
                .when(F.col(f"{c}__not_double") == 0, F.lit("double"))
                .otherwise(F.lit("string"))
                .alias("inferred_type"),
            )
            for c in text_cols
        ]
    )
    return wide.select(F.inline(rows))


def approx_nutrient_quantiles(catalogue: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of each measure (rank error about 1/accuracy)."""
    qs = [0.5, 0.9, 0.99]
    wide = catalogue.agg(*[F.percentile_approx(c, qs, accuracy).alias(c) for c in MEASURE_COLUMNS])
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("measure"),
                F.col(c)[0].cast("float").alias("p50"),
                F.col(c)[1].cast("float").alias("p90"),
                F.col(c)[2].cast("float").alias("p99"),
            )
            for c in MEASURE_COLUMNS
        ]
    )
    return wide.select(F.inline(rows))


def approx_distinct_product_names(catalogue: DataFrame, t: Thresholds, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct product names per non-empty pool."""
    return (
        diet_pools(catalogue, t, ["product_name"])
        .groupBy("pool")
        .agg(F.approx_count_distinct("product_name", rsd).cast("double").alias("distinct_names"))
    )


def nutrient_range_violations(catalogue: DataFrame) -> DataFrame:
    """Catalogue values impossible per 100 g, one row per product, column and broken rule."""

    def rule(col: str, name: str, cond: F.Column) -> F.Column:
        return F.when(cond, F.struct(F.lit(col).alias("column_name"), F.lit(name).alias("rule"), F.col(col).alias("value")))

    zero = F.lit(0.0).cast("float")
    checks = [rule(c, "below zero", F.col(c) < zero) for c in ["energy_kcal_100g", *GRAM_MEASURES]]
    checks += [rule(c, "above 100 g", F.col(c) > F.lit(100.0).cast("float")) for c in GRAM_MEASURES]
    checks.append(rule("energy_kcal_100g", "above 900 kcal", F.col("energy_kcal_100g") > F.lit(900.0).cast("float")))
    checks.append(rule("saturated_fat_100g", "above fat", F.col("saturated_fat_100g") > F.col("fat_100g")))
    checks.append(rule("sugars_100g", "above carbohydrates", F.col("sugars_100g") > F.col("carbohydrates_100g")))
    return catalogue.select(
        "product_id", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("v")
    ).select("product_id", "v.column_name", "v.rule", "v.value")


def nutrient_profile_by_pool(catalogue: DataFrame, t: Thresholds) -> DataFrame:
    """Per non-empty pool: size, mean energy, fat, carbohydrates and proteins, and the carbohydrate range."""
    cols = ["energy_kcal_100g", "fat_100g", "carbohydrates_100g", "proteins_100g"]
    pools = diet_pools(catalogue, t, cols)
    return pools.groupBy("pool").agg(
        F.count(F.lit(1)).alias("products"),
        F.avg(F.col("energy_kcal_100g").cast("double")).alias("avg_energy_kcal"),
        F.avg(F.col("fat_100g").cast("double")).alias("avg_fat"),
        F.avg(F.col("carbohydrates_100g").cast("double")).alias("avg_carbohydrates"),
        F.avg(F.col("proteins_100g").cast("double")).alias("avg_proteins"),
        F.min("carbohydrates_100g").alias("min_carbohydrates"),
        F.max("carbohydrates_100g").alias("max_carbohydrates"),
    )


def short_menu_chance(n: F.Column, fraction: float = 0.1, menu_size: int = 5) -> F.Column:
    """P(Binomial(n, fraction) < menu_size), computed term by term in doubles."""
    n = n.cast("double")
    total = F.lit(0.0)
    for k in range(menu_size):
        comb = F.lit(1.0)
        for i in range(k):
            comb = comb * F.greatest(n - F.lit(float(i)), F.lit(0.0)) / F.lit(float(i + 1))
        term = comb * F.lit(fraction**k) * F.pow(F.lit(1.0 - fraction), F.greatest(n - F.lit(float(k)), F.lit(0.0)))
        total = total + term
    return F.least(total, F.lit(1.0))


def pool_sizes(catalogue: DataFrame, t: Thresholds, routed_pools: DataFrame) -> DataFrame:
    """Per pool: products, user rows routed to it and the chance a menu from it is short.

    ``routed_pools`` holds one ``pool`` value per user row.
    """
    spark = catalogue.sparkSession
    names = spark.createDataFrame([(p,) for p in POOLS], "pool string")
    products = diet_pools(catalogue, t, ["fat_100g"]).groupBy("pool").agg(F.count(F.lit(1)).alias("products"))
    users = routed_pools.groupBy("pool").agg(F.count(F.lit(1)).alias("user_rows"))
    joined = names.join(F.broadcast(products), "pool", "left").join(F.broadcast(users), "pool", "left")
    n = F.coalesce("products", F.lit(0)).cast("bigint")
    return joined.select(
        "pool",
        n.alias("products"),
        F.coalesce("user_rows", F.lit(0)).cast("bigint").alias("user_rows"),
        short_menu_chance(n).alias("short_menu_chance"),
    )


def duplicate_catalogue_rows(catalogue: DataFrame) -> DataFrame:
    """Sets of two or more catalogue rows equal in all 13 cleaned columns."""
    return (
        catalogue.groupBy(*CATALOGUE_VALUE_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("product_id").alias("min_product_id"),
            F.max("product_id").alias("max_product_id"),
        )
        .filter(F.col("copies") >= 2)
    )


def product_name_ties(catalogue: DataFrame) -> DataFrame:
    """Names held by two or more catalogue rows, with their id range and distinct rows."""
    return (
        catalogue.groupBy("product_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("product_id").alias("first_product_id"),
            F.max("product_id").alias("last_product_id"),
            F.countDistinct(F.struct(*CATALOGUE_VALUE_COLUMNS)).alias("distinct_rows"),
        )
        .filter(F.col("rows") >= 2)
    )


# --- DuckDB check SQL (tables registered as views under their names) ---------------


def _short_menu_chance_sql(n: str, fraction: float = 0.1, menu_size: int = 5) -> str:
    terms = []
    for k in range(menu_size):
        comb = " * ".join([f"GREATEST(CAST({n} AS DOUBLE) - {i}, 0) / {i + 1}" for i in range(k)]) or "1.0"
        terms.append(f"({comb}) * {fraction**k!r} * POW({1.0 - fraction!r}, GREATEST(CAST({n} AS DOUBLE) - {k}, 0))")
    return f"LEAST({' + '.join(terms)}, 1.0)"


POOL_SIZES_SQL = _POOLS_WITH + (
    "SELECT p.pool, COALESCE(c.products, 0) AS products, COALESCE(u.user_rows, 0) AS user_rows, "
    f"{_short_menu_chance_sql('COALESCE(c.products, 0)')} AS short_menu_chance "
    "FROM (VALUES " + ", ".join(f"('{p}')" for p in POOLS) + ") p(pool) "
    "LEFT JOIN (SELECT pool, COUNT(*) AS products FROM pools GROUP BY pool) c USING (pool) "
    f"LEFT JOIN (SELECT {POOL_SQL} AS pool, COUNT(*) AS user_rows FROM user_prefs GROUP BY 1) u USING (pool)"
)
NUTRIENT_PROFILE_BY_POOL_SQL = _POOLS_WITH + (
    "SELECT pool, COUNT(*) AS products, AVG(CAST(energy_kcal_100g AS DOUBLE)) AS avg_energy_kcal, "
    "AVG(CAST(fat_100g AS DOUBLE)) AS avg_fat, AVG(CAST(carbohydrates_100g AS DOUBLE)) AS avg_carbohydrates, "
    "AVG(CAST(proteins_100g AS DOUBLE)) AS avg_proteins, MIN(carbohydrates_100g) AS min_carbohydrates, "
    "MAX(carbohydrates_100g) AS max_carbohydrates FROM pools GROUP BY pool"
)
_VALUES = ", ".join(CATALOGUE_VALUE_COLUMNS)
DUPLICATE_CATALOGUE_ROWS_SQL = (
    f"SELECT {_VALUES}, COUNT(*) AS copies, MIN(product_id) AS min_product_id, MAX(product_id) AS max_product_id "
    f"FROM ({PRODUCT_CATALOGUE_SQL}) GROUP BY {_VALUES} HAVING COUNT(*) >= 2"
)
PRODUCT_NAME_TIES_SQL = (
    "SELECT product_name, COUNT(*) AS rows, MIN(product_id) AS first_product_id, MAX(product_id) AS last_product_id, "
    f"COUNT(DISTINCT ({_VALUES})) AS distinct_rows FROM ({PRODUCT_CATALOGUE_SQL}) GROUP BY product_name "
    "HAVING COUNT(*) >= 2"
)
_RULES = (
    [(c, "below zero", f"{c} < CAST(0 AS FLOAT)") for c in ["energy_kcal_100g", *GRAM_MEASURES]]
    + [(c, "above 100 g", f"{c} > CAST(100 AS FLOAT)") for c in GRAM_MEASURES]
    + [("energy_kcal_100g", "above 900 kcal", "energy_kcal_100g > CAST(900 AS FLOAT)")]
    + [("saturated_fat_100g", "above fat", "saturated_fat_100g > fat_100g")]
    + [("sugars_100g", "above carbohydrates", "sugars_100g > carbohydrates_100g")]
)
NUTRIENT_RANGE_VIOLATIONS_SQL = f"WITH catalogue AS ({PRODUCT_CATALOGUE_SQL}) " + " UNION ALL ".join(
    f"SELECT product_id, '{c}' AS column_name, '{rule}' AS rule, {c} AS value FROM catalogue WHERE {cond}"
    for c, rule, cond in _RULES
)
