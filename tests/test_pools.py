"""Pool heads against a brute-force sort, with heads that span several id blocks."""

from __future__ import annotations

from pyspark.sql import functions as F

from pantry.operators.diets import Thresholds, pool_heads


def test_pool_heads_match_brute_force(spark):
    n, k = 20000, 1055
    catalogue = spark.range(n).select(
        (F.col("id") + 1).cast("int").alias("product_id"),
        (F.col("id") % 50).cast("float").alias("carbohydrates_100g"),
        F.when(F.col("id") % 3 == 0, F.lit(10.0)).otherwise(F.lit(20.0)).cast("float").alias("fat_100g"),
    )
    t = Thresholds(keto_max_carbs=10.0, lowcarb_max_carbs=25.0, keto_line=1, lowcarb_line=2)
    got = {}
    for r in pool_heads(catalogue, t, k).collect():
        got.setdefault(r["pool"], []).append((r["pos"], r["product_id"]))
    rows = [(i + 1, float(i % 50), 10.0 if i % 3 == 0 else 20.0) for i in range(n)]
    want = {
        "Keto": [p for p, c, f in rows if c < 10 and f > 15][:k],
        "LowCarb": [p for p, c, f in rows if c < 25][:k],
        "All": [p for p, _, _ in rows][:k],
    }
    for pool, ids in want.items():
        assert [pid for _, pid in sorted(got[pool])] == ids
        assert sorted(pos for pos, _ in got[pool]) == list(range(1, len(ids) + 1))


def test_empty_pool_has_no_head(spark):
    catalogue = spark.createDataFrame([(1, 50.0, 1.0)], "product_id int, carbohydrates_100g float, fat_100g float")
    t = Thresholds(keto_max_carbs=None, lowcarb_max_carbs=10.0, keto_line=1, lowcarb_line=2)
    pools = {r["pool"] for r in pool_heads(catalogue, t, 5).collect()}
    assert pools == {"All"}
