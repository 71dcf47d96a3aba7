"""Global gap-free numbering, checked against a plain sort in Python."""

from __future__ import annotations

from pyspark.sql import functions as F

from pantry.operators.numbering import number_rows


def test_numbering_matches_sorted_order_with_a_hot_key(spark):
    # A third of the rows share one key, to exercise the salted split of hot groups.
    rows = [("hot", i % 3) for i in range(300)] + [(f"k{i:04d}", i % 7) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(5)
    out = number_rows(df, [F.col("k").asc(), F.col("v").asc()], "id", buckets=7).collect()
    ids = sorted(r["id"] for r in out)
    assert ids == list(range(1, len(rows) + 1))
    by_id = [(r["k"], r["v"]) for r in sorted(out, key=lambda r: r["id"])]
    assert by_id == sorted(rows)


def test_numbering_empty_and_start(spark):
    empty = spark.createDataFrame([], "k string")
    assert number_rows(empty, [F.col("k").asc()], "id").count() == 0
    df = spark.createDataFrame([("b",), ("a",)], "k string")
    got = {r["k"]: r["id"] for r in number_rows(df, [F.col("k").asc()], "id", start=10).collect()}
    assert got == {"a": 10, "b": 11}
