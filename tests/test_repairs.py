"""Repairs of stored menus, on small made-up tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pantry.operators import repairs
from pantry.plans import jobs
from tests.builders import EXPORT_SCHEMA, HISTORY_SCHEMA, WEEKLY_SCHEMA, export_row, write_tables


def test_menus_get_their_own_ids_and_weeks_follow(spark):
    menus = [(5, 1, "Monday", "3"), (5, 1, "Monday", "3"), (5, 1, "Tuesday", "4"), (5, 2, "Monday", "1"), (6, 1, "Monday", "2"), (6, 2, "Monday", ""), (7, 2, "Friday", "9")]
    weeks = [(1, "5,5,5,6,x,,20"), (1, "5,5,5,6,x,,20"), (2, "5,6,7"), (3, "5"), (2, "")]
    history, weekly = spark.createDataFrame(menus, HISTORY_SCHEMA), spark.createDataFrame(weeks, WEEKLY_SCHEMA)
    separated = repairs.separate_menu_ids(history, weekly)
    want = {(5, 5, 1, "Monday", "3"), (21, 5, 1, "Tuesday", "4"), (22, 5, 2, "Monday", "1"), (6, 6, 1, "Monday", "2"), (23, 6, 2, "Monday", ""), (7, 7, 2, "Friday", "9")}
    rows = separated.collect()
    assert len(rows) == 6 and set(map(tuple, rows)) == want
    recited = repairs.recited_weeks(weekly, separated)
    assert sorted(map(tuple, recited.collect())) == [(1, "5,21,5,6,x,,20"), (2, ""), (2, "22,23,7"), (3, "5")]
    again = repairs.separate_menu_ids(separated.drop("old_menu_id"), recited)
    assert all(r["menu_id"] == r["old_menu_id"] for r in again.collect())
    kept = repairs.recited_weeks(recited, again)
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, recited.collect()))


def test_menus_name_the_same_products_by_lasting_ids(spark):
    old, new = dt.datetime(2020, 1, 1), dt.datetime(2026, 1, 1)
    row = lambda code, name, when=old: export_row(code, name, "1", "20", when)
    # By name the old catalogue is: 1 bread (c), 2 and 3 milk (a and b, equal), 4 tea (d), 5 tea 2 (d, a later version).
    export = [row("c", "bread"), row("b", "milk"), row("a", "milk"), row("d", "tea"), row("d", "tea 2", dt.datetime(2021, 1, 1)), row("e", "apple", new)]
    history = [(1, 1, "Monday", "1,2,3"), (1, 1, "Monday", "1,2,3"), (2, 1, "Tuesday", "4,5,6,x"), (3, 1, "Friday", "")]
    folder = write_tables(spark, export=export, history=history)
    ids = {r["code"]: r["product_id"] for r in jobs.stable_product_ids(spark, folder).collect()}
    assert ids == {"c": 1, "a": 2, "b": 3, "d": 4, "e": 5}
    got = sorted(tuple(r)[3:] for r in jobs.renumber_stored_menus(spark, folder).collect())
    assert got == [("", "", 0), ("1,2,3", "1,2,2", 0), ("1,2,3", "1,2,2", 0), ("4,5,6,x", "4,4", 2)]


def test_lasting_ids_of_very_many_equal_products(spark):
    earlier = spark.createDataFrame([export_row("", "milk", "1", "20")], EXPORT_SCHEMA).crossJoin(spark.range(5000))
    earlier = earlier.withColumn("code", F.col("id").cast("string")).drop("id")
    others = [export_row(None, "apple", "1", "20"), export_row("tea", "tea", "1", "20"), export_row("zest", "zest", "n/a", "20")]
    earlier = earlier.unionByName(spark.createDataFrame(others, EXPORT_SCHEMA))
    register = spark.createDataFrame([("4999", 7), ("17", 9), ("tea", 3), ("zest", 1), (None, 2)], "code string, product_id long")
    ids = repairs.lasting_ids(earlier, register)
    # By name the catalogue is: 1 apple, whose barcode is missing, 2 to 5001 milk, 5002 tea.
    assert sorted(map(tuple, ids.collect())) == [*((k, 7) for k in range(2, 5002)), (5002, 3)]
    # The numbered products are read once.
    assert ids._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
