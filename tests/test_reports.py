"""Reports with answers worked out by hand on small made-up tables."""

from __future__ import annotations

import datetime as dt

from pantry.operators import diets, history
from pantry.operators.diets import Thresholds
from pantry.plans import jobs
from tests.builders import HISTORY_SCHEMA, USERS_SCHEMA, WEEKLY_SCHEMA, products, write_tables

DAYS = [dt.datetime(2024, 1, day) for day in (1, 2, 3)]


def test_products_rank_by_score_then_id_in_each_pool(spark):
    rows = [(1, "a", 5.0, 1.0, 20.0), (2, "b", -3.0, 20.0, 20.0), (3, "c", 5.0, 50.0, 1.0), (4, "d", float("-inf"), 1.0, 1.0)]
    columns = "product_id int, product_name string, nutriscore_score float, carbohydrates_100g float, fat_100g float"
    t = Thresholds(keto_max_carbs=10.0, lowcarb_max_carbs=25.0, keto_line=1, lowcarb_line=2)
    ranked = diets.rank_by_nutriscore(spark.createDataFrame(rows, columns), t).collect()
    order = {}
    for r in sorted(ranked, key=lambda r: r["rank"]):
        order.setdefault(r["pool"], []).append((r["rank"], r["product_id"]))
    assert order == {
        "Keto": [(1, 1)], "LowCarb": [(1, 4), (2, 2), (3, 1)], "All": [(1, 4), (2, 2), (3, 1), (4, 3)]
    }


def test_shopping_list_counts_each_stored_menu_once(spark):
    stored = [(1, 7, "Monday", "1,2"), (1, 7, "Monday", "1,2"), (2, 7, "Tuesday", "1,x,9"), (3, 8, "Monday", "1")]
    weekly = [(7, "1,2,2,3"), (7, "1,2,2,3"), (8, "4")]
    names = spark.createDataFrame([(1, "tea"), (2, "rice")], "product_id int, product_name string")
    got = history.weekly_shopping_list(
        spark.createDataFrame(weekly, WEEKLY_SCHEMA), spark.createDataFrame(stored, HISTORY_SCHEMA), names
    )
    assert sorted(map(tuple, got.collect())) == [
        (7, "1,2,2,3", 1, "tea", 2), (7, "1,2,2,3", 2, "rice", 1), (7, "1,2,2,3", 9, None, 1)
    ]


def test_weeks_far_off_their_targets_are_flagged(spark):
    nutrition = spark.createDataFrame(
        [(1, "a", 2, 0, 2000.0, 10.0, 0.0, 50.0), (2, "b", 0, 0, 0.0, 0.0, 0.0, 0.0), (3, "c", 1, 0, 900.0, 1.0, 1.0, 1.0)],
        "user_id int, menu_ids string, menus_found int, items bigint, energy_kcal double, fat double, "
        "carbohydrates double, proteins double",
    )
    people = [("1", "x", "Keto", None, None, None), ("01", "x", "soup", None, None, None), ("2", "y", "Keto", None, None, None)]
    targets = spark.createDataFrame(
        [(2, "Keto", 9.0, 9.0, 9.0, 9.0), (1, "Keto", 1000.0, None, 0.0, float("nan")), (3, "All", 4000.0, None, None, None)],
        "line_no bigint, DietType string, energy_kcal double, fat double, carbohydrates double, proteins double",
    )
    got = history.weekly_nutrition_targets(nutrition, spark.createDataFrame(people, USERS_SCHEMA), targets, 0.5)
    assert sorted(map(tuple, got.collect()), key=str) == [
        (1, "a", "All", 2, 0.25, None, None, None, True),
        (1, "a", "Keto", 2, 1.0, None, None, None, False),
        (2, "b", "Keto", 0, None, None, None, None, None),
        (3, "c", None, 1, None, None, None, None, None),
    ]


def test_ids_of_any_length_are_ids(spark):
    long_id = "9" * 30
    weekly = [(1, f"1,2,3,4,5,6,{long_id}"), (1, "1,2,3,4,5,6,06"), (1, "1,2,3,4,5,6,7")]
    stored = [(i, 1, "Monday", "") for i in range(1, 8)]
    got = history.weekly_integrity(spark.createDataFrame(weekly, WEEKLY_SCHEMA), spark.createDataFrame(stored, HISTORY_SCHEMA))
    assert sorted(map(tuple, got.collect())) == [
        (1, "1,2,3,4,5,6,06", "bad list", None), (1, f"1,2,3,4,5,6,{long_id}", "missing menu", 1)
    ]


def test_repair_makes_missing_menus_once(spark):
    people = [("1", "x", "Keto", None, None, None), ("1", "y", None, None, None, None)]
    stored = [(i, 1, "Monday", "") for i in (1, 2, 3, 4, 6)]
    weekly = [(1, "1,2,3,4,5,6,7"), (1, "1,2,3,4,5,6,7"), (9, "5,1,2,3,4,6,8000000000"), (1, "50,51")]
    folder = write_tables(spark, export=products(100), user_rows=people, history=stored, weekly=weekly)
    made = jobs.missing_menu_repair(spark, folder)
    assert sorted((r["menu_id"], r["user_id"], r["day_of_week"]) for r in made.collect()) == [
        (5, 1, "Friday"), (5, 9, "Monday"), (7, 1, "Sunday"), (8000000000, 9, "Sunday")
    ]
    again = write_tables(
        spark, export=products(100), user_rows=people, history=stored + list(map(tuple, made.collect())), weekly=weekly
    )
    assert jobs.missing_menu_repair(spark, again).count() == 0
