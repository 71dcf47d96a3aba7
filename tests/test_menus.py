"""Daily and weekly menus: ids, pools, repeatability and the pick's distribution."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from pantry.operators import menus
from pantry.operators.diets import Thresholds
from pantry.plans import jobs
from pantry.schemas import WEEKDAYS
from tests.builders import products, users, write_tables


@pytest.fixture(scope="module")
def planner_input(spark):
    history = [(40, 1, "Monday", "1,2"), (41, 1, "Tuesday", ""), (41, 1, "Tuesday", "")]
    return write_tables(spark, export=products(400), user_rows=users(60), history=history)


def test_menu_ids_continue_after_stored_ones(spark, planner_input):
    daily = jobs.daily_menus(spark, planner_input).collect()
    ids = sorted(r["menu_id"] for r in daily)
    assert ids == list(range(42, 42 + 7 * 60))
    weekly = jobs.weekly_menus(spark, planner_input).collect()
    assert len(weekly) == 60
    by_id = {r["menu_id"]: r for r in daily}
    for w in weekly:
        week = [int(x) for x in w["menu_ids"].split(",")]
        assert week == list(range(week[0], week[0] + 7))
        assert [by_id[m]["day_of_week"] for m in week] == WEEKDAYS
        assert {by_id[m]["user_id"] for m in week} == {w["user_id"]}


def test_picks_come_from_the_users_pool(spark, planner_input):
    pools = {}
    for r in jobs.diet_pools(spark, planner_input).collect():
        pools.setdefault(r["pool"], set()).add(r["product_id"])
    routed = {r["user_id"]: r["pool"] for r in jobs.route_users(spark, planner_input).collect()}
    for r in jobs.daily_menus(spark, planner_input).collect():
        picks = [int(x) for x in r["product_ids"].split(",")] if r["product_ids"] else []
        assert picks == sorted(set(picks)) and len(picks) <= 5
        assert set(picks) <= pools[routed[r["user_id"]]]


def test_picks_repeat_for_a_seed_whatever_the_partitioning(spark, planner_input):
    first = sorted(map(tuple, jobs.daily_menus(spark, planner_input, seed=7).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(map(tuple, jobs.daily_menus(spark, planner_input, seed=7).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    other = sorted(map(tuple, jobs.daily_menus(spark, planner_input, seed=8).collect()))
    assert first == again
    assert first != other


def test_pick_positions_follow_the_bernoulli_pass(spark):
    # Every product lands in the All pool; 2000 user rows give 14000 menus.
    folder = write_tables(spark, export=products(600), user_rows=[(str(i), "u", None, None, None, None)
                                                                  for i in range(2000)])
    rows = jobs.daily_menus(spark, folder).collect()
    fifth = [int(r["product_ids"].split(",")[4]) for r in rows]
    first = [int(r["product_ids"].split(",")[0]) for r in rows]
    # Positions equal ids here (the All pool holds ids 1..600); k-th survivor averages k / 0.1.
    assert abs(sum(first) / len(first) - 10) < 0.5
    assert abs(sum(fifth) / len(fifth) - 50) < 1.5


def test_short_menus_from_a_small_pool(spark):
    # 20 Keto products: a menu is short with probability P(Binomial(20, 0.1) < 5).
    export = products(20, carbs_of=lambda i: "1", fat_of=lambda i: "40")
    folder = write_tables(spark, export=export, user_rows=[(str(i), "u", "Keto", None, None, None)
                                                            for i in range(1500)])
    rows = jobs.daily_menus(spark, folder).collect()
    short = sum(1 for r in rows if len([x for x in r["product_ids"].split(",") if x]) < 5) / len(rows)
    p = sum(math.comb(20, k) * 0.1**k * 0.9 ** (20 - k) for k in range(5))
    assert abs(short - p) < 0.02


def test_menu_items_carry_catalogue_rows(spark, planner_input):
    items = jobs.menu_items(spark, planner_input)
    catalogue = {r["product_id"]: r for r in jobs.product_catalogue(spark, planner_input).collect()}
    daily = {r["menu_id"]: r["product_ids"] for r in jobs.daily_menus(spark, planner_input).collect()}
    got = {}
    for r in items.collect():
        assert r["product_name"] == catalogue[r["product_id"]]["product_name"]
        got.setdefault(r["menu_id"], []).append(r["product_id"])
    for menu_id, ids in daily.items():
        assert sorted(got.get(menu_id, [])) == ([int(x) for x in ids.split(",")] if ids else [])


def test_uniform_menus_draw_distinct_products_from_the_pool(spark, planner_input):
    pools = {}
    for r in jobs.diet_pools(spark, planner_input).collect():
        pools.setdefault(r["pool"], set()).add(r["product_id"])
    routed = {r["user_id"]: r["pool"] for r in jobs.route_users(spark, planner_input).collect()}
    for r in jobs.uniform_daily_menus(spark, planner_input).collect():
        picks = [int(x) for x in r["product_ids"].split(",")]
        assert len(picks) == min(5, len(pools[routed[r["user_id"]]])) == len(set(picks))
        assert set(picks) <= pools[routed[r["user_id"]]]


def test_rare_picks_reach_far_into_the_pool(spark):
    # With a keep probability of 1 in 100,000 most menus of a 3,000-product pool are empty: 3 % have a product.
    catalogue = spark.range(1, 3001).selectExpr(
        "cast(id as int) product_id", "cast(50 as float) carbohydrates_100g", "cast(1 as float) fat_100g"
    )
    routed = spark.range(1, 2001).selectExpr("cast(id as int) user_seq", "cast(id as int) user_id", "'All' pool")
    t = Thresholds(keto_max_carbs=10.0, lowcarb_max_carbs=25.0, keto_line=1, lowcarb_line=2)
    rows = menus.daily_menus(routed, catalogue, t, 1, seed=3, fraction=0.00001).collect()
    picked = [int(r["product_ids"]) for r in rows if r["product_ids"] and "," not in r["product_ids"]]
    assert len(rows) == 14000 and 330 < len(picked) < 510
    assert min(picked) < 300 and max(picked) > 2700


def test_uniform_menus_favour_no_product(spark):
    folder = write_tables(spark, export=products(20), user_rows=[(str(i), "u", None, None, None, None) for i in range(600)])
    counts = Counter(x for r in jobs.uniform_daily_menus(spark, folder).collect() for x in r["product_ids"].split(","))
    # 4,200 menus of 5 from 20 products: 1,050 each, standard deviation 28.
    assert len(counts) == 20 and all(abs(n - 1050) < 140 for n in counts.values())
