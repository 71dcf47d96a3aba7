"""Reports over stored menus on small hand-built tables with known answers."""

from __future__ import annotations

from pantry.operators import history
from pantry.plans import jobs
from tests.builders import products, write_tables


def test_menu_diet_compliance(spark):
    export = products(60)
    user_rows = [
        ("1", "a", "Keto", None, None, None),
        ("2", "b", "Vegan", None, None, None),
        ("002", "b", "LowCarb", None, None, None),
        ("3", "c", "LowCarb", None, None, None),
    ]
    folder = write_tables(spark, export=export, user_rows=user_rows)
    catalogue_rows = {r["product_id"]: r for r in jobs.product_catalogue(spark, folder).collect()}
    keto = [p for p, r in catalogue_rows.items() if r["carbohydrates_100g"] < 10 and r["fat_100g"] > 15]
    not_lowcarb = [p for p, r in catalogue_rows.items() if r["carbohydrates_100g"] >= 25]
    lowcarb = [p for p, r in catalogue_rows.items() if r["carbohydrates_100g"] < 25]
    outside_keto = [p for p in catalogue_rows if p not in keto]
    history = [
        (1, 1, "Monday", f"{keto[0]},{outside_keto[0]}"),
        (1, 1, "Monday", f"{keto[0]},{outside_keto[0]}"),  # a repeated append counts once
        (2, 2, "Monday", f"{not_lowcarb[0]},9999"),  # 9999 is no catalogue id
        (3, 3, "Monday", f"{lowcarb[0]},x,"),  # malformed entries never comply
        (4, 7, "Monday", "1"),  # user 7 is not in the user file
        (5, 3, "Tuesday", ""),
    ]
    folder = write_tables(spark, export=export, user_rows=user_rows, history=history)
    got = {r["menu_id"]: (r["items"], r["outside_pool"]) for r in jobs.menu_diet_compliance(spark, folder).collect()}
    assert got == {1: (2, 1), 2: (2, 1), 3: (3, 2), 5: (0, 0)}


def test_repeated_picks_are_counted_in_more_parts_for_more_menus(spark, monkeypatch):
    monkeypatch.setattr(history, "MENUS_PER_PART", 2)
    days = ["Monday", "Tuesday", "Wednesday"]
    menus = [(3 * u + d, u, day, f"{u},{u},{100 + d}") for u in range(20) for d, day in enumerate(days)]
    stored = spark.createDataFrame(menus, "menu_id int, user_id int, day_of_week string, product_ids string")
    weeks = spark.createDataFrame([(u, f"{3 * u},{3 * u + 1},{3 * u + 2}") for u in range(20)], "user_id int, menu_ids string")
    picks = history.repeated_menu_picks(weeks, stored)
    assert picks.rdd.getNumPartitions() == 30
    assert sorted((r["user_id"], r["product_id"], r["days"]) for r in picks.collect()) == [(u, u, 3) for u in range(20)]
