"""Behaviour on edge cases, one test per decision, on small rows built here."""

from __future__ import annotations

import os
import tempfile

from pantry.operators import catalogue as cat_ops
from pantry.operators import diets, menus
from pantry.plans import jobs
from pantry.sources import text
from pantry.sources.store import FolderStore, TableMissing
from tests.builders import EXPORT_SCHEMA, export_row, products, users, write_tables


def test_text_reader_is_permissive(spark):
    folder = tempfile.mkdtemp(prefix="text-")
    path = os.path.join(folder, "users.csv")
    # Made-up user file: a short row, an extra field, an empty and a quoted field.
    with open(path, "w", encoding="utf-8") as f:
        f.write("user_id,name,diet_type\n")
        f.write("1,Ann,Keto\n")
        f.write("2,Bo\n")
        f.write("3,Cy,LowCarb,extra\n")
        f.write('4,"Dee, Jr",\n')
    rows = [tuple(r) for r in text.read_delimited_strings(spark, path).collect()]
    assert rows == [("1", "Ann", "Keto"), ("2", "Bo", None), ("3", "Cy", "LowCarb"), ("4", "Dee, Jr", None)]


def _export(spark, rows):
    return spark.createDataFrame(rows, EXPORT_SCHEMA)


def test_cleaning_keeps_odd_but_readable_rows(spark):
    rows = [
        export_row("1", "   ", "5", "20"),  # white-space-only name stays
        export_row("2", "neg", "-1", "20"),  # negative stays
        export_row("3", "inf", "Infinity", "20"),  # infinity stays
        export_row("4", "dup", "5", "20"),
        export_row("4", "dup", "5", "20"),  # an exact repeat stays separate
        export_row("5", "nan", "NaN", "20"),  # NaN drops
        export_row("6", "comma", "1,5", "20"),  # unreadable drops
        export_row("7", "", "5", "20"),  # empty name drops
    ]
    cat = cat_ops.product_catalogue(_export(spark, rows)).collect()
    assert sorted(r["product_name"] for r in cat) == ["   ", "dup", "dup", "inf", "neg"]
    assert sorted(r["product_id"] for r in cat) == [1, 2, 3, 4, 5]


def test_names_sort_by_utf8_bytes(spark):
    rows = [export_row(str(i), n, "5", "20") for i, n in enumerate(["Éclair", "apple", "Zeste"])]
    cat = sorted(cat_ops.product_catalogue(_export(spark, rows)).collect(), key=lambda r: r["product_id"])
    assert [r["product_name"] for r in cat] == ["Zeste", "apple", "Éclair"]


def test_thresholds_bounds_and_unreadable_rules(spark):
    rows = [export_row("1", "on carb bound", "10", "20"), export_row("2", "on fat bound", "5", "15"),
            export_row("3", "in", "9.99", "15.01"), export_row("4", "lowcarb only", "24", "1")]
    cat = cat_ops.product_catalogue(_export(spark, rows))
    rules = spark.createDataFrame([(1, "Keto", " 10 "), (2, "LowCarb", "ten")], "line_no bigint, DietType string, "
                                  "MaxCarbohydrates_100g string")
    t = diets.read_thresholds(rules)
    assert t.keto_max_carbs == 10.0 and t.lowcarb_max_carbs is None
    assert [r["product_name"] for r in diets.keto_products(cat, t).collect()] == ["in"]
    assert diets.lowcarb_products(cat, t).count() == 0


def test_products_in_both_pools_are_stored_twice(spark):
    folder = write_tables(spark, export=products(60))
    stored = jobs.stored_products(spark, folder).groupBy("product_id").count().collect()
    both = {r["product_id"] for r in jobs.double_stored_products(spark, folder).collect()}
    assert both and {r["product_id"] for r in stored if r["count"] == 2} == both


def test_missing_daily_table_counts_as_empty(spark):
    store = FolderStore(spark, tempfile.mkdtemp(prefix="store-"))
    try:
        stored = store.read("daily_menus")
    except TableMissing:
        stored = None
    assert menus.first_menu_id(stored) == 1


def test_repeated_users_get_another_week(spark):
    rows = users(3) + users(3)[:1]
    folder = write_tables(spark, export=products(30), user_rows=rows)
    weekly = jobs.weekly_menus(spark, folder).collect()
    assert sorted(r["user_id"] for r in weekly) == [1, 1, 2, 3]
    assert len({r["menu_ids"] for r in weekly}) == 4
