"""Small input tables built by the tests themselves, written as Parquet folders.

All names, ids and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

EXPORT_SCHEMA = (
    "code string, created_t timestamp, last_modified_t timestamp, product_name string, brands string, "
    "countries string, categories string, labels string, ingredients_text string, nutriscore_score string, "
    "energy_kcal_100g string, fat_100g string, saturated_fat_100g string, carbohydrates_100g string, "
    "sugars_100g string, fiber_100g string, proteins_100g string, salt_100g string"
)
RULES_SCHEMA = "line_no bigint, DietType string, MaxCarbohydrates_100g string"
USERS_SCHEMA = "user_id string, name string, diet_type string, country string, signed_up string, notes string"
HISTORY_SCHEMA = "menu_id bigint, user_id int, day_of_week string, product_ids string"
WEEKLY_SCHEMA = "user_id int, menu_ids string"

T0 = dt.datetime(2020, 1, 1)


def export_row(code: str, name: str, carbs: str, fat: str, when: dt.datetime = T0) -> tuple:
    return (code, T0, when, name, "brand", "FR", "snacks", "none", "water, salt", "3", "100", fat, "1",
            carbs, "1", "1", "5", "0.1")


def products(n: int, carbs_of=lambda i: str(i % 40), fat_of=lambda i: str(5 + i % 30)) -> list[tuple]:
    return [export_row(f"{i:013d}", f"product {i:05d}", carbs_of(i), fat_of(i)) for i in range(n)]


DEFAULT_RULES = [(1, "Keto", "10"), (2, "LowCarb", "25"), (3, "keto", "50"), (4, "Keto", "99")]


def users(n: int) -> list[tuple]:
    diets = ["Keto", "LowCarb", "Vegan", None, "keto"]
    return [(str(i), f"user {i}", diets[i % len(diets)], "FR", "2024-01-01 00:00:00", None) for i in range(1, n + 1)]


def write_tables(spark, *, export, rules=DEFAULT_RULES, user_rows=(), history=(), weekly=()) -> str:
    """A folder with the planner's tables; a table given as None is left out."""
    folder = tempfile.mkdtemp(prefix="pantry-input-")
    for name, rows, schema in [
        ("product_export", export, EXPORT_SCHEMA),
        ("diet_rules", rules, RULES_SCHEMA),
        ("user_prefs", user_rows, USERS_SCHEMA),
        ("menu_history", history, HISTORY_SCHEMA),
        ("weekly_history", weekly, WEEKLY_SCHEMA),
    ]:
        if rows is None:
            continue
        spark.createDataFrame(list(rows), schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
