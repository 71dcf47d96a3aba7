"""Readers for the planner's input tables when they are stored as Parquet.

Parquet keeps column pruning and predicate pushdown at the scan, so every job
reads only the columns it selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pantry.session import path_exists

PRODUCT_EXPORT = "product_export"
DIET_RULES = "diet_rules"
USER_PREFS = "user_prefs"
MENU_HISTORY = "menu_history"
WEEKLY_HISTORY = "weekly_history"

MENU_SCHEMA = "menu_id bigint, user_id int, day_of_week string, product_ids string"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def product_export(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PRODUCT_EXPORT)


def diet_rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DIET_RULES)


def user_prefs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, USER_PREFS)


def menu_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MENU_HISTORY)


def stored_menus(spark: SparkSession, folder: str) -> DataFrame:
    """The stored daily menus, or an empty table when none were ever stored."""
    if path_exists(spark, f"{folder.rstrip('/')}/{MENU_HISTORY}.parquet"):
        return menu_history(spark, folder)
    return spark.createDataFrame([], MENU_SCHEMA)


def weekly_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WEEKLY_HISTORY)
