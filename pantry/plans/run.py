"""The weekly menu run: export, rules and users in; four tables appended.

One run, whatever the number of users, costs a fixed number of passes: the
catalogue and the user order are each computed once (and stored), the
next menu id is read once before any write, and each output table is appended
by a single distributed write. Everything that can make the run fail (missing
columns, a missing diet rule, a bad user id, a menu id past 32 bits) is checked
before the first append.

A run is not idempotent: a second run on the same input appends all four tables
again, its menu ids following the first run's. One writer at a time is assumed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from pantry.operators import catalogue as cat_ops
from pantry.operators import diets, history, menus, users
from pantry.schemas import (
    DAILY_TABLE,
    DEFAULT_FRACTION,
    DEFAULT_MENU_SIZE,
    PRODUCTS_TABLE,
    USERS_TABLE,
    WEEKLY_TABLE,
)
from pantry.operators.numbering import stored
from pantry.sources import text
from pantry.sources.store import TableMissing

#: The tables of a run in the order in which it appends them.
TABLES = (PRODUCTS_TABLE, USERS_TABLE, DAILY_TABLE, WEEKLY_TABLE)
REPORT_SCHEMA = "table_name string, status string, rows bigint, error string"


class AppendFailed(Exception):
    """An append failed and the run was not asked to keep going; ``report`` holds the outcomes."""

    def __init__(self, message: str, report: list[tuple]):
        super().__init__(message)
        self.report = report


@dataclass
class RunOutputs:
    """The tables one run appends, and the run's id range."""

    tables: list[tuple[str, DataFrame]]
    first_menu_id: int
    last_menu_id: int
    heads: DataFrame
    routed: DataFrame
    thresholds: diets.Thresholds


def stored_daily_menus(store) -> DataFrame | None:
    """The store's daily menus, or None when the table was never written."""
    try:
        return store.read(DAILY_TABLE)
    except TableMissing:
        return None


def prepare_run(
    export: DataFrame,
    rules: DataFrame,
    user_rows: DataFrame,
    stored_daily: DataFrame | None,
    *,
    seed: int,
    fraction: float = DEFAULT_FRACTION,
    menu_size: int = DEFAULT_MENU_SIZE,
    reserve_ids: Callable[[int, int], int] = lambda first, count: first,
    heads: DataFrame | None = None,
) -> RunOutputs:
    """Validate the inputs and build (lazily) the four tables of one run.

    ``reserve_ids`` is given the id after the highest stored one and the number of menus, and returns the first id to use.
    A run that goes on after its products are stored passes the pool ``heads`` of its first start. It then needs no
    catalogue, and the products table is left out.
    """
    cat_ops.check_required_columns(export)
    t = diets.read_thresholds(rules)
    users.check_user_ids(user_rows)
    first_id = menus.first_menu_id(stored_daily)
    catalogue = cat_ops.product_catalogue(export) if heads is None else None
    routed = users.route_users(user_rows)
    u = routed.count()
    first_id = reserve_ids(first_id, 7 * u)
    menus.check_id_range(first_id, u)
    tables = []
    if heads is None:
        heads = menus.stored_heads(catalogue, t, fraction, menu_size)
        tables.append((PRODUCTS_TABLE, diets.stored_products(catalogue, t)))
    daily = menus.daily_menus(routed, catalogue, t, first_id, seed=seed, fraction=fraction, menu_size=menu_size, heads=heads)
    weekly = menus.weekly_menus(routed, first_id)
    tables += [(USERS_TABLE, user_rows), (DAILY_TABLE, daily), (WEEKLY_TABLE, weekly)]
    return RunOutputs(tables, first_id, first_id + 7 * u - 1, heads, routed, t)


def append_with_report(store, tables: list[tuple[str, DataFrame]], *, keep_going: bool = False) -> list[tuple]:
    """Append each table as one write, in order, and report (table, status, rows, error).

    Rows are counted while they are written.

    With ``keep_going`` false the first failure raises AppendFailed after the
    report is complete up to it. With true the remaining tables are still tried,
    except that weekly_menus is skipped when daily_menus failed.
    """
    report: list[tuple] = []
    daily_failed = False
    for name, df in tables:
        if name == WEEKLY_TABLE and daily_failed:
            report.append((name, "skipped", 0, "daily_menus append failed"))
            continue
        try:
            written = Observation()
            store.append(name, df.observe(written, F.count(F.lit(1)).alias("rows")))
            report.append((name, "ok", written.get["rows"], None))
        except Exception as exc:
            message = f"{type(exc).__name__}: {exc}".strip() or "append failed"
            report.append((name, "failed", 0, message[:2000]))
            daily_failed = daily_failed or name == DAILY_TABLE
            if not keep_going:
                raise AppendFailed(f"append to {name} failed", report) from exc
    return report


def report_frame(spark: SparkSession, report: list[tuple]) -> DataFrame:
    return spark.createDataFrame(report, REPORT_SCHEMA)


def weekly_menu_run(
    spark: SparkSession,
    export: DataFrame,
    rules: DataFrame,
    user_rows: DataFrame,
    store,
    *,
    seed: int,
    fraction: float = DEFAULT_FRACTION,
    menu_size: int = DEFAULT_MENU_SIZE,
    keep_going: bool = False,
) -> DataFrame:
    """Run once: returns one report row per table (table_name, rows_appended, status)."""
    run = prepare_run(
        export, rules, user_rows, stored_daily_menus(store), seed=seed, fraction=fraction, menu_size=menu_size
    )
    report = append_with_report(store, run.tables, keep_going=keep_going)
    return report_frame(spark, report).select(
        "table_name",
        F.col("rows").alias("rows_appended"),
        F.when(F.col("status") == "ok", F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
    )


def weekly_run_from_files(
    spark: SparkSession, export_path: str, rules_path: str, users_path: str, store, *, seed: int
) -> DataFrame:
    """Run once from the three delivered text files: the report of ``weekly_menu_run``.

    Each file, or folder of files, is kept as Parquet. The rule lines count in the order of file names and lines.
    """
    export = stored(text.read_export_text(spark, export_path, infer_types=False, multi_line=True), "export")
    rules = text.read_numbered_lines(spark, rules_path, "line_no")
    user_rows = stored(text.read_delimited_strings(spark, users_path, multi_line=True), "users")
    return weekly_menu_run(spark, export, rules, user_rows, store, seed=seed)


def rerun_weeks(
    spark: SparkSession,
    export: DataFrame,
    rules: DataFrame,
    user_rows: DataFrame,
    store,
    *,
    runs: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Run the job ``runs`` times; return every daily menu row the runs appended, with its run number.

    Each run reads the menu counter from the store after the previous run's
    writes, and uses its own seed so that picks of different runs are independent.
    """
    ranges = []
    for r in range(1, runs + 1):
        run = prepare_run(export, rules, user_rows, stored_daily_menus(store), seed=seed + r - 1)
        append_with_report(store, run.tables)
        ranges.append((r, run.first_menu_id, run.last_menu_id))
    daily = store.read(DAILY_TABLE)
    run_no = None
    for r, lo, hi in ranges:
        cond = F.col("menu_id").between(lo, hi)
        run_no = F.when(cond, F.lit(r)) if run_no is None else run_no.when(cond, F.lit(r))
    return daily.select(
        run_no.alias("run"),
        F.col("menu_id").cast("int").alias("menu_id"),
        "user_id",
        "day_of_week",
        "product_ids",
    ).filter(F.col("run").isNotNull())


def repair_missing_menus(
    store, weekly: DataFrame, routed: DataFrame, catalogue: DataFrame, t: diets.Thresholds, *, seed: int
) -> DataFrame:
    """Draw the menus that stored weeks cite but the store lacks, append them and return them.

    The stored rows stay as they are, and a second repair finds nothing to add.
    """
    slots = history.missing_menu_slots(weekly, store.read(DAILY_TABLE), routed)
    made = stored(menus.daily_menus_from_picks(menus.picked_slots(slots, catalogue, t, seed=seed)), "repaired-menus")
    store.append(DAILY_TABLE, made)
    return made


def menu_readback(store, k: int = 20) -> DataFrame:
    """The k stored daily menus with the lowest ids (then user, day, list), ranked 1..k."""
    daily = store.read(DAILY_TABLE)
    order = [F.col("menu_id").asc(), F.col("user_id").asc(), F.col("day_of_week").asc(), F.col("product_ids").asc()]
    top = daily.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        F.col("menu_id").cast("bigint").alias("menu_id"),
        "user_id",
        "day_of_week",
        "product_ids",
    )


def store_catalogue(store, catalogue: DataFrame, table: str = "catalogue") -> DataFrame:
    """Append the whole numbered catalogue to its own table and read it back."""
    store.append(table, catalogue)
    return store.read(table)


# --- DuckDB check SQL (tables registered as views under their names) ---------------

# The 20 stored menus with the lowest ids after a run. This run's ids all exceed the
# stored ones, so with at least 20 stored rows they all come from menu_history.
MENU_READBACK_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY menu_id, user_id, day_of_week, product_ids) AS INTEGER) AS rank, "
    "menu_id, user_id, day_of_week, product_ids FROM "
    "(SELECT * FROM menu_history ORDER BY menu_id, user_id, day_of_week, product_ids LIMIT 20)"
)
