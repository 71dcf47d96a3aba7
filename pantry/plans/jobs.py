"""Ready-to-run jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding the planner's Parquet
tables (product_export, diet_rules, user_prefs, menu_history, weekly_history)
and returns a DataFrame. Jobs that append tables write under a fresh folder in
the session's checkpoint folder (shared storage) and return what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.functions.random import uniform
from pantry.operators import catalogue as cat_ops
from pantry.operators import bans as ban_ops
from pantry.operators import diets, estimates, history, menus, numbering, portions, profiling, register, repairs, sameness, swaps, users, versions
from pantry.plans import journal
from pantry.plans import run as run_plan
from pantry.schemas import (
    DAILY_TABLE,
    DEFAULT_FRACTION,
    DEFAULT_MENU_SIZE,
    POOLS,
    PRODUCTS_TABLE,
    USERS_TABLE,
    WEEKLY_TABLE,
)
from pantry.session import fresh_folder
from pantry.sources import tables
from pantry.sources.store import FolderStore

SEED = 42
# Export rows modified before this time count as the first load.
CUTOFF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _catalogue(spark: SparkSession, folder: str) -> DataFrame:
    return cat_ops.product_catalogue(tables.product_export(spark, folder))


def _thresholds(spark: SparkSession, folder: str) -> diets.Thresholds:
    return diets.read_thresholds(tables.diet_rules(spark, folder))


def _run_store(spark: SparkSession, folder: str, label: str) -> FolderStore:
    return FolderStore(spark, fresh_folder(spark, label), base={DAILY_TABLE: tables.stored_menus(spark, folder)})


def _routed(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """This run's user rows with their pools, and its first menu id."""
    user_rows = tables.user_prefs(spark, folder)
    users.check_user_ids(user_rows)
    first_id = menus.first_menu_id(tables.stored_menus(spark, folder))
    routed = users.route_users(user_rows)
    menus.check_id_range(first_id, routed.count())
    return routed, first_id


def _menu_inputs(spark: SparkSession, folder: str):
    t = _thresholds(spark, folder)
    routed, first_id = _routed(spark, folder)
    return _catalogue(spark, folder), t, routed, first_id


def _cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue's rows without ids, for reports that need none."""
    return cat_ops.clean_export(tables.product_export(spark, folder))


def _appended(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Append rows to a table of a fresh store and read them back."""
    store = FolderStore(spark, fresh_folder(spark, name))
    store.append(name, df)
    return store.read(name)


# --- catalogue and export ---------------------------------------------------


def product_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned, numbered 14-column catalogue."""
    return _catalogue(spark, folder)


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cat_ops.row_counts(tables.product_export(spark, folder))


def quarantined_products(spark: SparkSession, folder: str) -> DataFrame:
    """Rows cleaning drops, written to a quarantine table and read back."""
    store = FolderStore(spark, fresh_folder(spark, "quarantine"))
    store.append("quarantined_products", cat_ops.quarantined_products(tables.product_export(spark, folder)))
    return store.read("quarantined_products")


def export_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return cat_ops.export_quality_report(tables.product_export(spark, folder))


def export_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The required columns; when one is absent the job fails, the rows being on the exception."""
    export = tables.product_export(spark, folder)
    cat_ops.check_required_columns(export)
    return cat_ops.required_columns(export)


def cast_nutrients(spark: SparkSession, folder: str) -> DataFrame:
    return cat_ops.cast_nutrients(tables.product_export(spark, folder))


def profile_table(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_table(tables.product_export(spark, folder))


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.infer_column_types(tables.product_export(spark, folder))


def repeated_codes(spark: SparkSession, folder: str) -> DataFrame:
    return versions.repeated_codes(tables.product_export(spark, folder))


def latest_product_versions(spark: SparkSession, folder: str) -> DataFrame:
    return versions.latest_versions(tables.product_export(spark, folder))


def same_products(spark: SparkSession, folder: str, min_share: float = 0.9) -> DataFrame:
    """Current products with the group of barcodes under which each is recorded."""
    return sameness.same_products(versions.latest_versions(tables.product_export(spark, folder), with_counts=False), min_share)


def export_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    return versions.version_diff(tables.product_export(spark, folder))


def catalogue_upsert_by_code(spark: SparkSession, folder: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Build the code-keyed table from rows before the cutoff, merge the rest, store and read back."""
    merged = versions.catalogue_upsert_by_code(tables.product_export(spark, folder), cutoff)
    return _appended(spark, "products_by_code", merged)


def stable_product_ids(spark: SparkSession, folder: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Load the rows before the cutoff, then all others; each load reads the register that the one before stored."""
    export = tables.product_export(spark, folder)
    before, _ = versions.split_at_cutoff(export, cutoff)
    ids = spark.createDataFrame([], register.REGISTER_SCHEMA)
    for load, delivered in enumerate([before, export], 1):
        ids = numbering.stored(register.updated_register(ids, delivered, load), "product-register")
    return ids


def renumber_stored_menus(spark: SparkSession, folder: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Stored menus, which cite the catalogue of before the cutoff, rewritten to the lasting ids and stored anew."""
    before, _ = versions.split_at_cutoff(tables.product_export(spark, folder), cutoff)
    ids = repairs.lasting_ids(before, stable_product_ids(spark, folder, cutoff))
    return _appended(spark, "renumbered_menus", repairs.renumbered_menus(_hist(spark, folder), ids))


def missing_nutriscore_estimates(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.missing_nutriscore_estimates(tables.product_export(spark, folder))


def export_updates_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return versions.export_updates_by_month(tables.product_export(spark, folder))


def approx_nutrient_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_nutrient_quantiles(_cleaned(spark, folder))


def nutrient_range_violations(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.nutrient_range_violations(_catalogue(spark, folder))


def duplicate_catalogue_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_catalogue_rows(_catalogue(spark, folder))


def product_name_ties(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.product_name_ties(_catalogue(spark, folder))


def sample_products(spark: SparkSession, folder: str, fraction: float = DEFAULT_FRACTION, seed: int = SEED) -> DataFrame:
    """A seeded Bernoulli sample: a product is kept when a hash of (seed, product_id) falls below the fraction."""
    return _catalogue(spark, folder).filter(uniform(seed, F.col("product_id")) < F.lit(fraction))


def store_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    store = FolderStore(spark, fresh_folder(spark, "catalogue"))
    return run_plan.store_catalogue(store, _catalogue(spark, folder))


# --- diets and pools ----------------------------------------------------------


def diet_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    rules = tables.diet_rules(spark, folder)
    diets.read_thresholds(rules)
    return diets.diet_thresholds(rules)


def diet_pools(spark: SparkSession, folder: str) -> DataFrame:
    return diets.diet_pools(_catalogue(spark, folder), _thresholds(spark, folder))


def diet_swaps(spark: SparkSession, folder: str) -> DataFrame:
    return swaps.diet_swaps(_catalogue(spark, folder), _thresholds(spark, folder))


def keto_products(spark: SparkSession, folder: str) -> DataFrame:
    return diets.keto_products(_catalogue(spark, folder), _thresholds(spark, folder))


def lowcarb_products(spark: SparkSession, folder: str) -> DataFrame:
    return diets.lowcarb_products(_catalogue(spark, folder), _thresholds(spark, folder))


def stored_products(spark: SparkSession, folder: str) -> DataFrame:
    t = _thresholds(spark, folder)
    return _appended(spark, PRODUCTS_TABLE, diets.stored_products(_catalogue(spark, folder), t))


def catalogue_rank_by_nutriscore(spark: SparkSession, folder: str) -> DataFrame:
    return diets.rank_by_nutriscore(_catalogue(spark, folder), _thresholds(spark, folder))


def double_stored_products(spark: SparkSession, folder: str) -> DataFrame:
    return diets.double_stored_products(_catalogue(spark, folder), _thresholds(spark, folder))


def pool_heads(spark: SparkSession, folder: str) -> DataFrame:
    heads = diets.pool_heads(_catalogue(spark, folder), _thresholds(spark, folder), 5, ["product_name"])
    return heads.select("pool", F.col("pos").cast("int").alias("rank"), "product_id", "product_name")


def rules_audit(spark: SparkSession, folder: str) -> DataFrame:
    return diets.rules_audit(tables.diet_rules(spark, folder))


def on_threshold_products(spark: SparkSession, folder: str) -> DataFrame:
    return diets.on_threshold_products(_catalogue(spark, folder), _thresholds(spark, folder))


def keto_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return diets.threshold_sweep(_cleaned(spark, folder))


def nutrient_profile_by_pool(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.nutrient_profile_by_pool(_cleaned(spark, folder), _thresholds(spark, folder))


def approx_distinct_product_names(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_distinct_product_names(_cleaned(spark, folder), _thresholds(spark, folder))


def pool_sizes(spark: SparkSession, folder: str) -> DataFrame:
    user_rows = tables.user_prefs(spark, folder)
    routed = user_rows.select(users.pool_of(F.col("diet_type")).alias("pool"))
    return profiling.pool_sizes(_cleaned(spark, folder), _thresholds(spark, folder), routed)


# --- users --------------------------------------------------------------------


def route_users(spark: SparkSession, folder: str) -> DataFrame:
    return users.route_users(tables.user_prefs(spark, folder))


def validate_user_ids(spark: SparkSession, folder: str) -> DataFrame:
    return users.invalid_user_ids(tables.user_prefs(spark, folder))


def store_users(spark: SparkSession, folder: str) -> DataFrame:
    user_rows = tables.user_prefs(spark, folder)
    users.check_user_ids(user_rows)
    return _appended(spark, USERS_TABLE, user_rows)


def diet_type_audit(spark: SparkSession, folder: str) -> DataFrame:
    return users.diet_type_audit(tables.user_prefs(spark, folder))


def canonical_users(spark: SparkSession, folder: str) -> DataFrame:
    return users.canonical_users(tables.user_prefs(spark, folder))


# --- menus of this run --------------------------------------------------------


def next_menu_id(spark: SparkSession, folder: str) -> DataFrame:
    return menus.next_menu_id(tables.stored_menus(spark, folder))


def menu_slots(spark: SparkSession, folder: str) -> DataFrame:
    routed, first_id = _routed(spark, folder)
    return menus.menu_slots(routed, first_id)


def daily_menus(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    catalogue, t, routed, first_id = _menu_inputs(spark, folder)
    return _appended(spark, DAILY_TABLE, menus.daily_menus(routed, catalogue, t, first_id, seed=seed))


def allergy_safe_menus(spark: SparkSession, folder: str, seed: int = SEED, bans: dict[str, list[str]] | None = None) -> DataFrame:
    """Daily menus without the products that a user's notes rule out, appended like all daily menus."""
    catalogue, t, routed, first_id = _menu_inputs(spark, folder)
    safe = ban_ops.safe_menus(tables.user_prefs(spark, folder), routed, catalogue, t, first_id, seed=seed, bans=bans)
    safe = numbering.stored(safe, "safe-menus")
    _appended(spark, DAILY_TABLE, safe.drop("allowed"))
    return safe


def weekly_menus(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """This run's weekly rows, appended only once the daily menus they cite are stored."""
    catalogue, t, routed, first_id = _menu_inputs(spark, folder)
    store = FolderStore(spark, fresh_folder(spark, WEEKLY_TABLE))
    daily = menus.daily_menus(routed, catalogue, t, first_id, seed=seed)
    run_plan.append_with_report(store, [(DAILY_TABLE, daily), (WEEKLY_TABLE, menus.weekly_menus(routed, first_id))])
    return store.read(WEEKLY_TABLE)


def menu_items(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    catalogue, t, routed, first_id = _menu_inputs(spark, folder)
    return menus.menu_items(routed, catalogue, t, first_id, seed=seed)


def uniform_daily_menus(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    catalogue, t, routed, first_id = _menu_inputs(spark, folder)
    return menus.uniform_daily_menus(routed, catalogue, t, first_id, seed=seed)


def pool_coverage(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """How much of each pool this run's menus use: menus, picks, distinct picked products, share."""
    catalogue, t, routed, first_id = _menu_inputs(spark, folder)
    picked = menus.picked_slots(menus.menu_slots(routed, first_id), catalogue, t, seed=seed)
    per_pool = picked.groupBy("pool").agg(
        F.count(F.lit(1)).alias("menus"), F.sum(F.size("picks")).alias("picks")
    )
    distinct = (
        picked.select("pool", F.explode("picks").alias("product_id"))
        .groupBy("pool")
        .agg(F.countDistinct("product_id").alias("picked_products"))
    )
    sizes = diets.diet_pools(catalogue, t).groupBy("pool").agg(F.count(F.lit(1)).alias("products"))
    names = spark.createDataFrame([(p,) for p in POOLS], "pool string")
    joined = names.join(sizes, "pool", "left").join(per_pool, "pool", "left").join(distinct, "pool", "left")
    products = F.coalesce("products", F.lit(0)).cast("bigint")
    picked_products = F.coalesce("picked_products", F.lit(0)).cast("bigint")
    return joined.select(
        "pool",
        products.alias("products"),
        F.coalesce("menus", F.lit(0)).cast("bigint").alias("menus"),
        F.coalesce("picks", F.lit(0)).cast("bigint").alias("picks"),
        picked_products.alias("picked_products"),
        F.when(products > 0, picked_products / products).alias("share"),
    )


def pick_positions(spark: SparkSession, folder: str, seed: int = SEED, min_pool: int = 150) -> DataFrame:
    """Mean pool position of the k-th pick, k = 1..5, over menus from pools of at least min_pool products."""
    catalogue, t, routed, first_id = _menu_inputs(spark, folder)
    sizes = diets.diet_pools(catalogue, t).groupBy("pool").agg(F.count(F.lit(1)).alias("n"))
    big = sizes.filter(F.col("n") >= min_pool).select("pool")
    slots = menus.menu_slots(routed, first_id).join(F.broadcast(big), "pool", "left_semi")
    heads = menus.stored_heads(catalogue, t, DEFAULT_FRACTION, DEFAULT_MENU_SIZE)
    picked = menus.picks_from_heads(slots, heads, seed, DEFAULT_FRACTION, DEFAULT_MENU_SIZE)
    rows = menus.menu_pick_rows(picked).join(heads, ["pool", "product_id"])
    return rows.groupBy("slot").agg(
        F.count(F.lit(1)).alias("menus"),
        F.avg(F.col("pos").cast("double")).alias("mean_position"),
    ).select(
        F.col("slot").cast("int").alias("slot"),
        "menus",
        "mean_position",
        (F.col("slot") * F.lit(1.0 / DEFAULT_FRACTION)).cast("double").alias("expected_position"),
    )


# --- whole runs ---------------------------------------------------------------


def weekly_menu_run(spark: SparkSession, folder: str, seed: int = SEED, keep_going: bool = True) -> DataFrame:
    """One row per target table; unless told otherwise, a failed append is reported and the next table tried."""
    store = _run_store(spark, folder, "menu-run")
    return run_plan.weekly_menu_run(
        spark,
        tables.product_export(spark, folder),
        tables.diet_rules(spark, folder),
        tables.user_prefs(spark, folder),
        store,
        seed=seed,
        keep_going=keep_going,
    )


def restartable_run(spark: SparkSession, folder: str, stop_after: int = 2, seed: int = SEED) -> DataFrame:
    """Break a named run off after some tables, start it again, and then once more: the rows that readers find after each start."""
    store = journal.RunJournal(spark, fresh_folder(spark, "journal"), base={DAILY_TABLE: tables.stored_menus(spark, folder)})
    inputs = [read(spark, folder) for read in (tables.product_export, tables.diet_rules, tables.user_prefs)]
    found = []
    for stop in (stop_after, None, None):
        journal.named_run(store, "week", *inputs, seed=seed, stop_after=stop)
        found.append(journal.visible_rows(store, "week"))
    rows = [(table, *(rows[table] for rows in found)) for table in run_plan.TABLES]
    return spark.createDataFrame(rows, "table_name string, after_stop long, after_restart long, after_repeat long")


def append_with_report(spark: SparkSession, folder: str, seed: int = SEED, keep_going: bool = False) -> DataFrame:
    store = _run_store(spark, folder, "menu-append")
    run = run_plan.prepare_run(
        tables.product_export(spark, folder),
        tables.diet_rules(spark, folder),
        tables.user_prefs(spark, folder),
        run_plan.stored_daily_menus(store),
        seed=seed,
    )
    report = run_plan.append_with_report(store, run.tables, keep_going=keep_going)
    return run_plan.report_frame(spark, report)


def menu_readback(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    store = _run_store(spark, folder, "menu-readback")
    run_plan.weekly_menu_run(
        spark,
        tables.product_export(spark, folder),
        tables.diet_rules(spark, folder),
        tables.user_prefs(spark, folder),
        store,
        seed=seed,
    ).collect()
    return run_plan.menu_readback(store)


def rerun_weeks(spark: SparkSession, folder: str, runs: int = 3, seed: int = SEED) -> DataFrame:
    store = _run_store(spark, folder, "menu-rerun")
    return run_plan.rerun_weeks(
        spark,
        tables.product_export(spark, folder),
        tables.diet_rules(spark, folder),
        tables.user_prefs(spark, folder),
        store,
        runs=runs,
        seed=seed,
    )


# --- stored menus ---------------------------------------------------------------


def _hist(spark: SparkSession, folder: str) -> DataFrame:
    return tables.menu_history(spark, folder)


def menu_nutrition(spark: SparkSession, folder: str) -> DataFrame:
    return history.menu_nutrition(_hist(spark, folder), _catalogue(spark, folder))


def weekly_nutrition(spark: SparkSession, folder: str) -> DataFrame:
    return history.weekly_nutrition(tables.weekly_history(spark, folder), _hist(spark, folder), _catalogue(spark, folder))


def product_pick_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return history.product_pick_frequency(_hist(spark, folder), _catalogue(spark, folder))


def top_picked_products(spark: SparkSession, folder: str) -> DataFrame:
    return history.top_picked_products(_hist(spark, folder), _catalogue(spark, folder))


def weekly_shopping_list(spark: SparkSession, folder: str) -> DataFrame:
    return history.weekly_shopping_list(tables.weekly_history(spark, folder), _hist(spark, folder), _catalogue(spark, folder))


def weekly_nutrition_targets(spark: SparkSession, folder: str, margin: float = 0.5) -> DataFrame:
    return history.weekly_nutrition_targets(
        weekly_nutrition(spark, folder),
        tables.user_prefs(spark, folder),
        tables.read_table(spark, folder, "diet_targets"),
        margin,
    )


def menu_portions(spark: SparkSession, folder: str, max_grams: float = 500.0) -> DataFrame:
    """Grams of each product on the stored daily menus that come closest to the user's daily targets."""
    targets = tables.read_table(spark, folder, "diet_targets")
    return portions.menu_portions(_hist(spark, folder), _catalogue(spark, folder), tables.user_prefs(spark, folder), targets, max_grams)


def menu_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return history.menu_size_distribution(_hist(spark, folder))


def dangling_product_refs(spark: SparkSession, folder: str) -> DataFrame:
    catalogue = _catalogue(spark, folder)
    stored = diets.stored_products(catalogue, _thresholds(spark, folder))
    return history.dangling_product_refs(_hist(spark, folder), catalogue, stored)


def weekly_integrity(spark: SparkSession, folder: str) -> DataFrame:
    return history.weekly_integrity(tables.weekly_history(spark, folder), _hist(spark, folder))


def missing_menu_repair(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Daily menus that stored weeks cite but that were never stored, drawn anew and appended to the stored ones."""
    store = _run_store(spark, folder, "menu-repair")
    return run_plan.repair_missing_menus(
        store,
        tables.weekly_history(spark, folder),
        users.route_users(tables.user_prefs(spark, folder)),
        _catalogue(spark, folder),
        _thresholds(spark, folder),
        seed=seed,
    )


def duplicate_menu_ids(spark: SparkSession, folder: str) -> DataFrame:
    return history.duplicate_menu_ids(_hist(spark, folder))


def users_without_menus(spark: SparkSession, folder: str) -> DataFrame:
    return history.users_without_menus(tables.user_prefs(spark, folder), _hist(spark, folder))


def menus_of_unknown_users(spark: SparkSession, folder: str) -> DataFrame:
    return history.menus_of_unknown_users(_hist(spark, folder), tables.user_prefs(spark, folder))


def user_menu_summary(spark: SparkSession, folder: str) -> DataFrame:
    return history.user_menu_summary(_hist(spark, folder), tables.weekly_history(spark, folder))


def clean_menu_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write cleaned menus and quarantined rows to tables; return the cleaned table."""
    clean, quarantined = history.clean_menu_history(_hist(spark, folder))
    store = FolderStore(spark, fresh_folder(spark, "clean-menus"))
    store.append("clean_daily_menus", clean)
    store.append("quarantined_daily_menus", quarantined)
    return store.read("clean_daily_menus")


def stored_menu_items(spark: SparkSession, folder: str) -> DataFrame:
    return history.stored_menu_items(_hist(spark, folder))


def weekly_menu_days(spark: SparkSession, folder: str) -> DataFrame:
    return history.weekly_menu_days(tables.weekly_history(spark, folder))


def repeated_menu_picks(spark: SparkSession, folder: str) -> DataFrame:
    """Products that a stored week serves on three or more days."""
    return history.repeated_menu_picks(tables.weekly_history(spark, folder), _hist(spark, folder))


def separate_menu_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Stored menus with an id each, written to a fresh store beside the weeks that cite them."""
    weekly = tables.weekly_history(spark, folder)
    store = FolderStore(spark, fresh_folder(spark, "separated"))
    store.append(DAILY_TABLE, repairs.separate_menu_ids(_hist(spark, folder), weekly))
    separated = store.read(DAILY_TABLE)
    store.append(WEEKLY_TABLE, repairs.recited_weeks(weekly, separated))
    return separated


def menu_id_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return history.menu_id_gaps(_hist(spark, folder))


def approx_distinct_picked_products(spark: SparkSession, folder: str) -> DataFrame:
    return history.approx_distinct_picked_products(_hist(spark, folder))


def menu_diet_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Stored menus of known users with the number of cited products outside the user's pools."""
    pools = diets.diet_pools(_catalogue(spark, folder), _thresholds(spark, folder))
    return history.menu_diet_compliance(_hist(spark, folder), tables.user_prefs(spark, folder), pools)
