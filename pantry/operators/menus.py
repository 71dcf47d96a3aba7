"""Daily and weekly menus for every user row at once.

Each user row gets seven daily menus (Monday..Sunday) with consecutive ids
continuing after the highest stored id, and one weekly row listing them.

The default pick keeps each product of the user's pool with probability p and
takes the first five kept, in product_id order. Instead of sampling the whole
pool once per menu, the gaps between kept products are drawn directly: they are
geometric, so five uniform draws give the five pool positions. A draw is a hash
of (seed, menu_id, slot), so picks repeat for a seed whatever the partitioning.
Positions never exceed ``menu_size * max_gap(p)``, so only that many products at
the head of each pool are read. The heads are stored once and joined to the menus
by pool and position, one join per pick. Spark knows the stored heads' size: it
broadcasts small ones, so that the menus are never shuffled, and shuffles both
sides when a very small p makes the heads large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.functions.parsing import join_ids
from pantry.functions.random import geometric_gap, max_gap, uniform
from pantry.operators.diets import Thresholds, diet_pools, pool_heads, pool_positions
from pantry.operators.numbering import stored
from pantry.operators.users import ROUTE_USERS_SQL
from pantry.schemas import (
    CATALOGUE_COLUMNS,
    DEFAULT_FRACTION,
    DEFAULT_MENU_SIZE,
    INT32_MAX,
    WEEKDAYS,
)

class MenuIdOverflow(Exception):
    """The run would hand out menu ids beyond 32 bits."""


def next_menu_id(stored_daily: DataFrame | None) -> DataFrame:
    """One row: 1 + the largest stored menu_id, or 1 for an empty table."""
    nxt = F.coalesce(F.max(F.col("menu_id").cast("bigint")), F.lit(0)) + F.lit(1)
    checked = F.when(
        nxt > F.lit(INT32_MAX), F.raise_error(F.lit("next menu id exceeds 2147483647"))
    ).otherwise(nxt)
    return stored_daily.agg(checked.cast("int").alias("next_menu_id"))


def first_menu_id(stored_daily: DataFrame | None) -> int:
    """The first menu id of a run, read once as a scalar before anything is written."""
    if stored_daily is None:
        return 1
    return int(next_menu_id(stored_daily).collect()[0]["next_menu_id"])


def check_id_range(first_id: int, user_rows: int) -> None:
    """Fail when the run's last menu id would not fit 32 bits."""
    last = first_id + 7 * user_rows - 1
    if last > INT32_MAX:
        raise MenuIdOverflow(f"menu ids {first_id}..{last} exceed 2147483647")


def menu_slots(routed: DataFrame, first_id: int) -> DataFrame:
    """Seven weekday slots per routed user row, with the menu id each slot gets."""
    days = F.array(*[F.lit(d) for d in WEEKDAYS])
    return routed.select("user_seq", "user_id", "pool", F.posexplode(days).alias("day_index", "day_of_week")).select(
        (F.lit(first_id).cast("bigint") + F.lit(7) * (F.col("user_seq").cast("bigint") - 1) + F.col("day_index"))
        .cast("int")
        .alias("menu_id"),
        "user_seq",
        "user_id",
        "pool",
        F.col("day_index").cast("int").alias("day_index"),
        "day_of_week",
    )


def pick_positions(seed: int, fraction: float, menu_size: int) -> F.Column:
    """Pool positions (1-based, ascending) of the first ``menu_size`` survivors of a Bernoulli pass."""
    gaps = [geometric_gap(uniform(seed, F.col("menu_id"), F.lit(k)), fraction) for k in range(1, menu_size + 1)]
    positions = []
    total = None
    for g in gaps:
        total = g if total is None else total + g
        positions.append(total)
    return F.array(*positions)


def head_size(fraction: float, menu_size: int) -> int:
    """How many products at the head of a pool the default pick can reach."""
    return menu_size * max_gap(fraction)


def stored_heads(
    catalogue: DataFrame, t: Thresholds, fraction: float, menu_size: int, columns: list[str] | None = None
) -> DataFrame:
    """The part of each pool that the default pick can reach, written once: pool, pos, product_id and ``columns``."""
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must lie in (0, 1]")
    if menu_size < 0:
        raise ValueError("menu_size must not be negative")
    return stored(pool_heads(catalogue, t, head_size(fraction, menu_size), columns), "pool-heads")


def picks_from_heads(slots: DataFrame, heads: DataFrame, seed: int, fraction: float, menu_size: int) -> DataFrame:
    """Menu slots with ``picks``: the products at each slot's drawn pool positions, ascending and distinct."""
    picked = slots.withColumn("_positions", pick_positions(seed, fraction, menu_size))
    names = [f"_pick{k}" for k in range(menu_size)]
    for k, name in enumerate(names):
        at = heads.select("pool", F.col("pos").alias("_at"), F.col("product_id").alias(name))
        picked = picked.withColumn("_at", F.col("_positions")[k]).join(at, ["pool", "_at"], "left").drop("_at")
    picks = F.filter(F.array(*names).cast("array<int>"), lambda product: product.isNotNull())
    return picked.withColumn("picks", picks).drop("_positions", *names)


def picked_slots(
    slots: DataFrame,
    catalogue: DataFrame | None,
    t: Thresholds,
    *,
    seed: int,
    fraction: float = DEFAULT_FRACTION,
    menu_size: int = DEFAULT_MENU_SIZE,
    heads: DataFrame | None = None,
) -> DataFrame:
    """Menu slots with ``picks``: the menu's product ids, ascending and distinct.

    The catalogue isn't needed if its ``heads`` are stored already.
    """
    if heads is None:
        heads = stored_heads(catalogue, t, fraction, menu_size)
    return picks_from_heads(slots, heads, seed, fraction, menu_size)


def daily_menus_from_picks(picked: DataFrame) -> DataFrame:
    """The daily_menus rows: menu_id, user_id, day_of_week and the comma-joined picks."""
    return picked.select(
        "menu_id",
        F.col("user_id").cast("int").alias("user_id"),
        "day_of_week",
        join_ids(F.col("picks")).alias("product_ids"),
    )


def daily_menus(
    routed: DataFrame,
    catalogue: DataFrame | None,
    t: Thresholds,
    first_id: int,
    *,
    seed: int,
    fraction: float = DEFAULT_FRACTION,
    menu_size: int = DEFAULT_MENU_SIZE,
    heads: DataFrame | None = None,
) -> DataFrame:
    """Seven daily menus per user row with the default (head-leaning) pick; ``heads`` as for ``picked_slots``."""
    slots = menu_slots(routed, first_id)
    return daily_menus_from_picks(
        picked_slots(slots, catalogue, t, seed=seed, fraction=fraction, menu_size=menu_size, heads=heads)
    )


def weekly_menus(routed: DataFrame, first_id: int) -> DataFrame:
    """One weekly row per user row: its seven menu ids, Monday first, comma-joined."""
    start = F.lit(first_id).cast("bigint") + F.lit(7) * (F.col("user_seq").cast("bigint") - 1)
    return routed.select(
        F.col("user_id").cast("int").alias("user_id"),
        F.array_join(F.sequence(start, start + 6).cast("array<string>"), ",").alias("menu_ids"),
    )


def menu_items(
    routed: DataFrame,
    catalogue: DataFrame,
    t: Thresholds,
    first_id: int,
    *,
    seed: int,
    fraction: float = DEFAULT_FRACTION,
    menu_size: int = DEFAULT_MENU_SIZE,
) -> DataFrame:
    """One row per daily menu and picked product, with the product's full catalogue row.

    Picks come from the pool heads only, so the heads, stored once with all
    columns, serve both the pick and the catalogue side of the join.
    """
    heads = stored_heads(catalogue, t, fraction, menu_size, CATALOGUE_COLUMNS)
    picked = picks_from_heads(menu_slots(routed, first_id), heads, seed, fraction, menu_size)
    # A product has one row per pool it heads; a menu needs the row of its own pool.
    products = heads.drop("pos")
    items = picked.select("pool", "menu_id", "user_id", "day_of_week", F.explode("picks").alias("product_id"))
    return items.join(products, ["pool", "product_id"]).select(
        F.col("menu_id").cast("int").alias("menu_id"),
        F.col("user_id").cast("int").alias("user_id"),
        "day_of_week",
        *CATALOGUE_COLUMNS,
    )


def uniform_positions(seed: int, menu_size: int) -> F.Column:
    """``min(menu_size, n)`` distinct positions in 1..n, every set equally likely (Floyd's method).

    Step i draws r in 1..j with j = n - menu_size + 1 + i and keeps r, or j when
    r was already chosen. The steps run as one ``aggregate`` over 0..menu_size-1,
    so each draw is evaluated once.
    """
    n = F.col("n").cast("bigint")

    def step(chosen: F.Column, i: F.Column) -> F.Column:
        j = n - F.lit(menu_size - 1) + i.cast("bigint")
        u = uniform(seed, F.col("menu_id"), F.lit("u"), i)
        r = (F.floor(u * j) + 1).cast("bigint")
        pick = F.when(F.array_contains(chosen, r), j).otherwise(r)
        return F.when(j >= 1, F.array_append(chosen, pick)).otherwise(chosen)

    if menu_size <= 0:
        return F.array().cast("array<bigint>")
    return F.aggregate(F.sequence(F.lit(0), F.lit(menu_size - 1)), F.array().cast("array<bigint>"), step)


def uniform_daily_menus(
    routed: DataFrame,
    catalogue: DataFrame,
    t: Thresholds,
    first_id: int,
    *,
    seed: int,
    menu_size: int = DEFAULT_MENU_SIZE,
) -> DataFrame:
    """Daily menus whose picks are a uniform random subset of the whole pool.

    Positions can fall anywhere in a pool, so they are resolved to product ids by
    an equi-join on (pool, pos) against the numbered pools, then regrouped per menu
    (at most five rows per menu, so each group is small).
    """
    positions = pool_positions(catalogue, t)
    sizes = diet_pools(catalogue, t).groupBy("pool").agg(F.count(F.lit(1)).alias("n"))
    # At most one row per pool.
    slots = menu_slots(routed, first_id).join(F.broadcast(sizes), "pool", "left").fillna(0, subset=["n"])
    drawn = slots.withColumn("_pos", uniform_positions(seed, menu_size))
    # explode_outer keeps a row (with no position) for menus of an empty pool.
    items = drawn.select("menu_id", "user_id", "day_of_week", "pool", F.explode_outer("_pos").alias("pos")).join(
        positions.select("pool", "pos", "product_id"), ["pool", "pos"], "left"
    )
    per_menu = items.groupBy("menu_id", "user_id", "day_of_week").agg(F.collect_list("product_id").alias("picks"))
    return per_menu.select(
        F.col("menu_id").cast("int").alias("menu_id"),
        F.col("user_id").cast("int").alias("user_id"),
        "day_of_week",
        join_ids(F.col("picks")).alias("product_ids"),
    )


def menu_pick_rows(picked: DataFrame) -> DataFrame:
    """One row per menu and pick with the pick's slot (1-based rank within the menu)."""
    return picked.select("menu_id", "user_id", "pool", F.posexplode("picks").alias("slot0", "product_id")).withColumn(
        "slot", F.col("slot0") + 1
    ).drop("slot0")


# --- DuckDB check SQL (tables registered as views under their names) ---------------

NEXT_MENU_ID_SQL = "SELECT CAST(COALESCE(MAX(menu_id), 0) + 1 AS INTEGER) AS next_menu_id FROM menu_history"

_SLOTS_WITH = (
    f"WITH routed AS ({ROUTE_USERS_SQL}), nxt AS ({NEXT_MENU_ID_SQL}), "
    "days AS (SELECT * FROM (VALUES " + ", ".join(f"({i}, '{d}')" for i, d in enumerate(WEEKDAYS)) + ") d(day_index, day_of_week)) "
)
MENU_SLOTS_SQL = _SLOTS_WITH + (
    "SELECT CAST(n.next_menu_id + 7 * (r.user_seq - 1) + d.day_index AS INTEGER) AS menu_id, r.user_seq, r.user_id, "
    "r.pool, CAST(d.day_index AS INTEGER) AS day_index, d.day_of_week FROM routed r, nxt n, days d"
)
WEEKLY_MENUS_SQL = _SLOTS_WITH + (
    "SELECT r.user_id, array_to_string(list(CAST(n.next_menu_id + 7 * (r.user_seq - 1) + d.day_index AS VARCHAR) "
    "ORDER BY d.day_index), ',') AS menu_ids FROM routed r, nxt n, days d GROUP BY r.user_seq, r.user_id"
)
