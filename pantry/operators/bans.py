"""Menus without the products that a user's notes rule out.

A ban is a phrase in the notes, such as an allergy, with the words that no product of the user's
menus may name. Users with the same pool and the same bans share their allowed products, so a pool
is filtered once for each combination of bans that occurs, never once for each user.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pantry.functions.parsing import join_ids
from pantry.operators.diets import ID_BLOCK, Thresholds, diet_pools
from pantry.operators.menus import head_size, menu_slots, picks_from_heads
from pantry.operators.numbering import stored
from pantry.operators.users import parsed_users
from pantry.schemas import DEFAULT_FRACTION, DEFAULT_MENU_SIZE

BANS = {
    "allergique aux arachides": ["arachide", "cacahuète"],
    "intolérance au lactose": ["lait", "beurre", "crème", "fromage", "yaourt", "lactose"],
    "pas de porc": ["porc", "jambon", "lard", "saucisson"],
}


def _those(bans: dict[str, list[str]], holds) -> Column:
    """The phrases of the bans for which ``holds(phrase, words)`` is true, as an array."""
    phrases = [F.when(holds(phrase, words), F.lit(phrase)) for phrase, words in bans.items()]
    return F.filter(F.array(*phrases).cast("array<string>"), lambda phrase: phrase.isNotNull())


def user_bans(users: DataFrame, bans: dict[str, list[str]]) -> DataFrame:
    """user_id and ``bans`` of every user with a ban in the notes of any of its rows, in any case of letters."""
    notes = F.lower("notes")
    held = parsed_users(users).groupBy(F.col("uid").alias("user_id")).agg(_those(bans, lambda phrase, _: F.max(notes.contains(phrase.lower()))).alias("bans"))
    return held.filter(F.size("bans") > 0)


def product_bans(bans: dict[str, list[str]]) -> Column:
    """The bans that forbid a product: its name or ingredients hold a forbidden word, alone or with a final s."""

    def named(_: str, words: list[str]) -> Column:
        any_word = "|".join(map(re.escape, words))
        pattern = rf"(?iu)(?<![\p{{L}}\p{{Nd}}])(?:{any_word})s?(?![\p{{L}}\p{{Nd}}])"
        return F.col("product_name").rlike(pattern) | F.col("ingredients_text").rlike(pattern)

    return _those({phrase: words for phrase, words in bans.items() if words}, named)


def allowed_heads(members: DataFrame, groups: DataFrame, first: int) -> tuple[DataFrame, DataFrame]:
    """For each group of users, its first allowed products with their position, and how many it is allowed in all.

    ``members`` holds pool, product_id and the bans that forbid the product, ``groups`` pool and bans.
    Products are first counted by blocks of ids, so that no pool is sorted in one task and only the
    blocks at its head are joined with the groups.
    """
    members = members.withColumn("_block", F.expr(f"(product_id - 1) div {ID_BLOCK}"))
    allowed = ~F.arrays_overlap("bans", "forbidden")
    counted = members.groupBy("pool", "_block", "forbidden").agg(F.count(F.lit(1)).alias("_n"))
    blocks = groups.join(counted, "pool").filter(allowed).groupBy("pool", "bans", "_block").agg(F.sum("_n").alias("_n"))
    earlier = Window.partitionBy("pool", "bans").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).filter(F.col("_before") < first)
    rank = F.row_number().over(Window.partitionBy("pool", "bans", "_block").orderBy("product_id"))
    heads = members.join(starts, ["pool", "_block"]).filter(allowed).withColumn("pos", F.col("_before") + rank)
    return heads.filter(F.col("pos") <= first).select("pool", "bans", "pos", "product_id"), blocks.groupBy("pool", "bans").agg(F.sum("_n").alias("allowed"))


def safe_menus(
    users: DataFrame,
    routed: DataFrame,
    catalogue: DataFrame,
    t: Thresholds,
    first_id: int,
    *,
    seed: int,
    bans: dict[str, list[str]] | None = None,
    fraction: float = DEFAULT_FRACTION,
    menu_size: int = DEFAULT_MENU_SIZE,
) -> DataFrame:
    """Daily menus of every user row without forbidden products, and ``allowed``: how many products it chose from.

    ``routed`` holds the numbered rows of ``users``. Menus are drawn as those of ``daily_menus``, so a
    user without bans gets the same ones. A menu is empty only if hardly any product is allowed.
    """
    bans = BANS if bans is None else bans
    none = F.array().cast("array<string>")
    rows = routed.join(user_bans(users, bans), "user_id", "left").withColumn("bans", F.coalesce("bans", none))
    rows = stored(rows, "banned-users")
    judged = catalogue.withColumn("forbidden", product_bans(bans))
    members = stored(diet_pools(judged, t, ["product_id", "forbidden"]), "banned-products")
    heads, allowed = allowed_heads(members, rows.select("pool", "bans").distinct(), head_size(fraction, menu_size))
    # A group of users stands in for the pool from here on.
    group = F.struct("pool", "bans").alias("pool")
    heads = stored(heads.select(group, "pos", "product_id"), "allowed-heads")
    slots = menu_slots(rows.select("user_seq", "user_id", group), first_id)
    picked = picks_from_heads(slots, heads, seed, fraction, menu_size).join(allowed.select(group, "allowed"), "pool", "left")
    return picked.select(
        "menu_id",
        F.col("user_id").cast("int").alias("user_id"),
        "day_of_week",
        join_ids(F.col("picks")).alias("product_ids"),
        F.coalesce("allowed", F.lit(0)).cast("bigint").alias("allowed"),
    )
