"""Repairs of stored menus: menu ids that were handed out twice, and product ids of an earlier catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantry.functions.parsing import join_ids, piece_as_bigint, split_ids
from pantry.operators.catalogue import catalogue_order, clean_values
from pantry.operators.history import WEEKLY_MENU_DAYS_SQL, weekly_menu_days
from pantry.operators.numbering import number_rows, stored
from pantry.schemas import CATALOGUE_VALUE_COLUMNS, WEEKDAYS

_ORDER = ("user_id", "day_of_week", "product_ids")
#: How many ids of a range are listed at a time, so that very many equal products need no long list.
ID_STEP = 4096


def separate_menu_ids(history: DataFrame, weekly: DataFrame) -> DataFrame:
    """The distinct stored menus, each with an id of its own: menu_id, old_menu_id, user_id, day_of_week and product_ids.

    Of menus that share an id the first in the order of user, day and product list keeps it. The others are numbered
    from one above the highest id that is stored or cited, so a second repair changes nothing.
    """
    menus = history.select(F.col("menu_id").cast("bigint").alias("old_menu_id"), *_ORDER).distinct()
    stored = menus.agg(F.max("old_menu_id")).first()[0] or 0
    cited = weekly_menu_days(weekly).agg(F.max("menu_id")).first()[0] or 0
    firsts = menus.groupBy("old_menu_id").agg(F.min(F.struct(*_ORDER)).alias("first"))
    placed = menus.join(firsts, "old_menu_id").withColumn("keeps", F.struct(*_ORDER) == F.col("first")).drop("first")
    others = number_rows(placed.where("not keeps"), [F.col(c) for c in ("old_menu_id", *_ORDER)], "menu_id", id_type="bigint", start=max(stored, cited) + 1)
    columns = ["menu_id", "old_menu_id", *_ORDER]
    return placed.where("keeps").withColumn("menu_id", F.col("old_menu_id")).select(*columns).union(others.select(*columns))


def recited_weeks(weekly: DataFrame, separated: DataFrame) -> DataFrame:
    """The distinct stored weeks with each id replaced by the present one of the same user's menu.

    Where a user has several menus with the old id, the one for the weekday of its place in the list is meant, or else
    the first. Entries that name no menu of the user stay as they are.
    """
    first = lambda: F.min(F.struct("day_of_week", "product_ids", "menu_id"))["menu_id"]
    by_day = separated.groupBy("user_id", "old_menu_id", "day_of_week").agg(first().alias("of_day"))
    by_user = separated.groupBy("user_id", "old_menu_id").agg(first().alias("of_user"))
    day: Column = F.get(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("place"))
    cited = weekly.distinct().select("user_id", "menu_ids", F.posexplode_outer(split_ids(F.col("menu_ids"))).alias("place", "piece"))
    cited = cited.withColumn("old_menu_id", piece_as_bigint(F.col("piece"))).withColumn("day_of_week", day)
    found = cited.join(by_day, ["user_id", "old_menu_id", "day_of_week"], "left").join(by_user, ["user_id", "old_menu_id"], "left")
    now = F.coalesce(F.col("of_day").cast("string"), F.col("of_user").cast("string"), F.col("piece"), F.lit(""))
    lists = found.groupBy("user_id", "menu_ids").agg(F.array_sort(F.collect_list(F.struct("place", now.alias("id")))).alias("ids"))
    return lists.select("user_id", F.array_join("ids.id", ",").alias("menu_ids"))


def lasting_ids(earlier: DataFrame, register: DataFrame) -> DataFrame:
    """For each product id of the catalogue made from the export rows ``earlier``: the lasting id of its barcode.

    Products that are equal in all catalogue columns can't be told apart by their old ids, so they share the lowest
    lasting id of their barcodes. Products whose barcodes have none are left out.
    """
    content = {"first": F.xxhash64(*CATALOGUE_VALUE_COLUMNS), "second": F.xxhash64(F.lit(1), *CATALOGUE_VALUE_COLUMNS)}
    products = clean_values(earlier, ["code"]).filter("_complete").withColumns(content)
    numbered = number_rows(products, catalogue_order(), "old_id", id_type="bigint").select("old_id", "code", *content)
    known = numbered.join(register.select("code", "product_id"), "code", "left")
    # Equal products follow each other in the catalogue, so their old ids are a range without gaps.
    ranges = known.groupBy(*content).agg(F.min("old_id").alias("lowest"), F.max("old_id").alias("highest"), F.min("product_id").alias("new_id"))
    steps = F.explode(F.sequence("lowest", "highest", F.lit(ID_STEP).cast("bigint"))).alias("start")
    steps = ranges.where("new_id is not null").select(steps, "highest", "new_id")
    old_ids = F.sequence("start", F.least("highest", F.col("start") + ID_STEP - 1))
    return steps.select(F.explode(old_ids).alias("old_id"), "new_id")


def renumbered_menus(history: DataFrame, ids: DataFrame) -> DataFrame:
    """Each stored menu with ``new_product_ids``, its list in terms of ``ids``, and the number of entries ``lost``."""
    rows = stored(history.withColumn("row", F.monotonically_increasing_id()), "menus")
    entries = rows.select("row", F.explode(split_ids(F.col("product_ids"))).alias("piece")).select("row", piece_as_bigint(F.col("piece")).alias("old_id"))
    found = entries.join(ids, "old_id", "left").groupBy("row").agg(F.collect_list("new_id").alias("new_ids"), F.count_if(F.col("new_id").isNull()).alias("lost"))
    lists = F.coalesce(join_ids(F.col("new_ids")), F.lit("")).alias("new_product_ids")
    return rows.join(found, "row", "left").select(*history.columns, lists, F.coalesce("lost", F.lit(0)).cast("int").alias("lost"))


SEPARATE_MENU_IDS_SQL = (
    "WITH menus AS (SELECT DISTINCT * FROM menu_history), ranked AS (SELECT *, row_number() OVER "
    "(PARTITION BY menu_id ORDER BY user_id, day_of_week, product_ids) > 1 AS moves FROM menus), "
    f"highest AS (SELECT max(menu_id) AS id FROM (SELECT menu_id FROM menu_history UNION ALL SELECT menu_id FROM ({WEEKLY_MENU_DAYS_SQL}))) "
    "SELECT CASE WHEN moves THEN highest.id + row_number() OVER (PARTITION BY moves ORDER BY menu_id, user_id, day_of_week, product_ids) "
    "ELSE menu_id END AS menu_id, menu_id AS old_menu_id, user_id, day_of_week, product_ids FROM ranked, highest"
)
