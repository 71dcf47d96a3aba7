"""Reports over the menus earlier runs stored: the daily and weekly history tables.

The stored tables may hold repeated appends, conflicting rows for one id, weeks
citing menus that were never stored and menus citing products the catalogue
lacks. Unless stated otherwise a report counts each distinct stored row once.

Product ids cited by menus lean heavily toward low ids (the pick favours the
head of each pool), so joins on product_id meet hot keys; they are left to
adaptive execution's skew-join splitting, and every count is pre-aggregated
map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pantry.functions.parsing import (
    id_piece_sql,
    piece_as_bigint,
    piece_as_int,
    piece_as_number_text,
    split_ids,
    split_ids_sql,
    user_id_sql,
)
from pantry.operators.catalogue import PRODUCT_CATALOGUE_SQL
from pantry.operators.diets import POOLS_WITH_SQL, STORED_PRODUCTS_SQL
from pantry.operators.numbering import number_rows
from pantry.operators.users import POOL_SQL, parsed_users, pool_of
from pantry.schemas import ALL_POOL, POOLS, WEEKDAYS

MENU_COLUMNS = ["menu_id", "user_id", "day_of_week", "product_ids"]
#: Stored menus whose items one task counts by week, product and day.
MENUS_PER_PART = 100_000
NUTRIENTS = {
    "energy_kcal": "energy_kcal_100g",
    "fat": "fat_100g",
    "carbohydrates": "carbohydrates_100g",
    "proteins": "proteins_100g",
}


def distinct_menus(history: DataFrame) -> DataFrame:
    """Distinct stored daily menu rows."""
    return history.select(*MENU_COLUMNS).distinct()


def stored_menu_items(history: DataFrame, *also: str) -> DataFrame:
    """One row per stored menu row and entry of its product id list, with the entry's position and the columns ``also``."""
    return history.select(
        *also, "menu_id", "user_id", "day_of_week", F.posexplode(split_ids(F.col("product_ids"))).alias("p0", "piece")
    ).select(
        *also,
        "menu_id",
        "user_id",
        "day_of_week",
        (F.col("p0") + 1).cast("int").alias("position"),
        piece_as_int(F.col("piece")).alias("product_id"),
    )


def citations(history: DataFrame) -> DataFrame:
    """Product ids cited by distinct stored menus: one row per 32-bit id entry."""
    return (
        distinct_menus(history)
        .select("user_id", F.explode(split_ids(F.col("product_ids"))).alias("piece"))
        .select("user_id", piece_as_int(F.col("piece")).alias("product_id"))
        .filter(F.col("product_id").isNotNull())
    )


def menu_nutrition(history: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Nutrient totals of each distinct stored menu, one 100 g portion per listed product."""
    menus = distinct_menus(history).withColumn("_pieces", split_ids(F.col("product_ids")))
    pieces = menus.select(*MENU_COLUMNS, F.explode("_pieces").alias("piece")).select(
        *MENU_COLUMNS, piece_as_int(F.col("piece")).alias("product_id")
    )
    measures = catalogue.select("product_id", *[F.col(c).cast("double").alias(n) for n, c in NUTRIENTS.items()])
    resolved = (
        pieces.join(measures, "product_id")
        .groupBy(*MENU_COLUMNS)
        .agg(F.count(F.lit(1)).alias("resolved"), *[F.sum(n).alias(n) for n in NUTRIENTS])
    )
    return menus.join(resolved, MENU_COLUMNS, "left").select(
        *MENU_COLUMNS,
        F.size("_pieces").cast("int").alias("items"),
        F.coalesce("resolved", F.lit(0)).cast("int").alias("resolved"),
        *[F.coalesce(n, F.lit(0.0)).alias(n) for n in NUTRIENTS],
    )


def cited_menu_ids(weeks: DataFrame) -> DataFrame:
    """One row per distinct week and readable menu id on its list."""
    ids = F.array_distinct(F.transform(split_ids(F.col("menu_ids")), piece_as_bigint))
    return weeks.select("user_id", "menu_ids", F.explode(ids).alias("menu_id")).filter("menu_id is not null")


def weekly_nutrition(weekly: DataFrame, history: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Nutrient totals of each distinct stored week over the distinct daily menus it cites."""
    weeks = weekly.select("user_id", "menu_ids").distinct()
    cited = cited_menu_ids(weeks)
    per_menu = menu_nutrition(history, catalogue).select("menu_id", "user_id", "items", *NUTRIENTS)
    totals = (
        cited.join(per_menu, ["menu_id", "user_id"])
        .groupBy("user_id", "menu_ids")
        .agg(
            F.count(F.lit(1)).alias("menus_found"),
            F.sum("items").alias("items"),
            *[F.sum(n).alias(n) for n in NUTRIENTS],
        )
    )
    return weeks.join(totals, ["user_id", "menu_ids"], "left").select(
        "user_id",
        "menu_ids",
        F.coalesce("menus_found", F.lit(0)).cast("int").alias("menus_found"),
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        *[F.coalesce(n, F.lit(0.0)).alias(n) for n in NUTRIENTS],
    )


def user_pools(users: DataFrame) -> DataFrame:
    """The distinct pools that each user's rows reach."""
    return parsed_users(users).select(F.col("uid").alias("user_id"), pool_of(F.col("diet_type")).alias("pool")).distinct()


def target_lines(targets: DataFrame) -> DataFrame:
    """Each pool's daily ``target``: the first line that names the pool."""
    named = targets.filter(F.col("DietType").isin(POOLS)).groupBy(F.col("DietType").alias("pool"))
    return named.agg(F.min_by(F.struct(*NUTRIENTS), "line_no").alias("target"))


def weekly_nutrition_targets(nutrition: DataFrame, users: DataFrame, targets: DataFrame, margin: float) -> DataFrame:
    """Stored weeks' nutrient totals as shares of the daily targets of each pool that the user's rows reach.

    ``nutrition`` is the result of ``weekly_nutrition``. Days whose menus were
    never stored don't count. A week is far off when a share differs from 1 by
    more than ``margin``; that is null when the week has no share at all.
    """
    weeks = nutrition.join(user_pools(users), "user_id", "left").join(F.broadcast(target_lines(targets)), "pool", "left")

    def share(nutrient: str) -> F.Column:
        target = F.col(f"target.{nutrient}").cast("double")
        usable = (target > 0) & (target < float("inf")) & (F.col("menus_found") > 0)
        return F.when(usable, F.col(nutrient) / (F.col("menus_found") * target)).alias(f"{nutrient}_ratio")

    ratios = [f"{n}_ratio" for n in NUTRIENTS]
    # NaN counts as larger than any number.
    far = F.exists(F.filter(F.array(*ratios), lambda r: r.isNotNull()), lambda r: F.abs(r - 1) > margin)
    return weeks.select("user_id", "menu_ids", "pool", "menus_found", *[share(n) for n in NUTRIENTS]).withColumn(
        "far_off", F.when(F.coalesce(*ratios).isNotNull(), far)
    )


def weekly_shopping_list(weekly: DataFrame, history: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Portions of every product on the daily menus of each distinct stored week, with catalogue names."""
    cited = cited_menu_ids(weekly.select("user_id", "menu_ids").distinct())
    portions = (
        cited.join(distinct_menus(history), ["menu_id", "user_id"])
        .select("user_id", "menu_ids", F.explode(split_ids(F.col("product_ids"))).alias("piece"))
        .groupBy("user_id", "menu_ids", piece_as_int(F.col("piece")).alias("product_id"))
        .agg(F.count(F.lit(1)).alias("portions"))
        .filter("product_id is not null")
    )
    return portions.join(catalogue.select("product_id", "product_name"), "product_id", "left").select(
        "user_id", "menu_ids", "product_id", "product_name", "portions"
    )


def product_pick_frequency(history: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per cited product id: citations, distinct citing users, and whether the catalogue has it."""
    freq = citations(history).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("picks"), F.countDistinct("user_id").alias("users")
    )
    ids = catalogue.select("product_id", F.lit(True).alias("_found"))
    return freq.join(ids, "product_id", "left").select(
        "product_id", "picks", "users", F.coalesce("_found", F.lit(False)).alias("in_catalogue")
    )


def top_picked_products(history: DataFrame, catalogue: DataFrame, k: int = 20) -> DataFrame:
    """The k most cited products (ties by lower id) with their catalogue names."""
    freq = citations(history).groupBy("product_id").agg(F.count(F.lit(1)).alias("picks"))
    top = freq.orderBy(F.col("picks").desc(), F.col("product_id").asc()).limit(k)
    named = top.join(catalogue.select("product_id", "product_name"), "product_id", "left")
    w = Window.orderBy(F.col("picks").desc(), F.col("product_id").asc())
    return named.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "picks", "product_name")


def menu_size_distribution(history: DataFrame) -> DataFrame:
    """Distinct stored menus per number of listed products, with each count's share."""
    sizes = distinct_menus(history).select(F.size(split_ids(F.col("product_ids"))).cast("int").alias("items"))
    counts = sizes.groupBy("items").agg(F.count(F.lit(1)).alias("menus"))
    total = F.sum("menus").over(Window.partitionBy(F.lit(1)))
    return counts.select("items", "menus", (F.col("menus") / total).alias("share"))


def dangling_product_refs(history: DataFrame, catalogue: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Cited product ids the products table does not hold (``stored_ids``: its product_id column)."""
    counted = citations(history).groupBy("product_id").agg(F.count(F.lit(1)).alias("citations"))
    dangling = counted.join(stored_ids.select("product_id").distinct(), "product_id", "left_anti")
    ids = catalogue.select("product_id", F.lit(True).alias("_found"))
    return dangling.join(ids, "product_id", "left").select(
        "product_id", "citations", F.coalesce("_found", F.lit(False)).alias("in_catalogue")
    )


def sound_list(menu_ids: F.Column) -> F.Column:
    """Whether a week's list is seven distinct decimal integers joined by commas."""
    distinct = F.array_distinct(F.transform(F.split(menu_ids, ",", -1), piece_as_number_text))
    return F.coalesce(menu_ids.rlike(r"\A[0-9]+(,[0-9]+){6}\z") & (F.size(distinct) == 7), F.lit(False))


def missing_menu_slots(weekly: DataFrame, history: DataFrame, routed: DataFrame) -> DataFrame:
    """Daily menus that sound stored weeks cite but nobody has: menu_id, user_id, day_of_week and the user's pool."""
    weeks = weekly.select("user_id", "menu_ids").filter(sound_list(F.col("menu_ids"))).distinct()
    days = F.array(*[F.lit(d) for d in WEEKDAYS])
    cited = weeks.select("user_id", F.posexplode(F.split("menu_ids", ",")).alias("day", "piece")).select(
        piece_as_bigint(F.col("piece")).alias("menu_id"), "user_id", days[F.col("day")].alias("day_of_week")
    )
    missing = cited.filter("menu_id is not null").distinct().join(history.select("menu_id"), "menu_id", "left_anti")
    pools = routed.groupBy("user_id").agg(F.min_by("pool", "user_seq").alias("pool"))
    return missing.join(pools, "user_id", "left").fillna(ALL_POOL, subset=["pool"])


def weekly_integrity(weekly: DataFrame, history: DataFrame) -> DataFrame:
    """Distinct stored weeks that do not match the stored daily menus, with the first problem."""
    weeks = weekly.select("user_id", "menu_ids").distinct()
    # Ids are compared as digits, so that one of any length is an id.
    ids = F.transform(F.split(F.col("menu_ids"), ",", -1), piece_as_number_text)
    flagged = weeks.withColumn("_ok_list", sound_list(F.col("menu_ids")))
    history = history.withColumn("menu_id", F.col("menu_id").cast("string"))
    listed = flagged.filter("_ok_list").select(
        "user_id", "menu_ids", F.explode(F.array_distinct(ids)).alias("menu_id")
    )
    any_row = history.select("menu_id").distinct().withColumn("_any", F.lit(True))
    same_user = history.select("menu_id", F.col("user_id").alias("_uid")).distinct().withColumn("_same", F.lit(True))
    checked = (
        listed.join(any_row, "menu_id", "left")
        .join(same_user, (listed.menu_id == same_user.menu_id) & (listed.user_id == same_user._uid), "left")
        .groupBy("user_id", "menu_ids")
        .agg(
            F.count_if(F.col("_any").isNull()).alias("_missing"),
            F.count_if(F.col("_any").isNotNull() & F.col("_same").isNull()).alias("_other"),
        )
    )
    result = flagged.join(checked, ["user_id", "menu_ids"], "left")
    problem = (
        F.when(~F.col("_ok_list"), F.lit("bad list"))
        .when(F.col("_missing") > 0, F.lit("missing menu"))
        .when(F.col("_other") > 0, F.lit("other user"))
    )
    return result.select(
        "user_id",
        "menu_ids",
        problem.alias("problem"),
        F.when(F.col("_ok_list"), F.col("_missing")).cast("int").alias("missing"),
    ).filter(F.col("problem").isNotNull())


def duplicate_menu_ids(history: DataFrame) -> DataFrame:
    """Menu ids held by two or more stored rows, with row, distinct-row and user counts."""
    return (
        history.groupBy("menu_id")
        .agg(
            F.count(F.lit(1)).alias("stored_rows"),
            F.countDistinct(F.struct("user_id", "day_of_week", "product_ids")).alias("distinct_rows"),
            F.countDistinct("user_id").alias("users"),
        )
        .filter(F.col("stored_rows") >= 2)
    )


def users_without_menus(users: DataFrame, history: DataFrame) -> DataFrame:
    """Parsed user ids with no stored daily menu, with their user-file row counts."""
    counted = parsed_users(users).groupBy(F.col("uid").alias("user_id")).agg(F.count(F.lit(1)).alias("user_rows"))
    return counted.join(history.select("user_id").distinct(), "user_id", "left_anti")


def menus_of_unknown_users(history: DataFrame, users: DataFrame) -> DataFrame:
    """Stored menu users absent from the user file, with their distinct stored menu counts."""
    known = parsed_users(users).select(F.col("uid").alias("user_id")).distinct()
    return (
        distinct_menus(history)
        .join(known, "user_id", "left_anti")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("menus"))
    )


def menu_summary(history: DataFrame) -> DataFrame:
    """Per stored user: distinct menus, empty menus, and the smallest and largest menu id."""
    return (
        distinct_menus(history)
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("menus"),
            F.count_if(F.col("product_ids") == "").alias("empty_menus"),
            F.min("menu_id").cast("bigint").alias("first_menu_id"),
            F.max("menu_id").cast("bigint").alias("last_menu_id"),
        )
    )


def user_menu_summary(history: DataFrame, weekly: DataFrame) -> DataFrame:
    """menu_summary plus the number of distinct stored weeks of each user."""
    weeks = weekly.select("user_id", "menu_ids").distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("weeks"))
    return menu_summary(history).join(weeks, "user_id", "left").select(
        "user_id", "menus", "empty_menus", "first_menu_id", "last_menu_id", F.coalesce("weeks", F.lit(0)).alias("weeks")
    )


def clean_menu_history(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): ids stored with one content, and all rows of ids stored with several."""
    grouped = history.groupBy("menu_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct(F.struct("user_id", "day_of_week", "product_ids")).alias("_contents"),
        F.first(F.struct("user_id", "day_of_week", "product_ids")).alias("_row"),
    )
    clean = grouped.filter(F.col("_contents") == 1).select(
        "menu_id", "_row.user_id", "_row.day_of_week", "_row.product_ids", "copies"
    )
    conflicting = grouped.filter(F.col("_contents") > 1).select("menu_id")
    quarantined = history.join(conflicting, "menu_id", "left_semi")
    return clean, quarantined


def weekly_menu_days(weekly: DataFrame) -> DataFrame:
    """Each stored week's entries with position, weekday name and the cited menu id."""
    days = F.array(*[F.lit(d) for d in WEEKDAYS])
    return weekly.select("user_id", "menu_ids", F.posexplode(split_ids(F.col("menu_ids"))).alias("p0", "piece")).select(
        "user_id",
        "menu_ids",
        (F.col("p0") + 1).cast("int").alias("position"),
        F.when(F.col("p0") < 7, F.element_at(days, (F.col("p0") + 1).cast("int"))).alias("day_of_week"),
        piece_as_bigint(F.col("piece")).alias("menu_id"),
    )


def repeated_menu_picks(weekly: DataFrame, history: DataFrame, min_days: int = 3) -> DataFrame:
    """Products that a stored week lists on ``min_days`` different weekdays or more.

    Repeated weeks and menus count once, and so does a product that a day lists twice.
    """
    cited = weekly_menu_days(weekly.distinct()).select("user_id", "menu_ids", "menu_id").where("menu_id is not null")
    served = cited.join(history.select(*MENU_COLUMNS).withColumn("menu_id", F.col("menu_id").cast("bigint")), ["user_id", "menu_id"])
    # Nearly every item is a key of its own while days are counted, so the parts must not grow with the tables.
    parts = max(int(history.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), -(-history.count() // MENUS_PER_PART))
    items = stored_menu_items(served.repartition(parts, "user_id", "menu_ids"), "menu_ids").where("product_id is not null")
    days = items.groupBy("user_id", "menu_ids", "product_id").agg(F.count_distinct("day_of_week").cast("int").alias("days"))
    return days.where(F.col("days") >= min_days)


def menu_id_gaps(history: DataFrame) -> DataFrame:
    """Maximal runs of ids missing strictly between the lowest and highest stored menu id.

    A run starts after an id whose successor is absent and ends before an id whose
    predecessor is absent; both ends come from anti-joins. The i-th start pairs with
    the i-th end, so both lists are numbered (distributed) and joined on that number.
    """
    ids = history.select(F.col("menu_id").cast("bigint").alias("id")).distinct()
    succ = ids.select((F.col("id") + 1).alias("id"))
    pred = ids.select((F.col("id") - 1).alias("id"))
    lo, hi = ids.agg(F.min("id"), F.max("id")).collect()[0]
    if lo is None:
        return history.sparkSession.createDataFrame([], "first_missing bigint, last_missing bigint, missing bigint")
    starts = succ.join(ids, "id", "left_anti").filter(F.col("id") <= F.lit(hi)).select(
        F.col("id").alias("first_missing")
    )
    ends = pred.join(ids, "id", "left_anti").filter(F.col("id") >= F.lit(lo)).select(
        F.col("id").alias("last_missing")
    )
    s = number_rows(starts, [F.col("first_missing").asc()], "_k", id_type="bigint")
    e = number_rows(ends, [F.col("last_missing").asc()], "_k", id_type="bigint")
    return s.join(e, "_k").select(
        "first_missing", "last_missing", (F.col("last_missing") - F.col("first_missing") + 1).alias("missing")
    )


def approx_distinct_picked_products(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the distinct product ids ever cited by stored menus."""
    pieces = history.select(F.explode(split_ids(F.col("product_ids"))).alias("piece"))
    return pieces.select(piece_as_number_text(F.col("piece")).alias("v")).agg(
        F.approx_count_distinct("v", rsd).cast("double").alias("distinct_products")
    )


def menu_diet_compliance(history: DataFrame, users: DataFrame, pools: DataFrame) -> DataFrame:
    """Per distinct stored menu of a known user: cited products outside every pool the user routes to.

    ``pools`` is the (pool, product_id) table of the diet pools. A user may sit on
    several user-file rows with different diets; a product complies when it is in
    any of that user's pools. Entries that are not catalogue ids never comply.
    Each (menu, entry) is matched against at most three pools, so the join on
    (pool, product_id) spreads even when a few product ids are cited very often.
    """
    user_pools = (
        parsed_users(users)
        .select(F.col("uid").alias("user_id"), pool_of(F.col("diet_type")).alias("pool"))
        .distinct()
    )
    menus = distinct_menus(history).join(user_pools.select("user_id").distinct(), "user_id", "left_semi")
    entries = menus.select(*MENU_COLUMNS, F.posexplode(split_ids(F.col("product_ids"))).alias("position", "piece"))
    entries = entries.withColumn("product_id", piece_as_int(F.col("piece")))
    checked = (
        entries.join(user_pools, "user_id")
        .join(pools.select("pool", "product_id", F.lit(True).alias("_in")), ["pool", "product_id"], "left")
        .groupBy(*MENU_COLUMNS, "position")
        .agg(F.max(F.coalesce("_in", F.lit(False))).alias("_ok"))
    )
    per_menu = checked.groupBy(*MENU_COLUMNS).agg(F.count_if(~F.col("_ok")).alias("outside_pool"))
    return menus.join(per_menu, MENU_COLUMNS, "left").select(
        *MENU_COLUMNS,
        F.size(split_ids(F.col("product_ids"))).cast("int").alias("items"),
        F.coalesce("outside_pool", F.lit(0)).cast("int").alias("outside_pool"),
    )


# --- DuckDB check SQL (tables registered as views under their names) ---------------

_DISTINCT = "(SELECT DISTINCT menu_id, user_id, day_of_week, product_ids FROM menu_history)"
_PIECES = (
    f"(SELECT menu_id, user_id, day_of_week, product_ids, unnest({split_ids_sql('product_ids')}) AS piece "
    f"FROM {_DISTINCT})"
)
_CITATIONS = f"(SELECT user_id, {id_piece_sql('piece')} AS product_id FROM {_PIECES} WHERE {id_piece_sql('piece')} IS NOT NULL)"
_PARSED_USERS = f"(SELECT {user_id_sql('user_id')} AS uid FROM user_prefs WHERE {user_id_sql('user_id')} IS NOT NULL)"
_NUTRIENT_SUMS = ", ".join(f"COALESCE(SUM(CAST(c.{col} AS DOUBLE)), 0) AS {name}" for name, col in NUTRIENTS.items())

MENU_NUTRITION_SQL = (
    f"WITH catalogue AS ({PRODUCT_CATALOGUE_SQL}) "
    "SELECT m.menu_id, m.user_id, m.day_of_week, m.product_ids, "
    f"CAST(len({split_ids_sql('m.product_ids')}) AS INTEGER) AS items, "
    f"CAST(COUNT(c.product_id) AS INTEGER) AS resolved, {_NUTRIENT_SUMS} "
    f"FROM {_DISTINCT} m LEFT JOIN {_PIECES} p USING (menu_id, user_id, day_of_week, product_ids) "
    f"LEFT JOIN catalogue c ON c.product_id = {id_piece_sql('p.piece')} "
    "GROUP BY m.menu_id, m.user_id, m.day_of_week, m.product_ids"
)
WEEKLY_NUTRITION_SQL = (
    f"WITH per_menu AS ({MENU_NUTRITION_SQL}), weeks AS (SELECT DISTINCT user_id, menu_ids FROM weekly_history), "
    f"cited AS (SELECT DISTINCT user_id, menu_ids, {id_piece_sql('piece', 'BIGINT')} AS menu_id "
    f"FROM (SELECT user_id, menu_ids, unnest({split_ids_sql('menu_ids')}) AS piece FROM weeks)) "
    "SELECT w.user_id, w.menu_ids, CAST(COUNT(m.menu_id) AS INTEGER) AS menus_found, "
    "CAST(COALESCE(SUM(m.items), 0) AS BIGINT) AS items, "
    + ", ".join(f"COALESCE(SUM(m.{n}), 0) AS {n}" for n in NUTRIENTS)
    + " FROM weeks w LEFT JOIN cited c USING (user_id, menu_ids) "
    "LEFT JOIN per_menu m ON m.menu_id = c.menu_id AND m.user_id = w.user_id GROUP BY w.user_id, w.menu_ids"
)
PRODUCT_PICK_FREQUENCY_SQL = (
    f"WITH catalogue AS ({PRODUCT_CATALOGUE_SQL}) "
    "SELECT product_id, COUNT(*) AS picks, COUNT(DISTINCT user_id) AS users, "
    "product_id IN (SELECT product_id FROM catalogue) AS in_catalogue "
    f"FROM {_CITATIONS} GROUP BY product_id"
)
TOP_PICKED_PRODUCTS_SQL = (
    f"WITH catalogue AS ({PRODUCT_CATALOGUE_SQL}), freq AS (SELECT product_id, COUNT(*) AS picks FROM {_CITATIONS} "
    "GROUP BY product_id ORDER BY picks DESC, product_id LIMIT 20) "
    "SELECT CAST(row_number() OVER (ORDER BY f.picks DESC, f.product_id) AS INTEGER) AS rank, f.product_id, f.picks, "
    "c.product_name FROM freq f LEFT JOIN catalogue c USING (product_id)"
)
MENU_SIZE_DISTRIBUTION_SQL = (
    f"SELECT CAST(len({split_ids_sql('product_ids')}) AS INTEGER) AS items, COUNT(*) AS menus, "
    f"COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM {_DISTINCT} GROUP BY 1"
)
DANGLING_PRODUCT_REFS_SQL = (
    f"WITH stored AS ({STORED_PRODUCTS_SQL}) "
    "SELECT product_id, citations, in_catalogue FROM ("
    f"WITH catalogue AS ({PRODUCT_CATALOGUE_SQL}) "
    "SELECT product_id, COUNT(*) AS citations, product_id IN (SELECT product_id FROM catalogue) AS in_catalogue "
    f"FROM {_CITATIONS} GROUP BY product_id) WHERE product_id NOT IN (SELECT product_id FROM stored)"
)
WEEKLY_INTEGRITY_SQL = (
    "WITH weeks AS (SELECT DISTINCT user_id, menu_ids FROM weekly_history), "
    "checked AS (SELECT user_id, menu_ids, regexp_full_match(menu_ids, '[0-9]+(,[0-9]+){6}') "
    f"AND len(list_distinct(list_filter(list_transform(string_split(menu_ids, ','), lambda x: {id_piece_sql('x', 'HUGEINT')}), "
    "lambda x: x IS NOT NULL))) = 7 AS ok FROM weeks), "
    "ids AS (SELECT DISTINCT user_id, menu_ids, "
    f"{id_piece_sql('piece', 'HUGEINT')} AS menu_id FROM (SELECT user_id, menu_ids, unnest(string_split(menu_ids, ',')) "
    "AS piece FROM checked WHERE ok)), "
    "counts AS (SELECT i.user_id, i.menu_ids, "
    "COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM menu_history h WHERE h.menu_id = i.menu_id)) AS missing, "
    "COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM menu_history h WHERE h.menu_id = i.menu_id) AND NOT EXISTS "
    "(SELECT 1 FROM menu_history h WHERE h.menu_id = i.menu_id AND h.user_id = i.user_id)) AS other "
    "FROM ids i GROUP BY i.user_id, i.menu_ids) "
    "SELECT * FROM (SELECT c.user_id, c.menu_ids, CASE WHEN NOT c.ok THEN 'bad list' WHEN n.missing > 0 "
    "THEN 'missing menu' WHEN n.other > 0 THEN 'other user' END AS problem, "
    "CASE WHEN c.ok THEN CAST(n.missing AS INTEGER) END AS missing "
    "FROM checked c LEFT JOIN counts n USING (user_id, menu_ids)) WHERE problem IS NOT NULL"
)
DUPLICATE_MENU_IDS_SQL = (
    "SELECT menu_id, COUNT(*) AS stored_rows, COUNT(DISTINCT (user_id, day_of_week, product_ids)) AS distinct_rows, "
    "COUNT(DISTINCT user_id) AS users FROM menu_history GROUP BY menu_id HAVING COUNT(*) >= 2"
)
USERS_WITHOUT_MENUS_SQL = (
    f"SELECT uid AS user_id, COUNT(*) AS user_rows FROM {_PARSED_USERS} "
    "WHERE uid NOT IN (SELECT user_id FROM menu_history) GROUP BY uid"
)
MENUS_OF_UNKNOWN_USERS_SQL = (
    f"SELECT user_id, COUNT(*) AS menus FROM {_DISTINCT} WHERE user_id NOT IN (SELECT uid FROM {_PARSED_USERS}) "
    "GROUP BY user_id"
)
USER_MENU_SUMMARY_SQL = (
    "SELECT m.user_id, COUNT(*) AS menus, COUNT(*) FILTER (WHERE product_ids = '') AS empty_menus, "
    "CAST(MIN(menu_id) AS BIGINT) AS first_menu_id, CAST(MAX(menu_id) AS BIGINT) AS last_menu_id, "
    "COALESCE(ANY_VALUE(w.weeks), 0) AS weeks "
    f"FROM {_DISTINCT} m LEFT JOIN (SELECT user_id, COUNT(*) AS weeks FROM "
    "(SELECT DISTINCT user_id, menu_ids FROM weekly_history) GROUP BY user_id) w USING (user_id) GROUP BY m.user_id"
)
CLEAN_MENU_HISTORY_SQL = (
    "SELECT menu_id, ANY_VALUE(user_id) AS user_id, ANY_VALUE(day_of_week) AS day_of_week, "
    "ANY_VALUE(product_ids) AS product_ids, COUNT(*) AS copies FROM menu_history GROUP BY menu_id "
    "HAVING COUNT(DISTINCT (user_id, day_of_week, product_ids)) = 1"
)
STORED_MENU_ITEMS_SQL = (
    "SELECT menu_id, user_id, day_of_week, CAST(position AS INTEGER) AS position, "
    f"{id_piece_sql('piece')} AS product_id FROM (SELECT menu_id, user_id, day_of_week, "
    f"unnest({split_ids_sql('product_ids')}) AS piece, "
    f"generate_subscripts({split_ids_sql('product_ids')}, 1) AS position FROM menu_history)"
)
WEEKLY_MENU_DAYS_SQL = (
    "SELECT user_id, menu_ids, CAST(position AS INTEGER) AS position, "
    "CASE WHEN position <= 7 THEN (['" + "', '".join(WEEKDAYS) + "'])[position] END AS day_of_week, "
    f"{id_piece_sql('piece', 'BIGINT')} AS menu_id FROM (SELECT user_id, menu_ids, "
    f"unnest({split_ids_sql('menu_ids')}) AS piece, generate_subscripts({split_ids_sql('menu_ids')}, 1) AS position "
    "FROM weekly_history)"
)
REPEATED_MENU_PICKS_SQL = (
    f"WITH items AS ({STORED_MENU_ITEMS_SQL}), cited AS (SELECT DISTINCT user_id, menu_ids, menu_id FROM ({WEEKLY_MENU_DAYS_SQL})) "
    "SELECT user_id, menu_ids, product_id, CAST(count(DISTINCT day_of_week) AS INTEGER) AS days "
    "FROM cited JOIN items USING (user_id, menu_id) WHERE product_id IS NOT NULL "
    "GROUP BY user_id, menu_ids, product_id HAVING count(DISTINCT day_of_week) >= 3"
)
MENU_ID_GAPS_SQL = (
    "WITH ids AS (SELECT DISTINCT CAST(menu_id AS BIGINT) AS id FROM menu_history), "
    "nexts AS (SELECT id, lead(id) OVER (ORDER BY id) AS nxt FROM ids) "
    "SELECT id + 1 AS first_missing, nxt - 1 AS last_missing, nxt - id - 1 AS missing FROM nexts WHERE nxt > id + 1"
)

_SPLIT = split_ids_sql("product_ids")
MENU_DIET_COMPLIANCE_SQL = POOLS_WITH_SQL + (
    f", up AS (SELECT DISTINCT uid AS user_id, {POOL_SQL} AS pool FROM "
    f"(SELECT *, {user_id_sql('user_id')} AS uid FROM user_prefs) WHERE uid IS NOT NULL), "
    "m AS (SELECT DISTINCT menu_id, user_id, day_of_week, product_ids FROM menu_history "
    "WHERE user_id IN (SELECT user_id FROM up)), "
    f"e AS (SELECT *, unnest({_SPLIT}) AS piece, generate_subscripts({_SPLIT}, 1) AS position FROM m), "
    "c AS (SELECT e.menu_id, e.user_id, e.day_of_week, e.product_ids, e.position, "
    "bool_or(p.product_id IS NOT NULL) AS ok FROM e JOIN up USING (user_id) "
    f"LEFT JOIN pools p ON p.pool = up.pool AND p.product_id = {id_piece_sql('e.piece')} "
    "GROUP BY e.menu_id, e.user_id, e.day_of_week, e.product_ids, e.position) "
    f"SELECT m.menu_id, m.user_id, m.day_of_week, m.product_ids, CAST(len({split_ids_sql('m.product_ids')}) AS INTEGER) "
    "AS items, CAST(COUNT(c.position) FILTER (WHERE NOT c.ok) AS INTEGER) AS outside_pool "
    "FROM m LEFT JOIN c USING (menu_id, user_id, day_of_week, product_ids) "
    "GROUP BY m.menu_id, m.user_id, m.day_of_week, m.product_ids"
)
