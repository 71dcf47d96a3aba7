"""Users: id parsing, ordering and routing to a diet pool.

User ids arrive as text. A valid id is ASCII digits with an optional sign,
leading zeros allowed, within 32 bits. Any other id fails the whole run before
anything is written. Each user row is numbered 1..U (``user_seq``) by parsed id
and then its raw columns, which fixes the menu ids a row gets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.functions.parsing import checked_user_id, parse_user_id, user_id_problem, user_id_sql
from pantry.operators.numbering import number_rows
from pantry.schemas import ALL_POOL, KETO, LOWCARB, USER_COLUMNS


class InvalidUserIds(Exception):
    """Some user rows carry ids that do not parse as 32-bit integers."""


def pool_of(diet_type: F.Column) -> F.Column:
    """'Keto' or 'LowCarb' on an exact match, else 'All' (null and wrong case included)."""
    return F.when(diet_type == KETO, F.lit(KETO)).when(diet_type == LOWCARB, F.lit(LOWCARB)).otherwise(F.lit(ALL_POOL))


def invalid_user_ids(users: DataFrame) -> DataFrame:
    """User rows whose id would make the run fail, with the reason."""
    problem = user_id_problem(F.col("user_id"))
    return users.select(F.col("user_id").alias("raw_user_id"), problem.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def check_user_ids(users: DataFrame) -> None:
    """Raise InvalidUserIds, naming a few offenders, when any id is invalid."""
    bad = invalid_user_ids(users).limit(5).collect()
    if bad:
        shown = ", ".join(f"{r['raw_user_id']!r} ({r['reason']})" for r in bad)
        raise InvalidUserIds("user file holds invalid user ids: " + shown)


def user_order() -> list[F.Column]:
    """Parsed id, then the raw columns as UTF-8 bytes, nulls first."""
    return [F.col("_uid").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in USER_COLUMNS]


def route_users(users: DataFrame, *, buckets: int | None = None) -> DataFrame:
    """Every user row with user_seq, parsed user_id, diet_type and pool; checkpointed.

    The parse raises inside the query on a bad id, so even a lazily built plan
    cannot route a bad row.
    """
    present = [c for c in USER_COLUMNS if c in users.columns]
    parsed = users.select(*present, checked_user_id(F.col("user_id")).alias("_uid"))
    for c in USER_COLUMNS:
        if c not in present:
            parsed = parsed.withColumn(c, F.lit(None).cast("string"))
    numbered = number_rows(parsed, user_order(), "user_seq", buckets=buckets)
    return numbered.select(
        "user_seq",
        F.col("_uid").alias("user_id"),
        "diet_type",
        pool_of(F.col("diet_type")).alias("pool"),
    )


def diet_type_audit(users: DataFrame) -> DataFrame:
    """User rows per raw diet_type value, null included, with the pool each value gets."""
    return users.groupBy("diet_type").agg(F.count(F.lit(1)).alias("user_rows")).select(
        "diet_type", pool_of(F.col("diet_type")).alias("pool"), "user_rows"
    )


def parsed_users(users: DataFrame) -> DataFrame:
    """User rows whose id parses, with ``user_id`` the parsed integer; invalid rows dropped."""
    return users.select(parse_user_id(F.col("user_id")).alias("uid"), "*").filter(F.col("uid").isNotNull())


def canonical_users(users: DataFrame) -> DataFrame:
    """One row per parsed id: its spellings, rows, diets typed under it and pools reached."""
    return (
        parsed_users(users)
        .groupBy(F.col("uid").alias("user_id"))
        .agg(
            F.array_sort(F.collect_set("user_id")).alias("spellings"),
            F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_set("diet_type")).alias("diet_types"),
            F.count_if(F.col("diet_type").isNull()).alias("null_diet_rows"),
            F.array_sort(F.collect_set(pool_of(F.col("diet_type")))).alias("pools"),
        )
    )


# --- DuckDB check SQL (tables registered as views under their names) ---------------

POOL_SQL = f"CASE WHEN diet_type = '{KETO}' THEN '{KETO}' WHEN diet_type = '{LOWCARB}' THEN '{LOWCARB}' ELSE '{ALL_POOL}' END"
_USER_ORDER = ", ".join(["uid NULLS FIRST"] + [f"{c} NULLS FIRST" for c in USER_COLUMNS])

# Every user row numbered by parsed id, then its raw columns.
ROUTE_USERS_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY {_USER_ORDER}) AS INTEGER) AS user_seq, uid AS user_id, diet_type, "
    f"{POOL_SQL} AS pool FROM (SELECT *, {user_id_sql('user_id')} AS uid FROM user_prefs)"
)
VALIDATE_USER_IDS_SQL = (
    "SELECT user_id AS raw_user_id, CASE WHEN user_id IS NULL OR user_id = '' THEN 'missing' "
    "WHEN NOT regexp_full_match(user_id, '[+-]?[0-9]+') THEN 'not an integer' ELSE 'out of range' END AS reason "
    f"FROM user_prefs WHERE ({user_id_sql('user_id')}) IS NULL"
)
CANONICAL_USERS_SQL = (
    "SELECT uid AS user_id, list_sort(list(DISTINCT user_id)) AS spellings, COUNT(*) AS rows, "
    "COALESCE(list_sort(list(DISTINCT diet_type) FILTER (WHERE diet_type IS NOT NULL)), []) AS diet_types, "
    "COUNT(*) FILTER (WHERE diet_type IS NULL) AS null_diet_rows, "
    f"list_sort(list(DISTINCT {POOL_SQL})) AS pools "
    f"FROM (SELECT *, {user_id_sql('user_id')} AS uid FROM user_prefs) WHERE uid IS NOT NULL GROUP BY uid"
)
STORE_USERS_SQL = f"SELECT {', '.join(USER_COLUMNS)} FROM user_prefs"
DIET_TYPE_AUDIT_SQL = f"SELECT diet_type, {POOL_SQL} AS pool, COUNT(*) AS user_rows FROM user_prefs GROUP BY diet_type"
