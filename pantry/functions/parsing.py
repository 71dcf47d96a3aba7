"""Column expressions that read numbers out of raw export and user text.

Everything here is a built-in Spark expression, so it stays inside whole-stage
codegen and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pantry.schemas import INT32_MAX, INT32_MIN

# A decimal number, optionally signed, with or without exponent.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# NaN or Infinity written in any case, optionally signed.
SPECIAL_PATTERN = r"\A(?i)[+-]?(nan|infinity)\z"
# A 32-bit id as the user file may spell it: ASCII digits, one optional sign.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# An entry of a stored id list: unsigned ASCII digits.
DIGITS_PATTERN = r"\A[0-9]+\z"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (blanks, tabs, line breaks)."""
    return F.regexp_replace(col, r"\A\s+|\s+\z", "")


def parse_measure(col: Column) -> Column:
    """Read a text measure as a 32-bit float; unreadable or empty text gives null.

    White space around the value is ignored. Decimal numbers with or without an
    exponent are numbers, as are NaN and Infinity in any case. Everything else
    ('1,5', '<0.5', 'traces', '?') is missing.
    """
    s = strip_space(col.cast("string"))
    lowered = F.lower(s)
    return (
        F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("float"))
        .when(lowered.isin("nan", "+nan", "-nan"), F.lit(float("nan")).cast("float"))
        .when(lowered.isin("infinity", "+infinity"), F.lit(float("inf")).cast("float"))
        .when(lowered == "-infinity", F.lit(float("-inf")).cast("float"))
        .otherwise(F.lit(None).cast("float"))
    )


def parse_threshold(col: Column) -> Column:
    """Read a rule threshold as a 32-bit float: a plain decimal only, else null."""
    s = strip_space(col)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("float")).otherwise(F.lit(None).cast("float"))


def measure_problem(col: Column) -> Column:
    """Why a measure fails cleaning: 'missing', 'NaN', 'not a number', or null if it passes."""
    value = parse_measure(col)
    return (
        F.when(col.isNull() | (col.cast("string") == ""), F.lit("missing"))
        .when(value.isNull(), F.lit("not a number"))
        .when(F.isnan(value), F.lit("NaN"))
    )


def text_problem(col: Column) -> Column:
    """Why a text column fails cleaning: 'missing' for null or empty, else null."""
    return F.when(col.isNull() | (col.cast("string") == ""), F.lit("missing"))


def parse_user_id(col: Column) -> Column:
    """Parse a user id as a 32-bit integer; null when the text is not a valid id."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("int"))


def user_id_problem(col: Column) -> Column:
    """Why a user id cannot be parsed: 'missing', 'out of range', 'not an integer', or null."""
    return (
        F.when(col.isNull() | (col == ""), F.lit("missing"))
        .when(~col.rlike(INTEGER_PATTERN), F.lit("not an integer"))
        .when(col.try_cast("int").isNull(), F.lit("out of range"))
    )


def checked_user_id(col: Column) -> Column:
    """Parse a user id, failing the query with a clear message on bad text."""
    problem = user_id_problem(col)
    return F.when(
        problem.isNotNull(),
        F.raise_error(F.concat(F.lit("invalid user_id "), F.coalesce(col, F.lit("<null>")), F.lit(": "), problem)),
    ).otherwise(col.try_cast("int")).cast("int")


def split_ids(col: Column) -> Column:
    """Split a comma-joined id list into its text pieces; '' gives an empty array."""
    return F.when(col == "", F.array().cast("array<string>")).otherwise(F.split(col, ",", -1))


def piece_as_int(piece: Column) -> Column:
    """A list piece as a 32-bit id, or null unless it is plain decimal digits in range."""
    return F.when(piece.rlike(DIGITS_PATTERN), piece.try_cast("int"))


def piece_as_bigint(piece: Column) -> Column:
    """A list piece as a 64-bit id, or null unless it is plain decimal digits in range."""
    return F.when(piece.rlike(DIGITS_PATTERN), piece.try_cast("bigint"))


def piece_as_number_text(piece: Column) -> Column:
    """A digits-only piece without leading zeros (any length), or null for other text."""
    return F.when(piece.rlike(DIGITS_PATTERN), F.regexp_replace(piece, r"\A0+(?=[0-9])", ""))


def join_ids(ids: Column) -> Column:
    """Sort integer ids ascending and join them as decimals with ',' ('' when empty)."""
    return F.array_join(F.array_sort(ids).cast("array<string>"), ",")


__all__ = [
    "INT32_MAX",
    "INT32_MIN",
    "parse_measure",
    "parse_threshold",
    "measure_problem",
    "text_problem",
    "parse_user_id",
    "user_id_problem",
    "checked_user_id",
    "split_ids",
    "piece_as_int",
    "piece_as_bigint",
    "piece_as_number_text",
    "join_ids",
    "measure_sql",
    "threshold_sql",
    "user_id_sql",
    "id_piece_sql",
    "split_ids_sql",
]


# --- the same readings as DuckDB SQL text, for the check queries -------------------


def strip_space_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def measure_sql(expr: str) -> str:
    """SQL reading a text measure as FLOAT, as ``parse_measure`` does."""
    s = strip_space_sql(expr)
    return (
        f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({s} AS FLOAT) "
        f"WHEN lower({s}) IN ('nan', '+nan', '-nan') THEN CAST('nan' AS FLOAT) "
        f"WHEN lower({s}) IN ('infinity', '+infinity') THEN CAST('inf' AS FLOAT) "
        f"WHEN lower({s}) = '-infinity' THEN CAST('-inf' AS FLOAT) END"
    )


def threshold_sql(expr: str) -> str:
    """SQL reading a rule threshold as FLOAT, as ``parse_threshold`` does."""
    s = strip_space_sql(expr)
    return (
        f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({s} AS FLOAT) END"
    )


def user_id_sql(expr: str) -> str:
    """SQL parsing a user id as INTEGER, as ``parse_user_id`` does (null when invalid)."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END"


def id_piece_sql(expr: str, sql_type: str = "INTEGER") -> str:
    """SQL reading one entry of a stored id list: plain digits in range, else null."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN TRY_CAST({expr} AS {sql_type}) END"


def split_ids_sql(expr: str) -> str:
    """SQL splitting a comma-joined id list; '' gives an empty list."""
    return f"CASE WHEN {expr} = '' THEN CAST([] AS VARCHAR[]) ELSE string_split({expr}, ',') END"
