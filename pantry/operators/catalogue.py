"""The product catalogue: the raw export cleaned, projected and numbered.

Cleaning keeps the 13 catalogue columns, reads the nine measures from text as
32-bit floats and drops a row when any of the 13 values is missing or NaN.
Numbering gives ids 1..N by product name (UTF-8 byte order), ties broken on the
other 12 columns, without sending the catalogue through one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.functions.parsing import measure_problem, measure_sql, parse_measure, text_problem
from pantry.operators.numbering import number_rows
from pantry.schemas import CATALOGUE_VALUE_COLUMNS, MEASURE_COLUMNS, TEXT_COLUMNS


class MissingColumns(Exception):
    """The export lacks columns the catalogue needs; ``report`` holds the rows of ``required_columns``."""

    def __init__(self, message: str, report: list[tuple]):
        super().__init__(message)
        self.report = report


def required_columns(export: DataFrame) -> DataFrame:
    """One row per required catalogue column: ordinal, name, whether present, and its type."""
    return export.sparkSession.createDataFrame(
        _column_report(export), "ordinal int, column_name string, present boolean, data_type string"
    )


def _column_report(export: DataFrame) -> list[tuple]:
    types = dict(export.dtypes)
    return [(i + 1, c, c in types, types.get(c)) for i, c in enumerate(CATALOGUE_VALUE_COLUMNS)]


def check_required_columns(export: DataFrame) -> None:
    """Fail when the export lacks a catalogue column (names compared exactly)."""
    missing = [c for c in CATALOGUE_VALUE_COLUMNS if c not in export.columns]
    if missing:
        raise MissingColumns("product export lacks required columns: " + ", ".join(missing), _column_report(export))


def cast_measures(export: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Read the nine measures as 32-bit floats, keeping ``keep`` columns before them."""
    keep = keep or []
    return export.select(*keep, *[parse_measure(F.col(c)).alias(c) for c in MEASURE_COLUMNS])


def _complete(df: DataFrame) -> F.Column:
    """True when none of the 13 cleaned values is null or NaN."""
    conds = [F.col(c).isNotNull() for c in TEXT_COLUMNS]
    conds += [F.col(c).isNotNull() & ~F.isnan(F.col(c)) for c in MEASURE_COLUMNS]
    return reduce(lambda a, b: a & b, conds)


def clean_values(export: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The 13 cleaned columns (plus ``keep``) with a ``_complete`` flag; an empty text counts as missing."""
    keep = keep or []
    texts = [F.when(F.col(c).cast("string") != "", F.col(c).cast("string")).alias(c) for c in TEXT_COLUMNS]
    measures = [parse_measure(F.col(c)).alias(c) for c in MEASURE_COLUMNS]
    projected = export.select(*keep, *texts, *measures)
    return projected.withColumn("_complete", _complete(projected))


def clean_export(export: DataFrame) -> DataFrame:
    """Export rows that survive cleaning, 13 columns, not yet numbered."""
    check_required_columns(export)
    return clean_values(export).filter("_complete").drop("_complete")


def catalogue_order() -> list[F.Column]:
    """Name first (UTF-8 bytes), then the other 12 columns in catalogue order."""
    return [F.col(c).asc() for c in CATALOGUE_VALUE_COLUMNS]


def number_catalogue(cleaned: DataFrame, *, buckets: int | None = None) -> DataFrame:
    """Number already cleaned 13-column rows 1..N in catalogue order; stored."""
    return number_rows(cleaned.select(*CATALOGUE_VALUE_COLUMNS), catalogue_order(), "product_id",
                       buckets=buckets).select(*CATALOGUE_VALUE_COLUMNS, "product_id")


def product_catalogue(export: DataFrame, *, buckets: int | None = None) -> DataFrame:
    """The numbered 14-column catalogue; stored as Parquet, so ids are stable across actions."""
    return number_catalogue(clean_export(export), buckets=buckets)


def row_counts(export: DataFrame) -> DataFrame:
    """raw_rows, complete_rows and dropped_rows in one pass over the export."""
    flagged = clean_values(export)
    return flagged.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("_complete")).alias("complete_rows"),
    ).withColumn("dropped_rows", F.col("raw_rows") - F.col("complete_rows"))


def _problems(export: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus one ``<column>__problem`` text per catalogue column, null when it passes.

    Each problem is computed once in its own projection, so later steps only
    compare short strings and the generated code stays small.
    """
    checks = [text_problem(F.col(c)).alias(f"{c}__problem") for c in TEXT_COLUMNS]
    checks += [measure_problem(F.col(c)).alias(f"{c}__problem") for c in MEASURE_COLUMNS]
    return export.select(*keep, *checks)


def quarantined_products(export: DataFrame) -> DataFrame:
    """Export rows cleaning drops, with the first failing column and why."""
    check_required_columns(export)
    problems = _problems(export, ["code", "last_modified_t"])
    bad_column = F.coalesce(*[F.when(F.col(f"{c}__problem").isNotNull(), F.lit(c)) for c in CATALOGUE_VALUE_COLUMNS])
    problem = F.coalesce(*[F.col(f"{c}__problem") for c in CATALOGUE_VALUE_COLUMNS])
    return problems.select(
        "code", "last_modified_t", bad_column.alias("bad_column"), problem.alias("problem")
    ).filter(F.col("bad_column").isNotNull())


def export_quality_report(export: DataFrame) -> DataFrame:
    """Per catalogue column: rows, missing, NaN, unreadable and usable counts, in one pass."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in CATALOGUE_VALUE_COLUMNS:
        p = F.col(f"{c}__problem")
        aggs += [
            F.count_if(p == "missing").alias(f"{c}__missing"),
            F.count_if(p == "NaN").alias(f"{c}__nan"),
            F.count_if(p == "not a number").alias(f"{c}__unreadable"),
        ]
    wide = _problems(export, []).agg(*aggs)
    per_column = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("ordinal"),
                F.lit(c).alias("column_name"),
                F.col(f"{c}__missing").alias("missing"),
                F.col(f"{c}__nan").alias("nan"),
                F.col(f"{c}__unreadable").alias("unreadable"),
            )
            for i, c in enumerate(CATALOGUE_VALUE_COLUMNS)
        ]
    )
    return (
        wide.select("rows", F.inline(per_column))
        .select(
            "ordinal",
            "column_name",
            "rows",
            "missing",
            "nan",
            "unreadable",
            (F.col("rows") - F.col("missing") - F.col("nan") - F.col("unreadable")).alias("usable"),
        )
    )


def cast_nutrients(export: DataFrame) -> DataFrame:
    """Every export row with code, last_modified_t and the nine measures as floats."""
    return cast_measures(export, ["code", "last_modified_t"])


# --- DuckDB check SQL (tables registered as views under their names) ---------------

_CLEAN_TEXT = ", ".join(f"NULLIF({c}, '') AS {c}" for c in TEXT_COLUMNS)
_CLEAN_MEASURES = ", ".join(f"{measure_sql(c)} AS {c}" for c in MEASURE_COLUMNS)
CATALOGUE_COMPLETE_SQL = " AND ".join(
    [f"{c} IS NOT NULL" for c in TEXT_COLUMNS] + [f"{c} IS NOT NULL AND NOT isnan({c})" for c in MEASURE_COLUMNS]
)
_ORDER = ", ".join(CATALOGUE_VALUE_COLUMNS)

# Export rows with the 13 cleaned values and a completeness flag.
CLEANED_EXPORT_SQL = (
    f"SELECT code, last_modified_t, {_CLEAN_TEXT}, {_CLEAN_MEASURES} FROM product_export"
)

# The numbered catalogue; reused as a WITH clause by the pool and menu SQL.
PRODUCT_CATALOGUE_SQL = (
    f"SELECT {_ORDER}, CAST(row_number() OVER (ORDER BY {_ORDER}) AS INTEGER) AS product_id "
    f"FROM ({CLEANED_EXPORT_SQL}) WHERE {CATALOGUE_COMPLETE_SQL}"
)

ROW_COUNTS_SQL = (
    f"SELECT COUNT(*) AS raw_rows, COUNT(*) FILTER (WHERE {CATALOGUE_COMPLETE_SQL}) AS complete_rows, "
    f"COUNT(*) - COUNT(*) FILTER (WHERE {CATALOGUE_COMPLETE_SQL}) AS dropped_rows FROM ({CLEANED_EXPORT_SQL})"
)

CAST_NUTRIENTS_SQL = f"SELECT code, last_modified_t, {_CLEAN_MEASURES} FROM product_export"


def _problem_sql(c: str) -> str:
    if c in TEXT_COLUMNS:
        return f"CASE WHEN {c} IS NULL OR {c} = '' THEN 'missing' END"
    m = measure_sql(c)
    return (
        f"CASE WHEN {c} IS NULL OR {c} = '' THEN 'missing' WHEN ({m}) IS NULL THEN 'not a number' "
        f"WHEN isnan({m}) THEN 'NaN' END"
    )


_FIRST_BAD = "COALESCE(" + ", ".join(
    f"CASE WHEN ({_problem_sql(c)}) IS NOT NULL THEN '{c}' END" for c in CATALOGUE_VALUE_COLUMNS
) + ")"
_FIRST_PROBLEM = "COALESCE(" + ", ".join(_problem_sql(c) for c in CATALOGUE_VALUE_COLUMNS) + ")"

QUARANTINED_PRODUCTS_SQL = (
    f"SELECT code, last_modified_t, {_FIRST_BAD} AS bad_column, {_FIRST_PROBLEM} AS problem "
    f"FROM product_export WHERE {_FIRST_BAD} IS NOT NULL"
)

EXPORT_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS ordinal, '{c}' AS column_name, COUNT(*) AS rows, "
    f"COUNT(*) FILTER (WHERE p = 'missing') AS missing, COUNT(*) FILTER (WHERE p = 'NaN') AS nan, "
    f"COUNT(*) FILTER (WHERE p = 'not a number') AS unreadable, "
    f"COUNT(*) FILTER (WHERE p IS NULL) AS usable "
    f"FROM (SELECT {_problem_sql(c)} AS p FROM product_export)"
    for i, c in enumerate(CATALOGUE_VALUE_COLUMNS)
)
