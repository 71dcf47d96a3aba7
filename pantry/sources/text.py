"""Readers for the delimited text files the planner receives.

The product export arrives as tab-separated UTF-8 text with a header; the diet
rule file and the user file as comma-separated text with a header. Values may
be quoted, a quote inside a quoted value being doubled. Quoted values can hold line
breaks only when ``multi_line`` is set, which costs a stored copy of the records. Large
files are read by many tasks either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.functions.parsing import strip_space
from pantry.operators.numbering import number_rows
from pantry.operators.profiling import infer_column_types
from pantry.sources.records import POSITION, read_records

# Export headers as delivered, with the names that the planner's tables use.
DELIVERED_NAMES = {"energy-kcal_100g": "energy_kcal_100g", "saturated-fat_100g": "saturated_fat_100g"}

_VALUES = {"encoding": "UTF-8", "quote": '"', "escape": '"'}
_FORMAT = {"header": True} | _VALUES
# Spaces around values are part of them.
_KEEP_SPACE = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_export_text(
    spark: SparkSession, path: str, *, infer_types: bool = True, multi_line: bool = False
) -> DataFrame:
    """Read a tab-separated export with a header, optionally inferring column types.

    Inference costs one extra pass over the file; the catalogue reads every
    measure itself, so it can take all columns as text instead.
    """
    if multi_line:
        export = read_delimited_strings(spark, path, sep="\t", multi_line=True)
        if infer_types:
            types = {r["column_name"]: r["inferred_type"] for r in infer_column_types(export).collect()}
            export = export.select(*[export[c] if types[c] == "string" else strip_space(export[c]).try_cast(types[c]).alias(c) for c in export.columns])
    else:
        export = spark.read.csv(path, sep="\t", inferSchema=infer_types, **_FORMAT, **_KEEP_SPACE)
    return export.withColumnsRenamed(DELIVERED_NAMES)


def read_delimited_strings(spark: SparkSession, path: str, *, sep: str = ",", multi_line: bool = False) -> DataFrame:
    """Read a delimited file with a header, keeping every column as text."""
    if multi_line:
        return read_records(spark, path, sep, _VALUES | _KEEP_SPACE)
    return spark.read.csv(path, sep=sep, inferSchema=False, **_FORMAT, **_KEEP_SPACE)


def read_numbered_lines(spark: SparkSession, path: str, number: str, *, sep: str = ",") -> DataFrame:
    """Like ``read_delimited_strings`` with line breaks in values, with each record's ``number`` from 1.

    Records count in the order of the file names and then of their place in the file.
    """
    records = read_records(spark, path, sep, _VALUES | _KEEP_SPACE, positions=True)
    return number_rows(records, [F.col(c) for c in POSITION], number, id_type="bigint").drop(*POSITION)


def write_delimited(df: DataFrame, path: str, *, sep: str = ",") -> None:
    """Write a frame as quoted UTF-8 text with a header, one file per partition; values stay as they are."""
    df.write.csv(path, sep=sep, mode="errorifexists", quoteAll=True, **_FORMAT, **_KEEP_SPACE)
