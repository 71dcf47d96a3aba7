"""Delimited text whose quoted values hold line breaks, read by many tasks.

A task that starts in the middle of a file can't see whether its first line is a new record or the
rest of a quoted value. So it follows both readings, line by line, until both are between two records;
from there on it joins lines to records. Put in order, the ends of all ranges then tell how each one really
begins. The few records that cross from one range to the next are put together, and Spark's CSV functions parse them all.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pantry.operators.numbering import stored

#: Where a record came from: its file, the start of the range of bytes there, and its place in the range.
POSITION = ["_file", "_range", "_place"]
_LINES = "_file string, _range long"


def quote_tracker(sep: str) -> Callable[[str, bool], bool]:
    """A function of a line, and whether it begins inside a quoted value, that tells whether it ends inside one.

    A quote opens a value only where the value begins, and is part of it elsewhere.
    """
    other = re.escape(sep)
    values = re.compile(rf'(?:"(?:[^"]|"")*+"[^{other}]*+|[^"{other}][^{other}]*+|)(?:{other}|\Z)')
    rest = re.compile(rf'(?:[^"]|"")*+"[^{other}]*+(?:{other}|\Z)')

    def ends_inside(line: str, inside: bool) -> bool:
        if '"' not in line:
            return inside
        at = 0
        if inside:
            closed = rest.match(line)
            if closed is None:
                return True
            at = closed.end()
        while at < len(line):
            value = values.match(line, at)
            if value is None:
                return True
            at = value.end()
        return False

    return ends_inside


def _ranges(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple[str, int], pd.Series]]:
    """The lines of each batch, range by range."""
    for batch in batches:
        for where, part in batch.groupby(["_file", "_range"], sort=False):
            yield where, part["value"]


def _starting_inside(parts: DataFrame) -> list[tuple[str, int]]:
    """The ranges that begin inside a quoted value, from the last part in each; the driver reads one row for each range."""
    last = [F.max_by(c, "_place").alias(c) for c in ("ends", "inner_ends")]
    found = []
    file, inside = None, False
    for r in sorted(parts.groupBy("_file", "_range").agg(*last).collect()):
        inside = inside and r["_file"] == file
        if inside:
            found.append((r["_file"], r["_range"]))
        file, inside = r["_file"], not (r["inner_ends"] if inside else r["ends"])
    return found


def find_records(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """The records of delimited files as text in a column ``record``, with their ``POSITION``.

    Line breaks inside quoted values are part of the record; empty lines between records are left out.
    """
    lines = spark.read.text(path, lineSep="\n")
    lines = lines.select(F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_range"), "value")

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Records and parts of records: whether each begins and ends one, also if its range begins inside a value."""
        ends_inside = quote_tracker(sep)
        now, place, pending = None, 0, []
        for where, part in _ranges(batches):
            pieces = []
            if where != now:
                if pending:
                    pieces.append((*now, place, "\n".join(pending), True, False, True, False))
                now, place, pending = where, 0, []
                # Whether the next line begins inside a value, by either reading; a file begins with a record.
                outer, inner = False, where[1] > 0
                apart = inner
            for line in part:
                before = outer, inner
                outer = ends_inside(line, outer)
                if apart:
                    inner = outer if before[0] == before[1] else ends_inside(line, inner)
                    pieces.append((*where, place, line, not before[0], not outer, not before[1], not inner))
                    place, apart = place + 1, outer or inner
                    continue
                pending.append(line)
                if not outer:
                    pieces.append((*where, place, "\n".join(pending), True, True, True, True))
                    place, pending = place + 1, []
            yield pd.DataFrame(pieces, columns=columns)
        if pending:
            yield pd.DataFrame([(*now, place, "\n".join(pending), True, False, True, False)], columns=columns)

    columns = [*POSITION, "record", "begins", "ends", "inner_begins", "inner_ends"]
    flags = ", ".join(f"{c} boolean" for c in columns[4:])
    pieces = lines.mapInPandas(join, f"{_LINES}, _place long, record string, {flags}")
    # Most pieces are whole records by either reading. Parquet skips their pages when only the others are asked for.
    pieces = stored(pieces.withColumn("whole", F.expr(" and ".join(columns[4:]))), "records")
    inside = spark.createDataFrame(_starting_inside(pieces.where("not whole")), _LINES).withColumn("inside", F.lit(True))

    def as_begun(some: DataFrame) -> DataFrame:
        """The pieces by the reading that is right for their range."""
        flags = [F.when(F.col("inside"), F.col(f"inner_{c}")).otherwise(F.col(c)).alias(c) for c in ("begins", "ends")]
        return some.join(F.broadcast(inside), ["_file", "_range"], "left").select(*POSITION, "record", *flags)

    # Where one range ends inside a value, the next ones hold the rest of the record: a few lines for each range.
    in_file = Window.partitionBy("_file").orderBy("_range", "_place")
    parts = as_begun(pieces.where("not whole")).where("not (begins and ends)").withColumn("nth", F.sum(F.col("begins").cast("int")).over(in_file))
    parts = parts.groupBy("_file", "nth").agg(F.array_sort(F.collect_list(F.struct("_range", "_place", "record"))).alias("parts"))
    crossing = parts.select("_file", F.col("parts")[0]["_range"].alias("_range"), F.col("parts")[0]["_place"].alias("_place"), F.array_join("parts.record", "\n").alias("record"))
    records = as_begun(pieces).where("begins and ends").select(*POSITION, "record").union(crossing)
    return records.withColumn("record", F.regexp_replace("record", r"\r\z", "")).where("record <> ''")


def read_records(spark: SparkSession, path: str, sep: str, options: dict[str, str], *, positions: bool = False) -> DataFrame:
    """Delimited files with a header line each, all columns as text; ``positions`` adds the columns ``POSITION``.

    ``options`` are those of Spark's CSV functions. The columns are named by the header of the first file.
    """
    names = spark.read.csv(path, sep=sep, header=True, **options).columns
    schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in names)
    found = find_records(spark, path, sep).where("_range > 0 or _place > 0")
    # One record can't be told from several when it is parsed alone, so line breaks in it are kept as they are.
    parsed = F.from_csv("record", schema, {"sep": sep, "multiLine": "true", **{k: str(v) for k, v in options.items()}})
    return found.select(*(POSITION if positions else []), parsed.alias("row")).select(*(POSITION if positions else []), "row.*")
