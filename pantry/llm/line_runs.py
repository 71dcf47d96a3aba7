"""Removal of repeated passages: runs of lines that occur earlier in the corpus.

Every document is a sequence of line ids, and all of its suffixes are sorted by prefix doubling:
a round ranks runs of twice as many lines by the ranks of their halves. Suffixes that begin with the
same run stand together in this suffix array, as one interval of common prefixes, and the ranks of
two overlapping power-of-two runs name the interval of any run. Runs that are just long enough
to count are looked up so, from each line onwards and backwards; together they cover exactly the
maximal repeated runs. All copies but the earliest lose these lines.

Lines that occur once end a run, so they leave before sorting begins. A run that is just long enough
has at most one line for each of its ``min_words`` words, which bounds the rounds whatever the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pantry.operators.numbering import materialize, stored
from pantry.session import fresh_folder

MIN_WORDS = 50
_WORD = r"[^ \t-\r]+"
#: Rows that repeat a key number their lines this far apart, so that no run goes from one to the next.
_APART = 1 << 32


def _numbered_lines(text: Column) -> Column:
    """The lines that hold words, each with its place in the text."""
    lines = F.transform(F.split(text, "\n"), lambda line, place: F.struct(place.alias("place"), line.alias("line")))
    return F.filter(lines, lambda x: F.regexp_replace(x["line"], r"^[ \t-\r]+", "") != "")


def _ranked(pairs: DataFrame) -> DataFrame:
    """Pairs (first, second) that occur more than once, with ranks in their order."""
    repeated = pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("first", "second")
    parts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = repeated.repartitionByRange(parts, "first", "second").sortWithinPartitions("first", "second")
    return ordered.withColumn("rank", F.monotonically_increasing_id())


def _column(rows: DataFrame, name: str) -> Column:
    """A column by its name, which may hold dots."""
    return rows["`" + name.replace("`", "``") + "`"]


def _told_apart(docs: DataFrame, key: str, text: str, nth: str) -> DataFrame:
    """``docs`` with a column ``nth``: the place of each row among those with the same key, from 0."""
    filled = docs.where(F.col(key).isNotNull())
    if filled.groupBy(F.col(key).alias("doc")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty():
        return docs.withColumn(nth, F.lit(0).cast("long"))
    rows = materialize(docs.withColumn(nth, F.monotonically_increasing_id()))
    same = rows.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.xxhash64(text).alias("hash"), F.col(nth).alias("row"))
    place = F.row_number().over(Window.partitionBy("doc").orderBy("hash", "row")) - 1
    later = stored(same.select("row", place.cast("long").alias("place")).where("place > 0"), "places")
    joined = rows.join(later, rows[nth] == later["row"], "left")
    return joined.select(*[_column(rows, c) for c in docs.columns], F.coalesce(later["place"], F.lit(0)).alias(nth))


def repeated_runs(docs: DataFrame, key: str, text: str, min_words: int = MIN_WORDS, *, nth: str) -> DataFrame:
    """Runs of lines with at least ``min_words`` words that occur earlier: key, seq (first line), size (lines).

    ``seq`` counts a document's lines that hold words, from ``_APART`` times ``nth``, the place of the row
    among those with the same key. Earlier means a smaller key, an earlier row with that key, or the
    same document further up.
    """
    spark = docs.sparkSession
    lines = docs.select(F.col(key).alias("doc"), F.col(nth).alias("nth"), F.posexplode(_numbered_lines(F.col(text))).alias("at", "x"))
    lines = lines.withColumn("seq", F.col("nth") * _APART + F.col("at"))
    line = F.col("x.line")
    words = F.least(F.regexp_count(line, F.lit(_WORD)), F.lit(min_words)).cast("int")
    # Two hashes make 128 bits, enough to tell any number of lines apart.
    hashed = lines.select("doc", "seq", words.alias("words"), F.xxhash64(line).alias("first"), F.xxhash64(F.lit(1), line).alias("second"))
    folder = fresh_folder(spark, "lines")
    hashed.write.parquet(folder)
    hashed = spark.read.parquet(folder)
    active = hashed.join(_ranked(hashed), ["first", "second"]).select("doc", "seq", "words", "rank")

    # Unbroken stretches of repeated lines; those with too few words hold no run.
    in_doc = Window.partitionBy("doc").orderBy("seq")
    active = active.withColumn("stretch", F.col("seq") - F.row_number().over(in_doc))
    stretch = Window.partitionBy("doc", "stretch")
    active = active.withColumn("total", F.sum("words").over(stretch)).where(F.col("total") >= min_words)
    active = active.withColumn("upto", F.sum("words").over(stretch.orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)))
    active = active.withColumn("before", F.col("upto") - F.col("words"))
    active = active.withColumn("top", F.min("seq").over(stretch)).withColumn("bottom", F.max("seq").over(stretch))
    # The nearest line that starts (or ends) min_words away; words are capped, so it lies within twice that.
    reach = 2 * min_words - 1
    next_start = F.min("seq").over(stretch.orderBy("before").rangeBetween(min_words, reach))
    last_end = F.max("seq").over(stretch.orderBy("upto").rangeBetween(-reach, -min_words))
    forth = F.coalesce(next_start, F.when(F.col("total") - F.col("before") >= min_words, F.col("bottom") + 1))
    back = F.coalesce(last_end + 1, F.when(F.col("upto") >= min_words, F.col("top")))
    active = materialize(active.select("doc", "seq", "rank", forth.alias("forth"), back.alias("back")))

    ranks = active.select("doc", "seq", "rank")
    levels = [ranks.withColumn("level", F.lit(0))]
    for level in range(1, math.floor(math.log2(min_words)) + 1):
        half = 1 << (level - 1)
        other = F.max("rank").over(Window.partitionBy("doc").orderBy("seq").rangeBetween(half, half))
        pairs = ranks.select("doc", "seq", F.col("rank").alias("first"), other.alias("second")).where("second is not null")
        pairs = materialize(pairs)
        ranks = materialize(pairs.join(_ranked(pairs), ["first", "second"]).select("doc", "seq", "rank"))
        levels.append(ranks.withColumn("level", F.lit(level)))
    table = levels[0]
    for more in levels[1:]:
        table = table.unionByName(more)

    forwards = active.where("forth is not null").select("doc", F.col("seq").alias("start"), F.col("forth").alias("end"))
    backwards = active.where("back is not null").select("doc", F.col("back").alias("start"), (F.col("seq") + 1).alias("end"))
    runs = forwards.union(backwards).distinct().withColumn("size", F.col("end") - F.col("start"))
    runs = runs.withColumn("level", F.floor(F.log2("size") + 1e-9).cast("int"))
    runs = runs.withColumn("tail", F.col("end") - F.expr("shiftleft(1, level)"))
    heads = table.select("doc", "level", F.col("seq").alias("start"), F.col("rank").alias("head_rank"))
    tails = table.select("doc", "level", F.col("seq").alias("tail"), F.col("rank").alias("tail_rank"))
    named = materialize(runs.join(heads, ["doc", "level", "start"]).join(tails, ["doc", "level", "tail"]).select("doc", "start", "size", "head_rank", "tail_rank"))
    interval = ["size", "head_rank", "tail_rank"]
    earliest = named.groupBy(*interval).agg(F.min(F.struct("doc", "start")).alias("origin"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = named.join(earliest, interval).where(F.struct("doc", "start") > F.col("origin"))
    return later.select(F.col("doc").alias(key), F.col("start").alias("seq"), "size")


def remove_repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", *, min_words: int = MIN_WORDS, removed: str | None = None) -> DataFrame:
    """``docs`` without passages of ``min_words`` words or more that occur earlier in the corpus.

    A passage is a run of whole lines; blank lines neither count nor break it. The copy in the
    document with the smallest key stays, within a document the first. All rows and columns are kept,
    so a text can become empty; ``removed`` names a column for the number of lines taken away. Null
    texts and rows with a null key stay as they are. Rows that repeat a key are documents of their own,
    one after the other.
    """
    columns, nth = docs.columns, "_nth"
    while nth in map(str.lower, columns):
        nth += "_"
    docs = _told_apart(docs, key, text, nth)
    named = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull())
    single = named.select(F.col(key).alias("_doc"), F.col(text).alias("_text"), F.col(nth).alias("_row"))
    runs = repeated_runs(single, "_doc", "_text", min_words, nth="_row")
    gone = runs.select("_doc", F.explode(F.sequence("seq", F.col("seq") + F.col("size") - 1)).alias("seq"))
    gone = gone.groupBy("_doc", F.shiftright("seq", 32).alias("_row")).agg(F.collect_set((F.col("seq") % _APART).cast("int")).alias("_gone"))
    joined = docs.join(gone, (docs[key] == gone["_doc"]) & (docs[nth] == gone["_row"]), "left")
    own = gone["_gone"]
    lines = F.split(F.col(text), "\n")
    places = F.transform(_numbered_lines(F.col(text)), lambda x: x["place"])
    lost = F.transform(own, lambda seq: F.get(places, seq))
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), lost)
    kept = F.array_join(F.transform(left, lambda place: F.get(lines, place)), "\n")
    count = F.when(own.isNull(), 0).otherwise(F.size(own)).cast("long")
    found = [F.when(own.isNull(), F.col(text)).otherwise(kept).alias(c) if c == text else _column(docs, c) for c in columns]
    return joined.select(*found, *([count.alias(removed)] if removed else []))
