"""URL filtering by explicit rules and a block list kept as a cascade of Bloom filters.

The first filter holds the listed keys, the second those other keys of the corpus that the first lets
through by mistake, the third the listed keys that the second mistakes, and so on until no mistake
is left. As the levels were built over every key that the corpus has, the answer for these
keys is exact, though the filters take a few bits a key and no join with the list is needed.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantry.operators.numbering import materialize
from pantry.session import fresh_folder

HASHES = 5
BITS_PER_KEY = 8
#: Share of other keys that a filter lets through by mistake.
MISTAKEN = (1 - math.exp(-HASHES / BITS_PER_KEY)) ** HASHES
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """What to do with a host, its subdomains, and all paths that begin like ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Name and verdict of the longest rule that fits, null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _places(key: str, level: int, bits: int) -> list[Column]:
    """The bits of a key: steps of a second hash from a first one."""
    first, step = (F.pmod(F.xxhash64(F.lit(seed), key), F.lit(bits)) for seed in (level, -1 - level))
    return [F.pmod(first + k * step, F.lit(bits)) for k in range(HASHES)]


def _bloom(keys: DataFrame, level: int, bits: int) -> DataFrame:
    """One row with the filter of these keys as an array of 64-bit words."""
    spark = keys.sparkSession
    place = keys.select(F.explode(F.array(*_places("key", level, bits))).alias("place"))
    ones = place.select(F.shiftright("place", 6).alias("word"), F.expr("shiftleft(1L, cast(place & 63 as int))").alias("bit"))
    words = ones.union(spark.range(bits // 64).select(F.col("id"), F.lit(0).cast("long"))).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    return materialize(words.agg(F.transform(F.sort_array(F.collect_list(F.struct("word", "bits"))), lambda w: w["bits"]).alias("filter")))


def _passes(level: int, bits: int, bloom: DataFrame) -> Column:
    words = bloom.scalar()
    hits = [F.getbit(F.get(words, F.shiftright(place, 6).cast("int")), F.pmod(place, F.lit(64)).cast("int")) == 1 for place in _places("key", level, bits)]
    return reduce(Column.__and__, hits)


def build_cascade(listed: DataFrame, others: DataFrame) -> Column:
    """A condition on a column ``key`` that is true for all ``listed`` keys and false for all ``others``.

    Both have one column ``key``, distinct and not null, and no key in common.
    """
    levels: list[Column] = []
    inside, outside = listed, others
    while size := inside.count():
        level, bits = len(levels), 64 * math.ceil(size * BITS_PER_KEY / 64)
        passes = _passes(level, bits, _bloom(inside, level, bits))
        levels.append(passes)
        inside, outside = materialize(outside.where(passes)), inside
    member = F.lit(False)
    for passes in reversed(levels):
        member = passes & ~member
    return member


def slices_needed(listed: int, others: int, keys_per_filter: int) -> int:
    """Cascades among which the keys are dealt, so that neither the first filter nor the second outgrows the limit."""
    return max(1, math.ceil(max(listed, others * MISTAKEN if listed else 0) / keys_per_filter))


def judge_urls(
    pages: DataFrame,
    blocked: DataFrame,
    key: str = "page_id",
    url: str = "url",
    *,
    rules: tuple[Rule, ...] = RULES,
    keys_per_filter: int = 20_000_000,
) -> DataFrame:
    """Per page: page_id, host, path, rule and verdict, ``allow`` or ``block``.

    The longest rule that fits decides. Where none does, ``rule`` is null and the page is blocked if
    its host and path are in ``blocked``, a table with one column ``key`` such as
    ``example.net/shop``. A null URL or one without :// has an empty host and path. Repeated rows are
    judged each time; other columns are ignored. A long list, or a large corpus, is split by hash into
    cascades whose filters hold at most about ``keys_per_filter`` keys, 20 MB, so that none outgrows a task.
    """
    parts = pages.select(F.col(key).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    judged = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("key", F.concat("host", "path"))
    universe = materialize(judged.where("found is null").select("key").distinct())
    named = materialize(blocked.select("key").where("key is not null").distinct())
    slices = slices_needed(named.count(), universe.count(), keys_per_filter)
    own = F.pmod(F.xxhash64(F.lit("slice"), "key"), F.lit(slices))
    if slices > 1:  # pages are read and parsed once; each cascade then reads its own slice only
        folder = fresh_folder(pages.sparkSession, "judged-urls")
        judged = judged.withColumn("slice", own.cast("int"))
        judged.write.partitionBy("slice").parquet(folder)
        judged = pages.sparkSession.read.schema(judged.schema).parquet(folder)
    answers = []
    for k in range(slices):
        listed = named.where(own == k)
        # Only the first filter's condition is asked of these, and Spark asks it before the join.
        member = build_cascade(listed, universe.where(own == k).join(listed, "key", "left_anti"))
        answers.append(judged.where(F.col("slice") == k if slices > 1 else F.lit(True)).withColumn("member", F.col("found").isNull() & member))
    verdict = F.coalesce(F.col("found.verdict"), F.when(F.col("member"), "block").otherwise("allow"))
    return reduce(DataFrame.union, answers).select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"))
