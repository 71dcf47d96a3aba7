"""SimHash near-duplicates: fingerprints of word shingles, joined by walking a binary trie in pairs.

The distinct fingerprints form a trie. The self-join walks it from the top with pairs of nodes of
equal depth, adds up the bits in which their paths differ, and drops a pair as soon as it has more
than the budget. To keep the upper levels thin, the fingerprint is cut into ``blocks`` parts and
walked once with each part in front: of ``max_distance`` differing bits, one part must hold at most
``max_distance // blocks``, so that is the budget while the walk is inside the leading part.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantry.operators.components import connected_components
from pantry.operators.numbering import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_TOP_DEPTH = 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text as a signed integer; zero for a text without words."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined, width = b" ".join(found), min(words, len(found))
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = np.concatenate([[0], ends[:-1]])[: len(found) - width + 1]
    spans = zip(starts.tolist(), (ends[width - 1 :] - 1).tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str, out: str, words: int = SHINGLE_WORDS) -> DataFrame:
    """Add each text's fingerprint as a long column ``out``."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, words) for t in batch], dtype="int64")

    return docs.withColumn(out, of(F.col(text)))


def _path(value: Column, start: int) -> Column:
    """The fingerprint's bits with those from ``start`` on in front."""
    return value if start == 0 else F.shiftleft(value, start).bitwiseOR(F.shiftrightunsigned(value, 64 - start))


def trie_links(prints: DataFrame, column: str, max_distance: int = MAX_DISTANCE, blocks: int = 3) -> DataFrame:
    """All pairs (a, b), a < b, of distinct values of ``column`` that differ in at most ``max_distance`` bits."""
    distinct = prints.select(F.col(column).alias("leaf")).where("leaf is not null").distinct()
    bounds = [round(64 * k / blocks) for k in range(blocks + 1)]
    budget = max_distance // blocks
    found = [_walk(distinct, start, end - start, budget, max_distance) for start, end in zip(bounds, bounds[1:], strict=False)]
    return reduce(DataFrame.union, found).distinct()


def _walk(leaves: DataFrame, start: int, block: int, budget: int, max_distance: int) -> DataFrame:
    paths = leaves.select("leaf", _path(F.col("leaf"), start).alias("path"))
    node = lambda depth: F.shiftrightunsigned("path", 64 - depth)
    top = min(_TOP_DEPTH, block)
    tops = paths.select(node(top).alias("a")).distinct()
    # The first levels are full, so their surviving node pairs are written down at once.
    flips = [sum(1 << bit for bit in bits) for bits in _subsets(top, budget)]
    reached = tops.select("a", F.explode(F.array(*[F.col("a").bitwiseXOR(F.lit(f).cast("long")) for f in flips])).alias("b"))
    pairs = reached.where("a <= b").join(tops.withColumnRenamed("a", "b"), "b")
    for depth, allowed in ((block, budget), (64, max_distance)):
        children = paths.select(node(top).alias("up"), (node(depth) if depth < 64 else F.col("path")).alias("down")).distinct()
        left = children.select(F.col("up").alias("a"), F.col("down").alias("x"))
        right = children.select(F.col("up").alias("b"), F.col("down").alias("y"))
        met = pairs.join(left, "a").join(right, "b").where(F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= allowed)
        pairs = met.where((F.col("a") != F.col("b")) | (F.col("x") <= F.col("y"))).select(F.col("x").alias("a"), F.col("y").alias("b"))
        top = depth
    back = (64 - start) % 64
    ends = pairs.where("a <> b").select(_path(F.col("a"), back).alias("a"), _path(F.col("b"), back).alias("b"))
    return ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def _subsets(size: int, most: int) -> list[tuple[int, ...]]:
    from itertools import combinations

    return [bits for count in range(most + 1) for bits in combinations(range(size), count)]


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", *, words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE, blocks: int = 3
) -> DataFrame:
    """Per row of ``docs``: its key, ``fingerprint`` and ``component_id``.

    Two rows are linked if their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest key reachable over links. Null and empty texts have the
    fingerprint zero and are linked like any other. Rows with equal fingerprints are taken as one
    node of the graph, so a text copied a billion times makes no pairs. Other columns of ``docs``
    are ignored; an empty table gives an empty one. ``blocks`` sets how the trie is walked, never
    what is found: use 2 from about a billion distinct fingerprints on.
    """
    marked = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    marked = materialize(with_fingerprint(marked, "text", "fingerprint", words).select("doc_id", "fingerprint"))
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = materialize(trie_links(nodes, "fingerprint", max_distance, blocks))
    groups = connected_components(links, "a", "b").select(F.col("node").alias("fingerprint"), "component")
    placed = nodes.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(least, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
