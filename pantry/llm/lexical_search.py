"""Ranked lexical search turned round: the documents stream past an index of the queries.

An inverted index over documents would be as large as the corpus. Here the index is over the terms of the
items that are searched for, which is small, and every task holds it. Each document's terms are
counted and looked up in it, which gives the document's score for all items at once; each item keeps the
best documents so far in a heap of fixed size. At the end the heaps of all tasks are merged.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pantry.operators.numbering import materialize

TOP = 20
#: Bytes of items whose index a task holds at once; more items are searched for in several passes.
INDEX_BYTES = 8_000_000
#: What an item takes up besides its text.
_PER_ITEM = 256
_MERGED_FIRST = 64

# All bytes but ASCII letters and digits and those of other scripts part terms; A to Z become lower-case.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return (text or "").encode().translate(_FOLD).split()


class ItemIndex:
    """The terms of items, each with the items that hold it and how often."""

    def __init__(self, rows: list[int], texts: list[str | None]) -> None:
        self.rows, self.size = rows, len(rows)
        self.term_ids: dict[bytes, int] = {}
        postings = [
            (self.term_ids.setdefault(term, len(self.term_ids)), item, times) for item, text in enumerate(texts) for term, times in Counter(terms_of(text)).items()
        ]
        table = np.array(sorted(postings), np.int64).reshape(-1, 3)
        self.items, self.times = table[:, 1].copy(), table[:, 2].copy()
        self.starts = np.searchsorted(table[:, 0], np.arange(len(self.term_ids) + 1))

    def counts(self, text: str | None) -> tuple[int, np.ndarray, np.ndarray]:
        """How many terms a text has, and the ids and numbers of those that the items have too."""
        terms = terms_of(text)
        found = [(self.term_ids[term], times) for term, times in Counter(terms).items() if term in self.term_ids]
        table = np.array(found, np.int64).reshape(-1, 2)
        return len(terms), table[:, 0], table[:, 1]

    def scores(self, ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Each item's sum of the values of its terms."""
        sizes = self.starts[ids + 1] - self.starts[ids]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[ids] - ends + sizes, sizes)
        found = np.zeros(self.size, np.int64)
        np.add.at(found, self.items[places], np.repeat(values, sizes) * self.times[places])
        return found


def _statistics(docs: DataFrame, index) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the number of documents for each term of the index."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holding = np.zeros(len(index.value.term_ids), np.int64)
        filled = total = 0
        for batch in batches:
            for text in batch["text"]:
                size, ids, _ = index.value.counts(text)
                holding[ids] += 1
                filled += size > 0
                total += size
        yield pd.DataFrame({"term": np.arange(-2, len(holding)), "n": np.concatenate([[filled, total], holding])}).query("n > 0")

    sums = docs.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n"))
    found = dict(map(tuple, sums.collect()))  # at most one row for each term of the index
    holding = np.array([found.get(term, 0) for term in range(len(index.value.term_ids))], np.int64)
    return found.get(-2, 0), found.get(-1, 0), holding


def _best_of_tasks(docs: DataFrame, index, top: int) -> DataFrame:
    """The best documents for each item that any task has seen: row (of the item), doc_id and score."""
    filled, total, holding = _statistics(docs, index)
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items = index.value
        heaps: list[list[tuple[int, float]]] = [[] for _ in range(items.size)]
        least = np.ones(items.size, np.int64)  # what a document must score to enter the heap
        for batch in batches:
            for key, text in zip(batch["doc_id"], batch["text"], strict=True):
                size, ids, times = items.counts(text)
                if not len(ids):
                    continue
                length = 100 - 25 + 25 * size * filled // total
                scores = items.scores(ids, weights[ids] * (1_000_000_000 * times // (1000 * times + 12 * length)))
                later = -math.inf if pd.isna(key) else -int(key)
                for item in np.flatnonzero(scores >= least).tolist():
                    entry = (int(scores[item]), later)
                    if len(heaps[item]) < top:
                        heapq.heappush(heaps[item], entry)
                    else:
                        heapq.heappushpop(heaps[item], entry)
                    if len(heaps[item]) == top:
                        least[item] = heaps[item][0][0]
        rows = [(items.rows[item], None if later == -math.inf else -later, score) for item, heap in enumerate(heaps) for score, later in heap]
        yield pd.DataFrame(rows, columns=["row", "doc_id", "score"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(search, "row long, doc_id long, score long")


def search(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", *, top: int = TOP, index_bytes: int = INDEX_BYTES
) -> DataFrame:
    """The ``top`` best documents for each row of ``items``: item_id, rank (from 1), doc_id and score.

    A document scores for each term that it shares with the item, more for rare terms, for several
    occurrences and for being short. Equal scores rank by ascending key, null last; keys are whole
    numbers. Rows that repeat a key or an item are ranked each on their own. Documents without a
    common term aren't listed, so an item without terms, or an empty table, gives no rows. Items beyond
    ``index_bytes`` of text are searched for in several passes over the documents, so no index outgrows a task.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = materialize(items.select(F.monotonically_increasing_id().alias("row"), F.col(item).alias("item_id"), F.col(item_text).alias("text")))
    size = rows.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _PER_ITEM)).first()[0] or 0
    passes = max(1, math.ceil(size / index_bytes))
    found = []
    for k in range(passes):
        # No more than about index_bytes of items, and these are all that the driver ever holds.
        part = rows.where(F.pmod(F.xxhash64("row"), F.lit(passes)) == k).select("row", "text").collect()
        index = spark.sparkContext.broadcast(ItemIndex([r["row"] for r in part], [r["text"] for r in part]))
        found.append(_best_of_tasks(docs, index, top))
    best = reduce(DataFrame.union, found).withColumn("part", F.spark_partition_id() % _MERGED_FIRST)
    order = (F.desc("score"), F.asc_nulls_last("doc_id"))
    for group in (["row", "part"], ["row"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    return best.join(rows.select("row", "item_id"), "row").select("item_id", "rank", "doc_id", "score")
