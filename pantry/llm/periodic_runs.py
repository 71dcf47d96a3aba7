"""Periodic runs of words: stretches that repeat themselves at once, three times or more.

The suffixes of a text are sorted, and neighbours are united by decreasing length of their common prefix,
longest first, as Kruskal's algorithm unites nodes by edges. A union-find structure keeps the start
positions of each class in order. Two positions that become neighbours in a class have a common
prefix as long as the present edge; if their distance fits into it, the text between them repeats with that
distance as its period. A pair whose preceding words differ is the beginning of a run, and
the length of the run is the distance plus the common prefix.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_REPEATS = 3


class Run(NamedTuple):
    start: int
    length: int
    period: int


def _shortest_prefix(min_words: int, min_repeats: int) -> int:
    """The least common prefix of two places one period apart in a run that counts."""
    return min(max(min_words, min_repeats * period) - period for period in range(1, min_words + 1))


def _repeats(ids: np.ndarray, width: int) -> bool:
    """Whether any ``width`` successive ids occur twice; seldom wrong, and never when it says no."""
    if len(ids) <= width:
        return False
    hashes, done = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
    while done < width:
        step = min(done, width - done)  # the last windows overlap
        hashes = hashes[:-step] * np.uint64(0xD6E8FEB86659FD93) + (hashes[step:] ^ (hashes[step:] >> np.uint64(32)))
        done += step
    hashes.sort()
    return bool((hashes[1:] == hashes[:-1]).any())


def _sorted_suffixes(ids: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in order, by prefix doubling."""
    ranks, step = ids.astype(np.int64), 1
    while True:
        second = np.zeros_like(ranks)
        second[:-step] = ranks[step:] + 1
        keys = ranks * (len(ids) + 1) + second
        order = np.argsort(keys, kind="stable")
        changes = np.diff(keys[order]) != 0
        ranks[order] = np.concatenate([[0], np.cumsum(changes)])
        step *= 2
        if changes.all() or step >= len(ids):
            return order


def _common_prefixes(ids: list[int], order: list[int]) -> np.ndarray:
    """How many ids each suffix shares with the one before it in ``order``, 0 for the first."""
    before = [0] * len(ids)
    for k in range(1, len(order)):
        before[order[k]] = order[k - 1]
    size, shared, found = len(ids), 0, [0] * len(ids)
    for start in range(size):
        if start == order[0]:
            shared = 0
            continue
        other = before[start]
        most = size - max(start, other)
        while shared < most and ids[start + shared] == ids[other + shared]:
            shared += 1
        found[start] = shared
        shared = max(0, shared - 1)
    return np.array(found, np.int64)[order]


def find_runs(words: list, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[Run]:
    """All runs of at least ``min_words`` words and ``min_repeats`` periods, by start and period.

    Each is as long as its period holds, and has the smallest period that it can have.
    ``min_repeats`` is 2 or more.
    """
    numbers: dict = {}
    ids = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    least = _shortest_prefix(min_words, min_repeats)
    if not _repeats(ids, least):
        return []
    order = _sorted_suffixes(ids)
    plain, starts = ids.tolist(), order.tolist()
    shared = _common_prefixes(plain, starts)
    edges = np.flatnonzero(shared >= least)
    edges = edges[np.argsort(-shared[edges], kind="stable")]

    root = list(range(len(plain)))
    places: dict[int, list[int]] = {}
    found: set[Run] = set()

    def top(node: int) -> int:
        while root[node] != node:
            root[node] = node = root[root[node]]
        return node

    def meet(left: int, right: int, prefix: int) -> None:
        period = right - left
        length = period + prefix
        if length >= min_words and length >= min_repeats * period and (left == 0 or plain[left - 1] != plain[right - 1]):
            found.add(Run(left, length, period))

    for edge, prefix in zip(edges.tolist(), shared[edges].tolist(), strict=True):
        small, large = top(starts[edge - 1]), top(starts[edge])
        few, many = places.pop(small, None) or [small], places.pop(large, None) or [large]
        if len(few) > len(many):
            small, large, few, many = large, small, many, few
        root[small] = large
        # Two places of the same class have met already, so only new neighbours of different classes do.
        for before, place, after in zip([-1, *few], few, [*few[1:], len(plain)], strict=False):
            at = bisect_left(many, place)
            if at and many[at - 1] != before:
                meet(many[at - 1], place, prefix)
            if at < len(many) and many[at] < after:
                meet(place, many[at], prefix)
            many.insert(at, place)
        places[large] = many
    return sorted(found, key=lambda run: (run.start, run.period))


def collapse(words: list, runs: list[Run]) -> list:
    """The words without those that any run repeats after its first period."""
    if not runs:
        return words
    inside = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        inside[run.start + run.period] += 1
        inside[run.start + run.length] -= 1
    return [word for word, times in zip(words, np.cumsum(inside).tolist(), strict=False) if not times]


def with_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", *, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Per row of ``docs``: doc_id, ``runs`` (start, length, period in words) and the ``collapsed`` text.

    A run is a stretch of words that repeats with some period, has ``min_words`` words and
    ``min_repeats`` periods or more and can't be extended. ``collapsed`` keeps the first period of each run and
    all other words, joined by one space. A null or empty text has no words and no runs. Repeated rows are
    searched each time, null keys are kept, and other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for value in batch["text"]:
                words = (value or "").encode().split()
                runs = find_runs(words, min_words, min_repeats)
                found.append(([run._asdict() for run in runs], b" ".join(collapse(words, runs)).decode()))
            yield pd.concat([batch[["doc_id"]], pd.DataFrame(found, columns=["runs", "collapsed"], index=batch.index)], axis=1)

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(search, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def strongest(runs: Column) -> Column:
    """The run with the most periods; among equals the first, then the one with the smallest period."""
    more = lambda run, best: run["length"] * best["period"] > best["length"] * run["period"]
    return F.aggregate(F.slice(runs, 2, F.size(runs)), F.get(runs, F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))
