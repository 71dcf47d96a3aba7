"""Periodic runs against trying every period at every place."""

from __future__ import annotations

import random

import pytest

from pantry.llm import periodic_runs
from pantry.llm.periodic_runs import Run


def all_runs(words: list, min_words: int, min_repeats: int) -> list[Run]:
    found: dict[tuple[int, int], Run] = {}
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(min_words, min_repeats * period):
                found.setdefault((start, length), Run(start, length, period))  # the smallest period comes first
            start = end + 1
    return sorted(found.values(), key=lambda run: (run.start, run.period))


@pytest.mark.parametrize(("min_words", "min_repeats"), [(24, 3), (6, 2), (4, 3), (1, 2)])
def test_runs_match_trying_everything(min_words, min_repeats):
    draw = random.Random(min_words)
    for _ in range(400):
        letters = draw.choice([1, 2, 3, 5])
        words = [draw.randrange(letters) for _ in range(draw.randrange(80))]
        for _ in range(draw.randrange(3)):
            at = draw.randrange(len(words) + 1)
            words[at:at] = [draw.randrange(letters) for _ in range(draw.randrange(1, 12))] * draw.randrange(2, 9)
        assert periodic_runs.find_runs(words, min_words, min_repeats) == all_runs(words, min_words, min_repeats)


def test_documents_with_odd_rows(spark):
    rows = [(1, "x " + "a b c " * 8 + "y"), (1, "x " + "a b c " * 8 + "y"), (2, None), (3, ""), (None, "b\n" * 24), (4, "one  two"), (5, "w " * 50000)]
    docs = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, runs int")
    got = sorted([(r["doc_id"], [tuple(run) for run in r["runs"]], r["collapsed"]) for r in periodic_runs.with_runs(docs).collect()], key=str)
    first = (1, [(1, 24, 3)], "x a b c y")
    want = [first, first, (2, [], ""), (3, [], ""), (None, [(0, 24, 1)], "b"), (4, [], "one two"), (5, [(0, 50000, 1)], "w")]
    assert got == sorted(want, key=str)
    assert periodic_runs.with_runs(docs.limit(0)).count() == 0


def test_strongest_run_is_compared_exactly(spark):
    runs = [(0, 30, 10), (5, 61, 20), (9, 61, 20), (40, 30, 10)]
    frame = spark.createDataFrame([(runs,), ([],)], "runs array<struct<start:long,length:long,period:long>>")
    assert [r[0] and tuple(r[0]) for r in frame.select(periodic_runs.strongest(frame["runs"])).collect()] == [(5, 61, 20), None]
