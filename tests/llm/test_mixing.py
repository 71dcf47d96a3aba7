"""Mixing of sources: targets against step-by-step sharing, and what the mix takes."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from pantry.llm import mixing


def shared(sizes: list[int]) -> list[float]:
    """Targets by weight; what exceeds three times a size is shared again until nothing does."""
    weights = [(5, 2, 1)[k % 3] for k in range(len(sizes))]
    targets, left, total = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while left:
        level = total / sum(weights[k] for k in left)
        full = [k for k in left if 3 * sizes[k] < level * weights[k]]
        for k in full or left:
            targets[k] = 3.0 * sizes[k] if full else level * weights[k]
        total -= sum(targets[k] for k in full)
        left = left - set(full) if full else set()
    return targets


@pytest.mark.parametrize("sizes", [[100, 100, 100], [1, 1000, 5, 80], [10, 2000, 3000, 4, 900, 0], [7], [0, 0], [500, 1, 1, 1, 1, 1, 1]])
def test_targets(spark, sizes):
    names = [f"s{k}" for k in range(len(sizes) - 1)] + [None]
    got = mixing.source_targets(spark.createDataFrame(list(zip(names, sizes, strict=True)), "source string, source_size long")).collect()
    found = {r["source"]: r["target"] for r in got}
    assert [found[n] for n in names] == pytest.approx(shared(sizes))


def test_mix_takes_the_targets(spark):
    draw = random.Random(9)
    rows = [(k, draw.choices(["hot", "rare", None, "b"], [80, 2, 5, 13])[0], draw.choice([0, 1, 20, 300, 5000])) for k in range(800)]
    rows += [rows[5], (None, "hot", 50), (900, "only empty", 0)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    laid, pieces = mixing.mix(sizes, slot_words=1000)
    docs = {r["row"]: r for r in laid.collect()}
    assert len(docs) == len(rows)
    taken, of_source, slots = defaultdict(int), defaultdict(int), defaultdict(lambda: defaultdict(int))
    for p in pieces.collect():
        taken[p["row"]] += p["words"]
        of_source[docs[p["row"]]["source"]] += p["words"]
        slots[p["slot"]][docs[p["row"]]["source"]] += p["words"]
    assert all(words <= 3 * docs[row]["size"] for row, words in taken.items())
    targets = {r["source"]: r["target"] for r in docs.values()}
    assert {s: of_source[s] for s in targets} == {s: math.floor(t) for s, t in targets.items()}
    # Each slot has one source, and any stretch of slots nearly the target shares.
    assert all(len(own) == 1 for own in slots.values())
    total = sum(targets.values())
    for start in range(0, max(slots) - 60, 60):
        stretch = [s for k in range(start, start + 60) for s in slots.get(k, ())]
        for source, target in targets.items():
            assert abs(stretch.count(source) - 60 * target / total) <= 3
    again = {r["doc_id"]: r["target"] for r in mixing.mix(sizes.repartition(5), slot_words=1000)[0].collect()}
    assert again == {r["doc_id"]: r["target"] for r in docs.values()}


def test_mixed_documents(spark):
    rows = [(k, ("a", "b", None)[k % 3], "word " * (1 + k % 7), 1, "x") for k in range(90)] + [(90, "a", None, 1, "x"), (91, "b", "", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, _id int, _slot string")
    got = mixing.mixed_documents(docs, slot_words=20)
    assert got.columns == docs.columns
    copies = defaultdict(int)
    for r in got.collect():
        assert tuple(r) == rows[r["doc_id"]]
        copies[r["doc_id"]] += 1
    assert copies and max(copies.values()) <= 3 and not copies.keys() & {90, 91}
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
    assert mixing.mixed_documents(docs.where("doc_id >= 90")).count() == 0
