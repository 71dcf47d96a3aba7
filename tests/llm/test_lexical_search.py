"""Ranked lexical search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from pantry.llm import lexical_search


def terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def ranked(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    counts = [(key, Counter(terms(text))) for key, text in docs]
    filled, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    found = []
    for item, text in items:
        scores = []
        for key, c in counts:
            length = 75 + 25 * c.total() * filled // total
            weight = lambda t: math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * length)) for t in terms(text) if t in c)
            if score > 0:
                scores.append((-score, key is None, key or 0))
        best = sorted(scores)[:top]
        found += [(item, rank + 1, None if none else key, -score) for rank, (score, none, key) in enumerate(best)]
    return sorted(found, key=str)


@pytest.mark.parametrize("index_bytes", [lexical_search.INDEX_BYTES, 3000])
def test_search_matches_scoring_everything(spark, index_bytes):
    draw = random.Random(2)
    words = [f"{a}{b}" for a in ("Ka", "lo", "é", "7") for b in ("ra", "NI", "ñu", "x-y", "_z")]
    text = lambda most: " ".join(draw.choice(words[: draw.randrange(1, 21)]) for _ in range(draw.randrange(most)))
    docs = [(k, text(60)) for k in range(300)] + [(k + 1000, docs_text) for k, docs_text in enumerate(["ra same", "same ra"] * 20)]
    docs += [(5, "kara"), (5, "kara"), (None, "kara lora"), (7000, None), (7001, ""), (7002, "kara " * 20000)]
    items = [(k, text(12)) for k in range(20)] + [(3, "kara kara same"), (30, None), (None, "same"), (31, "unheard")]
    left = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int").repartition(7)
    right = spark.createDataFrame(items, "item_id long, text string")
    got = lexical_search.search(left, right, top=6, index_bytes=index_bytes).collect()
    assert sorted(map(tuple, got), key=str) == ranked(docs, items, 6)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
