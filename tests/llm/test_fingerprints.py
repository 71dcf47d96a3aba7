"""Fingerprints of improbable features. The texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import pytest

from pantry.llm import fingerprints

WORDS = [f"{a}{b}{c}" for a in ("ba", "tro", "ki", "sen", "lu") for b in ("ra", "min", "do", "fe") for c in ("", "n", "st", "la", "ri")]


def some_text(draw: random.Random, size: int) -> str:
    return " ".join(draw.choices(WORDS, k=size))


def test_each_text_meets_the_one_after_it(spark):
    draw = random.Random(6)
    texts = {3 * k: some_text(draw, draw.choice([0, 1, 50, 500])) for k in range(50)} | {200: "ö" * 101, 201: "ö" * 101, 202: None}
    docs = spark.createDataFrame([(*r, "x", 1) for r in texts.items()], "doc_id long, text string, part string, after int").repartition(4)
    one, several = ({r["doc_id"]: r for r in fingerprints.fingerprint_neighbours(docs, parts=parts).collect()} for parts in (1, 7))
    assert one == several and one.keys() == texts.keys()
    keys = sorted(texts)
    for key, after in zip(keys, keys[1:] + keys[:1], strict=True):
        text, other = texts[key] or "", texts[after] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        assert one[key]["n_chars"] == len(text)
        assert one[key]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= one[key]["near_edited"] <= 1 and 0 <= one[key]["near_next"] <= 1
    assert one[200]["fingerprint"] == one[201]["fingerprint"] and one[200]["near_next"] == 1


def test_shared_text_shows(spark):
    draw = random.Random(7)
    texts = [some_text(draw, 800) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = fingerprints.fingerprint_neighbours(docs).collect()
    assert min(r["near_edited"] for r in rows) > max(r["near_next"] for r in rows) + 0.2


def test_odd_rows(spark):
    rows = [(None, "a b c"), (None, None), (5, "same"), (5, "same"), (5, "other"), (6, "z" * 300_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = fingerprints.fingerprint_neighbours(docs).collect()
    assert sorted(map(str, (r["doc_id"] for r in got))) == sorted(map(str, (r[0] for r in rows)))
    alone = fingerprints.fingerprint_neighbours(docs.where("doc_id = 6")).collect()
    assert len(alone) == 1 and alone[0]["near_next"] == 1
    assert fingerprints.fingerprint_neighbours(docs.limit(0)).count() == 0


def test_many_partitions_plan_and_text_keys_are_refused(spark):
    draw = random.Random(11)
    docs = spark.createDataFrame([(k, some_text(draw, 40)) for k in range(30)], "doc_id long, text string")
    few, many = (sorted(map(tuple, f.collect())) for f in (fingerprints.fingerprint_neighbours(docs, parts=2), fingerprints.fingerprint_neighbours(docs, parts=25)))
    assert few == many
    wide = spark.range(20_000).selectExpr("id as doc_id", "'text ' || id as text")
    assert fingerprints.fingerprint_neighbours(wide, parts=10_000)._jdf.queryExecution().executedPlan() is not None
    with pytest.raises(TypeError, match="doc_id must hold whole numbers"):
        fingerprints.fingerprint_neighbours(docs.withColumn("doc_id", docs["doc_id"].cast("string")))


def test_windows_of_joined_texts_are_reused_rightly():
    draw = random.Random(8)
    texts = ["", "a", "b" * 63, "c" * 64, "é" * 200, *(some_text(draw, n) for n in (3, 10, 12, 40, 300))]
    windows = [fingerprints._windows(t.encode()) for t in texts]
    for text, own in zip(texts, windows, strict=True):
        for following, other in zip(texts, windows, strict=True):
            data, cut = fingerprints.half_replaced(text, following)
            joined = fingerprints._windows_of_joined(data, cut, own, other)
            assert [part.tolist() for part in joined] == [part.tolist() for part in fingerprints._windows(data)]


def test_every_window_is_measured():
    draw = random.Random(9)
    for data in (b"a" * 64, bytes(range(256)), some_text(draw, 900).encode()):
        found = fingerprints._windows(data)
        parts = [data[k : k + 64] for k in range(len(data) - 63)]
        entropy = [sum(-n / 64 * math.log2(n / 64) for n in Counter(part).values()) for part in parts]
        assert len(found.hash) == len(found.level) == len(parts)
        assert max(abs(level / 40 - e) for level, e in zip(found.level.tolist(), entropy, strict=True)) < 0.0126
        assert len(set(found.hash.tolist())) == len(set(parts))


def test_short_texts_show_what_they_share(spark):
    draw = random.Random(10)
    texts = [some_text(draw, 100)[:300] for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    unseen = sum(r["near_edited"] == 0 for r in fingerprints.fingerprint_neighbours(docs).collect())
    assert unseen <= 10
