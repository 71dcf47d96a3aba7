"""The quality classifier on labelled texts that it has not seen. The texts are made up for the tests."""

from __future__ import annotations

import random

from pantry.llm import quality

GOOD = "the river runs through a quiet valley where farmers grow wheat and keep bees while their children walk to school".split()
BAD = "click here buy cheap pills now free bonus casino winner subscribe offer limited deal $$$ !!! best price".split()


def texts(count: int, seed: int) -> list[tuple[int, str, int]]:
    draw = random.Random(seed)
    return [(k, " ".join(draw.choices((BAD, GOOD)[k % 2], k=draw.randrange(15, 120))), k % 2) for k in range(count)]


def test_unseen_texts_are_told_apart(spark):
    rows = texts(600, 1)
    docs = spark.createDataFrame(rows, "doc_id int, text string, truth int")
    labels = docs.selectExpr("doc_id", "truth as quality").where("doc_id % 3 <> 1")
    model = quality.train(docs, labels)
    unseen = quality.score(docs.where("doc_id % 3 = 1"), model).collect()
    assert all(0 <= r["score"] <= 1 for r in unseen)
    assert sum((r["score"] >= 0.5) == bool(r["truth"]) for r in unseen) >= 0.95 * len(unseen)
    # The bounded sample is picked by hash, so a model can be trained again.
    assert quality.train(docs.repartition(5), labels.repartition(3)) == model


def test_odd_texts_and_labels(spark):
    docs = spark.createDataFrame([(1, None, 5.0), (1, "", 5.0), (None, "x " * 500_000, 5.0), (2, "日本語 text", 5.0)], "doc_id int, text string, score double")
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 7), (99, 1)], "doc_id int, quality int")
    model = quality.train(docs, labels)
    assert [r["score"] for r in quality.score(docs, model).collect()] == [0.5] * 4
    trained = quality.train(*[spark.createDataFrame(texts(40, 2), "doc_id int, text string, quality int")] * 2)
    scored = quality.score(docs, trained)
    assert scored.columns == docs.columns and all(0 <= r["score"] <= 1 for r in scored.collect())
    assert quality.score(docs.limit(0), trained).count() == 0


def test_the_sample_stays_small(spark):
    docs = spark.createDataFrame(texts(100, 3), "doc_id int, text string, quality int")
    model = quality.train(docs, docs)
    # Rows that repeat a key and texts beyond the limit add nothing to what is learnt.
    more = docs.union(docs).unionByName(spark.createDataFrame([(1000, "free pills " * 20_000, 1)], docs.schema))
    assert quality.train(more, more) == model
