"""The corpus pipeline: what its stages keep, and a whole run."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_one_of_each_group_stays(spark):
    long = " ".join(f"word{k}" for k in range(400))
    rows = [(7, long), (3, long + " more"), (9, long), (9, long), (4, "a text of its own, which nothing else resembles"), (4, "another one that shares its key with the first"), (None, "no key at all here but still a text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(map(tuple, corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()), key=str)
    assert kept == sorted([rows[1], rows[4], rows[5], rows[6]], key=str)


def test_stages_keep_the_columns_and_fit_together(spark, small):
    source = spark.read.parquet(f"{small}/documents.parquet")
    docs = source
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.dtypes == source.dtypes, name
        docs = kept.checkpoint()
        assert docs.count() > 0 and docs.join(source, "doc_id", "left_anti").count() == 0
    pieces = corpus_pipeline.run(spark, small)
    totals = pieces.groupBy("doc_id").agg(F.sum("length").alias("packed"), F.max("doc_tokens").alias("size"))
    assert totals.where("packed % size <> 0").count() == 0
    assert totals.join(docs, "doc_id", "left_anti").count() == 0


def test_stages_take_any_extra_column_and_empty_tables(spark, small):
    source = spark.read.parquet(f"{small}/documents.parquet").limit(60)
    for k, name in enumerate(["score", "_score", "key", "_key", "KEY_", "a.b"]):
        source = source.withColumn(name, F.lit(k))
    source = source.union(source.limit(5)).checkpoint()
    for docs in (source, source.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:3]:
            kept = stage(spark, docs, small)
            assert kept.columns == source.columns, name
            assert kept.where("score <> 0 or _score <> 1 or key <> 2 or _key <> 3 or KEY_ <> 4 or `a.b` <> 5").count() == 0
