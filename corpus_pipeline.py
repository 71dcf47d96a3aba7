"""A training corpus from raw documents: filter, deduplicate, mix and pack.

Each stage takes the documents that the one before it kept. All but the last return the columns of
the documents table; the last returns the pieces of training sequences with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.llm import jobs, line_runs, mixing, packing, quality, simhash
from pantry.session import fresh_folder


def _unused(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't have."""
    while name in map(str.lower, docs.columns):
        name += "_"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones among them, accepts."""
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = _unused(docs, "score")
    return quality.score(docs, model, out=score).where(F.col(score) >= 0.5).drop(score)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 50 words or more that an earlier one has."""
    return line_runs.remove_repeated_runs(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints lie close together: the one with the smallest doc_id, null first."""
    # Rows can share a doc_id, so the text is part of the key.
    key = _unused(docs, "key")
    keyed = docs.withColumn(key, F.struct("doc_id", F.xxhash64("text")))
    groups = simhash.near_duplicates(keyed, key, words=simhash.SHINGLE_WORDS, max_distance=simhash.MAX_DISTANCE)
    firsts = groups.where("doc_id = component_id").select(F.col("doc_id").alias(key))
    return keyed.join(firsts, key, "left_semi").dropDuplicates([key]).drop(key)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often and in the order in which the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens."""
    return packing.pack(docs, jobs.tokenizer_path())


STAGES = [
    ("quality", keep_good),
    ("repeated passages", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written to shared storage and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
