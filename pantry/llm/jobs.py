"""Ready-to-run jobs that prepare language-model training data, one per step.

Each takes the session and a folder with the tables ``documents``, ``labels``, ``pages``,
``embeddings`` and ``benchmark`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.llm import fingerprints, lexical_search, line_runs, main_text, mixing, packing, periodic_runs, personal_data, quality, quality_rules, simhash, vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    """The tokenizer that the packing job uses, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, and how much of each kind."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    counts = [f"n_{kind}" for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the passages that an earlier one has, and the number of lines removed."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_runs.remove_repeated_runs(docs, removed="removed_lines")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each embedding belongs to."""
    return vectors.near_duplicates(_table(spark, folder, "embeddings"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Which tokens of which document go into which training sequence."""
    return packing.pack(_table(spark, folder, "documents"), tokenizer_path(), with_ids=False)


def held_out(key: Column) -> Column:
    """A third of all documents, picked by a checksum of the key; the classifier never learns from these."""
    return F.crc32(key.cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document; labels of held-out documents aren't used."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality.train(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = quality.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and an edited copy, with their likeness to each other and the next document."""
    return fingerprints.fingerprint_neighbours(_table(spark, folder, "documents"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    sizes = mixing.with_size(_table(spark, folder, "documents").select("doc_id", "source", "text")).select("doc_id", "source", "size")
    laid, pieces = mixing.mix(sizes)
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return laid.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def ruled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measure in each document, and whether it passes them."""
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = quality_rules.judge(_table(spark, folder, "documents"), report=counts)
    failed = quality_rules.basic_rules(judged)
    return judged.select("doc_id", *counts, (failed["few words"] | failed["repeated words"]).alias("base_failed"), "kept")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that are most like each benchmark item, best first."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs: their number, the strongest one, and checksums of all runs and of the collapsed text."""
    found = periodic_runs.with_runs(docs)
    best = periodic_runs.strongest(F.col("runs"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", "runs", "collapsed", best.alias("best")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
