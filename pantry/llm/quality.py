"""A text quality classifier that needs only compression.

Two zstandard dictionaries are built, one from good and one from bad labelled texts. A text
compresses better with the dictionary that resembles it, so the difference of the two compressed
sizes, over their sum, tells which side it is on. A logistic curve fitted on other labelled texts
turns this into a score; it also sees how small the text became, as junk that repeats itself
compresses well with either dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 2048
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries for good and bad text, and the weights of the curve: constant, difference, size."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    kind = zstandard.DICT_TYPE_AUTO if dictionary[:4] == b"\x37\xa4\x30\xec" else zstandard.DICT_TYPE_RAWCONTENT
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=kind)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False)


def _features(texts: pd.Series, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> np.ndarray:
    """Per text: a one, the normalised difference of compressed sizes, and the log of their share of the text."""
    found = np.ones((len(texts), 3))
    for row, text in enumerate(texts):
        data = (text or "").encode()
        # Chunks are compressed one by one, so that the dictionary counts all through a long text.
        chunks = [data[at : at + CHUNK_BYTES] for at in range(0, len(data), CHUNK_BYTES)] or [b""]
        a, b = (sum(len(c.compress(chunk)) for chunk in chunks) for c in (good, bad))
        found[row, 1:] = 10 * (a - b) / (a + b), np.log((a + b) / 2 / (len(data) + 16))
    return found


def _fit(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton's method, lightly damped so that separable classes have an answer."""
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - chance) - 0.01 * weights
        step = np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + 0.01 * np.eye(x.shape[1]), slope)
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return tuple(map(float, weights))


def _dictionary(texts: list[str], size: int) -> bytes:
    data = [text.encode() for text in texts]
    samples = [d[at : at + CHUNK_BYTES] for d in data for at in range(0, len(d), CHUNK_BYTES)]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # too few texts to train on: the texts themselves are the dictionary
        return b"".join(samples)[-size:] or b"        "


def train(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    *,
    sample_rows: int = 2000,
    sample_chars: int = 100_000,
    dictionary_bytes: int = 65536,
) -> QualityModel:
    """Fit a model to labelled texts: at most ``sample_rows`` of each label, picked by a hash of the key.

    Texts of more than ``sample_chars`` characters aren't learnt from, and of rows that repeat a key only one
    is, so the sample's size has a fixed bound. Half of the sample makes the dictionaries, the other half fits the curve. Labels other than 0
    and 1 and labels of unknown documents are ignored. Without texts of both labels the model
    scores everything 0.5.
    """
    known = labels.select(F.col(key).alias("_key"), F.col(label).alias("_label")).where("_key is not null").distinct()
    picked = [known.where(F.col("_label") == k).orderBy(F.xxhash64("_key"), "_key").limit(sample_rows) for k in (0, 1)]
    # The picked keys are bounded by the sample size, so the texts stay where they are.
    sample = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(picked[0].union(picked[1])), "_key")
    sample = sample.select("_key", "_label", F.coalesce("_text", F.lit("")).alias("_text")).where(F.length("_text") <= sample_chars)
    sample = sample.groupBy("_key", "_label").agg(F.min("_text").alias("_text"))
    rows = sample.select(F.xxhash64("_key").alias("_order"), "*").toPandas()
    rows = rows.sort_values(["_order", "_key", "_text"], ignore_index=True)
    of_label = [rows[rows["_label"] == k] for k in (0, 1)]
    if min(map(len, of_label)) < 2:
        return QualityModel(b"        ", b"        ", (0.0, 0.0, 0.0))
    bad, good = (_dictionary(list(part["_text"][::2]), dictionary_bytes) for part in of_label)
    rest = pd.concat([part[1::2] for part in of_label])
    x = _features(rest["_text"], _compressor(good), _compressor(bad))
    return QualityModel(good, bad, _fit(x, rest["_label"].to_numpy(float)))


def score(docs: DataFrame, model: QualityModel, text: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with the chance that a text is good as column ``out``, from 0 to 1.

    Only the text counts, all of it; a null text is scored like an empty one. Rows and other
    columns are kept; an existing column ``out`` is replaced.
    """

    @F.pandas_udf("double")
    def chance(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        good, bad = _compressor(model.good), _compressor(model.bad)
        for texts in batches:
            yield pd.Series(1 / (1 + np.exp(-np.clip(_features(texts, good, bad) @ np.array(model.weights), -30, 30))))

    return docs.withColumn(out, chance(F.col(text)))
