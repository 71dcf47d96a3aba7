"""Fingerprints of improbable features, which tell how much text two documents share.

Windows of 64 bytes are ranked by how rare their entropy is in the whole corpus. The rarest window
of each neighbourhood is a feature: wherever the same passage occurs, the same windows win. The
features are put into a chain of small Bloom filters in text order, and two chains are compared by
the bits that their filters share beyond chance.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

WINDOW = 64
#: Window starts on either side that a feature has to beat.
REACH = 32
FILTER_BITS, FILTER_FEATURES, FEATURE_BITS = 2048, 160, 5
#: Steps into which the entropy of a window, 0 to 6 bits, is cut.
LEVELS = 240
#: Window starts measured at once, so that what they need stays in the processor's cache.
_BLOCK = 4096

# A byte that fills n places of a window takes n log n from its entropy; in whole numbers, so that running sums are exact.
_PLACES = np.arange(WINDOW + 1)
_WEIGHT = np.round(_PLACES * np.log2(np.maximum(_PLACES, 1)) * 2**20).astype(np.int64)
_GAIN = np.diff(_WEIGHT)
_ODD = np.array([0x9E3779B97F4A7C15 * k * 2 + 1 & 0xFFFFFFFFFFFFFFFF for k in range(3, 11)], np.uint64)


def _mix(values: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


class Windows(NamedTuple):
    """The hashes and entropy levels of a text's windows, one for each place where a window can start."""

    hash: np.ndarray
    level: np.ndarray


def _hashes(values: np.ndarray) -> np.ndarray:
    words = _mix(np.ndarray(len(values) - 7, "<u8", values, strides=(1,)).copy())
    count = len(values) - WINDOW + 1
    total = words[:count] * _ODD[0]
    for k in range(1, WINDOW // 8):
        total += words[8 * k : 8 * k + count] * _ODD[k]
    return _mix(total)


def _levels(values: np.ndarray) -> np.ndarray:
    """Shannon entropy of each window, in steps.

    From one start to the next a byte leaves the window and another one enters it, so only how
    often these two occur in the places between has to be counted.
    """
    moves = len(values) - WINDOW
    weight = np.empty(moves + 1, np.int64)
    weight[0] = _WEIGHT[np.bincount(values[:WINDOW])].sum()
    if moves:
        between = np.lib.stride_tricks.sliding_window_view(values[1:-1], moves)
        left, entered = ((between == edge).view(np.uint8).sum(axis=0, dtype=np.uint8) for edge in (values[:moves], values[WINDOW:]))
        weight[1:] = _GAIN[entered] - _GAIN[left]
    return np.round((np.log2(WINDOW) - np.cumsum(weight) / (WINDOW << 20)) * LEVELS / np.log2(WINDOW)).astype(np.uint8)


def _blocks(data: bytes) -> Iterator[np.ndarray]:
    """The bytes of up to ``_BLOCK`` windows at a time; none if the text is shorter than a window."""
    values = np.frombuffer(data, np.uint8)
    for k in range(0, len(values) - WINDOW + 1, _BLOCK):
        yield values[k : k + _BLOCK + WINDOW - 1]


def _windows(data: bytes) -> Windows:
    """All windows within a text, in text order."""
    hashes, levels = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint8)]
    for values in _blocks(data):
        hashes.append(_hashes(values))
        levels.append(_levels(values))
    return Windows(np.concatenate(hashes), np.concatenate(levels))


def _filled(data: bytes) -> bytes:
    """The text, filled up to one window if it is shorter but not empty."""
    return data and data.ljust(WINDOW, b"\0")


def _windows_of_joined(data: bytes, cut: int, first: Windows, second: Windows) -> Windows:
    """The same as ``_windows(data)``, where ``data`` is ``cut`` bytes of one text and then the beginning of another.

    Windows within either part are known from these texts, so only those across the cut are measured.
    """
    across = _windows(data[max(0, cut - WINDOW + 1) : cut + WINDOW - 1])
    own, other = max(0, cut - WINDOW + 1), max(0, len(data) - cut - WINDOW + 1)
    return Windows(*(np.concatenate([a[:own], b, c[:other]]) for a, b, c in zip(first, across, second, strict=True)))


def _least_around(rank: np.ndarray) -> np.ndarray:
    """The least rank within ``REACH`` places of each one."""
    least = np.pad(rank, REACH, constant_values=np.inf)
    width = 1
    while width < 2 * REACH + 1:
        step = min(width, 2 * REACH + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


def digest(data: bytes, windows: Windows, rarity: np.ndarray) -> bytes:
    """The chain of filters of a text, 256 bytes each; empty for an empty text."""
    if not data:
        return b""
    hashes, levels = windows if len(data) >= WINDOW else _windows(_filled(data))
    rank = rarity[levels] + (hashes >> np.uint64(11)) * 2.0**-53
    chosen = hashes[rank == _least_around(rank)]
    _, first = np.unique(chosen, return_index=True)
    chosen = chosen[np.sort(first)]
    bits = np.zeros((-(-len(chosen) // FILTER_FEATURES), FILTER_BITS), np.uint8)
    rows = np.arange(len(chosen)) // FILTER_FEATURES
    for k in range(FEATURE_BITS):
        bits[rows, (chosen >> np.uint64(11 * k)) & np.uint64(FILTER_BITS - 1)] = 1
    return np.packbits(bits, axis=1).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """0 to 1: for each filter of the shorter chain its best overlap beyond chance, averaged by its bits."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    x, y = (np.unpackbits(np.frombuffer(d, np.uint8).reshape(-1, FILTER_BITS // 8), axis=1) for d in sorted((a, b), key=lambda d: (len(d), d)))
    ys, own = y.astype(np.float32), y.sum(axis=1, dtype=np.int64)
    total = weight = 0.0
    for row in x:
        size = int(row.sum())
        chance = size * own / FILTER_BITS
        overlap = (ys @ row.astype(np.float32) - chance) / np.maximum(np.minimum(size, own) - chance, 1e-9)
        total += size * float(np.clip(overlap.max(), 0, 1))
        weight += size
    return total / weight


def entropy_rarity(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The share of windows at each entropy level over all texts, as ranks: the rarest level is 0."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(LEVELS + 1, np.int64)
        for batch in batches:
            for value in batch["text"]:
                for values in _blocks(_filled((value or "").encode())):
                    totals += np.bincount(_levels(values), minlength=LEVELS + 1)
        yield pd.DataFrame({"level": np.arange(LEVELS + 1), "windows": totals})

    counted = docs.select(F.col(text).alias("text")).mapInPandas(count, "level int, windows long").groupBy("level").agg(F.sum("windows").alias("windows"))
    totals = np.zeros(LEVELS + 1, np.int64)
    for level, windows in counted.collect():  # one row for each level, whatever the corpus
        totals[level] = windows
    ranks = np.empty(LEVELS + 1)
    ranks[np.lexsort((np.arange(LEVELS + 1), totals))] = np.arange(LEVELS + 1)
    return ranks


def half_replaced(text: str, following: str) -> tuple[bytes, int]:
    """The text with its last half replaced by the beginning of another one, and where that begins."""
    half = len(text) // 2
    kept = text[: len(text) - half].encode()
    return kept + following[:half].encode(), len(kept)


def fingerprint_neighbours(docs: DataFrame, key: str = "doc_id", text: str = "text", *, parts: int | None = None) -> DataFrame:
    """Fingerprint every text and an edited copy of it, and compare both with the text after it.

    Per row: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint (hexadecimal),
    near_edited and near_next. Rows follow one another by key, nulls first and ties by text; the
    first follows the last. Keys must be whole numbers. The edited text has its last half replaced by the
    beginning of the next text. Null texts count as empty, an empty text has an empty fingerprint,
    and two of these are alike. Repeated rows are each other's neighbours. Other columns are ignored.
    """
    if not isinstance(docs.schema[key].dataType, IntegralType):
        raise TypeError(f"{key} must hold whole numbers, not {docs.schema[key].dataType.simpleString()}")
    spark = docs.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rarity = entropy_rarity(docs, text)
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # Keys are cut into as many ranges as there are partitions. Each range also gets the first row
    # of the next one, so every row meets its successor and each text is moved once.
    ids = rows.select("doc_id")
    cuts = ids.select(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)] or [0.5], 10000)).first()[0] or []
    bounds = F.from_json(F.lit(json.dumps(sorted(set(cuts)))), "array<long>")
    part = F.coalesce(F.size(F.filter(bounds, lambda c: c < F.col("doc_id"))), F.lit(0))
    firsts = ids.groupBy(part.alias("part")).agg(F.min(F.struct(F.col("doc_id").isNotNull().alias("filled"), "doc_id")).alias("first")).orderBy("part").collect()
    if not firsts:
        return rows.select("doc_id", F.lit(0).cast("long").alias("n_chars"), *[F.lit("").alias(c) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")], F.lit(0.0).alias("near_edited"), F.lit(0.0).alias("near_next"))
    # Two flat look-up arrays by range: its first key, and the range before it (of the first one, the last).
    first_keys, before = ([None] * (firsts[-1]["part"] + 1) for _ in range(2))
    for k, row in enumerate(firsts):
        first_keys[row["part"]], before[row["part"]] = row["first"]["doc_id"], firsts[k - 1]["part"]
    looked_up = lambda values, kind: F.get(F.from_json(F.lit(json.dumps(values)), f"array<{kind}>"), F.col("part"))
    placed = rows.withColumn("part", part)
    placed = placed.withColumn("also", F.when(F.col("doc_id").eqNullSafe(looked_up(first_keys, "long")), looked_up(before, "int")))
    own = F.struct(F.col("part"), F.lit(False).alias("after"))
    copies = F.when(F.col("also").isNull(), F.array(own)).otherwise(F.array(own, F.struct(F.col("also").alias("part"), F.lit(True).alias("after"))))
    dealt = placed.select("doc_id", "text", F.explode(copies).alias("to")).select("to.part", "to.after", "doc_id", "text")
    dealt = dealt.repartitionByRange(parts, "part").sortWithinPartitions("part", "after", F.col("doc_id").asc_nulls_first(), F.xxhash64("text"), "text")

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            out = []
            for part, after, doc_id, value in zip(batch["part"], batch["after"], batch["doc_id"], batch["text"], strict=True):
                if after and (held is None or held[0] != part):
                    continue  # this range's successor has been seen
                data = value.encode()
                windows = _windows(data)
                mark = digest(data, windows, rarity)
                if held is not None and held[0] == part:
                    edited, cut = half_replaced(held[2], value)
                    other = digest(edited, _windows_of_joined(edited, cut, held[4], windows), rarity)
                    out.append((held[1], len(held[2]), hashlib.sha256(edited).hexdigest(), held[3].hex(), other.hex(), likeness(held[3], other), likeness(held[3], mark)))
                held = None if after else (part, doc_id, value, mark, windows)
            if out:
                table = pd.DataFrame(out, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
                table["doc_id"] = pd.array([None if pd.isna(d) else int(d) for d in table["doc_id"]], "Int64")
                yield table

    return dealt.mapInPandas(follow, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
