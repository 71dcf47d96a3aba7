"""Near-duplicate embeddings found by counting collisions on random lines.

Every vector is projected on many random lines. Two close vectors land close together on nearly
all of them, two distant ones only on some. So for each vector, as the query, a window of fixed
width is centred on its place in each sorted list of projections; another vector that falls into
enough of these windows is a candidate, and candidates are verified by their cosine. Window width
and count follow from the recall wanted at the lowest cosine.

No task compares all vectors: the signs of a few further projections deal them into cells, in
several rounds, and only vectors of one cell meet. Cells above a size are dealt out again as pairs
of chunks, so one large group of copies spreads over many tasks of bounded memory.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.operators.components import connected_components
from pantry.operators.numbering import materialize

_PART_SCHEMA = "id long, root long, weight long"


def cell_plan(rows: int, min_cosine: float, max_miss: float, cell_rows: int) -> tuple[int, int]:
    """(bits, rounds): signs in a cell's name, and rounds until a pair meets but for ``max_miss`` of cases."""
    bits = max(1, math.ceil(math.log2(max(2, rows / cell_rows))))
    meet = (1 - math.acos(min_cosine) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(max_miss) / math.log(1 - meet))) if meet < 1 else 1


def window_plan(lines: int, min_cosine: float, max_miss: float, inside: float = 0.95) -> tuple[float, int]:
    """(half width, count): windows hold a pair at ``min_cosine`` with chance ``inside``; fewer than count collisions happen to at most ``max_miss`` of such pairs."""
    half = NormalDist().inv_cdf((1 + inside) / 2) * math.sqrt(2 - 2 * min_cosine)
    missed, count = 0.0, 0
    while True:
        missed += math.comb(lines, count) * inside**count * (1 - inside) ** (lines - count)
        if missed > max_miss:
            return half, count
        count += 1


def count_collisions(left: np.ndarray, right: np.ndarray, half: float) -> np.ndarray:
    """On how many lines each row of ``right`` lies within ``half`` of each row of ``left`` (rows by lines)."""
    counts = np.zeros((len(left), len(right)), np.int16)
    for line in range(left.shape[1]):
        order = np.argsort(right[:, line], kind="stable")
        places = right[order, line]
        edges = np.zeros((len(left), len(right) + 1), np.int8)
        rows = np.arange(len(left))
        edges[rows, np.searchsorted(places, left[:, line] - half, "left")] += 1
        edges[rows, np.searchsorted(places, left[:, line] + half, "right")] -= 1
        counts[:, order] += np.cumsum(edges[:, :-1], axis=1, dtype=np.int8)
    return counts


def near_duplicates(
    vectors: DataFrame,
    key: str = "vec_id",
    column: str = "embedding",
    *,
    min_cosine: float = 0.9,
    lines: int = 24,
    max_miss: float = 0.002,
    cell_rows: int = 256,
    chunk_rows: int = 1024,
    seed: int = 7,
) -> DataFrame:
    """Per vector: vec_id, ``n_links`` (other vectors with cosine >= ``min_cosine``), ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable over links and ``kept`` marks the vector that
    has it. Vectors that are null, empty, zero or hold a null or non-finite component link with
    nothing, nor do vectors of different lengths. A repeated vector is compared once and counts
    as often as it occurs. A link at exactly ``min_cosine`` is found with a chance of about
    1 - 2 * ``max_miss``, closer ones more surely; no pair below it is ever linked.
    """
    value = F.col(column).cast("array<double>")
    usable = F.size(value) > 0
    usable &= F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable &= F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col(key).alias("vec_id"), F.when(usable, value).alias("v"))
    classes = materialize(rows.where("v is not null").groupBy("v").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("weight")))
    bits, rounds = cell_plan(classes.count(), min_cosine, max_miss, cell_rows)
    half, count = window_plan(lines, min_cosine, max_miss)

    def cells(batches):
        for batch in batches:
            for size, part in batch.groupby(batch["v"].str.len()):
                unit = _unit(part["v"])
                signs = unit @ np.random.default_rng([seed, size]).standard_normal((size, rounds * bits)) > 0
                names = signs.reshape(len(part), rounds, bits) @ (1 << np.arange(bits, dtype=np.int64))
                yield pd.DataFrame({"id": part["id"], "weight": part["weight"], "v": part["v"], "size": size, "names": list(names)})

    named = materialize(classes.mapInPandas(cells, "id long, weight long, v array<double>, size int, names array<long>"))
    placed = named.select("*", F.posexplode("names").alias("round", "cell"))
    chunks = placed.groupBy("round", "cell", "size").agg(F.ceil(F.count(F.lit(1)) / chunk_rows).cast("int").alias("chunks"), F.count(F.lit(1)).alias("n"))
    placed = placed.join(chunks.where("n > 1"), ["round", "cell", "size"])
    # A row goes to every pair of chunks that its own chunk is part of.
    own = F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int")
    dealt = placed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    dealt = dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))

    def links(group: pd.DataFrame) -> pd.DataFrame:
        """Counts and connections among the rows of one chunk pair, each link in the first round that holds it."""
        group = group.sort_values("id")
        ids, weight = group["id"].to_numpy(), group["weight"].to_numpy()
        names, own = np.stack(group["names"]), group["own"].to_numpy()
        unit = _unit(group["v"])
        at, between = int(group["round"].iloc[0]), group["low"].iloc[0] != group["high"].iloc[0]
        places = unit @ np.random.default_rng([seed, unit.shape[1], 1]).standard_normal((unit.shape[1], lines))
        total, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        first, second = [], []
        for a in range(0, len(ids), 512):
            rows, columns = np.nonzero(count_collisions(places[a : a + 512], places, half) >= count)
            rows += a
            fresh = rows < columns
            if between:
                fresh &= own[rows] != own[columns]
            rows, columns = rows[fresh], columns[fresh]
            for earlier in range(at):
                fresh = names[rows, earlier] != names[columns, earlier]
                rows, columns = rows[fresh], columns[fresh]
            near = np.concatenate([np.einsum("ij,ij->i", unit[rows[k : k + 65536]], unit[columns[k : k + 65536]]) for k in range(0, len(rows), 65536)] or [np.zeros(0)])
            rows, columns = rows[near >= min_cosine], columns[near >= min_cosine]
            np.add.at(total, rows, weight[columns])
            np.add.at(total, columns, weight[rows])
            first.append(rows)
            second.append(columns)
        rows, columns = np.concatenate(first), np.concatenate(second)
        while True:  # the smallest place reachable over the links found here
            low = np.minimum(root[rows], root[columns])
            fresh = root.copy()
            np.minimum.at(fresh, rows, low)
            np.minimum.at(fresh, columns, low)
            fresh = fresh[fresh]
            if (fresh == root).all():
                break
            root = fresh
        linked = total > 0
        return pd.DataFrame({"id": ids[linked], "root": ids[root[linked]], "weight": total[linked]})

    parts = materialize(dealt.groupBy("round", "cell", "size", "low", "high").applyInPandas(links, _PART_SCHEMA))
    counted = parts.groupBy("id").agg(F.sum("weight").alias("outside"))
    groups = connected_components(parts, "id", "root").withColumnRenamed("node", "id")
    # Classes keep their smallest id, so the smallest id of a component is that of its smallest class.
    found = classes.join(counted, "id", "left").join(groups, "id", "left")
    found = found.select("v", (F.coalesce("outside", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    joined = rows.join(found, "v", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def _unit(vectors: pd.Series) -> np.ndarray:
    """Rows of length one; scaled first, so that huge and tiny components don't overflow."""
    values = np.stack(vectors)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)
