"""Near-duplicate embeddings, against the cosines of all pairs."""

from __future__ import annotations

import numpy as np

from pantry.llm import vectors


def all_pairs(rows: list[tuple[int, list[float]]], least: float) -> dict[int, tuple[int, int, bool]]:
    ids = [i for i, _ in rows]
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= least
    group = np.array(ids)
    while True:
        fresh = np.array([group[row].min() for row in near])
        if (fresh == group).all():
            break
        group = fresh
    return {i: (int(near[k].sum()) - 1, int(group[k]), bool(group[k] == i)) for k, i in enumerate(ids)}


def test_links_and_groups_match_all_pairs(spark):
    draw = np.random.default_rng(11)
    rows: list[tuple[int, list[float]]] = []
    for size in [1] * 60 + [2] * 20 + [5] * 6 + [60]:
        centre = draw.standard_normal(32)
        for _ in range(size):
            rows.append((len(rows), (centre + 0.12 * draw.standard_normal(32)).tolist()))
    rows += [(len(rows) + k, rows[k][1]) for k in range(10)]
    order = draw.permutation(len(rows))
    rows = [(int(order[i]), v) for i, v in rows]
    # Small cells and chunks, so that groups are spread over several of them.
    found = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), cell_rows=32, chunk_rows=16).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found} == all_pairs(rows, 0.9)


def test_unusable_vectors_link_with_nothing(spark):
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, [float("inf"), 1.0]), (7, [1.0, 0.0]), (8, [1e-200, 0.0]), (9, [1.0, 0.0, 0.0]), (10, [-1.0, 0.0]), (11, [float("nan"), 1.0])]
    frame = spark.createDataFrame([(*r, 0, 0) for r in rows], "vec_id long, embedding array<double>, round int, weight int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vectors.near_duplicates(frame).collect()}
    assert found == {i: (0, i, True) for i, _ in rows} | {7: (1, 7, True), 8: (1, 7, False)}
    assert vectors.near_duplicates(frame.limit(0)).count() == 0


def test_collision_counts():
    left, right = np.array([[0.0, 5.0]]), np.array([[0.5, 5.0], [2.0, 5.5], [9.0, 9.0]])
    assert vectors.count_collisions(left, right, 1.0).tolist() == [[2, 1, 0]]
