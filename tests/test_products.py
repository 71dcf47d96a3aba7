"""Product swaps, score estimates and lasting product ids against plain Python on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from pantry.operators import estimates, register, swaps
from pantry.operators.diets import Thresholds
from tests.builders import EXPORT_SCHEMA, export_row, write_tables


def test_swaps_match_brute_force(spark):
    draw = random.Random(3)
    names = ["Snacks", "snacks", "Café", "Thé  vert", "Soupes", "Œufs"]
    lists = [draw.choice([", ", ",", " ,\t"]).join(draw.choices(names, k=draw.choice([1, 2, 3, 5]))) for _ in range(150)]
    many = [*names, *(f"category {k}" for k in range(220))]
    lists += [",".join(draw.sample(many, n)) for n in (8, 9, 20, 20, 64, 65, 200, 200) for _ in range(3)]
    lists += [" , ,", ",", "alone", " Snacks ", "Snacks"] + ["Snacks"] * 20
    rows = [(k, c, float(draw.randrange(4)), float(draw.randrange(40)), float(draw.randrange(10, 20))) for k, c in enumerate(lists, 1)]
    catalogue = spark.createDataFrame(rows, "product_id int, categories string, nutriscore_score float, carbohydrates_100g float, fat_100g float")
    t = Thresholds(keto_max_carbs=10.0, lowcarb_max_carbs=25.0, keto_line=1, lowcarb_line=2)
    got = {tuple(r) for r in swaps.diet_swaps(catalogue, t).collect()}
    want = set()
    for diet, allowed in (("Keto", lambda r: r[3] < 10 and r[4] > 15), ("LowCarb", lambda r: r[3] < 25)):
        sets = {r[0]: {c.strip() for c in r[1].split(",")} - {""} for r in rows}
        for row in rows:
            if not allowed(row):
                near = min((-len(sets[row[0]] & sets[r[0]]), r[2], r[0]) for r in rows if allowed(r))
                want.add((diet, row[0], near[2] if near[0] else None, -near[0]))
    assert got == want
    nothing = Thresholds(keto_max_carbs=None, lowcarb_max_carbs=None, keto_line=1, lowcarb_line=2)
    assert {r["shared"] for r in swaps.diet_swaps(catalogue, nothing).collect()} == {0}


def _product(code: str, score: str | None, nutrients: list, day: int = 1) -> tuple:
    row = export_row(code, f"product {code}", "1", "1", dt.datetime(2020, 1, day))
    return (*row[: len(row) - 9], score, *[None if n is None else str(n) for n in nutrients])


def test_estimates_are_least_squares(spark):
    draw = np.random.default_rng(5)
    values = np.round(draw.uniform(0, 50, (60, 8)), 2)
    values[:, 7] = 2  # a nutrient that never changes
    scores = np.round(values @ np.arange(8) / 10 - 5 + draw.normal(0, 3, 60), 1)
    rows = [_product(f"a{k}", str(s), list(v)) for k, (v, s) in enumerate(zip(values, scores, strict=True))]
    rows += rows[:7]  # repeated rows count once
    rows += [_product("b1", None, [900, 100, 0, 1, 2, 3, 4, 2]), _product("b2", "NaN", [1] * 8), _product("b3", "none", [5] * 8)]
    rows += [_product("c1", None, [901, *[1] * 7]), _product("c2", None, [None, *[1] * 7]), _product("c3", "Infinity", [1] * 8), _product("c4", "1000", [1, -1, *[1] * 6])]
    got = {r["code"]: r["estimate"] for r in estimates.missing_nutriscore_estimates(spark.createDataFrame(rows, EXPORT_SCHEMA)).collect()}
    x = np.column_stack([np.ones(60), values[:, :7]]).astype(np.float32).astype(float)
    weights = np.linalg.lstsq(x, scores.astype(np.float32).astype(float))[0]
    assert got.keys() == {"b1", "b2", "b3"}
    assert np.allclose(got["b1"], weights @ [1, 900, 100, 0, 1, 2, 3, 4], rtol=1e-8)
    none = estimates.missing_nutriscore_estimates(spark.createDataFrame(rows[-7:-4], EXPORT_SCHEMA)).collect()
    assert len(none) == 3 and {r["estimate"] for r in none} == {None}


def test_product_ids_last(spark):
    def frame(*rows):
        return spark.createDataFrame(list(rows), EXPORT_SCHEMA)

    day = [dt.datetime(2020, 1, d) for d in range(1, 5)]
    first = [export_row("9", "apple", "1", "1", day[0]), export_row("8", "apple", "1", "1", day[0]), export_row("7", "Éclair", "1", "1", day[0]), export_row("6", "bread", "n/a", "1", day[0])]
    later = [export_row("9", "zucchini", "1", "1", day[2]), export_row("7", "", "1", "1", day[2]), export_row("6", "bread", "2", "1", day[2]), export_row("5", "beans", "1", "1", day[1]), export_row("8", "old", "1", "1", dt.datetime(2019, 1, 1))]
    one = register.updated_register(spark.createDataFrame([], register.REGISTER_SCHEMA), frame(*first), 1)
    assert sorted(map(tuple, one.collect())) == [("7", 3, 1, True, "Éclair"), ("8", 1, 1, True, "apple"), ("9", 2, 1, True, "apple")]
    two = register.updated_register(one, frame(*first, *later), 2)
    want = [("5", 4, 2, True, "beans"), ("6", 5, 2, True, "bread"), ("7", 3, 1, False, ""), ("8", 1, 1, True, "apple"), ("9", 2, 1, True, "zucchini")]
    assert sorted(map(tuple, two.collect())) == want
    assert sorted(map(tuple, register.updated_register(two, frame(*later, *first, *first), 3).collect())) == want


def test_a_load_reads_the_export_once(spark):
    rows = [export_row(None, "plum", "1", "1"), export_row("1", "apple", "1", "1"), export_row("1", "apple", "1", "1"), export_row("2", None, "1", "1")]
    export = spark.read.parquet(f"{write_tables(spark, export=rows)}/product_export.parquet")
    empty = spark.createDataFrame([], register.REGISTER_SCHEMA)
    loaded = register.updated_register(empty, export, 1)
    assert sorted(map(tuple, loaded.collect()), key=str) == [("1", 1, 1, True, "apple"), (None, 2, 1, True, "plum")]
    # A missing barcode names no product, so its row gets another id with each load.
    again = register.updated_register(loaded, export, 2)
    assert sorted(map(tuple, again.collect()), key=str) == [("1", 1, 1, True, "apple"), (None, 2, 1, False, None), (None, 3, 2, True, "plum")]
    assert register.updated_register(empty, export.limit(0), 1).count() == 0
    # What is still to be computed starts from stored tables.
    assert not set(export.inputFiles()) & set(loaded.inputFiles())
