"""Profiles, approximate figures and samples against exact answers, within the errors they allow."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from pantry.plans import jobs
from tests.builders import EXPORT_SCHEMA, export_row, products, users, write_tables

N = 2000


@pytest.fixture(scope="module")
def folder(spark):
    history = [(k, k % 9, "Monday", ",".join(str((k * 7 + j * j) % 700) for j in range(k % 6))) for k in range(1, 1500)]
    return write_tables(spark, export=products(N), user_rows=users(60), history=history)


def test_profile_lists_columns_in_order(spark, folder):
    rows = [tuple(r) for r in jobs.profile_table(spark, folder).orderBy("ordinal").collect()]
    fields = [f.strip().split() for f in EXPORT_SCHEMA.split(",")]
    assert rows == [(k, name, kind, N) for k, (name, kind) in enumerate(fields, 1)]


def test_narrowest_types(spark):
    rows = [list(export_row(code, "a", "1", "1")) for code in ("0012", " -2147483648 ", "", "+7")]
    values = {
        "product_name": ["2147483648", "1", None, "-9223372036854775808"],
        "brands": ["9223372036854775808", "1e3", ".5", "-INFINITY"],
        "countries": ["1", "2", "x", "3"],
        "categories": [None, "", "  ", None],
        "labels": ["1.0", "nan", "2", ""],
        "ingredients_text": ["1 2", "3", "4", "5"],
    }
    names = [f.strip().split()[0] for f in EXPORT_SCHEMA.split(",")]
    for name, column in values.items():
        for row, value in zip(rows, column, strict=True):
            row[names.index(name)] = value
    got = {r[0]: r[1] for r in jobs.infer_column_types(spark, write_tables(spark, export=[tuple(r) for r in rows])).collect()}
    want = {"code": "int", "product_name": "bigint", "brands": "double", "countries": "string", "categories": "string", "labels": "double", "ingredients_text": "string"}
    assert {name: got[name] for name in want} == want
    assert got["salt_100g"] == "double" and got["fat_100g"] == "int" and "created_t" not in got


def test_quantiles_are_within_a_hundredth_in_rank(spark, folder):
    values = sorted(float(i % 40) for i in range(N))
    row = jobs.approx_nutrient_quantiles(spark, folder).where("measure = 'carbohydrates_100g'").first()
    for q, value in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
        assert value in values
        assert sum(v <= value for v in values) >= (q - 0.01) * N and sum(v >= value for v in values) >= (1 - q - 0.01) * N


def test_distinct_counts_are_within_a_twentieth(spark, folder):
    names = {r["pool"]: r["distinct_names"] for r in jobs.approx_distinct_product_names(spark, folder).collect()}
    fits = [(i % 40, 5 + i % 30) for i in range(N)]
    exact = {"Keto": sum(c < 10 and f > 15 for c, f in fits), "LowCarb": sum(c < 25 for c, _ in fits), "All": N}
    assert names.keys() == exact.keys() and all(abs(names[p] - n) <= 0.05 * n for p, n in exact.items())
    cited = {(k * 7 + j * j) % 700 for k in range(1, 1500) for j in range(k % 6)}
    assert abs(jobs.approx_distinct_picked_products(spark, folder).first()[0] - len(cited)) <= 0.05 * len(cited)


def test_sample_keeps_each_product_with_the_same_chance(spark, folder):
    sample = jobs.sample_products(spark, folder)
    ids = [r["product_id"] for r in sample.select("product_id").collect()]
    assert len(set(ids)) == len(ids) and abs(len(ids) - N * 0.1) <= 4 * math.sqrt(N * 0.09)
    low = sum(i <= N // 2 for i in ids)
    assert abs(low - N * 0.05) <= 4 * math.sqrt(N * 0.045)
    assert sorted(ids) == sorted(r["product_id"] for r in jobs.sample_products(spark, folder).collect())


def test_coverage_and_positions_follow_from_the_menus(spark, folder):
    pools = defaultdict(list)
    for r in jobs.diet_pools(spark, folder).orderBy("product_id").collect():
        pools[r["pool"]].append(r["product_id"])
    pool_of = {int(u[0]): u[2] if u[2] in ("Keto", "LowCarb") else "All" for u in users(60)}
    picked, slots = defaultdict(list), defaultdict(list)
    for r in jobs.daily_menus(spark, folder).collect():
        pool = pool_of[r["user_id"]]
        ids = [int(i) for i in r["product_ids"].split(",") if i]
        picked[pool].append(ids)
        for slot, i in enumerate(sorted(ids), 1):
            slots[slot].append(pools[pool].index(i) + 1)
    for r in jobs.pool_coverage(spark, folder).collect():
        listed = [i for ids in picked[r["pool"]] for i in ids]
        assert (r["products"], r["menus"], r["picks"]) == (len(pools[r["pool"]]), len(picked[r["pool"]]), len(listed))
        assert r["picked_products"] == len(set(listed)) and r["share"] == pytest.approx(len(set(listed)) / r["products"])
    rows = jobs.pick_positions(spark, folder).orderBy("slot").collect()
    assert [r["slot"] for r in rows] == [1, 2, 3, 4, 5]
    for r in rows:
        own = slots[r["slot"]]
        assert r["menus"] == len(own) and r["mean_position"] == pytest.approx(sum(own) / len(own))
        assert abs(r["mean_position"] - 10 * r["slot"]) <= 40 * math.sqrt(0.9 * r["slot"] / len(own))
