"""Menus that keep to the bans in users' notes, on small made-up tables."""

from __future__ import annotations

from pantry.operators.bans import product_bans
from pantry.plans import jobs
from tests.builders import products, write_tables

BANS = {"no nuts": ["nut", "crème"], "no pork": ["ham"]}


def test_forbidden_words_stand_alone_and_may_have_a_final_s(spark):
    cases = {"nuts": 1, "NUT, salt": 1, "donut": 0, "nutella": 0, "nut2": 0, "CRÈME": 1, "creme": 0, "(nut)": 1, "nutss": 0, "": 0, None: 0}
    rows = spark.createDataFrame([(str(k), c) for k, c in enumerate(cases)], "product_name string, ingredients_text string")
    got = {r["ingredients_text"]: r["n"] for r in rows.select("ingredients_text", product_bans(BANS).alias("b")).selectExpr("ingredients_text", "size(b) n").collect()}
    assert got == cases


def test_banned_users_choose_from_allowed_products_only(spark):
    export = products(400, carbs_of=lambda i: "5" if i % 3 else "20", fat_of=lambda i: "30")
    export = [r[:3] + (r[3], *r[4:8], ("nuts, salt", "ham", "water")[k % 7 % 3], *r[9:]) for k, r in enumerate(export)]
    note = lambda uid, diet, text: (uid, "u", diet, "FR", "2024-01-01 00:00:00", text)
    # User 2 has its bans on two rows, one written with a plus sign.
    people = [note("1", "Keto", None), note("2", "Keto", "has NO NUTS please"), note("+2", None, "no pork"), note("3", "x", "no pork")]
    folder = write_tables(spark, export=export, user_rows=people)
    plain = {r["menu_id"]: r for r in jobs.daily_menus(spark, folder).collect()}
    catalogue = sorted(jobs.product_catalogue(spark, folder).collect(), key=lambda r: r["product_id"])
    safe = jobs.allergy_safe_menus(spark, folder, bans=BANS).collect()
    assert {(r["menu_id"], r["user_id"], r["day_of_week"]) for r in safe} == {(r["menu_id"], r["user_id"], r["day_of_week"]) for r in plain.values()}
    pools = {r["user_seq"]: r["pool"] for r in jobs.route_users(spark, folder).collect()}
    names = {1: set(), 2: {"nuts, salt", "ham"}, 3: {"ham"}}
    for row in safe:
        pool = pools[(row["menu_id"] - 1) // 7 + 1]
        allowed = [p["product_id"] for p in catalogue if p["ingredients_text"] not in names[row["user_id"]] and (pool == "All" or p["carbohydrates_100g"] < 10)]
        assert row["allowed"] == len(allowed)
        picks = [int(p) for p in row["product_ids"].split(",") if p]
        assert set(picks) <= set(allowed) and picks == sorted(set(picks))
        if row["user_id"] == 1:
            assert row["product_ids"] == plain[row["menu_id"]]["product_ids"]
        else:  # the same draws, so the same places among the allowed products
            pool_ids = [p["product_id"] for p in catalogue if pool == "All" or p["carbohydrates_100g"] < 10]
            places = [pool_ids.index(int(p)) for p in plain[row["menu_id"]]["product_ids"].split(",") if p]
            assert picks == [allowed[k] for k in places if k < len(allowed)]


def test_no_bans_and_a_ban_on_everything(spark):
    people = [("1", "u", None, "FR", "2024-01-01 00:00:00", "no nuts")]
    folder = write_tables(spark, export=products(60), user_rows=people)
    assert {r["allowed"] for r in jobs.allergy_safe_menus(spark, folder, bans={}).collect()} == {60}
    nothing = jobs.allergy_safe_menus(spark, folder, bans={"no nuts": ["product"]}).collect()
    assert len(nothing) == 7 and {(r["product_ids"], r["allowed"]) for r in nothing} == {("", 0)}
