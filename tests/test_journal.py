"""Named runs that are broken off and started again, on small made-up tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pantry.plans import jobs
from pantry.plans.journal import RunJournal, named_run, run_report, visible_rows
from pantry.schemas import DAILY_TABLE, PRODUCTS_TABLE, USERS_TABLE, WEEKLY_TABLE
from pantry.session import create_note, fresh_folder, read_notes
from tests.builders import DEFAULT_RULES, EXPORT_SCHEMA, HISTORY_SCHEMA, RULES_SCHEMA, USERS_SCHEMA, products, users, write_tables


@pytest.fixture(scope="module")
def inputs(spark):
    frames = [(products(60), EXPORT_SCHEMA), (DEFAULT_RULES, RULES_SCHEMA), (users(4), USERS_SCHEMA)]
    return [spark.createDataFrame(rows, schema) for rows, schema in frames]


def test_notes_are_created_once(spark):
    folder = fresh_folder(spark, "notes")
    assert read_notes(spark, folder) == {}
    assert create_note(spark, f"{folder}/a", "first é")
    assert not create_note(spark, f"{folder}/a", "second")
    assert read_notes(spark, folder) == {"a": "first é"}


def test_a_broken_run_shows_nothing_and_goes_on(spark, inputs):
    before = spark.createDataFrame([(9, 1, "Monday", "1,2")], HISTORY_SCHEMA)
    root = fresh_folder(spark, "journal")
    journal = RunJournal(spark, root, base={DAILY_TABLE: before})
    report = {r["table_name"]: r["status"] for r in named_run(journal, "week-1", *inputs, seed=5, stop_after=3).collect()}
    assert report == {PRODUCTS_TABLE: "ok", USERS_TABLE: "ok", DAILY_TABLE: "ok", WEEKLY_TABLE: "pending"}
    assert set(visible_rows(journal, "week-1").values()) == {0} and journal.read(DAILY_TABLE).count() == 1
    # Another run meanwhile gets menu ids of its own.
    named_run(journal, "week-2", *inputs, seed=6)
    assert sorted(r["menu_id"] for r in journal.read(DAILY_TABLE).collect()) == [9, *range(38, 66)]
    # A new process finds all it needs in the folder.
    again = RunJournal(spark, root, base={DAILY_TABLE: before})
    for _ in range(2):
        done = {r["table_name"]: r["rows_appended"] for r in named_run(again, "week-1", *inputs, seed=5).collect()}
        assert visible_rows(again, "week-1") == done and done[DAILY_TABLE] == 28 and done[WEEKLY_TABLE] == 4
    assert sorted(r["menu_id"] for r in again.read(DAILY_TABLE, runs=["week-1"]).collect()) == list(range(10, 38))
    assert again.read(DAILY_TABLE).count() == 57
    assert {r["status"] for r in run_report(journal, "week-1").collect()} == {"ok"}
    with pytest.raises(ValueError, match="began with 28 menus"):
        journal.reserve_ids("week-1", 1, 35)
    with pytest.raises(ValueError, match="letters"):
        named_run(journal, "../week", *inputs, seed=5)


def test_a_run_that_goes_on_needs_no_catalogue(spark, inputs):
    before = spark.createDataFrame([(9, 1, "Monday", "1,2")], HISTORY_SCHEMA)
    whole, broken = (RunJournal(spark, fresh_folder(spark, "journal"), base={DAILY_TABLE: before}) for _ in range(2))
    named_run(whole, "week", *inputs, seed=5)
    named_run(broken, "week", *inputs, seed=5, stop_after=1)
    # Neither the export nor the stored menus can be read any more.
    export, *others = inputs
    unreadable = lambda column: F.raise_error(F.lit("read again")).cast("string").alias(column)
    export = export.withColumn("product_name", unreadable("product_name"))
    broken.base[DAILY_TABLE] = before.withColumn("menu_id", unreadable("menu_id").cast("long"))
    named_run(broken, "week", export, *others, seed=5)
    for table in (PRODUCTS_TABLE, USERS_TABLE, DAILY_TABLE, WEEKLY_TABLE):
        got, want = (sorted(map(tuple, journal.read(table, runs=["week"]).collect()), key=str) for journal in (broken, whole))
        assert got == want and got


@pytest.mark.parametrize("stop_after", [0, 2])
def test_restarted_run_appends_what_a_plain_run_does(spark, stop_after):
    folder = write_tables(spark, export=products(60), user_rows=users(5), history=[(30, 2, "Friday", "")])
    plain = {r["table_name"]: r["rows_appended"] for r in jobs.weekly_menu_run(spark, folder).collect()}
    got = {r["table_name"]: tuple(r)[1:] for r in jobs.restartable_run(spark, folder, stop_after=stop_after).collect()}
    assert got == {table: (0, rows, rows) for table, rows in plain.items()}
