"""Streams give the batch results, and a restart neither repeats nor skips input."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pantry.operators import catalogue as cat_ops
from pantry.operators import diets, history
from pantry.sources import tables
from pantry.streaming import streams
from tests.builders import EXPORT_SCHEMA, USERS_SCHEMA, export_row, products, users, write_tables
from tests.compare import assert_same_rows, spark_rows


def _land(df, landing: str, parts: int) -> None:
    df.repartition(parts).write.mode("append").parquet(landing)


def _halves(df):
    """Two parts of a table that together hold every row once."""
    first = df.sample(fraction=0.5, seed=3).cache()
    return first, df.exceptAll(first)


def test_late_rows_never_replace_newer_versions(spark):
    import datetime as dt

    from tests.builders import export_row

    old = dt.datetime(2020, 1, 1)
    new = dt.datetime(2024, 1, 1)
    work = tempfile.mkdtemp(prefix="stream-")
    landing, out = os.path.join(work, "landing"), os.path.join(work, "out")
    from tests.builders import EXPORT_SCHEMA

    spark.createDataFrame([export_row("1", "new name", "1", "1", new)], EXPORT_SCHEMA).write.parquet(landing + "/a")
    streams.start_export_versions(spark, landing + "/a", out).awaitTermination()
    # The late, older version arrives in a later batch of the same stream.
    spark.createDataFrame([export_row("1", "new name", "1", "1", new)], EXPORT_SCHEMA).write.mode("append").parquet(
        landing + "/a"
    )
    spark.createDataFrame([export_row("1", "old name", "1", "1", old)], EXPORT_SCHEMA).write.mode("append").parquet(
        landing + "/a"
    )
    streams.start_export_versions(spark, landing + "/a", out).awaitTermination()
    rows = streams.current_versions(spark, out).collect()
    assert [(r["code"], r["product_name"]) for r in rows] == [("1", "new name")]


def test_parts_of_stored_versions_do_not_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(streams, "VERSIONS_PER_PART", 100)
    work = tempfile.mkdtemp(prefix="stream-")
    landing, out = os.path.join(work, "landing"), os.path.join(work, "out")
    for year in (2024, 2020):
        rows = [export_row(str(i), f"name of {year}", "1", "1", dt.datetime(year, 1, 1)) for i in range(1500)]
        spark.createDataFrame(rows, EXPORT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        streams.start_export_versions(spark, landing, out).awaitTermination()
    got = streams.current_versions(spark, out).select("code", "product_name", F.spark_partition_id().alias("part")).collect()
    assert sorted((r["code"], r["product_name"]) for r in got) == sorted((str(i), "name of 2024") for i in range(1500))
    assert max(Counter(r["part"] for r in got).values()) <= 100


def test_menu_summary_counts_repeats_once_across_batches(spark, small):
    stored = tables.menu_history(spark, small)
    work = tempfile.mkdtemp(prefix="stream-")
    landing, out = os.path.join(work, "landing"), os.path.join(work, "out")
    _land(stored, landing, 2)
    streams.start_menu_summary(spark, landing, out, files_per_batch=1).awaitTermination()
    # The same rows appended again must not change any count.
    _land(stored, landing, 2)
    streams.start_menu_summary(spark, landing, out, files_per_batch=1).awaitTermination()
    got = streams.current_menu_summary(spark, out)
    want = history.menu_summary(stored)
    assert_same_rows(spark_rows(got), spark_rows(want.select(*got.columns)))


def test_catalogue_stream_equals_batch_catalogue(spark, small):
    export = tables.product_export(spark, small)
    first, second = _halves(export)
    work = tempfile.mkdtemp(prefix="stream-")
    landing, out = os.path.join(work, "landing"), os.path.join(work, "out")
    _land(first, landing, 2)
    streams.start_catalogue_ingest(spark, landing, out, files_per_batch=1).awaitTermination()
    _land(second, landing, 2)
    streams.start_catalogue_ingest(spark, landing, out).awaitTermination()
    got = streams.current_catalogue(spark, out)
    assert_same_rows(spark_rows(got), spark_rows(cat_ops.product_catalogue(export)))


def test_new_user_menus_have_gap_free_ids_after_restart(spark):
    folder = write_tables(spark, export=products(200), history=[(99, 1, "Monday", "")])
    catalogue = cat_ops.product_catalogue(tables.product_export(spark, folder))
    t = diets.read_thresholds(tables.diet_rules(spark, folder))
    setup = streams.menu_setup(catalogue, t, tables.menu_history(spark, folder), seed=1)
    work = tempfile.mkdtemp(prefix="stream-")
    landing, out = os.path.join(work, "landing"), os.path.join(work, "out")
    rows = users(30)
    spark.createDataFrame(rows[:18], USERS_SCHEMA).repartition(3).write.parquet(landing)
    streams.start_new_user_menus(spark, landing, out, setup, files_per_batch=1).awaitTermination()
    spark.createDataFrame(rows[18:], USERS_SCHEMA).repartition(2).write.mode("append").parquet(landing)
    streams.start_new_user_menus(spark, landing, out, setup, files_per_batch=1).awaitTermination()
    daily = streams.streamed_daily_menus(spark, out).collect()
    assert sorted(r["menu_id"] for r in daily) == list(range(100, 100 + 7 * 30))
    weekly = streams.streamed_weekly_menus(spark, out).collect()
    assert sorted(r["user_id"] for r in weekly) == list(range(1, 31))


def test_batch_stopped_between_daily_and_weekly_menus_keeps_its_ids(spark, monkeypatch):
    folder = write_tables(spark, export=products(100), history=[(99, 1, "Monday", "")])
    catalogue = cat_ops.product_catalogue(tables.product_export(spark, folder))
    t = diets.read_thresholds(tables.diet_rules(spark, folder))
    setup = streams.menu_setup(catalogue, t, tables.menu_history(spark, folder), seed=1)
    work = tempfile.mkdtemp(prefix="stream-")
    landing, out = os.path.join(work, "landing"), os.path.join(work, "out")
    spark.createDataFrame(users(5), USERS_SCHEMA).write.parquet(landing)
    write = streams.write_batch

    def stop_before_weekly(df, table, batch_id):
        if table.endswith("weekly_menus"):
            raise OSError("stopped")
        return write(df, table, batch_id)

    monkeypatch.setattr(streams, "write_batch", stop_before_weekly)
    with pytest.raises(Exception, match="stopped"):
        streams.start_new_user_menus(spark, landing, out, setup).awaitTermination()
    monkeypatch.setattr(streams, "write_batch", write)
    moved = dataclasses.replace(setup, first_id=5000)
    streams.start_new_user_menus(spark, landing, out, moved).awaitTermination()
    daily = sorted(r["menu_id"] for r in streams.streamed_daily_menus(spark, out).collect())
    cited = sorted(int(m) for r in streams.streamed_weekly_menus(spark, out).collect() for m in r["menu_ids"].split(","))
    assert daily == cited == list(range(100, 135))
