"""Plan shape: no Python UDFs, no single-partition exchange over products or users,
a fixed number of Spark jobs per run whatever the number of users, and the same
results with ANSI mode on and off."""

from __future__ import annotations

import contextlib
import io
import tempfile

import pytest

from pantry.operators import catalogue as cat_ops
from pantry.operators import diets, menus
from pantry.plans import jobs
from pantry.plans import run as run_plan
from pantry.sources import tables
from pantry.sources.store import FolderStore
from tests.builders import products, users, write_tables


def _plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_daily_menus_never_shuffle_the_menus(spark, small):
    catalogue = jobs.product_catalogue(spark, small)
    t = diets.read_thresholds(tables.diet_rules(spark, small))
    plan = _plan_text(menus.daily_menus(jobs.route_users(spark, small), catalogue, t, 1, seed=1))
    assert "EvalPython" not in plan
    assert "hashpartitioning" not in plan and "SinglePartition" not in plan


def test_pools_read_the_catalogue_once_and_only_what_they_need(spark, small):
    plan = _plan_text(jobs.diet_pools(spark, small))
    assert plan.count("ReadSchema") == 1
    assert "ingredients_text" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_cleaning_does_not_shuffle_the_export(spark, small):
    assert "Exchange" not in _plan_text(cat_ops.clean_export(tables.product_export(spark, small)))


@pytest.mark.parametrize("name", ["product_catalogue", "menu_items", "route_users", "diet_pools"])
def test_no_python_udf_and_no_single_partition(spark, small, name):
    plan = _plan_text(getattr(jobs, name)(spark, small))
    assert "EvalPython" not in plan
    assert "SinglePartition" not in plan


def _jobs_for_run(spark, n_users: int) -> int:
    folder = write_tables(spark, export=products(120), user_rows=users(n_users))
    store = FolderStore(spark, tempfile.mkdtemp(prefix="store-"))
    sc = spark.sparkContext
    group = f"run-{n_users}"
    sc.setJobGroup(group, "weekly run")
    try:
        run_plan.weekly_menu_run(
            spark,
            tables.product_export(spark, folder),
            tables.diet_rules(spark, folder),
            tables.user_prefs(spark, folder),
            store,
            seed=1,
        ).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group))


def test_job_count_does_not_grow_with_users(spark):
    assert _jobs_for_run(spark, 5) == _jobs_for_run(spark, 80)


@pytest.mark.parametrize("name", ["product_catalogue", "route_users", "daily_menus", "menu_nutrition"])
def test_same_rows_with_ansi_on_and_off(spark, small, name):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        on = sorted(map(repr, getattr(jobs, name)(spark, small).collect()))
        spark.conf.set("spark.sql.ansi.enabled", "false")
        off = sorted(map(repr, getattr(jobs, name)(spark, small).collect()))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert on == off
