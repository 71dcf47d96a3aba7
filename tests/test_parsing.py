"""Reading numbers and ids out of raw text."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pantry.functions.parsing import parse_measure, parse_threshold, parse_user_id, user_id_problem


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_measures_read_as_floats(spark):
    # Made-up export cells covering each accepted and rejected spelling.
    cells = ["12", " 2.5 ", "\t-3", "1e1", ".5", "5.", "+4", "NaN", "-nan", "Infinity", "-INFINITY",
             "1,5", "<0.5", "?", "traces", "", None, "1 2", "0x10", "١٢"]
    got = _one(spark, parse_measure, cells)
    want = [12.0, 2.5, -3.0, 10.0, 0.5, 5.0, 4.0, "nan", "nan", math.inf, -math.inf] + [None] * 9
    for g, w in zip(got, want):
        if w == "nan":
            assert g is not None and math.isnan(g)
        else:
            assert g == w


def test_thresholds_accept_plain_decimals_only(spark):
    got = _one(spark, parse_threshold, [" 25 ", "10.0", "1e1", "NaN", "ten", None, ""])
    assert got == [25.0, 10.0, 10.0, None, None, None, None]


def test_user_ids(spark):
    cells = ["007", "+7", "-3", "2147483647", "2147483648", " 7", "7.0", "", None, "1+1"]
    assert _one(spark, parse_user_id, cells) == [7, 7, -3, 2147483647, None, None, None, None, None, None]
    assert _one(spark, user_id_problem, cells) == [
        None, None, None, None, "out of range", "not an integer", "not an integer", "missing", "missing",
        "not an integer",
    ]


def test_bad_user_id_fails_routing(spark):
    from pantry.operators.users import InvalidUserIds, check_user_ids

    rows = spark.createDataFrame([("12", "A", "Keto", None, None, None), ("1 2", "B", None, None, None, None)],
                                 "user_id string, name string, diet_type string, country string, "
                                 "signed_up string, notes string")
    with pytest.raises(InvalidUserIds):
        check_user_ids(rows)
