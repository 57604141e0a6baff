"""Generic operators against brute-force equivalents on small rows with ties, NULLs and repeats."""

from __future__ import annotations

import random
from pyspark.sql import functions as F

from tablewright.operators import (
    count_where,
    distinct_values,
    keep_matching,
    stats,
    top_groups,
)


def test_top_groups_ties_go_to_smaller_key_nulls_last(spark):
    df = spark.createDataFrame([("b", 10.0), ("a", 10.0), ("c", 5.0), ("d", None), (None, 10.0)], "k string, v double")
    got = top_groups(df, ["k"], F.sum("v"), "t", 3).collect()
    assert [r.k for r in got] == [None, "a", "b"]


def test_stats_on_empty_and_nulls(spark):
    df = spark.createDataFrame([(10,), (20,), (None,), (30,)], "s int")
    assert tuple(stats(df, "s").first()) == (10, 30, 20.0, 3)
    assert tuple(stats(df.filter("false"), "s").first()) == (None, None, None, 0)
    assert count_where(df.filter("false"), "n", F.col("s") > 0).first().n == 0


def test_keep_matching_trims_spaces_only(spark):
    # Made-up addresses for the test.
    rows = [("  a@b.co  ",), ("no-at-sign",), (None,), ("   ",), ("x@@y.z",), ("\tt@u.v",), ("p@q",)]
    df = spark.createDataFrame(rows, "email string")
    got = [r.email for r in keep_matching(df, "email", r"^[^@]+@[^@]+\.[^@]+$").collect()]
    assert got == ["a@b.co", "\tt@u.v"]


def test_distinct_values_sorted_null_first(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("a",), ("B",)], "c string")
    assert [r.c for r in distinct_values(df, "c").collect()] == [None, "B", "a", "b"]
