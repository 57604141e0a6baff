"""Column expressions on small hand-made rows, including malformed text, in both ANSI modes."""

from __future__ import annotations

import datetime as dt

import pytest

from tablewright.functions import (
    elapsed,
    epoch_seconds_of_date,
    from_epoch,
    guarded_ratio,
    int_from_text,
    label,
    month_start,
    parse_date,
    parse_timestamp,
    rounded_mean_of_integers,
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def _values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("v")).collect()]


def test_parse_date_is_strict(spark, ansi):
    rows = [("2024-02-29",), ("2024-02-30",), ("31/12/2024",), ("N/A",), ("",), (" 2024-01-05",), ("2024-1-05",), (None,)]
    got = _values(spark, rows, "s string", parse_date("s"))
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None, None]


def test_parse_date_other_format(spark, ansi):
    got = _values(spark, [("12/31/2024",), ("2024-12-31",)], "s string", parse_date("s", "MM/dd/yyyy"))
    assert got == [dt.date(2024, 12, 31), None]


def test_parse_timestamp_accepts_space_or_t_only(spark, ansi):
    rows = [("2024-03-01 10:20:30",), ("2024-03-01T10:20:30",), ("2024-02-30 10:00:00",), ("2024-03-01 24:00:00",),
            ("2024-03-01 10:00:60",), ("2024-03-01",), ("junk",), (None,)]
    got = _values(spark, rows, "s string", parse_timestamp("s"))
    t = dt.datetime(2024, 3, 1, 10, 20, 30)
    assert got == [t, t, None, None, None, None, None, None]


def test_int_from_text_truncates_decimal_text(spark, ansi):
    rows = [("12",), (" 40",), ("12.7",), ("120.5",), ("-3.9",), ("n/a",), ("",), ("1e3",), ("99999999999",), (None,)]
    assert _values(spark, rows, "s string", int_from_text("s")) == [12, 40, 12, 120, -3, None, None, None, None, None]


def test_elapsed_drops_fractions_and_floors_negative(spark, ansi):
    rows = [
        (dt.datetime(2024, 1, 1, 9, 0, 0, 900000), dt.datetime(2024, 1, 1, 10, 30, 0, 100000)),
        (dt.datetime(2024, 1, 1, 10, 0, 0), dt.datetime(2024, 1, 1, 9, 0, 0)),
        (dt.datetime(2024, 1, 1, 10, 0, 0), None),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(elapsed("b", "a", "hours")).collect()]
    assert got == [1.5, 0.0, None]


def test_epoch_round_trip_is_zone_free(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.date(2024, 3, 10),)], "d date")
        row = df.select(epoch_seconds_of_date("d").alias("e")).select("e", from_epoch("e").alias("t")).first()
        assert row.e == 1710028800
        assert row.t == dt.datetime(2024, 3, 10)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_month_start_is_midnight_of_first_day(spark):
    got = _values(spark, [(dt.date(2026, 9, 15),)], "d date", month_start("d"))
    assert got == [dt.datetime(2026, 9, 1)]


def test_guarded_ratio(spark, ansi):
    rows = [(90.0, 100.0), (10.0, 0.0), (10.0, None), (None, 50.0), (10.0, -1.0)]
    got = _values(spark, rows, "w double, l double", guarded_ratio("w", "l", 100.0))
    assert got == [90.0, 0.0, 0.0, None, 0.0]


def test_label_skips_nulls(spark):
    rows = [("Shop", None), (None, None), ("Core", "N1")]
    assert _values(spark, rows, "a string, b string", label(" - ", "a", "b")) == ["Shop", "", "Core - N1"]


def test_rounded_mean_of_integers_is_exact_half_up(spark):
    df = spark.createDataFrame([(201, 200), (-201, 200), (10, 3), (5, 0)], "s long, c long")
    got = [r[0] for r in df.select(rounded_mean_of_integers("s", "c", 2)).collect()]
    assert got == [1.01, -1.01, 3.33, None]
