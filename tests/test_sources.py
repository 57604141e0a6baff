"""Sources keep text exactly and leave the session alone; outputs of different inputs stay apart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tablewright.functions import int_from_text, parse_date, parse_timestamp
from tablewright.plans import orders_report, telecom
from tablewright.sources import read_csv, run_sql


def test_csv_quotes_and_backslashes(spark, scratch):
    path = os.path.join(scratch, "quoted.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('a,b,c\n"say ""hi"" now","ends in \\",1\n"x, y",,2\n"","  ",3\n')
    rows = [tuple(r) for r in read_csv(spark, path, "a string, b string, c int").collect()]
    assert rows == [('say "hi" now', "ends in \\", 1), ("x, y", None, 2), ("", "  ", 3)]


def test_text_ending_in_a_line_feed_is_no_value(spark):
    df = spark.createDataFrame([("2024-01-02", "2024-01-02T03:04:05", "7")], "d string, t string, n string")
    ended = df.select(*[F.concat(c, F.lit("\n")).alias(c) for c in df.columns])
    parsed = [parse_date("d"), parse_timestamp("t"), int_from_text("n")]
    assert None not in df.select(*parsed).first()
    assert tuple(ended.select(*parsed).first()) == (None, None, None)


def test_sql_leaves_views_alone(spark):
    spark.range(3).createOrReplaceTempView("employees")
    got = run_sql(spark, "SELECT count(*) AS n FROM employees JOIN other USING (id)", employees=spark.range(5), other=spark.range(9))
    assert got.first().n == 5
    assert spark.table("employees").count() == 3
    assert "other" not in {t.name for t in spark.catalog.listTables()}


def test_given_flags_and_amounts_are_kept(spark):
    usage = spark.createDataFrame([(1, 150, 3)] * 3 + [(1, 300, 12)], "user_id long, latency_ms int, dropped_calls int")
    flagged = telecom.flag_network_risk(usage, 250, 9)
    assert telecom.top_n_risky_users(flagged, 1).first().risky_event_count == 1
    lines = spark.createDataFrame([("01/31/2024", 2, 3, "c")], "order_date string, unit_price int, quantity int, product_category string")
    assert orders_report.category_sales(orders_report.prepare(lines)).first().total_sales == 6
