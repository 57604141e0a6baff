"""Pack behaviour on small hand-made rows: ties, empty inputs, NULLs and boundary values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tablewright.operators import first_tuple
from tablewright.plans import battery, commerce, music, revenue, telecom, triage, vaccine

T = dt.datetime


def test_triage_wait_and_department_mean(spark):
    rows = [
        ("c1", "ER", "2024-01-01 10:00:00", "2024-01-01 10:30:00", "Critical", "ACTIVE"),
        ("c2", "ER", "2024-01-01 10:00:00", "2024-01-01 09:50:00", "High", "ACTIVE"),
        ("c3", "ICU", "2024-01-01 10:00:00", None, "High", "CLOSED"),
        ("c4", "ICU", "2024-01-01 10:00:00", "2024-01-01 10:20:00", "Low", "ACTIVE"),
    ]
    df = spark.createDataFrame(rows, "case_id string, department string, arrival_time string, doctor_start_time string, priority string, status string")
    waits = {r.case_id: r.wait_minutes for r in triage.compute_wait_minutes(df).collect()}
    assert waits == {"c1": 30.0, "c2": 0.0, "c3": None, "c4": 20.0}
    assert sorted(triage.wait_by_department(df).collect()) == [("ER", 15.0)]
    assert [r.department for r in triage.list_active_departments(df).collect()] == ["ER", "ICU"]


def test_vaccine_dates_potency_and_ready_count(spark):
    rows = [
        (1, "A", dt.date(2026, 1, 1), dt.date(2027, 1, 1), 97.0, "RELEASED"),
        (2, None, dt.date(2026, 1, 1), dt.date(2027, 1, 1), 98.0, "RELEASED"),
        (3, "C", dt.date(2026, 1, 1), dt.date(2027, 1, 1), 95.0, "HOLD"),
        (4, "D", dt.date(2026, 1, 1), dt.date(2027, 1, 1), None, "RELEASED"),
    ]
    df = spark.createDataFrame(rows, "batch_id long, product_name string, manufacture_date date, expiry_date date, potency_pct double, release_status string")
    got = vaccine.stability_review(df, 96, 99, "2026-01-01").collect()
    assert [(r.batch_id, r.shelf_life_days, r.review_date, r.days_since_manufacture) for r in got] == [
        (1, 365, dt.date(2026, 1, 31), 0)
    ]
    assert vaccine.count_release_ready_batches(df).first().ready_count == 2


def test_music_genres_and_calendar(spark):
    rows = [("A1", None, "Published", 100, dt.date(2026, 9, 15)), ("A2", "Pop", "Published", 50, dt.date(2026, 1, 2)),
            ("A2", "Rock", "Published", 150, dt.date(2026, 1, 2)), ("A3", "Jazz", "Draft", 1000, dt.date(2026, 1, 2)),
            ("A4", "Pop", "Published", 100, dt.date(2026, 1, 2))]
    df = music.fill_missing_genre(spark.createDataFrame(rows, "artist_name string, genre string, status string, stream_count long, release_date date"))
    assert [tuple(r) for r in music.top_n_genres_by_streams(df, 3).collect()] == [("Pop", 150), ("Rock", 150), ("Uncategorized", 100)]
    cal = music.add_release_calendar(df).first()
    assert (cal.genre, cal.release_year, cal.release_month, cal.release_month_start) == ("Uncategorized", 2026, 9, T(2026, 9, 1))
    assert [r.artist_name for r in music.unique_published_artists(df).collect()] == ["A1", "A2", "A4"]


def test_battery_month_validity_and_top(spark):
    rows = [("Li", 10.0, dt.date(2026, 3, 17)), ("Li", 15.0, dt.date(2026, 3, 1)), ("Na", 8.0, dt.date(2026, 3, 5)),
            ("Na", -1.0, dt.date(2026, 3, 5)), (None, 50.0, dt.date(2026, 3, 5))]
    df = battery.add_swap_month(battery.filter_valid_swaps(spark.createDataFrame(rows, "battery_type string, energy_kwh double, swap_date date")))
    monthly = battery.monthly_battery_energy(df)
    assert monthly.columns == ["battery_type", "swap_month", "total_energy_kwh"]
    assert sorted(tuple(r) for r in monthly.collect()) == [("Li", T(2026, 3, 1), 25.0), ("Na", T(2026, 3, 1), 8.0)]
    assert first_tuple(battery.top_battery_type(monthly), ["battery_type", "total_energy_kwh"]) == ("Li", 25.0)


def test_commerce_and_telecom_row_rules(spark):
    lines = spark.createDataFrame(
        [("t1", "2024-01-01", 2, 10.0, 0.1, "2024-01-02", "2024-01-09", "Y"), ("t2", "2024-02-30", 1, 5.0, None, "x", None, "y")],
        "txn_id string, order_date string, quantity int, unit_price double, discount_rate double, ship_date string, delivery_date string, returned string",
    )
    c = {r.txn_id: r for r in commerce.conform_lines(lines).collect()}
    assert (c["t1"].gross_amount, c["t1"].net_amount, c["t1"].delivery_days, c["t1"].is_on_time) == (20.0, 18.0, 7, False)
    assert (c["t2"].order_date, c["t2"].net_amount, c["t2"].is_on_time) == (None, None, None)
    assert commerce.count_late_deliveries(lines).first().late_count == 1
    usage = spark.createDataFrame([(1, 120, 0), (2, None, 3), (3, None, 1), (4, 50, 1)], "user_id long, latency_ms int, dropped_calls int")
    flags = {r.user_id: r.is_risky for r in telecom.flag_network_risk(usage).collect()}
    assert flags == {1: True, 2: True, 3: None, 4: False}
    assert telecom.dropped_call_rate_by_plan(usage.withColumn("plan", F.lit("p"))).first().dropped_call_rate == 1.25


def test_revenue_report_counts_customers_without_a_set_per_level(spark):
    """Lines without a region or customer count, and customer ids take no part in the step that forms the levels."""
    rows = [("a", None, "x", 1), ("a", "N", "x", 2), ("a", "N", "y", 1), ("b", "N", "x", 1), (None, "N", "x", 1), ("a", "N", "x", 1)]
    lines = spark.createDataFrame(rows, "customer_id string, region string, category string, quantity int").selectExpr(
        "*", "1d AS unit_price", "0d AS discount_rate", "DATE'2024-01-05' AS order_date"
    )
    report = revenue.revenue_report(lines)
    got = {(r.level, r.region, r.category): (r.revenue, r.lines, r.customers) for r in report.collect()}
    assert got["total", None, None] == (7.0, 6, 2)
    assert (got["region", None, None], got["region", "N", None]) == ((1.0, 1, 1), (6.0, 5, 2))
    assert (got["category", "N", "x"], got["month", "N", "y"]) == ((5.0, 4, 2), (1.0, 1, 1))
    plan = report._jdf.queryExecution().optimizedPlan().toString().splitlines()
    expanded = [line for line in plan if "Expand" in line]
    assert expanded and not any("customer_id" in line for line in expanded)
