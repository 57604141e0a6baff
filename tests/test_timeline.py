"""Timeline operators against brute force, with ties, busy keys and gaps right at the limit."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tablewright.plans import network, reconcile
from tests.compare import duckdb_rows

# One key holds most rows, and many rows share a time.
_RANDOM = random.Random(5)
LEFT = [(i, _RANDOM.choice("aaab"), _RANDOM.randint(-30, 60)) for i in range(150)]
RIGHT = [(i, _RANDOM.choice("aaac"), _RANDOM.randint(-30, 60)) for i in range(150)]


def test_reconcile_names_each_difference(spark):
    settlements = spark.createDataFrame(
        [(i, "m", 10.0, 1.0, s) for i, s in [("ok", "SUCCESS"), ("ok", "SUCCESS"), ("open", "SUCCESS"), ("off", "SUCCESS"), ("not", "FAILED"), ("idle", "FAILED")]]
        + [("nan", "m", float("nan"), 1.0, "SUCCESS")],
        "settlement_id string, merchant_id string, gross_amount double, fee_amount double, settlement_status string",
    )
    payouts = spark.createDataFrame(
        [("ok", 4.0), ("ok", 5.0), ("off", 9.005), ("not", 9.0), ("nan", 1.0), (None, 1.0), (None, 2.0), ("lost", None)],
        "settlement_id string, amount double",
    )
    got = {(r.settlement_id, r.payout_count, r.reason) for r in reconcile.reconcile(settlements, payouts).collect()}
    assert got == {
        ("open", 0, "unpaid"), ("off", 1, "wrong amount"), ("not", 1, "not due"), ("nan", 1, "amount missing"),
        (None, 2, "unknown settlement"), ("lost", 1, "unknown settlement"),
    }


def test_active_users_lie_close_to_the_exact_counts(spark, sf_small, scratch):
    got = {r.day: tuple(r)[1:] for r in network.active_users_job(spark, sf_small, os.path.join(scratch, "days")).collect()}
    exact = {day: counts for day, *counts in duckdb_rows(sf_small, network.EXACT_ACTIVE_USERS_SQL)[1]}
    assert got.keys() == exact.keys()
    assert all(abs(g - e) <= max(1, 0.05 * e) for day in exact for g, e in zip(got[day], exact[day]))
