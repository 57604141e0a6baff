"""Reconciliation of card settlements with the payouts on a bank statement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions import band
from tablewright.plans.settlement import SUCCESS

HALF_A_CENT = 0.005


def due_amounts(settlements: DataFrame) -> DataFrame:
    """Each settlement once, with ``due`` (was it successful) and ``due_amount`` (gross less fee, if due)."""

    def known(c: str) -> Column:
        return F.nanvl(c, F.lit(None).cast("double"))

    due = F.coalesce(F.col("settlement_status") == SUCCESS, F.lit(False))
    return settlements.dropDuplicates(["settlement_id"]).select(
        "settlement_id", "merchant_id", due.alias("due"),
        F.when(due, known("gross_amount") - known("fee_amount")).alias("due_amount"),
    )


def reconcile(settlements: DataFrame, payouts: DataFrame) -> DataFrame:
    """One row per settlement whose payouts (``settlement_id``, ``amount``) are not what is due, with the reason.

    Payouts are added up per settlement before both sides are compared.  Payouts that name no settlement are
    one row with a NULL id.
    """
    paid = payouts.groupBy("settlement_id").agg(
        F.count("*").alias("payout_count"), F.sum("amount").alias("paid_amount")
    )
    both = due_amounts(settlements).join(paid, "settlement_id", "full").na.fill(0, ["payout_count"])
    is_paid = F.col("payout_count") > 0
    reason = band(
        [
            (is_paid & F.col("due").isNull(), "unknown settlement"),
            (is_paid & ~F.col("due"), "not due"),
            (~is_paid & F.col("due"), "unpaid"),
            (is_paid & (F.col("due_amount").isNull() | F.col("paid_amount").isNull()), "amount missing"),
            (F.abs(F.col("due_amount") - F.col("paid_amount")) >= HALF_A_CENT, "wrong amount"),
        ],
        None,
    )
    return both.withColumn("reason", reason).where("reason IS NOT NULL").drop("due").select(
        "settlement_id", "merchant_id", "due_amount", "paid_amount", "payout_count", "reason"
    )
