"""Revenue reports of the retail lines: subtotals at every level, and customer retention by cohort."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions import band, month_start_date
from tablewright.plans._sql import sql_date
from tablewright.plans.commerce import TABLE, add_net_amount, parse_dates
from tablewright.sources import read_table

# Levels of the report, by the columns that they keep.
LEVELS = {"month": ["region", "category", "month"], "category": ["region", "category"], "region": ["region"], "total": []}


def _monthly_spend(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Revenue and number of lines per ``keys``, month and customer."""
    priced = add_net_amount(lines).withColumn("month", month_start_date("order_date"))
    return priced.groupBy(*keys, "month", "customer_id").agg(
        F.sum("net_amount").alias("revenue"), F.count("*").alias("lines")
    )


def revenue_report(lines: DataFrame) -> DataFrame:
    """Revenue, lines and distinct customers per region, category and month, with totals at each level.

    ``level`` names what a row sums up, so a group without a region differs from a total over all regions.
    Lines are first reduced to one row per customer and month.  With the rows of a customer in order, the
    first one in each group stands for the customer there, so no level keeps a set of customers.
    """
    spend = _monthly_spend(lines, ["region", "category"])
    columns = LEVELS["month"]
    before = F.lag(F.struct(*columns)).over(Window.partitionBy("customer_id").orderBy(*columns))
    marked = spend.withColumn("before", before)
    for level, kept in LEVELS.items():
        same = [F.col("before")[c].eqNullSafe(F.col(c)) for c in kept]
        first = F.col("before").isNull() | ~reduce(and_, same, F.lit(True))
        marked = marked.withColumn(f"first_{level}", first & F.col("customer_id").isNotNull())
    summed = F.grouping_id(*columns)
    report = marked.groupingSets([[F.col(c) for c in kept] for kept in LEVELS.values()], *columns).agg(
        summed.alias("summed"),
        F.sum("revenue").alias("revenue"),
        F.sum("lines").alias("lines"),
        *[F.count_if(f"first_{level}").alias(f"customers_{level}") for level in LEVELS],
    )
    # Each bit marks a column that was summed over, the month being the lowest.
    at = {level: F.col("summed") == 2 ** (len(columns) - len(kept)) - 1 for level, kept in LEVELS.items()}
    level = band([(here, level) for level, here in at.items()], None)
    customers = band([(here, F.col(f"customers_{level}")) for level, here in at.items()], None)
    return report.select(level.alias("level"), *columns, "revenue", "lines", customers.alias("customers"))


def cohort_retention(lines: DataFrame) -> DataFrame:
    """How many customers of each first month bought again in later months, and for how much."""
    dated = lines.where("order_date IS NOT NULL AND customer_id IS NOT NULL")
    spend = _monthly_spend(dated, [])
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    months = spend.withColumn("cohort_month", first).groupBy("cohort_month", since.alias("months_since")).agg(
        F.count("*").alias("customers"), F.sum("revenue").alias("revenue")
    )
    everyone = F.first("customers").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return months.select(
        "cohort_month", "months_since", "customers", (F.col("customers") / everyone).alias("retention_rate"), "revenue"
    )


def revenue_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The revenue report over all order lines."""
    return revenue_report(parse_dates(read_table(spark, source_dir, TABLE)))


def cohort_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention of all cohorts."""
    return cohort_retention(parse_dates(read_table(spark, source_dir, TABLE)))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_LINES = f"""
SELECT region, category, customer_id, CAST(date_trunc('month', {sql_date('order_date')}) AS DATE) AS month,
       quantity * unit_price * (1 - discount_rate) AS net FROM txn_lines"""

REVENUE_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT '{level}' AS level, "
    + ", ".join(c if c in kept else f"NULL AS {c}" for c in LEVELS["month"])
    + f", SUM(net) AS revenue, COUNT(*) AS lines, COUNT(DISTINCT customer_id) AS customers FROM ({_LINES}) t"
    + (f" GROUP BY {', '.join(kept)}" if kept else "")
    for level, kept in LEVELS.items()
)

COHORT_RETENTION_SQL = f"""
WITH t AS (SELECT *, MIN(month) OVER (PARTITION BY customer_id) AS cohort_month FROM ({_LINES}) l
           WHERE month IS NOT NULL AND customer_id IS NOT NULL),
     s AS (SELECT cohort_month, COUNT(DISTINCT customer_id) AS size FROM t GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       COUNT(DISTINCT customer_id) AS customers, COUNT(DISTINCT customer_id) / ANY_VALUE(size) AS retention_rate, SUM(net) AS revenue
FROM t JOIN s USING (cohort_month) GROUP BY 1, 2"""
