"""Retail order lines: conformed lines, revenue, spend rankings, returns and delivery timing.

Input: one row per order line (``txn_lines``), text dates, possibly dirty.  Every measure counts
every row, including re-sent and repeated lines; nothing is deduplicated implicitly.

Scale notes.  Every summary is one ``groupBy`` with a partial aggregate before the shuffle, so the
customer holding a tenth of all lines costs one partial row per task.  Top-n reports are planned as
``TakeOrderedAndProject``.  The regional rank uses the value-range rank of
``tablewright.operators.rank`` because five regions would otherwise mean five window tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from tablewright.functions import days_between, exact_total, month_start_date, parse_date
from tablewright.operators import (
    best_group,
    count_where,
    distinct_values,
    mean_by,
    rank_by,
    summarize,
    top_groups,
    trend,
)
from tablewright.plans._sql import sql_date
from tablewright.operators.results import first_tuple, first_value
from tablewright.sources import output_location, source_tag, read_csv, read_table, write_table

TABLE = "txn_lines"

# The declared 13-column layout of the retail export, in file order.
TXN_SCHEMA = StructType(
    [
        StructField("txn_id", StringType()),
        StructField("order_date", StringType()),
        StructField("customer_id", StringType()),
        StructField("region", StringType()),
        StructField("channel", StringType()),
        StructField("category", StringType()),
        StructField("product_id", StringType()),
        StructField("quantity", IntegerType()),
        StructField("unit_price", DoubleType()),
        StructField("discount_rate", DoubleType()),
        StructField("returned", StringType()),
        StructField("ship_date", StringType()),
        StructField("delivery_date", StringType()),
    ]
)
DATE_COLUMNS = ("order_date", "ship_date", "delivery_date")
ON_TIME_MAX_DAYS = 5


# --------------------------------------------------------------------------- loading and typing


def load_data(spark: SparkSession, path: str, schema: StructType = TXN_SCHEMA) -> DataFrame:
    """Headered CSV export of order lines, bound by position to the declared schema."""
    return read_csv(spark, path, schema)


def read_lines_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Parquet order-line table, read with the declared schema."""
    return spark.read.schema(TXN_SCHEMA).parquet(f"{source_dir}/{TABLE}.parquet")


def parse_dates(df: DataFrame) -> DataFrame:
    """Order, ship and delivery dates from exact ``yyyy-MM-dd`` text; anything else is NULL."""
    present = [c for c in DATE_COLUMNS if c in df.columns]
    return df.withColumns({c: parse_date(c) for c in present})


def add_gross_amount(df: DataFrame) -> DataFrame:
    """``gross_amount = quantity * unit_price``."""
    return df.withColumn("gross_amount", F.col("quantity") * F.col("unit_price"))


def add_net_amount(df: DataFrame) -> DataFrame:
    """``net_amount = gross_amount * (1 - discount_rate)``; gross is derived only when missing."""
    if "gross_amount" not in df.columns:
        df = add_gross_amount(df)
    return df.withColumn("net_amount", F.col("gross_amount") * (F.lit(1) - F.col("discount_rate")))


def add_delivery_days(df: DataFrame) -> DataFrame:
    """Signed whole days from ship to delivery."""
    return df.withColumn("delivery_days", days_between("delivery_date", "ship_date"))


def flag_on_time_delivery(df: DataFrame, max_days: int = ON_TIME_MAX_DAYS) -> DataFrame:
    """``is_on_time = delivery_days <= max_days``; unknown timing stays NULL."""
    if "delivery_days" not in df.columns:
        df = add_delivery_days(df)
    return df.withColumn("is_on_time", F.col("delivery_days") <= F.lit(max_days))


def conform_lines(df: DataFrame, max_days: int = ON_TIME_MAX_DAYS) -> DataFrame:
    """Typed dates plus gross, net, delivery days and the on-time flag, in one projection chain."""
    return flag_on_time_delivery(add_delivery_days(add_net_amount(add_gross_amount(parse_dates(df)))), max_days)


def _net(df: DataFrame) -> DataFrame:
    return add_net_amount(parse_dates(df))


# --------------------------------------------------------------------------- filters


def filter_returned_orders(df: DataFrame) -> DataFrame:
    """Lines whose ``returned`` is exactly ``Y``."""
    return df.filter(F.col("returned") == "Y")


def filter_by_region(df: DataFrame, region: str) -> DataFrame:
    """Lines of exactly one region (case- and space-sensitive)."""
    return df.filter(F.col("region") == region)


def high_value_orders(df: DataFrame, threshold: float) -> DataFrame:
    """Lines with gross and net amounts whose net amount is strictly above ``threshold``."""
    return add_net_amount(df).filter(F.col("net_amount") > F.lit(threshold))


def orders_in_date_range(df: DataFrame, start: str | _dt.date, end: str | _dt.date) -> DataFrame:
    """Lines whose order date lies in ``[start, end]``; typed literals keep the bound foldable."""
    lo, hi = (_dt.date.fromisoformat(str(v)) for v in (start, end))
    return df.filter(F.col("order_date").between(F.lit(lo), F.lit(hi)))


# --------------------------------------------------------------------------- summaries


def top_n_customers_by_spend(df: DataFrame, n: int) -> DataFrame:
    """The ``n`` customers with the largest total net spend; returned lines count too."""
    return top_groups(_net(df), ["customer_id"], F.sum("net_amount"), "total_spend", n)


def revenue_by_category(df: DataFrame) -> DataFrame:
    """Net revenue per category."""
    return summarize(_net(df), ["category"], {"total_revenue": F.sum("net_amount")})


def top_category_by_revenue(df: DataFrame) -> DataFrame:
    """The category with the most net revenue, as one row (no row on empty input)."""
    return best_group(_net(df), ["category"], F.sum("net_amount"), "total_revenue")


def avg_discount_by_channel(df: DataFrame) -> DataFrame:
    """Unweighted mean discount rate per channel."""
    return mean_by(df, ["channel"], "discount_rate", "avg_discount")


def daily_revenue_trend(df: DataFrame) -> DataFrame:
    """Net revenue per order date, ascending, the NULL date first."""
    return trend(_net(df), "order_date", "net_amount", "daily_revenue")


def count_late_deliveries(df: DataFrame, max_days: int = ON_TIME_MAX_DAYS) -> DataFrame:
    """One row: lines delivered more than ``max_days`` after shipping (unknown timing is not late)."""
    lines = add_delivery_days(parse_dates(df))
    return count_where(lines, "late_count", F.col("delivery_days") > F.lit(max_days))


def return_rate_by_category(df: DataFrame) -> DataFrame:
    """Per category: lines, returned lines (``returned`` exactly ``Y``) and their share."""
    counted = summarize(
        df,
        ["category"],
        {"total_cnt": F.count(F.lit(1)), "returned_cnt": F.count_if(F.col("returned") == "Y")},
    )
    return counted.withColumn(
        "return_rate", F.try_divide(F.col("returned_cnt").cast("double"), F.col("total_cnt").cast("double"))
    )


def best_selling_product(df: DataFrame) -> DataFrame:
    """The product with the largest total quantity (ties to the smaller id), as one row."""
    return best_group(df, ["product_id"], F.sum(F.col("quantity").cast("long")), "total_qty")


def list_channels(df: DataFrame) -> DataFrame:
    """Sorted distinct channels, NULL first."""
    return distinct_values(df, "channel")


def customer_rank_by_region(df: DataFrame) -> DataFrame:
    """Total net spend per region and customer, ranked within the region (1, 1, 3; NULL last)."""
    totals = summarize(_net(df), ["region", "customer_id"], {"total_spend": exact_total("net_amount")})
    return rank_by(totals, ["region"], "total_spend", "spend_rank")


def monthly_category_revenue(df: DataFrame) -> DataFrame:
    """Net revenue and line count per category and order month (first day of the month)."""
    lines = _net(df).withColumn("month", month_start_date("order_date"))
    return summarize(lines, ["category", "month"], {"revenue": F.sum("net_amount"), "lines": F.count(F.lit(1))})


# --------------------------------------------------------------------------- jobs over a table folder

CONFORMED_COLUMNS = [f.name for f in TXN_SCHEMA.fields] + [
    "gross_amount",
    "net_amount",
    "delivery_days",
    "is_on_time",
]


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, TABLE)


def conform_lines_job(spark: SparkSession, source_dir: str, output_path: str | None = None) -> DataFrame:
    """Read the declared 13-column table, conform it, write it (replacing a previous run), read it back."""
    path = output_location(spark, f"commerce_conform_lines-{source_tag(source_dir)}", output_path)
    write_table(conform_lines(read_lines_table(spark, source_dir)).select(*CONFORMED_COLUMNS), path)
    return spark.read.parquet(path)


def top_customers_by_spend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 5 customers by net spend."""
    return top_n_customers_by_spend(_lines(spark, source_dir), 5)


def revenue_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue per category."""
    return revenue_by_category(_lines(spark, source_dir))


def top_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category with the most net revenue."""
    return top_category_by_revenue(_lines(spark, source_dir))


def avg_discount_by_channel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean discount rate per channel."""
    return avg_discount_by_channel(_lines(spark, source_dir))


def daily_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily net revenue."""
    return daily_revenue_trend(_lines(spark, source_dir))


def high_value_lines_job(spark: SparkSession, source_dir: str, threshold: float = 5000.0) -> DataFrame:
    """Conformed lines with net amount above ``threshold``."""
    cols = [f.name for f in TXN_SCHEMA.fields] + ["gross_amount", "net_amount"]
    return high_value_orders(parse_dates(_lines(spark, source_dir)), threshold).select(*cols)


def late_delivery_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines delivered more than five days after shipping."""
    return count_late_deliveries(_lines(spark, source_dir))


def return_rate_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returned share per category."""
    return return_rate_by_category(_lines(spark, source_dir))


def best_selling_product_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product with the largest quantity sold."""
    return best_selling_product(_lines(spark, source_dir))


def channels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted distinct channels."""
    return list_channels(_lines(spark, source_dir))


def _conformed_no_flag(df: DataFrame) -> DataFrame:
    return add_delivery_days(add_net_amount(parse_dates(df))).select(*CONFORMED_COLUMNS[:-1])


def lines_in_date_range_job(
    spark: SparkSession, source_dir: str, start: str = "2025-01-01", end: str = "2025-01-31"
) -> DataFrame:
    """Conformed lines ordered within ``[start, end]``."""
    return orders_in_date_range(_conformed_no_flag(_lines(spark, source_dir)), start, end)


def returned_in_region_job(spark: SparkSession, source_dir: str, region: str = "South") -> DataFrame:
    """Returned conformed lines of one region."""
    lines = _lines(spark, source_dir)
    return _conformed_no_flag(filter_by_region(filter_returned_orders(lines), region))


def customer_rank_by_region_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers ranked by net spend within each region."""
    return customer_rank_by_region(_lines(spark, source_dir))


def monthly_category_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue per category and month."""
    return monthly_category_revenue(_lines(spark, source_dir))


def delivery_performance(df: DataFrame, max_days: int = ON_TIME_MAX_DAYS) -> DataFrame:
    """Per region and order month: lines, delivered and on-time lines, on-time share, mean days."""
    timed = flag_on_time_delivery(add_delivery_days(parse_dates(df)), max_days)
    return timed.groupBy("region", month_start_date("order_date").alias("month")).agg(
        F.count("*").alias("lines"),
        F.count("delivery_days").alias("delivered_lines"),
        F.count_if("is_on_time").alias("on_time_lines"),
        F.try_divide(F.count_if("is_on_time"), F.count("delivery_days")).alias("on_time_rate"),
        F.avg("delivery_days").alias("avg_delivery_days"),
    )


def delivery_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well each region's orders of a month were delivered."""
    return delivery_performance(read_lines_table(spark, source_dir))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_NET = "quantity * unit_price * (1 - discount_rate)"
_CONFORMED = f"""
    SELECT txn_id, {sql_date('order_date')} AS order_date, customer_id, region, channel, category,
           product_id, quantity, unit_price, discount_rate, returned,
           {sql_date('ship_date')} AS ship_date, {sql_date('delivery_date')} AS delivery_date,
           quantity * unit_price AS gross_amount, {_NET} AS net_amount,
           CAST({sql_date('delivery_date')} - {sql_date('ship_date')} AS INTEGER) AS delivery_days
    FROM txn_lines"""

CONFORMED_LINES_SQL = f"SELECT *, delivery_days <= 5 AS is_on_time FROM ({_CONFORMED}) c"

TOP_CUSTOMERS_BY_SPEND_SQL = f"""
SELECT customer_id, SUM({_NET}) AS total_spend FROM txn_lines GROUP BY customer_id
ORDER BY total_spend DESC NULLS LAST, customer_id ASC NULLS FIRST LIMIT 5"""

REVENUE_BY_CATEGORY_SQL = f"SELECT category, SUM({_NET}) AS total_revenue FROM txn_lines GROUP BY category"

TOP_CATEGORY_SQL = f"""
SELECT category, SUM({_NET}) AS total_revenue FROM txn_lines GROUP BY category
ORDER BY total_revenue DESC NULLS LAST, category ASC NULLS FIRST LIMIT 1"""

AVG_DISCOUNT_BY_CHANNEL_SQL = "SELECT channel, AVG(discount_rate) AS avg_discount FROM txn_lines GROUP BY channel"

DAILY_REVENUE_SQL = f"""
SELECT {sql_date('order_date')} AS order_date, SUM({_NET}) AS daily_revenue FROM txn_lines
GROUP BY 1 ORDER BY 1 ASC NULLS FIRST"""

HIGH_VALUE_LINES_SQL = f"""
SELECT * EXCLUDE (delivery_days) FROM ({_CONFORMED}) c WHERE net_amount > 5000"""

LATE_DELIVERY_COUNT_SQL = f"SELECT CAST(COUNT(*) FILTER (WHERE delivery_days > 5) AS BIGINT) AS late_count FROM ({_CONFORMED}) c"

RETURN_RATE_BY_CATEGORY_SQL = """
SELECT category, CAST(COUNT(*) AS BIGINT) AS total_cnt,
       CAST(COUNT(*) FILTER (WHERE returned = 'Y') AS BIGINT) AS returned_cnt,
       COUNT(*) FILTER (WHERE returned = 'Y') / COUNT(*) AS return_rate
FROM txn_lines GROUP BY category"""

BEST_SELLING_PRODUCT_SQL = """
SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS total_qty FROM txn_lines GROUP BY product_id
ORDER BY total_qty DESC NULLS LAST, product_id ASC NULLS FIRST LIMIT 1"""

CHANNELS_SQL = "SELECT DISTINCT channel FROM txn_lines ORDER BY channel ASC NULLS FIRST"

LINES_IN_DATE_RANGE_SQL = f"""
SELECT * FROM ({_CONFORMED}) c WHERE order_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'"""

RETURNED_IN_REGION_SQL = f"SELECT * FROM ({_CONFORMED}) c WHERE returned = 'Y' AND region = 'South'"

CUSTOMER_RANK_BY_REGION_SQL = f"""
SELECT region, customer_id, total_spend,
       CAST(RANK() OVER (PARTITION BY region ORDER BY total_spend DESC NULLS LAST) AS INTEGER) AS spend_rank
FROM (SELECT region, customer_id, CAST(SUM(CAST({_NET} AS DECIMAL(28, 6))) AS DOUBLE) AS total_spend
      FROM txn_lines GROUP BY region, customer_id) t"""

MONTHLY_CATEGORY_REVENUE_SQL = f"""
SELECT category, CAST(date_trunc('month', {sql_date('order_date')}) AS DATE) AS month,
       SUM({_NET}) AS revenue, CAST(COUNT(*) AS BIGINT) AS lines
FROM txn_lines GROUP BY 1, 2"""

CSV_LOAD_SQL = "SELECT * FROM txn_lines"


# --------------------------------------------------------------------------- Python-value accessors


def top_category_name(df: DataFrame) -> str | None:
    """Name of the category with the most net revenue (``None`` on empty input)."""
    return first_value(top_category_by_revenue(df), "category")


def best_selling_product_value(df: DataFrame) -> tuple | None:
    """``(product_id, total_qty)`` of the best-selling product (``None`` on empty input)."""
    return first_tuple(best_selling_product(df), ["product_id", "total_qty"])



def late_delivery_count(df: DataFrame, max_days: int = ON_TIME_MAX_DAYS) -> int:
    """Number of lines delivered more than ``max_days`` after shipping."""
    return first_value(count_late_deliveries(df, max_days), "late_count", 0)

DELIVERY_PERFORMANCE_SQL = f"""
SELECT region, CAST(date_trunc('month', o) AS DATE) AS month, COUNT(*) AS lines, COUNT(days) AS delivered_lines,
       COUNT(*) FILTER (WHERE days <= 5) AS on_time_lines,
       COUNT(*) FILTER (WHERE days <= 5) / NULLIF(COUNT(days), 0) AS on_time_rate, AVG(days) AS avg_delivery_days
FROM (SELECT region, {sql_date('order_date')} AS o,
             date_diff('day', {sql_date('ship_date')}, {sql_date('delivery_date')}) AS days FROM txn_lines) t
GROUP BY ALL"""
