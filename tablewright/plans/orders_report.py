"""Customer orders report: sales per category and city, order lines per brand and month.

The two "sales" measures named after cities and payment modes count order lines, as the report
defines them; ``total_sales`` next to them is the summed amount.  Repeated order ids all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tablewright.functions import calendar_parts, parse_date
from tablewright.operators import count_by, summarize
from tablewright.sources import read_csv

ORDER_DATE_FORMAT = "MM/dd/yyyy"
ORDERS_SCHEMA = StructType(
    [
        StructField("order_id", IntegerType()),
        StructField("order_date", StringType()),
        StructField("customer_id", StringType()),
        StructField("customer_name", StringType()),
        StructField("product_category", StringType()),
        StructField("product_name", StringType()),
        StructField("brand", StringType()),
        StructField("unit_price", IntegerType()),
        StructField("quantity", IntegerType()),
        StructField("payment_mode", StringType()),
        StructField("city", StringType()),
    ]
)
DETAIL_COLUMNS = [
    "order_id",
    "order_date",
    "customer_name",
    "product_category",
    "product_name",
    "brand",
    "price",
    "quantity",
    "total_amount",
    "payment_mode",
    "city",
]


def load(spark: SparkSession, path: str) -> DataFrame:
    """The declared 11-column CSV export."""
    return read_csv(spark, path, ORDERS_SCHEMA)


def add_total_amount(df: DataFrame) -> DataFrame:
    """``total_amount = unit_price * quantity``, widened to long so it cannot overflow; kept if present."""
    if "total_amount" in df.columns:
        return df
    return df.withColumn("total_amount", F.col("unit_price").cast("long") * F.col("quantity").cast("long"))


def prepare(df: DataFrame) -> DataFrame:
    """Parse ``MM/dd/yyyy`` dates, add the amount, rename ``unit_price`` to ``price``, add calendar parts."""
    typed = add_total_amount(df).withColumn("order_date", parse_date("order_date", ORDER_DATE_FORMAT))
    return typed.withColumnRenamed("unit_price", "price").withColumns(calendar_parts("order_date", "order"))


def category_sales(df: DataFrame) -> DataFrame:
    """Summed amount per product category, largest first."""
    sums = summarize(add_total_amount(df), ["product_category"], {"total_sales": F.sum("total_amount")})
    return sums.orderBy(F.col("total_sales").desc_nulls_last(), F.col("product_category").asc_nulls_first())


def brand_orders(df: DataFrame) -> DataFrame:
    """Order lines per brand; a repeated order id counts every time."""
    return count_by(df, ["brand"], "order_count", "order_id")


def city_sales(df: DataFrame) -> DataFrame:
    """Per city: ``city_sales`` (a count of amounts) and ``total_sales``, by count descending."""
    sums = summarize(
        add_total_amount(df), ["city"], {"city_sales": F.count("total_amount"), "total_sales": F.sum("total_amount")}
    )
    return sums.orderBy(F.col("city_sales").desc(), F.col("city").asc_nulls_first())


def payment_sales(df: DataFrame) -> DataFrame:
    """Per payment mode: ``payment_sales`` (a count of amounts) and ``total_sales``."""
    return summarize(
        add_total_amount(df), ["payment_mode"], {"payment_sales": F.count("total_amount"), "total_sales": F.sum("total_amount")}
    )


def monthly_orders(df: DataFrame) -> DataFrame:
    """Order lines per month number of the ``MM/dd/yyyy`` order date, years merged."""
    months = df.withColumn("order_month", F.month(parse_date("order_date", ORDER_DATE_FORMAT)))
    return count_by(months, ["order_month"], "total_orders", "order_id")


def detail(df: DataFrame) -> DataFrame:
    """The report's detail columns, from prepared lines."""
    return df.select(*DETAIL_COLUMNS)
