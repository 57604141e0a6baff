"""Store order dates: parsed dates, calendar parts, display dates and order age."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from tablewright.functions import age_days, format_date, parse_date
from tablewright.sources import declared, read_export

RETAIL_SCHEMA = StructType(
    [
        StructField("order_id", IntegerType()),
        StructField("order_date", StringType()),
        StructField("customer_id", StringType()),
        StructField("customer_name", StringType()),
        StructField("product", StringType()),
        StructField("category", StringType()),
        StructField("quantity", IntegerType()),
        StructField("unit_price", DoubleType()),
        StructField("payment_method", StringType()),
        StructField("store_city", StringType()),
        StructField("status", StringType()),
        StructField("discount", IntegerType()),
    ]
)
ORDER_EXPORT = declared(RETAIL_SCHEMA, order_date=parse_date)
DISPLAY_FORMAT = "dd-MMM-yyyy"


def load(spark: SparkSession, path: str) -> DataFrame:
    """The declared 12-column CSV with ``order_date`` parsed from ``yyyy-MM-dd``."""
    return read_export(spark, path, ORDER_EXPORT)


def parse_order_date(df: DataFrame) -> DataFrame:
    """``order_date`` from exact ``yyyy-MM-dd`` text."""
    return df.withColumn("order_date", parse_date("order_date"))


def add_calendar(df: DataFrame, current_year: int | None = None) -> DataFrame:
    """``order_year``, ``order_month`` and, when given, a constant ``current_year``."""
    out = df.withColumns({"order_year": F.year("order_date"), "order_month": F.month("order_date")})
    return out if current_year is None else out.withColumn("current_year", F.lit(current_year))


def add_formatted_date(df: DataFrame) -> DataFrame:
    """``formatted_date`` such as ``05-Jan-2025``."""
    return df.withColumn("formatted_date", format_date("order_date", DISPLAY_FORMAT))


def add_order_age(df: DataFrame, as_of: str | _dt.date | None = None) -> DataFrame:
    """``days_since_order`` up to ``as_of`` (today when omitted)."""
    return df.withColumn("days_since_order", age_days("order_date", as_of))


def order_calendar(df: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    """Parsed orders with year, month, display date and age."""
    typed = add_order_age(add_formatted_date(add_calendar(parse_order_date(df))), as_of)
    return typed.select("order_id", "order_date", "order_year", "order_month", "formatted_date", "days_since_order")
