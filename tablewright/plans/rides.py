"""Cab rides: loyal customers and their discounts, longest trips and top-earning drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import having, mark_members, top_groups, top_rows
from tablewright.sources import read_export

LOYAL_DISCOUNT = 0.10
STANDARD_DISCOUNT = 0.07

RIDE_EXPORT = {
    "RideId": "string",
    "CustomerID": "string",
    "DriverID": "string",
    "source": "string",
    "destination": "string",
    "distance": "double",
    "earnings": "double",
}


def load_rides_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rides from CSV."""
    return read_export(spark, path, RIDE_EXPORT)


def find_loyal_customers(df: DataFrame, n: int) -> DataFrame:
    """``CustomerID`` of customers with at least ``n`` rides (a NULL id is never loyal)."""
    counted = having(df.filter(F.col("CustomerID").isNotNull()), ["CustomerID"], F.count(F.lit(1)), "rides", F.col("rides") >= n)
    return counted.select("CustomerID")


def apply_discounts(df: DataFrame, loyal_customers: DataFrame) -> DataFrame:
    """``Is_loyal`` (true or false) and ``discount``; fares are unchanged and rides never duplicate."""
    marked = mark_members(df, loyal_customers, "CustomerID", "Is_loyal")
    discount = F.when(F.col("Is_loyal"), F.lit(LOYAL_DISCOUNT)).otherwise(F.lit(STANDARD_DISCOUNT))
    return marked.withColumn("discount", discount).select(*df.columns, "Is_loyal", "discount")


def top_three_longest_trips(df: DataFrame) -> DataFrame:
    """The three longest rides, ties to the smaller ``RideId``."""
    return top_rows(df, "distance", 3, ["RideId"]).select("RideId", "source", "destination", "distance")


def get_top_earners(df: DataFrame) -> DataFrame:
    """The three drivers with the largest total earnings, ties to the smaller ``DriverID``."""
    return top_groups(df, ["DriverID"], F.sum("earnings"), "total_earnings", 3)


def loyal_discounts(df: DataFrame, min_rides: int = 12) -> DataFrame:
    """Every ride with its loyalty flag and discount rate."""
    return apply_discounts(df, find_loyal_customers(df, min_rides))
