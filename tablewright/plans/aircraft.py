"""Aircraft maintenance: cost per aircraft ranked within its model, and aircraft never maintained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tablewright.functions import parse_date
from tablewright.operators import rank_by, without_match
from tablewright.sources import declared, read_export

MAINTENANCE_SCHEMA = StructType(
    [
        StructField("maintenance_id", StringType()),
        StructField("aircraft_id", StringType()),
        StructField("maintenance_date", StringType()),
        StructField("maintenance_cost", DoubleType()),
        StructField("maintenance_status", StringType()),
    ]
)

MAINTENANCE_EXPORT = declared(MAINTENANCE_SCHEMA, maintenance_date=parse_date)


def load_maintenance_data(spark: SparkSession, path: str) -> DataFrame:
    """CSV maintenance records with ``maintenance_date`` parsed."""
    return read_export(spark, path, MAINTENANCE_EXPORT)


def join_aircraft_with_maintenance(aircraft_df: DataFrame, maintenance_df: DataFrame) -> DataFrame:
    """Maintenance rows of known aircraft."""
    return aircraft_df.join(maintenance_df, "aircraft_id", "inner")


def aircraft_without_maintenance(aircraft_df: DataFrame, maintenance_df: DataFrame) -> DataFrame:
    """Aircraft with no maintenance row."""
    return without_match(aircraft_df, maintenance_df, "aircraft_id")


def rank_aircraft_by_maintenance_cost(df: DataFrame) -> DataFrame:
    """Total cost per model and aircraft, ranked within the model (1, 1, 3); no status filter."""
    totals = df.groupBy("aircraft_model", "aircraft_id").agg(F.sum("maintenance_cost").alias("total_maintenance_cost"))
    return rank_by(totals, ["aircraft_model"], "total_maintenance_cost", "maintenance_rank")


def cost_rank(aircraft_df: DataFrame, maintenance_df: DataFrame) -> DataFrame:
    """Same as ranking the joined rows, with maintenance summed per aircraft before the join."""
    per_aircraft = maintenance_df.groupBy("aircraft_id").agg(F.sum("maintenance_cost").alias("maintenance_cost"))
    return rank_aircraft_by_maintenance_cost(join_aircraft_with_maintenance(aircraft_df, per_aircraft))
