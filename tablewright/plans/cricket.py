"""Cricket player statistics: rosters, filters given as SQL text and per-country and per-role totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import rounded_mean_of_integers
from tablewright.operators import count_where, having
from tablewright.operators.results import first_value
from tablewright.sources import read_table

PLAYER_COLUMNS = ["player_name", "country", "role", "age", "runs", "wickets"]


def player_count(df: DataFrame) -> DataFrame:
    """One row: the number of players."""
    return count_where(df, "player_count")


def roster(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Players sorted, for example by country ascending then age descending."""
    return df.orderBy(*order)


def find_players(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Players matching a predicate, given as SQL text such as ``country = 'India' and runs < 1000``."""
    return df.filter(predicate)


def players_by_country(df: DataFrame) -> DataFrame:
    """Players per country."""
    return df.groupBy("country").count()


def runs_by_country(df: DataFrame, countries: Sequence[str] | None = None, floor: int | None = None) -> DataFrame:
    """``Total_runs`` per listed country (all when ``countries`` is None), optionally above ``floor``."""
    src = df if countries is None else df.filter(F.col("country").isin(*countries))
    keep = F.lit(True) if floor is None else F.col("Total_runs") > F.lit(floor)
    return having(src, ["country"], F.sum("runs"), "Total_runs", keep)


def avg_runs_by_country(df: DataFrame) -> DataFrame:
    """Mean runs per country to one decimal."""
    return df.groupBy("country").agg(rounded_mean_of_integers(F.sum("runs"), F.count("runs"), 1).alias("avg_runs"))


def role_summary(df: DataFrame) -> DataFrame:
    """Per role: mean age to 2 decimals (exact half-up), total runs, most wickets, players."""
    return df.groupBy("role").agg(
        rounded_mean_of_integers(F.sum("age"), F.count("age"), 2).alias("Avg_age"),
        F.sum("runs").alias("Total_runs"),
        F.max("wickets").alias("MaxWickets"),
        F.count(F.lit(1)).alias("totalplayers"),
    )


def player_count_value(df: DataFrame) -> int:
    """Number of players, as an int."""
    return first_value(player_count(df), "player_count", 0)


def player_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The number of players on file."""
    return player_count(read_table(spark, source_dir, "players"))


def roster_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All players by country, the oldest first, then by name and id."""
    order = [F.asc_nulls_first("country"), F.desc_nulls_last("age"), F.asc_nulls_first("player_name"), F.asc("player_id")]
    return roster(read_table(spark, source_dir, "players", ["player_id", "player_name", "country", "age"]), order)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

PLAYER_COUNT_SQL = "SELECT COUNT(*) AS player_count FROM players"
ROSTER_SQL = """
SELECT player_id, player_name, country, age FROM players
ORDER BY country NULLS FIRST, age DESC NULLS LAST, player_name NULLS FIRST, player_id"""
