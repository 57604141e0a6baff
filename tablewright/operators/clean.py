"""Cleaning operators: typing, required columns, defaults and pattern filters."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import trim_spaces


def conform(df: DataFrame, converters: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """Convert named columns in place with one ``withColumns`` (a single projection).

    ``converters`` maps a column name to a function of that column, for example
    ``{"order_date": parse_date}``.  Columns that are not named keep their value and position.
    """
    return df.withColumns({name: fn(F.col(name)) for name, fn in converters.items()})


def require(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with NULL (or NaN) in any listed column."""
    return df.dropna(how="any", subset=list(cols))


def fill(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Replace NULL per column; empty strings stay as they are."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def keep_matching(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Trim ``column`` of spaces in place, then keep non-blank values that match ``pattern``."""
    trimmed = df.withColumn(column, trim_spaces(column))
    c = F.col(column)
    return trimmed.filter(c.isNotNull() & (c != "") & c.rlike(pattern))
