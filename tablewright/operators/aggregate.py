"""Grouped and global summaries.

All of these are single ``groupBy().agg()`` calls, so Spark runs a partial aggregate before the
shuffle: a key holding a third of the rows costs one partial row per task, not one task.  NULL
inputs are skipped by every aggregate and a NULL key forms its own group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    where: Column | None = None,
) -> DataFrame:
    """Several named aggregates in one pass, after an optional row filter."""
    src = df.filter(where) if where is not None else df
    aggs = [expr.alias(name) for name, expr in measures.items()]
    return src.groupBy(*keys).agg(*aggs) if keys else src.agg(*aggs)


def total_by(df: DataFrame, keys: Sequence[str], column: str, name: str) -> DataFrame:
    """Grouped sum."""
    return summarize(df, keys, {name: F.sum(column)})


def mean_by(df: DataFrame, keys: Sequence[str], column: str, name: str) -> DataFrame:
    """Grouped arithmetic mean of the non-null values."""
    return summarize(df, keys, {name: F.avg(column)})


def count_by(df: DataFrame, keys: Sequence[str], name: str, column: str | None = None) -> DataFrame:
    """Rows per group, or non-null values of ``column``."""
    return summarize(df, keys, {name: F.count(F.lit(1)) if column is None else F.count(column)})


def distinct_count_by(df: DataFrame, keys: Sequence[str], column: str, name: str) -> DataFrame:
    """Exact distinct count of non-null ``column`` values per group."""
    return summarize(df, keys, {name: F.count_distinct(column)})


def approx_distinct_count_by(
    df: DataFrame, keys: Sequence[str], column: str, name: str, rsd: float = 0.02
) -> DataFrame:
    """HyperLogLog++ estimate of the distinct count; constant memory per group."""
    return summarize(df, keys, {name: F.approx_count_distinct(column, rsd)})


def stats(df: DataFrame, column: str, names: Mapping[str, str] | None = None) -> DataFrame:
    """Global minimum, maximum, mean and non-null count; always exactly one row."""
    n = {"min": "min", "max": "max", "avg": "avg", "count": "count", **(names or {})}
    c = F.col(column)
    return df.agg(
        F.min(c).alias(n["min"]),
        F.max(c).alias(n["max"]),
        F.avg(c).alias(n["avg"]),
        F.count(c).alias(n["count"]),
    )


def rate_by(df: DataFrame, keys: Sequence[str], num: Column, den: Column, name: str) -> DataFrame:
    """Ratio of two aggregates per group; NULL for a zero denominator."""
    return df.groupBy(*keys).agg(F.try_divide(num, den).alias(name))


def having(df: DataFrame, keys: Sequence[str], aggregate: Column, name: str, predicate: Column) -> DataFrame:
    """Aggregate per ``keys`` into ``name``, then keep the groups that satisfy ``predicate``."""
    return df.groupBy(*keys).agg(aggregate.alias(name)).filter(predicate)


def distinct_values(df: DataFrame, column: str, where: Column | None = None) -> DataFrame:
    """Sorted distinct values of ``column``, NULL first, compared byte for byte."""
    src = df.filter(where) if where is not None else df
    return src.select(column).distinct().orderBy(F.col(column).asc_nulls_first())


def count_where(df: DataFrame, name: str, predicate: Column | None = None) -> DataFrame:
    """One row: the number of rows, optionally only those meeting ``predicate`` (0 when none)."""
    if predicate is None:
        return df.agg(F.count(F.lit(1)).alias(name))
    return df.agg(F.count_if(F.coalesce(predicate, F.lit(False))).alias(name))


def trend(df: DataFrame, bucket: str, column: str, name: str, keys: Sequence[str] = ()) -> DataFrame:
    """Sum per period (and optional keys), ascending by period; empty periods are absent."""
    keys = list(keys)
    return df.groupBy(*keys, bucket).agg(F.sum(column).alias(name)).orderBy(
        *[F.col(k).asc_nulls_first() for k in keys], F.col(bucket).asc_nulls_first()
    )
