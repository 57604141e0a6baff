"""Deterministic top-k.

``orderBy(...).limit(n)`` is planned as ``TakeOrderedAndProject``: each task keeps its own n best
rows and only those reach the final merge, so no full sort and no shuffle of the table happens.
Every ordering ends with the key ascending, so ties never depend on task timing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _asc(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def top_rows(df: DataFrame, measure: str, n: int, tiebreak: Sequence[str]) -> DataFrame:
    """The ``n`` rows with the largest ``measure`` (NULL last); ties go to the smaller tiebreak."""
    return df.orderBy(F.col(measure).desc_nulls_last(), *_asc(tiebreak)).limit(n)


def top_groups(df: DataFrame, keys: Sequence[str], aggregate: Column, name: str, n: int) -> DataFrame:
    """Aggregate per ``keys`` into ``name`` and keep the ``n`` largest groups (ties to smaller keys)."""
    grouped = df.groupBy(*keys).agg(aggregate.alias(name))
    return top_rows(grouped, name, n, keys)


def best_group(df: DataFrame, keys: Sequence[str], aggregate: Column, name: str) -> DataFrame:
    """The single largest group: arg-max with a total, deterministic tie-break.  Empty input gives no row."""
    return top_groups(df, keys, aggregate, name, 1)
