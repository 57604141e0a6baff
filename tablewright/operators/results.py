"""Accessors from a small result DataFrame to a Python value.

These are the only functions in the library that collect rows to the driver.  Each one works on
a result of one row.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame


def first_value(df: DataFrame, column: str, empty: Any = None) -> Any:
    """The value of ``column`` in the first row, or ``empty`` when there is no row."""
    rows = df.select(column).take(1)
    return rows[0][0] if rows else empty


def first_tuple(df: DataFrame, columns: Sequence[str], empty: Any = None) -> Any:
    """The first row as a tuple of ``columns``, or ``empty`` when there is no row."""
    rows = df.select(*columns).take(1)
    return tuple(rows[0]) if rows else empty


def first_dict(df: DataFrame) -> dict[str, Any] | None:
    """The first row as a dict, or ``None`` when there is no row."""
    rows = df.take(1)
    return rows[0].asDict() if rows else None
