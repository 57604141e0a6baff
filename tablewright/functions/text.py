"""Text and rule expressions: trimming, labels, defaults and first-match bands."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions._cols import ColumnOrName, col


def trim_spaces(c: ColumnOrName) -> Column:
    """Strip leading and trailing U+0020 spaces; tabs and other white space stay."""
    return F.trim(col(c))


def label(sep: str, *cols: ColumnOrName) -> Column:
    """Join strings with ``sep``, skipping NULL parts; all NULL gives the empty string."""
    return F.concat_ws(sep, *[col(c) for c in cols])


def default(c: ColumnOrName, fallback: Any) -> Column:
    """First non-null of the column and a constant or expression."""
    fb = fallback if isinstance(fallback, Column) else F.lit(fallback)
    return F.coalesce(col(c), fb)


def band(rules: Sequence[tuple[Column, Any]], otherwise: Any) -> Column:
    """First matching rule wins; a NULL condition is not met and falls through.

    ``rules`` is a sequence of ``(condition, value)`` pairs, checked in order.
    """
    if not rules:
        return F.lit(otherwise)
    cond, value = rules[0]
    expr = F.when(cond, value)
    for cond, value in rules[1:]:
        expr = expr.when(cond, value)
    return expr.otherwise(otherwise)
