"""Small helper shared by the expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    """Return ``c`` as a Column, resolving a string as a column name."""
    return F.col(c) if isinstance(c, str) else c
