"""Words of a text as native column expressions.

A word is a run of characters other than the six ASCII white-space characters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\x0b\f\r"
WORD_GAP = r"[\x20\x09-\x0D]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` mentions it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for NULL, empty and blank texts."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(ASCII_SPACE))
    return F.filter(F.split(bare, WORD_GAP), lambda w: w != "")


def word_count(text: Column) -> Column:
    """The number of words of ``text``; 0 for NULL."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(ASCII_SPACE))
    return F.when(bare == "", 0).otherwise(F.size(F.split(bare, WORD_GAP))).cast("long")
