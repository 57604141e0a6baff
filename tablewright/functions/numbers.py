"""Numeric expressions: text-to-number conversion, guarded ratios and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions._cols import ColumnOrName, col

# Numeric text accepted by int_from_text once surrounding spaces are trimmed: an optional sign,
# digits, and an optional fraction ("12", "-3.9", "120.5", ".5").
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def int_from_text(c: ColumnOrName) -> Column:
    """Integer part (truncated toward zero) of decimal text; anything else gives NULL.

    Only U+0020 spaces are trimmed.  ``"12.7"`` gives 12, ``" 40"`` gives 40, ``"n/a"`` and
    values outside the int range give NULL.
    """
    t = F.trim(col(c))
    return F.when(t.rlike(DECIMAL_TEXT_PATTERN), t.try_cast("double").try_cast("int"))


def ratio(num: ColumnOrName, den: ColumnOrName, scale: float = 1.0) -> Column:
    """``num / den * scale``; NULL for a zero or NULL divisor."""
    q = F.try_divide(col(num), col(den))
    return q * F.lit(scale) if scale != 1.0 else q


def guarded_ratio(num: ColumnOrName, den: ColumnOrName, scale: float = 1.0, default: float = 0.0) -> Column:
    """``num / den * scale`` when ``den > 0``; ``default`` when the divisor is NULL or not positive."""
    n, d = col(num), col(den)
    q = n / d
    if scale != 1.0:
        q = q * F.lit(scale)
    return F.when(d > 0, q).otherwise(F.lit(default))


def exact_total(c: ColumnOrName) -> Column:
    """Sum of money amounts held as doubles, added up as decimals with six places.

    A sum of doubles depends on the order of its rows in the last bits, so equal totals can come out
    unequal.  This one doesn't.  NaN, infinite and very large amounts (10**22 and up) have no such decimal;
    a total that holds one is a plain sum.
    """
    amount = col(c)
    exact = amount.try_cast("decimal(28,6)")
    return F.when(F.count(exact) == F.count(amount), F.sum(exact).cast("double")).otherwise(F.sum(amount))


def rounded_mean_of_integers(total: ColumnOrName, count: ColumnOrName, digits: int) -> Column:
    """Exact mean of integers (``total / count``) rounded half away from zero to ``digits`` decimals.

    Works in integer arithmetic, so a mean such as 1.005 rounds to 1.01 exactly, which a double
    mean followed by ``round`` cannot promise.  NULL when ``count`` is 0 or NULL.
    """
    s, c = col(total).cast("long"), col(count).cast("long")
    scale = 10**digits
    num = F.abs(s) * F.lit(2 * scale) + c
    den = c * F.lit(2)
    magnitude = ((num - F.pmod(num, den)) / den).cast("long")
    value = F.signum(s) * magnitude.cast("double") / F.lit(float(scale))
    return F.when(c > 0, value)
