"""Money arithmetic: profit, margin and exact rate adjustments on whole currency units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def profit(revenue: Column, expenses: Column) -> Column:
    """Revenue minus expenses; null if either is null."""
    return revenue - expenses


def _floor_div(num: Column, den: Column) -> Column:
    """Exact floor division of non-negative decimals (no rounded intermediate)."""
    return ((num - F.pmod(num, den)) / den).cast("long")


def profit_margin(revenue: Column, profit_col: Column) -> Column:
    """Percent margin rounded to 2 places, halves away from zero; 0.0 when revenue is 0.

    Computed exactly in integers: round(100 * p / r, 2) = sign * floor((20000|p| + |r|) / 2|r|) / 100.
    """
    r = revenue.cast(_EXACT)
    p = profit_col.cast(_EXACT)
    ar, ap = F.abs(r), F.abs(p)
    hundredths = _floor_div(ap * F.lit(20000) + ar, ar * F.lit(2))
    negative = (p < 0) != (r < 0)
    signed = F.when(negative, -hundredths).otherwise(hundredths)
    return (F.when(revenue == 0, F.lit(0.0))
            .otherwise(signed.cast("double") / F.lit(100.0)))


def scale_truncate(amount: Column, rate_text: Column) -> Column:
    """``truncate(amount * rate)`` computed exactly in decimal; rate given as decimal text."""
    exact = amount.cast("decimal(28,0)") * rate_text.cast("decimal(10,4)")
    return exact.cast("long")  # decimal to long truncates toward zero


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
