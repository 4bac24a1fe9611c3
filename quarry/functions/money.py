"""Money arithmetic: exact sums, margins and shares.

Money stays decimal end to end.  ``sum`` over ``decimal(15,4)`` yields
``decimal(25,4)``.  Percentages are divided in whole numbers, so they are
rounded once, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MARGIN_TYPE = "decimal(10,2)"


def revenue(sales: str = "sales") -> Column:
    return F.sum(sales).alias("revenue")


def profit(profit_col: str = "profit") -> Column:
    return F.sum(profit_col).alias("profit")


def percent_of(part: Column, whole: Column) -> Column:
    """``part`` as a percentage of ``whole`` to two places; NULL when ``whole`` is 0 or NULL.

    Both are decimals.  Adding half the divisor before the whole-number
    division rounds half away from zero, with no digits lost on the way.
    """
    size = F.abs(whole)
    hundredths = F.call_function("div", F.abs(part) * F.lit(20000) + size, F.nullif(size * F.lit(2), F.lit(0)))
    signed = F.when((part < 0) != (whole < 0), -hundredths).otherwise(hundredths)
    return (signed.cast("decimal(20,0)") * F.lit("0.01").cast("decimal(3,2)")).try_cast(MARGIN_TYPE)


def profit_margin(profit_col: str = "profit", revenue_col: str = "revenue") -> Column:
    """Profit as a percentage of revenue, two places, NULL on zero revenue."""
    return percent_of(F.col(profit_col), F.col(revenue_col)).alias("profit_margin")


def double_to_decimal(col: Column, precision: int, scale: int) -> Column:
    """Convert a double read from a text export to an exact decimal.

    Spark converts through the double's shortest round-trip text (the way it
    was written in the file) and rounds half away from zero to ``scale``, so
    ``12.34565`` becomes ``12.3457`` and not ``12.3456``.
    """
    return col.try_cast(f"decimal({precision},{scale})")


def format_metric(col: Column, kind: str) -> Column:
    """Text for display: 'currency' ($1,234.57), 'percent' (12.34%) or 'thousands' (1,235).

    ``format_number`` rounds half to even, unlike ``round``.
    """
    if kind == "currency":
        return F.concat(F.lit("$"), F.format_number(col, 2))
    if kind == "percent":
        return F.concat(F.format_number(col, 2), F.lit("%"))
    if kind == "thousands":
        return F.format_number(col, 0)
    raise ValueError(f"unknown metric format: {kind}")


def loss_flag(col: Column) -> Column:
    """True below zero; zero is not a loss."""
    return col < 0


def month_label(col: Column) -> Column:
    """Year and month of a date as 'yyyy-MM'."""
    return F.date_format(col, "yyyy-MM")
