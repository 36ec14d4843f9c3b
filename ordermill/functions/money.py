"""Column expressions for order amounts. Monetary values use decimal types throughout, so sums are exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_total() -> Column:
    """Return an order's quantity multiplied by its unit price."""
    return (F.col("quantity") * F.col("unit_price")).cast("decimal(38,2)")


def revenue() -> Column:
    """Return the sum of a group's line totals, or null if it has no orders."""
    return F.sum(line_total())


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null on division by zero. High-precision decimals would keep only six places."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def format_dollars(amount: Column) -> Column:
    """Format an amount for display, such as ``$1,234.50``. Null is formatted as zero."""
    return F.concat(F.lit("$"), F.format_number(F.zeroifnull(amount), 2))
