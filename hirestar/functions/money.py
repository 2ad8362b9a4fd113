"""Exact decimal aggregates and ratios.

Spark's decimal ``avg`` keeps only 6 decimal places before a final cast, which
rounds twice (100.00 spread over 20,001 rows would come out as 0.01). These
helpers divide a decimal sum by a ``decimal(20,0)`` count instead. Spark then
keeps 18 decimal places, which is exact enough for any count below 5e15, and
the final cast rounds half away from zero once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT = "decimal(20,0)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_mean(c: str | Column, scale: int, precision: int, integral: bool) -> Column:
    """Mean of a column, rounded half away from zero to ``scale`` places.

    ``integral`` says the input is an integer column (days, counts); otherwise
    it is a money decimal with 2 places. Nulls are skipped, as in SQL ``AVG``;
    no rows gives null.
    """
    x = _col(c)
    total = F.sum(x).cast(COUNT) if integral else F.sum(x)
    return F.try_divide(total, F.count(x).cast(COUNT)).cast(f"decimal({precision},{scale})")


def mean_money(c: str | Column) -> Column:
    """Mean of an amount to cents, as ``decimal(12,2)``."""
    return exact_mean(c, 2, 12, integral=False)


def mean_days(c: str | Column) -> Column:
    """Mean of a day count to 2 places, as ``decimal(10,2)``."""
    return exact_mean(c, 2, 10, integral=True)


def mean_of_sum(total: str, count: str) -> Column:
    """``total / count`` to cents, for an amount that was summed before; null when the count is 0."""
    return F.try_divide(F.col(total).cast("decimal(22,2)"), F.col(count).cast(COUNT)).cast("decimal(12,2)")


def ratio(numerator: Column, denominator: Column, scale: int, precision: int) -> Column:
    """Exact ``numerator / denominator`` of two integer values, rounded half away from zero."""
    return F.try_divide(numerator.cast(COUNT), denominator.cast(COUNT)).cast(
        f"decimal({precision},{scale})"
    )


def percent(part: Column, whole: Column) -> Column:
    """``part * 100 / whole`` rounded half away from zero to 2 places; null when whole is 0."""
    return F.try_divide(part.cast(COUNT) * F.lit(100), whole.cast(COUNT)).cast("decimal(5,2)")


def round_cents(x: Column) -> Column:
    """Round a decimal half away from zero to cents, typed ``decimal(12,2)``."""
    return F.round(x, 2).cast("decimal(12,2)")
