"""Business terms of the rental domain as Spark column expressions.

Status values compare exactly: 'Completed' or 'completed ' are not completed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPLETED = "completed"
LOST_STATUSES = ("cancelled", "no_show")
NO_PROMO = "NO_PROMO"

# Rental length bands: labels of the duration segments, short to long.
SEGMENT_LABELS = ("Corta (1-2 dias)", "Media (3-7 dias)", "Larga (+7 dias)")
SEGMENT_SHORT_LABELS = ("Corta", "Media", "Larga")
SHORT_MAX_DAYS = 2
MEDIUM_MAX_DAYS = 7


def is_completed(status: str | Column = "rental_status") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s == F.lit(COMPLETED), F.lit(False))


def is_lost(status: str | Column = "rental_status") -> Column:
    """A booking that brings no revenue: cancelled or no-show, spelt exactly."""
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s.isin(*LOST_STATUSES), F.lit(False))


def has_incident(damage: str = "damage_fee", fines: str = "traffic_fines") -> Column:
    """Damage or fines charged; negative or null amounts do not count."""
    return F.coalesce((F.col(damage) > 0) | (F.col(fines) > 0), F.lit(False))


def net_before_tax(subtotal: str = "subtotal", discount: str = "discount_amount") -> Column:
    """Subtotal less discount, for every status."""
    return F.col(subtotal) - F.col(discount)


def net_revenue(status: str = "rental_status") -> Column:
    """Net before tax, but 0.00 for lost bookings."""
    return (
        F.when(is_lost(status), F.lit(0).cast("decimal(12,2)"))
        .otherwise(net_before_tax())
        .cast("decimal(12,2)")
    )


def month_start(date_col: str | Column) -> Column:
    """First day of the month of a date."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.trunc(d, "month")


def date_key_of(date_col: str | Column) -> Column:
    """The integer yyyymmdd of a date."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def date_of_key(key_col: str | Column) -> Column:
    """The date whose digits are a yyyymmdd key; null when the key is no date."""
    k = F.col(key_col) if isinstance(key_col, str) else key_col
    return F.try_to_date(F.lpad(k.cast("string"), 8, "0"), "yyyyMMdd")


def is_weekend_day(date_col: str | Column) -> Column:
    """Saturday or Sunday, computed from the date itself."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.weekday(d) >= 5


def duration_segment(days: str = "rental_days", labels: tuple[str, str, str] = SEGMENT_LABELS) -> Column:
    short, medium, long_ = labels
    d = F.col(days)
    return (
        F.when(d <= SHORT_MAX_DAYS, F.lit(short))
        .when(d <= MEDIUM_MAX_DAYS, F.lit(medium))
        .otherwise(F.lit(long_))
    )
