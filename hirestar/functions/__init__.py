"""Column expressions: exact money arithmetic and the business terms."""

from hirestar.functions.money import (
    exact_mean,
    mean_days,
    mean_money,
    mean_of_sum,
    percent,
    ratio,
    round_cents,
)
from hirestar.functions.terms import (
    COMPLETED,
    LOST_STATUSES,
    NO_PROMO,
    date_key_of,
    date_of_key,
    duration_segment,
    has_incident,
    is_completed,
    is_lost,
    is_weekend_day,
    month_start,
    net_before_tax,
    net_revenue,
)

__all__ = [
    "COMPLETED",
    "LOST_STATUSES",
    "NO_PROMO",
    "date_key_of",
    "date_of_key",
    "duration_segment",
    "exact_mean",
    "has_incident",
    "is_completed",
    "is_lost",
    "is_weekend_day",
    "mean_days",
    "mean_money",
    "mean_of_sum",
    "month_start",
    "net_before_tax",
    "net_revenue",
    "percent",
    "ratio",
    "round_cents",
]
