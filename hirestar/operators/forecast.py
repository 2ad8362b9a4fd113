"""Monthly demand per pickup branch and its forecast.

A single branch has few bookings a month, so its own last season is mostly
noise. The forecast takes the season from all branches together, scaled by
their growth over the last year, and gives each branch its share of the last
two years.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestar.functions import month_start
from hirestar.schema import Star

TESTED_MONTHS = 3
FORECAST_MONTHS = 3
SHARE_MONTHS = 24


def branch_demand(star: Star) -> DataFrame:
    """branch_id, month, bookings: booked at the calendar date of the booking, any status, each booking once."""
    latest = star.fact_rental.groupBy("rental_id").agg(
        F.max_by(F.struct("branch_pickup_id", "booking_date_key"), "created_at").alias("v")
    )
    keyed = latest.select(F.col("v.branch_pickup_id").alias("branch_id"), F.col("v.booking_date_key").alias("date_key"))
    per_day = keyed.groupBy("branch_id", "date_key").agg(F.count("*").alias("n"))
    return (
        per_day.join(star.dim_calendar.select("date_key", "date_value"), "date_key")
        .groupBy("branch_id", month_start("date_value").alias("month"))
        .agg(F.sum("n").alias("bookings"))
    )


def _shift(month: dt.date, by: int) -> dt.date:
    year, index = divmod(month.year * 12 + month.month - 1 + by, 12)
    return dt.date(year, index + 1, 1)


def expected_total(totals: dict[dt.date, int], known_to: dt.date, month: dt.date) -> float:
    """Bookings of all branches expected in ``month`` from the totals of the months up to ``known_to``."""

    def year(before: int) -> list[int]:
        months = [_shift(known_to, -before - k) for k in range(12)]
        return [totals.get(m, 0) for m in months if m >= min(totals)]

    last, previous = year(0), year(12)
    season = _shift(month, -12)
    if season < min(totals) or season > known_to:
        return sum(last) / len(last) if last else 0.0
    growth = sum(last) / sum(previous) if len(previous) == 12 and sum(previous) else 1.0
    return totals.get(season, 0) * growth


def forecast_branch_demand(demand: DataFrame, branches: DataFrame) -> DataFrame:
    """branch_id, month, bookings, forecast: the last three months and the next three.

    The last three are forecast from the months before them, to compare with
    what was booked. ``demand`` is the stored result of ``branch_demand``.
    """
    # One number per month comes to the driver.
    totals = {r["month"]: r["n"] for r in demand.groupBy("month").agg(F.sum("bookings").alias("n")).collect()}
    last = max(totals, default=None)
    if last is None:
        return demand.select("branch_id", "month", "bookings", F.lit(0.0).alias("forecast"))
    shares, months = [], []
    for name, known_to, ahead in (
        ("tested", _shift(last, -TESTED_MONTHS), range(1 - TESTED_MONTHS, 1)),
        ("future", last, range(1, FORECAST_MONTHS + 1)),
    ):
        since = _shift(known_to, 1 - SHARE_MONTHS)
        whole = sum(n for m, n in totals.items() if since <= m <= known_to)
        own = F.sum(F.when(F.col("month").between(since, known_to), F.col("bookings")))
        shares.append((own / F.lit(float(max(whole, 1)))).alias(name))
        for k in ahead:
            month = _shift(last, k)
            expected = F.coalesce(name, F.lit(0.0)) * F.lit(expected_total(totals, known_to, month))
            months.append(F.struct(F.lit(month).alias("month"), expected.alias("forecast")))
    rows = (
        branches.select("branch_id")
        .join(demand.groupBy("branch_id").agg(*shares), "branch_id", "left")
        .select("branch_id", F.inline(F.array(*months)))
    )
    booked = F.when(F.col("month") <= F.lit(last), F.coalesce("bookings", F.lit(0)).cast("bigint"))
    return (
        rows.join(demand, ["branch_id", "month"], "left")
        .select("branch_id", "month", booked.alias("bookings"), "forecast")
        .orderBy("branch_id", "month")
    )
