"""Revenue by the month in which it was earned, not the month of booking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirestar.functions import is_completed, month_start
from hirestar.operators.current import current_star
from hirestar.operators.enriched import rental_enriched
from hirestar.schema import Star

DAYS = "decimal(10,0)"


def _earned(amount: str, days: Column) -> Column:
    """The part of ``amount`` earned in the first ``days`` of a hire, to cents."""
    part = F.col(amount) * days.cast(DAYS) / F.col("hire_days").cast(DAYS)
    return part.cast("decimal(13,2)")


def accrued_revenue(star: Star) -> DataFrame:
    """Completed revenue per month of hire.

    An amount is earned evenly over the days from pickup to the day before
    return, at least one. A month gets what is earned by its end less what was
    earned by its beginning, both rounded, so the months of a booking add up to
    its amount to the cent. Only the latest version of a booking counts.
    """
    bookings = (
        rental_enriched(
            current_star(star), ["rental_status", "pickup_date", "return_date", "total_amount", "net_before_tax"]
        )
        .where(is_completed())
        .withColumn("hire_days", F.greatest(F.datediff("return_date", "pickup_date"), F.lit(1)))
    )
    last_day = F.date_add("pickup_date", F.col("hire_days") - 1)
    months = F.sequence(month_start("pickup_date"), month_start(last_day), F.expr("interval 1 month"))
    by_month = bookings.withColumn("month", F.explode(months))
    before = F.greatest(F.datediff("month", "pickup_date"), F.lit(0))
    by_end = F.least(F.datediff(F.add_months("month", 1), "pickup_date"), F.col("hire_days"))

    def share(amount: str) -> Column:
        return F.sum(_earned(amount, by_end) - _earned(amount, before))

    return (
        by_month.groupBy("month")
        .agg(
            F.count("*").alias("bookings"),
            F.sum(by_end - before).alias("hire_days"),
            share("total_amount").cast("decimal(22,2)").alias("revenue_gross_eur"),
            share("net_before_tax").cast("decimal(23,2)").alias("revenue_net_before_tax_eur"),
        )
        .orderBy("month")
    )
