"""Headline figures of the executive report and the report's own breakdowns.

The report counts channel and province revenue over completed bookings only,
unlike the all-status analyses of the same names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestar.functions import NO_PROMO, date_key_of, is_completed, is_lost, percent
from hirestar.operators.analyses import by_channel, by_province, completed_only
from hirestar.operators.enriched import rental_enriched
from hirestar.schema import Star

KPI_INPUT = ["rental_status", "booking_date", "total_amount", "promo_code", "has_incident"]


def headline_figures(rows: DataFrame) -> DataFrame:
    """The one-row headline aggregate over enriched rows; one row even when empty."""
    status = F.col("rental_status")
    n = F.count(F.lit(1))
    return rows.agg(
        n.alias("bookings"),
        F.count_if(is_completed()).alias("completed"),
        F.count_if(F.coalesce(status == "active", F.lit(False))).alias("active"),
        F.count_if(F.coalesce(status == "cancelled", F.lit(False))).alias("cancelled"),
        F.count_if(F.coalesce(status == "no_show", F.lit(False))).alias("no_show"),
        F.min(date_key_of("booking_date")).alias("first_booking_date_key"),
        F.max(date_key_of("booking_date")).alias("last_booking_date_key"),
        F.sum("total_amount").alias("revenue_gross_eur"),
        F.sum(F.when(is_completed(), F.col("total_amount"))).alias("revenue_completed_eur"),
        percent(F.count_if(F.col("promo_code") != F.lit(NO_PROMO)), n).alias("promo_pct"),
        percent(F.count_if(is_lost()), n).alias("lost_pct"),
        percent(F.count_if(F.col("has_incident")), n).alias("incident_pct"),
    )


def headline_kpis(star: Star) -> DataFrame:
    """Bookings by status, booking date range, revenues and promo, lost and incident shares."""
    return headline_figures(rental_enriched(star, KPI_INPUT))


def completed_revenue_by_channel(star: Star) -> DataFrame:
    """Completed bookings, gross revenue and mean ticket per channel."""
    rows = completed_only(rental_enriched(star, ["channel_name", "rental_status", "total_amount"]))
    return by_channel(rows)


def completed_revenue_by_province(star: Star) -> DataFrame:
    """Completed bookings, gross revenue and mean days per pickup province."""
    cols = ["pickup_autonomous_community", "pickup_province", "rental_status", "total_amount", "rental_days"]
    return by_province(completed_only(rental_enriched(star, cols)))


def top_models(star: Star, n: int = 1) -> DataFrame:
    """The ``n`` brand and model pairs with the most completed bookings."""
    rows = completed_only(rental_enriched(star, ["brand", "motorcycle_model", "rental_status"]))
    return (
        rows.groupBy("brand", "motorcycle_model")
        .agg(F.count(F.lit(1)).alias("bookings"))
        .orderBy(F.desc("bookings"), "brand", "motorcycle_model")
        .limit(n)
    )
