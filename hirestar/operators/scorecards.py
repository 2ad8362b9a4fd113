"""Per-entity scorecards, fleet flows, approximate reach and the full VAT check."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestar.functions import has_incident, is_completed, is_lost, month_start
from hirestar.operators.analyses import VAT_RATE, with_exact_tax
from hirestar.operators.enriched import rental_enriched
from hirestar.schema import Star



def _zero() -> F.Column:
    return F.lit(0).cast("bigint")


def _zero_eur() -> F.Column:
    return F.lit(0).cast("decimal(22,2)")


def customer_scorecard(star: Star) -> DataFrame:
    """One row per customer: volumes, completed spend, incidents and booking date range.

    Bookings are aggregated by customer first; the customer table is joined to
    those per-customer rows, never to the bookings.
    """
    rows = rental_enriched(star, ["customer_id", "rental_status", "total_amount", "has_incident", "booking_date"], with_customer=False)
    per = rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(is_completed()).alias("completed_bookings"),
        F.count_if(is_lost()).alias("lost_bookings"),
        F.sum(F.when(is_completed(), F.col("total_amount"))).alias("spend_completed_eur"),
        F.count_if(F.col("has_incident")).alias("incident_bookings"),
        F.min("booking_date").alias("first_booking_date"),
        F.max("booking_date").alias("last_booking_date"),
    )
    return star.dim_customer.select("customer_id").join(per, "customer_id", "left").select(
        "customer_id",
        F.coalesce("bookings", _zero()).alias("bookings"),
        F.coalesce("completed_bookings", _zero()).alias("completed_bookings"),
        F.coalesce("lost_bookings", _zero()).alias("lost_bookings"),
        F.coalesce("spend_completed_eur", _zero_eur()).alias("spend_completed_eur"),
        F.coalesce("incident_bookings", _zero()).alias("incident_bookings"),
        "first_booking_date",
        "last_booking_date",
    )


def motorcycle_scorecard(star: Star) -> DataFrame:
    """One row per motorcycle from its stored bookings: volumes, revenue, days, incidents."""
    fact = star.fact_rental
    per = fact.groupBy("motorcycle_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(is_completed("status")).alias("completed_bookings"),
        F.sum(F.when(is_completed("status"), F.col("total_amount"))).alias("revenue_completed_eur"),
        F.sum(F.when(is_completed("status"), F.col("rental_days").cast("bigint"))).alias("rental_days_completed"),
        F.count_if(has_incident()).alias("incident_bookings"),
    )
    return star.dim_motorcycle.select("motorcycle_id").join(per, "motorcycle_id", "left").select(
        "motorcycle_id",
        F.coalesce("bookings", _zero()).alias("bookings"),
        F.coalesce("completed_bookings", _zero()).alias("completed_bookings"),
        F.coalesce("revenue_completed_eur", _zero_eur()).alias("revenue_completed_eur"),
        F.coalesce("rental_days_completed", _zero()).alias("rental_days_completed"),
        F.coalesce("incident_bookings", _zero()).alias("incident_bookings"),
    )


def branch_net_flow(star: Star) -> DataFrame:
    """Per branch: pickups, returns and net inflow of motorcycles.

    Each booking is split into a pickup event and a return event so that one
    aggregate counts both.
    """
    rows = rental_enriched(star, ["pickup_branch_id", "return_branch_id"])
    events = rows.select(
        F.explode(
            F.array(
                F.struct(F.col("pickup_branch_id").alias("branch_id"), F.lit(1).alias("p"), F.lit(0).alias("r")),
                F.struct(F.col("return_branch_id").alias("branch_id"), F.lit(0).alias("p"), F.lit(1).alias("r")),
            )
        ).alias("e")
    ).select("e.*")
    per = events.groupBy("branch_id").agg(
        F.sum("p").cast("bigint").alias("pickups"), F.sum("r").cast("bigint").alias("returns")
    )
    return (
        star.dim_branch.select("branch_id", "branch_name")
        .join(per, "branch_id", "left")
        .select(
            "branch_id",
            "branch_name",
            F.coalesce("pickups", _zero()).alias("pickups"),
            F.coalesce("returns", _zero()).alias("returns"),
        )
        .withColumn("net_inflow", F.col("returns") - F.col("pickups"))
    )


# Relative standard deviation of the distinct-count sketches; the estimate
# stays well within 5% of the exact count.
SKETCH_RSD = 0.01


def approx_repeat_customers(star: Star, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated distinct booking customers, tourists versus residents, with exact bookings."""
    rows = rental_enriched(star, ["customer_id", "is_tourist"])
    return (
        rows.groupBy("is_tourist")
        .agg(
            F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_approx"),
            F.count(F.lit(1)).alias("bookings"),
        )
        .orderBy(F.desc_nulls_last("is_tourist"))
    )


def approx_monthly_customers(star: Star, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated distinct customers booking in each month, with exact bookings."""
    rows = rental_enriched(star, ["customer_id", "booking_date"])
    return (
        rows.groupBy(month_start("booking_date").alias("month"))
        .agg(
            F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_approx"),
            F.count(F.lit(1)).alias("bookings"),
        )
        .orderBy("month")
    )


def tax_audit_full(star: Star, rate: Decimal = VAT_RATE) -> DataFrame:
    """Every stored row whose tax differs from ``rate`` of the net, rounded to cents."""
    rows = with_exact_tax(
        star.fact_rental.select("rental_id", "created_at", "subtotal", "discount_amount", "tax_amount"), rate
    ).withColumn("expected_tax", F.round("x", 2).cast("decimal(12,2)"))
    return rows.where(~F.col("tax_amount").eqNullSafe(F.col("expected_tax"))).select(
        "rental_id",
        "created_at",
        "subtotal",
        "discount_amount",
        "tax_amount",
        "expected_tax",
        (F.col("tax_amount") - F.col("expected_tax")).cast("decimal(12,2)").alias("tax_diff"),
    )
