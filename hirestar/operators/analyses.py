"""The exploratory analyses of the rental star.

Each function takes a ``Star`` and returns a lazy, ordered DataFrame. They read
the enriched view with only the columns they use, aggregate with algebraic
functions (combined map-side before any shuffle) and attach descriptive
columns after aggregating where that saves moving wide rows.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirestar.functions import (
    duration_segment,
    is_completed,
    is_lost,
    is_weekend_day,
    mean_days,
    mean_money,
    month_start,
    percent,
    ratio,
)
from hirestar.functions.terms import SEGMENT_SHORT_LABELS
from hirestar.operators.enriched import ENRICHED_COLUMNS, rental_enriched, rental_summary
from hirestar.operators.sequence import previous_in_sequence
from hirestar.schema import Star

VAT_RATE = Decimal("0.21")


def completed_only(df: DataFrame) -> DataFrame:
    return df.where(is_completed())


def table_counts(star: Star) -> DataFrame:
    """Stored row counts of customers, motorcycles, branches, calendar and bookings."""
    names = ("dim_branch", "dim_calendar", "dim_customer", "dim_motorcycle", "fact_rental")
    parts = [
        star.table(t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        for t in names
    ]
    return reduce(DataFrame.unionByName, parts).orderBy("table_name")


def enriched_preview(star: Star, n: int = 10) -> DataFrame:
    """The first ``n`` enriched bookings by rental id, all columns.

    The first ids are found among ids alone; only their bookings get all columns.
    """
    order = ["rental_id", "created_at"]
    if star.enriched is None:
        first = rental_enriched(star, order).orderBy(*order).limit(n).select(F.col("rental_id").alias("first_id")).distinct()
        wanted = F.col("rental_id").eqNullSafe(F.col("first_id"))
        star = star.with_table("fact_rental", star.fact_rental.join(F.broadcast(first), wanted, "left_semi"))
    return rental_enriched(star).orderBy(*order).limit(n)


def status_distribution(star: Star) -> DataFrame:
    """Bookings per stored status with its share of all enriched bookings."""
    counts = rental_enriched(star, ["rental_status"]).groupBy("rental_status").agg(
        F.count(F.lit(1)).alias("bookings")
    )
    # The window runs over one row per distinct status, never over bookings.
    total = F.sum("bookings").over(Window.partitionBy())
    return counts.select(
        "rental_status", "bookings", percent(F.col("bookings"), total).alias("pct")
    ).orderBy(F.desc("bookings"), F.asc_nulls_first("rental_status"))


def by_channel(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("channel_name")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.sum("total_amount").alias("revenue_gross_eur"),
            mean_money("total_amount").alias("avg_ticket_eur"),
        )
        .orderBy(F.desc("revenue_gross_eur"), "channel_name")
    )


def revenue_by_channel(star: Star) -> DataFrame:
    """Bookings, gross revenue and mean ticket per channel, all statuses."""
    return by_channel(rental_enriched(star, ["channel_name", "total_amount"]))


def by_province(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("pickup_autonomous_community", "pickup_province")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.sum("total_amount").alias("revenue_gross_eur"),
            mean_days("rental_days").alias("avg_days"),
        )
        .orderBy(F.desc("revenue_gross_eur"), "pickup_province", "pickup_autonomous_community")
    )


def revenue_by_province(star: Star) -> DataFrame:
    """Bookings, gross revenue and mean days per pickup province, all statuses."""
    cols = ["pickup_autonomous_community", "pickup_province", "total_amount", "rental_days"]
    return by_province(rental_enriched(star, cols))


def promo_usage(star: Star) -> DataFrame:
    """Bookings, discount given and gross revenue per promo code, NO_PROMO included."""
    rows = rental_enriched(star, ["promo_code", "discount_amount", "total_amount"])
    return (
        rows.groupBy("promo_code")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.sum("discount_amount").alias("total_discount_given_eur"),
            F.sum("total_amount").alias("revenue_gross_eur"),
        )
        .orderBy(F.desc("bookings"), "promo_code")
    )


def duration_segments(star: Star) -> DataFrame:
    """Bookings, mean ticket and mean days for short, medium and long rentals."""
    rows = rental_enriched(star, ["rental_days", "total_amount"])
    return (
        rows.groupBy(duration_segment().alias("duration_segment"))
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            mean_money("total_amount").alias("avg_ticket_eur"),
            mean_days("rental_days").alias("avg_days"),
        )
        .orderBy(F.desc("bookings"), "duration_segment")
    )


CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "nationality", "is_tourist"]


def customer_spend(star: Star, attributes: list[str]) -> DataFrame:
    """Completed spend and bookings per customer with a completed booking.

    Bookings are combined by customer before the customer table is joined, so a
    customer with very many bookings costs one row per task.
    """
    rows = completed_only(rental_enriched(star, ["customer_id", "rental_status", "total_amount"], with_customer=False))
    spend = rows.groupBy("customer_id").agg(
        F.sum("total_amount").alias("total_spent_eur"),
        F.count(F.lit(1)).alias("bookings"),
    )
    return star.dim_customer.select(*attributes).join(spend, "customer_id")


def top_customers(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest completed spend, ranked."""
    top = customer_spend(star, CUSTOMER_COLUMNS).orderBy(
        F.desc("total_spent_eur"), "customer_id"
    ).limit(n)
    # The rank is numbered over the n kept rows only.
    rank = F.row_number().over(Window.orderBy(F.desc("total_spent_eur"), "customer_id"))
    return top.select(*CUSTOMER_COLUMNS, "total_spent_eur", "bookings", rank.cast("bigint").alias("rn_spend")).orderBy(
        "rn_spend"
    )


def customers_above_average(star: Star) -> DataFrame:
    """Customers whose completed spend is strictly above the mean over spenders.

    The mean comes from one scalar subquery over the same per-customer
    aggregate, so no join is needed. Its decimal division keeps 18 places:
    a spend in cents differs from a mean over n customers by at least
    0.01 / n unless equal, so the comparison is exact for n below 5e15.
    """
    spend = customer_spend(star, ["customer_id", "first_name", "last_name"])
    mean = spend.agg(
        F.try_divide(
            F.sum("total_spent_eur").cast("decimal(22,2)"), F.count(F.lit(1)).cast("decimal(20,0)")
        ).alias("mean")
    ).scalar()
    return (
        spend.where(F.col("total_spent_eur") > mean)
        .select("customer_id", "first_name", "last_name", "total_spent_eur")
        .orderBy(F.desc("total_spent_eur"), "customer_id")
    )


def completed_by_month(star: Star) -> DataFrame:
    rows = completed_only(rental_enriched(star, ["booking_date", "rental_status", "total_amount"]))
    return rows.groupBy(month_start("booking_date").alias("month")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("total_amount").alias("revenue_gross_eur"),
    )


def monthly_running_revenue(star: Star) -> DataFrame:
    """Completed bookings and revenue per booking month with a running total."""
    monthly = completed_by_month(star)
    # One row per month: the unpartitioned window is over a few dozen rows.
    running = F.sum("revenue_gross_eur").over(
        Window.orderBy("month").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.select(
        "month", "bookings", "revenue_gross_eur", running.cast("decimal(22,2)").alias("revenue_running_eur")
    ).orderBy("month")


def monthly_revenue_rank(star: Star) -> DataFrame:
    """Booking months densely ranked by completed revenue."""
    monthly = completed_by_month(star)
    rank = F.dense_rank().over(Window.orderBy(F.desc("revenue_gross_eur")))
    return monthly.select(
        "month", "revenue_gross_eur", rank.cast("bigint").alias("revenue_rank")
    ).orderBy("revenue_rank", "month")


def weekend_vs_weekday(star: Star) -> DataFrame:
    """Bookings and mean ticket by whether the booking date is a weekend day."""
    rows = rental_enriched(star, ["booking_date", "total_amount"])
    day_type = F.when(is_weekend_day("booking_date"), F.lit("Weekend")).otherwise(F.lit("Weekday"))
    return (
        rows.groupBy(day_type.alias("day_type"))
        .agg(F.count(F.lit(1)).alias("bookings"), mean_money("total_amount").alias("avg_ticket_eur"))
        .orderBy(F.desc("bookings"), "day_type")
    )


def incident_rates(star: Star) -> DataFrame:
    """Share of bookings with damage or fines per pickup province and channel."""
    rows = rental_enriched(star, ["pickup_province", "channel_name", "has_incident"])
    return (
        rows.groupBy("pickup_province", "channel_name")
        .agg(
            F.count_if(F.col("has_incident")).alias("incident_bookings"),
            F.count(F.lit(1)).alias("bookings"),
        )
        .withColumn("incident_rate_pct", percent(F.col("incident_bookings"), F.col("bookings")))
        .orderBy(F.desc("incident_rate_pct"), F.desc("bookings"), "pickup_province", "channel_name")
    )


def net_revenue_by_rental(star: Star, n: int = 15) -> DataFrame:
    """The first ``n`` enriched bookings with gross total and net revenue (0 when lost)."""
    rows = rental_enriched(
        star, ["rental_id", "rental_status", "created_at", "subtotal", "discount_amount", "total_amount"]
    )
    net = (
        F.when(is_lost(), F.lit(0).cast("decimal(12,2)"))
        .otherwise(F.col("subtotal") - F.col("discount_amount"))
        .cast("decimal(12,2)")
    )
    return (
        rows.orderBy("rental_id", "created_at")
        .limit(n)
        .select(
            "rental_id",
            "rental_status",
            F.col("total_amount").alias("revenue_gross_eur"),
            net.alias("revenue_net_before_tax_eur"),
            "created_at",
        )
        .orderBy("rental_id", "created_at")
        .drop("created_at")
    )


def with_exact_tax(fact: DataFrame, rate: Decimal) -> DataFrame:
    """Adds the exact expected tax ``x`` of each stored row."""
    return fact.withColumn("x", (F.col("subtotal") - F.col("discount_amount")) * F.lit(rate))


def tax_audit(star: Star, rate: Decimal = VAT_RATE, n: int = 10) -> DataFrame:
    """The ``n`` stored rows whose tax deviates most from ``rate`` of the net."""
    rows = with_exact_tax(
        star.fact_rental.select("rental_id", "created_at", "subtotal", "discount_amount", "tax_amount"),
        rate,
    ).withColumn("gap", F.abs(F.col("tax_amount") - F.col("x")))
    top = rows.orderBy(F.desc("gap"), "rental_id", "created_at").limit(n)
    return top.select(
        "rental_id",
        "subtotal",
        "discount_amount",
        "tax_amount",
        F.round("x", 2).cast("decimal(12,2)").alias("expected_tax"),
        F.round(F.col("tax_amount") - F.col("x"), 2).cast("decimal(12,2)").alias("tax_diff"),
        "gap",
        "created_at",
    ).orderBy(F.desc("gap"), "rental_id", "created_at").drop("gap", "created_at")


def fleet_utilization(star: Star) -> DataFrame:
    """Every motorcycle with its stored bookings of any status, 0 when idle.

    The fact is counted by motorcycle first (combined map-side), then the
    fleet is joined to the counts, so the join sees one row per motorcycle.
    """
    counts = star.fact_rental.groupBy("motorcycle_id").agg(F.count(F.lit(1)).alias("bookings"))
    fleet = star.dim_motorcycle.select(
        "motorcycle_id", "brand", "model", "category", F.col("status").alias("motorcycle_status")
    )
    return (
        fleet.join(counts, "motorcycle_id", "left")
        .withColumn("bookings", F.coalesce(F.col("bookings"), F.lit(0).cast("bigint")))
        .orderBy("bookings", "motorcycle_id")
    )


def bookings_per_customer(star: Star) -> DataFrame:
    """Enriched bookings of every customer with one, any status."""
    rows = rental_enriched(star, ["customer_id"], with_customer=False)
    per = rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    return star.dim_customer.select("customer_id", "is_tourist").join(per, "customer_id")


def repeat_customers(star: Star) -> DataFrame:
    """Tourists versus residents: customers with bookings and mean bookings each."""
    per = bookings_per_customer(star)
    return (
        per.groupBy("is_tourist")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            ratio(F.sum("n"), F.count(F.lit(1)), 2, 10).alias("avg_bookings_per_customer"),
        )
        .orderBy(F.desc_nulls_last("is_tourist"))
    )


def customer_ticket_delta(star: Star) -> DataFrame:
    """Each completed booking with the customer's previous completed ticket.

    Order within a customer is booking date, rental id, created at. The
    previous row is found without gathering a customer into one task; see
    ``operators.sequence``. Customers are looked up afterwards: rows joined by
    customer would already lie together, and the windows would leave them there.
    """
    rows = completed_only(
        rental_enriched(
            star,
            ["customer_id", "booking_date", "rental_id", "created_at", "rental_status", "total_amount"],
            with_customer=False,
        )
    ).drop("rental_status")
    with_prev = previous_in_sequence(
        rows,
        entity="customer_id",
        day="booking_date",
        order=["rental_id", "created_at"],
        value="total_amount",
        out="prev_total_amount",
    )
    known = with_prev.join(star.dim_customer.select("customer_id"), "customer_id", "left_semi")
    return (
        known.withColumn("delta_vs_prev", (F.col("total_amount") - F.col("prev_total_amount")).cast("decimal(12,2)"))
        .orderBy(
            "customer_id",
            "booking_date",
            "rental_id",
            "created_at",
            F.asc_nulls_first("prev_total_amount"),
        )
        .select("customer_id", "booking_date", "total_amount", "prev_total_amount", "delta_vs_prev")
    )


def branch_flows(star: Star) -> DataFrame:
    """Bookings per pickup and return branch pair, same-branch returns included."""
    rows = rental_enriched(star, ["pickup_branch_name", "return_branch_name"])
    return (
        rows.groupBy("pickup_branch_name", "return_branch_name")
        .agg(F.count(F.lit(1)).alias("bookings"))
        .orderBy(F.desc("bookings"), "pickup_branch_name", "return_branch_name")
    )


def pricing_by_duration(star: Star) -> DataFrame:
    """Mean daily rate and mean total of completed bookings by rental length."""
    rows = completed_only(rental_enriched(star, ["rental_days", "daily_rate", "total_amount", "rental_status"]))
    return (
        rows.groupBy(duration_segment(labels=SEGMENT_SHORT_LABELS).alias("duration_segment"))
        .agg(mean_money("daily_rate").alias("avg_daily_rate"), mean_money("total_amount").alias("avg_total"))
        .orderBy(F.desc("avg_daily_rate"), "duration_segment")
    )


def brand_popularity(star: Star) -> DataFrame:
    """Completed bookings and revenue per brand and category as stored."""
    rows = completed_only(rental_enriched(star, ["brand", "motorcycle_category", "rental_status", "total_amount"]))
    return (
        rows.groupBy("brand", "motorcycle_category")
        .agg(F.count(F.lit(1)).alias("bookings"), F.sum("total_amount").alias("revenue_gross_eur"))
        .orderBy(F.desc("revenue_gross_eur"), "brand", "motorcycle_category")
    )


def motorcycles_above_category(star: Star) -> DataFrame:
    """Motorcycles with more completed bookings than their category's mean.

    Per-category totals are a second aggregate of the per-motorcycle counts;
    the comparison ``bookings * motorcycles > total`` is exact. The category
    table has one row per category, so adaptive execution broadcasts it.
    """
    rows = completed_only(
        rental_enriched(star, ["motorcycle_id", "brand", "motorcycle_model", "motorcycle_category", "rental_status"])
    )
    per = rows.groupBy("motorcycle_id", "brand", "motorcycle_model", "motorcycle_category").agg(
        F.count(F.lit(1)).alias("bookings")
    )
    cat = per.groupBy("motorcycle_category").agg(
        F.sum("bookings").alias("cat_total"), F.count(F.lit(1)).alias("cat_n")
    )
    return (
        per.join(cat, per["motorcycle_category"].eqNullSafe(cat["motorcycle_category"]), "inner")
        .drop(cat["motorcycle_category"])
        .where(F.col("bookings") * F.col("cat_n") > F.col("cat_total"))
        .select(
            "motorcycle_id",
            "brand",
            "motorcycle_model",
            "motorcycle_category",
            "bookings",
            ratio(F.col("cat_total"), F.col("cat_n"), 6, 20).alias("avg_bookings"),
        )
        .orderBy("motorcycle_category", F.desc("bookings"), "motorcycle_id")
    )


def deposit_outcomes(star: Star) -> DataFrame:
    """Bookings, damage and fines per deposit status as stored."""
    rows = rental_enriched(star, ["deposit_status", "damage_fee", "traffic_fines"])
    return (
        rows.groupBy("deposit_status")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.sum("damage_fee").alias("damage_eur"),
            F.sum("traffic_fines").alias("fines_eur"),
        )
        .orderBy(F.desc("bookings"), F.asc_nulls_first("deposit_status"))
    )


def summary_report(star: Star) -> DataFrame:
    """The province-by-month scorecard in month, community, province order."""
    return rental_summary(star).orderBy("booking_month", "pickup_autonomous_community", "pickup_province")


# The 24 analyses of the exploratory report, in report order.
EDA_ANALYSES = {
    "table_counts": table_counts,
    "enriched_preview": enriched_preview,
    "status_distribution": status_distribution,
    "revenue_by_channel": revenue_by_channel,
    "revenue_by_province": revenue_by_province,
    "promo_usage": promo_usage,
    "duration_segments": duration_segments,
    "top_customers": top_customers,
    "customers_above_average": customers_above_average,
    "monthly_running_revenue": monthly_running_revenue,
    "monthly_revenue_rank": monthly_revenue_rank,
    "weekend_vs_weekday": weekend_vs_weekday,
    "incident_rates": incident_rates,
    "net_revenue_by_rental": net_revenue_by_rental,
    "tax_audit": tax_audit,
    "fleet_utilization": fleet_utilization,
    "repeat_customers": repeat_customers,
    "customer_ticket_delta": customer_ticket_delta,
    "branch_flows": branch_flows,
    "pricing_by_duration": pricing_by_duration,
    "brand_popularity": brand_popularity,
    "motorcycles_above_category": motorcycles_above_category,
    "deposit_outcomes": deposit_outcomes,
    "summary_report": summary_report,
}

__all__ = ["EDA_ANALYSES", "ENRICHED_COLUMNS", "VAT_RATE", *EDA_ANALYSES]
