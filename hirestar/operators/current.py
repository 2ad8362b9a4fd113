"""Analyses over the current state of bookings, in which each booking counts once.

The stored fact holds every recorded version of a booking and re-sent copies.
Retention, promo and restatement figures would count those several times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirestar.functions import date_of_key, is_completed, mean_of_sum, month_start, percent
from hirestar.operators.enriched import rental_enriched
from hirestar.operators.latest import latest_versions
from hirestar.schema import FOREIGN_KEYS, Star

REFERENCES = [column for table, column, _, _ in FOREIGN_KEYS if table == "fact_rental"]


def current_star(star: Star) -> Star:
    """``star`` with the latest version of each booking as its fact."""
    return star.with_table("fact_rental", latest_versions(star.fact_rental))


def customer_cohorts(star: Star) -> DataFrame:
    """Retention: completed bookings of each cohort in each month since it formed.

    A customer's cohort is the month of the first booking, whatever its status.
    Months without completed bookings appear with zeros, up to the last month
    with any booking. Bookings are combined by customer and month before
    anything else, so a customer with a large share of them costs a few rows.
    """
    rows = rental_enriched(current_star(star), ["customer_id", "booking_date", "rental_status"], with_customer=False)
    activity = (
        rows.groupBy("customer_id", month_start("booking_date").alias("booking_month"))
        .agg(F.count_if(is_completed()).alias("completed"))
        .join(star.dim_customer.select("customer_id"), "customer_id", "left_semi")
        .withColumn("cohort_month", F.min("booking_month").over(Window.partitionBy("customer_id")))
    )
    months = activity.groupBy("cohort_month", "booking_month").agg(
        F.count("*").alias("active"),
        F.count_if(F.col("completed") > 0).alias("retained"),
        F.sum("completed").alias("completed"),
    )
    # From here on there is one row per pair of months, then one per month.
    figures = F.struct("booking_month", F.struct("retained", "completed"))
    cohorts = months.groupBy("cohort_month").agg(
        F.max(F.when(F.col("booking_month") == F.col("cohort_month"), F.col("active"))).alias("customers"),
        F.map_from_entries(F.collect_list(figures)).alias("figures"),
        F.max("booking_month").alias("last"),
    )
    last = F.max("last").over(Window.partitionBy())
    month = F.explode(F.sequence("cohort_month", "last", F.expr("interval 1 month"))).alias("booking_month")
    found = F.try_element_at("figures", F.col("booking_month"))
    return (
        cohorts.withColumn("last", last)
        .select("cohort_month", month, "customers", "figures")
        .select(
            "cohort_month",
            "booking_month",
            F.months_between("booking_month", "cohort_month").cast("int").alias("months_since_first"),
            "customers",
            F.coalesce(found["retained"], F.lit(0)).cast("bigint").alias("retained_customers"),
            F.coalesce(found["completed"], F.lit(0)).cast("bigint").alias("completed_bookings"),
        )
        .withColumn("retention_pct", percent(F.col("retained_customers"), F.col("customers")))
        .orderBy("cohort_month", "booking_month")
    )


def promo_effectiveness(star: Star) -> DataFrame:
    """Each promo against the bookings without a promo in the months in which it was booked.

    A booking whose promo does not exist has none. Bookings are first combined
    by promo and month; the comparison runs over those few rows.
    """
    rows = rental_enriched(
        current_star(star), ["booking_date", "rental_status", "discount_amount", "total_amount"], carry=("promo_id",)
    )
    monthly = rows.groupBy("promo_id", month_start("booking_date").alias("month")).agg(
        F.count("*").alias("bookings"),
        F.count_if(is_completed()).alias("completed"),
        F.sum("discount_amount").alias("discount"),
        F.sum("total_amount").alias("total"),
        F.count("total_amount").alias("priced"),
    )
    promos = star.dim_promo.select("promo_id", F.col("code").alias("promo_code"))
    known = promos.select("promo_id", F.lit(True).alias("known"))
    same_month = Window.partitionBy("month")
    without = {
        f"baseline_{c}": F.sum(F.when(F.col("known").isNull(), F.col(c))).over(same_month)
        for c in ("bookings", "completed", "total", "priced")
    }
    compared = monthly.join(known, "promo_id", "left").withColumns(without).where("known")
    sums = [c for c in compared.columns if c not in ("promo_id", "month", "known")]
    per_promo = compared.groupBy("promo_id").agg(*(F.sum(c).alias(c) for c in sums))
    zero = F.lit(0).cast("bigint")
    return (
        promos.join(per_promo, "promo_id", "left")
        .select(
            "promo_id",
            "promo_code",
            F.coalesce("bookings", zero).alias("bookings"),
            F.coalesce("discount", F.lit(0)).cast("decimal(22,2)").alias("discount_given_eur"),
            percent(F.col("completed"), F.col("bookings")).alias("completed_pct"),
            mean_of_sum("total", "priced").alias("avg_ticket_eur"),
            F.coalesce("baseline_bookings", zero).alias("baseline_bookings"),
            percent(F.col("baseline_completed"), F.col("baseline_bookings")).alias("baseline_completed_pct"),
            mean_of_sum("baseline_total", "baseline_priced").alias("baseline_avg_ticket_eur"),
        )
        .orderBy("promo_id")
    )


def revenue_restatement(star: Star) -> DataFrame:
    """Completed revenue per booking month as known when the month closed, and as known now.

    A month closes when the next one begins. Each version of a booking is
    marked as the one known at the close of its month, the one known now, both
    or neither; then all are joined and summed once.
    """
    needed = ["rental_id", "created_at", "status", "total_amount", *REFERENCES]
    # Copies go first, so that a booking sent very often does not fill one task.
    versions = star.fact_rental.select(*needed).where("created_at is not null").distinct()
    following = F.lead("created_at").over(Window.partitionBy("rental_id").orderBy("created_at"))
    close = F.add_months(month_start(date_of_key("booking_date_key")), 1).cast("timestamp_ntz")
    marked = (
        versions.withColumn("following", following)
        .withColumn("is_current", F.col("following").isNull())
        .withColumn("at_close", (F.col("created_at") < close) & (F.col("is_current") | (F.col("following") >= close)))
        .where("is_current or at_close")
        .drop("following")
    )
    rows = rental_enriched(
        star.with_table("fact_rental", marked),
        ["booking_date", "rental_status", "total_amount"],
        carry=("at_close", "is_current"),
    ).where(is_completed())

    def revenue(mark: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(mark), F.col("total_amount"))), F.lit(0)).cast("decimal(22,2)")

    return (
        rows.groupBy(month_start("booking_date").alias("month"))
        .agg(
            F.count_if("at_close").alias("bookings_at_close"),
            revenue("at_close").alias("revenue_at_close_eur"),
            F.count_if("is_current").alias("bookings_now"),
            revenue("is_current").alias("revenue_now_eur"),
        )
        .withColumn("change_eur", (F.col("revenue_now_eur") - F.col("revenue_at_close_eur")).cast("decimal(22,2)"))
        .orderBy("month")
    )
