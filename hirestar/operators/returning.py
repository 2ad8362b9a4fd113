"""How soon customers book again, with those counted in who still may."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirestar.operators.current import current_star
from hirestar.operators.enriched import rental_enriched
from hirestar.schema import Star


def customer_return_curve(star: Star) -> DataFrame:
    """Share of tourists and residents who book again within each number of days (a Kaplan-Meier estimate).

    A customer with one booking has been waiting since; such customers count
    until the last day on which anyone booked. Bookings are first combined by
    customer and day, so no customer has more rows than the calendar has days.
    """
    rows = rental_enriched(current_star(star), ["customer_id", "booking_date"], with_customer=False)
    daily = rows.groupBy("customer_id", "booking_date").agg(F.count("*").alias("n"))
    customers = (
        daily.groupBy("customer_id")
        .agg(F.array_sort(F.collect_list(F.struct("booking_date", "n"))).alias("days"))
        .select(
            "customer_id",
            F.col("days")[0]["booking_date"].alias("first"),
            F.when(F.col("days")[0]["n"] > 1, F.col("days")[0]["booking_date"])
            .otherwise(F.get("days", F.lit(1))["booking_date"])
            .alias("second"),
            F.element_at("days", -1)["booking_date"].alias("last"),
        )
        .join(star.dim_customer.select("customer_id", "is_tourist"), "customer_id")
    )
    end = customers.agg(F.max("last")).scalar()
    times = (
        customers.withColumn("end", end)
        .groupBy("is_tourist", F.datediff(F.coalesce("second", "end"), "first").alias("days"))
        .agg(F.count("*").alias("customers"), F.count("second").alias("returned"))
    )
    # From here on a group has at most one row per day of the calendar.
    every_day = times.groupBy("is_tourist").agg(F.max("days").alias("longest"))
    none = F.lit(0).cast("bigint")
    filled = every_day.select(
        "is_tourist", F.explode(F.sequence(F.lit(0), "longest")).alias("days"), none.alias("customers"), none.alias("returned")
    ).unionByName(times)
    by_day = filled.groupBy("is_tourist", "days").agg(F.sum("customers").alias("customers"), F.sum("returned").alias("returned"))
    later = Window.partitionBy("is_tourist").orderBy(F.desc("days"))
    up_to = Window.partitionBy("is_tourist").orderBy("days")
    stay = F.product(1 - F.col("returned") / F.col("waiting")).over(up_to)
    return (
        by_day.withColumn("waiting", F.sum("customers").over(later))
        .select("is_tourist", "days", "waiting", "returned", (1 - stay).alias("return_share"))
        .orderBy("is_tourist", "days")
    )
