"""Spot checks of the date keys: key to date conversion and rental day spans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestar.functions import date_of_key
from hirestar.operators.joins import is_small, join_dimension
from hirestar.schema import Star


def date_key_to_date(star: Star, n: int = 5) -> DataFrame:
    """The ``n`` smallest calendar keys with the date their digits spell."""
    keys = star.dim_calendar.select("date_key").orderBy("date_key").limit(n)
    return keys.select("date_key", date_of_key("date_key").alias("as_date")).orderBy("date_key")


def rental_day_span(star: Star, n: int = 5) -> DataFrame:
    """Days from pickup to return for the first ``n`` bookings by rental id.

    Only rows whose pickup and return keys are calendar keys take part.
    """
    small = is_small(star, "dim_calendar")
    cal = star.dim_calendar.select("date_key", "date_value")
    rows = star.fact_rental.select("rental_id", "created_at", "pickup_date_key", "return_date_key")
    rows = join_dimension(rows, cal.withColumnRenamed("date_value", "pickup_date"), "pickup_date_key", "date_key", "inner", small)
    rows = join_dimension(rows, cal.withColumnRenamed("date_value", "return_date"), "return_date_key", "date_key", "inner", small)
    top = rows.orderBy("rental_id", "created_at").limit(n)
    return top.select(
        "rental_id",
        F.datediff("return_date", "pickup_date").alias("days_between"),
        "created_at",
    ).orderBy("rental_id", "created_at").drop("created_at")
