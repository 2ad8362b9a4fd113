"""Stored summaries of customers per day, and the ranges they answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestar.operators.reach import customers_in, daily_customers, in_blocks
from hirestar.schema import Star
from hirestar.sources import tables

# A week, a month and a year.
RANGE_DAYS = (7, 30, 365)


def store_reach(star: Star, location: str) -> None:
    """Replaces the stored summaries by those of all bookings."""
    daily = f"{location}/daily"
    tables.write_table(daily_customers(star), daily)
    tables.write_table(in_blocks(tables.read_table(star.spark, daily)), f"{location}/blocks")


def reach_of(spark: SparkSession, location: str, ranges: DataFrame) -> DataFrame:
    """Distinct customers of each of ``ranges`` (range_end, range_days), without reading a booking."""
    return customers_in(ranges, tables.read_table(spark, f"{location}/blocks"))


def customer_reach(star: Star, location: str) -> DataFrame:
    """Stores the summaries and returns the reach of the usual ranges ending on each day of business."""
    store_reach(star, location)
    days = tables.read_table(star.spark, f"{location}/daily").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    ends = days.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("range_end"))
    lengths = F.explode(F.array(*map(F.lit, RANGE_DAYS))).alias("range_days")
    return reach_of(star.spark, location, ends.select("range_end", lengths)).orderBy("range_end", "range_days")
