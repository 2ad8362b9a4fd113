"""The fact laid out for lookups by booking date, pickup branch and customer.

Files are partitioned by booking month (yyyymm), so a booking-date range reads
only its months. Within a month, rows are range-partitioned and sorted by
pickup branch, customer and rental id: Parquet keeps min and max per row
group, so equality filters on branch (and, within a branch, customer) skip
most row groups. The rental id in the range key lets one hot customer spread
over several files instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestar.schema import SCHEMAS
from hirestar.sources import tables

MONTH = "booking_month"
FACT_COLUMNS = [f.name for f in SCHEMAS["fact_rental"].fields]


def _month_of_key(key: str) -> F.Column:
    return F.floor(F.col(key) / 100).cast("bigint")


def write_fact(fact: DataFrame, location: str) -> str:
    """Writes every stored fact row (repeats included) in the lookup layout; returns the version."""
    keys = (MONTH, "branch_pickup_id", "customer_id", "rental_id")
    rows = fact.select(*FACT_COLUMNS).withColumn(MONTH, _month_of_key("booking_date_key"))
    laid = tables.by_range(rows, fact.count(), *keys).sortWithinPartitions(*keys)
    return tables.write_table(laid, location, partition_by=[MONTH])


def read_fact(spark: SparkSession, location: str) -> DataFrame:
    """The laid-out fact with its 24 columns and the month partition column."""
    return tables.read_table(spark, location)


def scan_fact(
    spark: SparkSession,
    location: str,
    date_from: int,
    date_to: int,
    branch_pickup_id: int | None = None,
    customer_id: int | None = None,
) -> DataFrame:
    """Stored bookings with ``date_from <= booking_date_key <= date_to`` and the optional filters.

    The month filter prunes partitions; the key, branch and customer filters
    are pushed to the Parquet reader. A null parameter means no filter.
    """
    df = read_fact(spark, location)
    cond = F.col(MONTH).between(date_from // 100, date_to // 100) & F.col("booking_date_key").between(
        date_from, date_to
    )
    if branch_pickup_id is not None:
        cond &= F.col("branch_pickup_id") == F.lit(branch_pickup_id)
    if customer_id is not None:
        cond &= F.col("customer_id") == F.lit(customer_id)
    return df.where(cond).select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["fact_rental"].fields])


def fact_by_month(fact: DataFrame) -> DataFrame:
    """Rows and gross revenue per booking month yyyymm."""
    return (
        fact.groupBy(_month_of_key("booking_date_key").alias(MONTH))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("total_amount").alias("revenue_gross_eur"))
        .orderBy(MONTH)
    )
