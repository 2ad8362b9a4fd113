"""Bookings per day as final figures: a day closes a week after it ends, and later rows are set aside.

Whether a row is late depends on when it was recorded, not on when it is read.
So the result is the same for any order of arrival, and a batch read again
after a restart only repeats what is stored and counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirestar.schema import SCHEMAS, Star
from hirestar.streaming.jobs import start_batches

# A day closes as the eighth day after it begins.
CLOSES_AFTER_DAYS = 8

FACT_COLUMNS = SCHEMAS["fact_rental"].fieldNames()


def start_daily_bookings(
    star: Star, stream: DataFrame, location: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Appends each batch's bookings by day, and the rows set aside, to two tables at ``location``."""
    days = star.dim_calendar.select(F.col("date_key").alias("booking_date_key"), F.col("date_value").alias("booking_date"))

    def sink(batch: DataFrame, epoch_id: int) -> None:
        dated = batch.join(days, "booking_date_key", "left")
        close = F.date_add("booking_date", CLOSES_AFTER_DAYS).cast("timestamp_ntz")
        late = F.coalesce(F.col("created_at") >= close, F.col("booking_date").isNull())
        counted = dated.where(~late).select("booking_date", "rental_id").distinct()
        counted.write.mode("append").parquet(f"{location}/counted")
        aside = dated.where(late).select(*FACT_COLUMNS, "booking_date").distinct()
        aside.write.mode("append").parquet(f"{location}/set_aside")

    return start_batches(stream, "append", sink, checkpoint, once)


def _set_aside(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(f"{location}/set_aside").distinct()


def read_set_aside(spark: SparkSession, location: str) -> DataFrame:
    """Bookings recorded after their day closed, or without a calendar date, as they came and each once."""
    return _set_aside(spark, location).select(*FACT_COLUMNS)


def read_daily_bookings(spark: SparkSession, location: str) -> DataFrame:
    """Per booking date: the bookings recorded in time, and the number of late rows."""
    counted = spark.read.parquet(f"{location}/counted").distinct()
    late = _set_aside(spark, location).where("booking_date is not null")
    none = F.lit(0).cast("bigint")
    both = counted.groupBy("booking_date").agg(F.count("rental_id").alias("bookings")).withColumn("late_rows", none)
    both = both.unionByName(
        late.groupBy("booking_date").agg(F.count("*").alias("late_rows")).withColumn("bookings", none)
    )
    return both.groupBy("booking_date").agg(F.sum("bookings").alias("bookings"), F.sum("late_rows").alias("late_rows"))
