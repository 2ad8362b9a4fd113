"""Distinct customers in any range of days, from mergeable summaries instead of bookings.

Each day with bookings gets a HyperLogLog sketch of its customers. Sketches
merge without counting a customer twice, so summaries are also kept for blocks
of 2, 4, 8... days. Any range is the union of at most two blocks of each size,
and a question over a year merges about ten sketches, not 365.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirestar.operators.enriched import rental_enriched
from hirestar.schema import Star

# 2**14 registers: a standard error of 0.8 %, exact for small counts.
PRECISION = 14
# The largest blocks hold 2**12 days, eleven years.
LEVELS = 13


def daily_customers(star: Star) -> DataFrame:
    """(day, sketch) of the customers who booked on each day.

    Bookings are combined by customer and day before customers are looked up, so
    a customer with a large share of all bookings costs one row per day.
    """
    booked = rental_enriched(star, ["customer_id", "booking_date"], with_customer=False).distinct()
    known = booked.join(star.dim_customer.select("customer_id"), "customer_id", "left_semi")
    sketch = F.hll_sketch_agg("customer_id", F.lit(PRECISION))
    return known.groupBy(F.col("booking_date").alias("day")).agg(sketch.alias("sketch"))


def in_blocks(daily: DataFrame) -> DataFrame:
    """(level, block, sketch): the summaries of all blocks of 2**level days that have bookings."""
    level = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level")
    return (
        daily.select(F.unix_date("day").alias("day"), "sketch", level)
        .groupBy("level", F.expr("shiftright(day, level)").alias("block"))
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )


def _blocks_of(first: Column, end: Column) -> Column:
    """Blocks (level, block) that make up the days from ``first`` to before ``end``."""

    def of_level(level: Column) -> Column:
        size = F.pow(F.lit(2), level)
        low, high = F.ceil(first / size).cast("int"), F.floor(end / size).cast("int")
        largest = level == LEVELS - 1
        whole = F.when(low < high, F.sequence(low, high - 1))
        # A block next to an odd border has no larger block around it inside the range.
        borders = F.array_compact(
            F.array(F.when((low < high) & (low % 2 != 0), low), F.when((low < high) & (high % 2 != 0), high - 1))
        )
        return F.transform(
            F.coalesce(F.when(largest, whole).otherwise(F.array_distinct(borders)), F.array().cast("array<int>")),
            lambda block: F.struct(level.alias("level"), block.alias("block")),
        )

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), of_level))


def customers_in(ranges: DataFrame, blocks: DataFrame) -> DataFrame:
    """``ranges`` (range_end, range_days) with ``customers_approx``, from the stored ``blocks`` alone.

    A range holds the ``range_days`` days that end with ``range_end``.
    """
    end = F.unix_date("range_end") + 1
    pieces = ranges.select("range_end", "range_days", F.inline(_blocks_of(end - F.col("range_days"), end)))
    found = pieces.join(blocks, ["level", "block"]).groupBy("range_end", "range_days")
    estimate = found.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("customers_approx"))
    return ranges.join(estimate, ["range_end", "range_days"], "left").fillna(0.0, ["customers_approx"])
