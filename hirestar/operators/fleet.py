"""Fleet use over time: motorcycles on hire, clashing hires, transfers between branches, and the feed's recording lag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirestar.operators.enriched import rental_enriched
from hirestar.operators.latest import latest_versions
from hirestar.operators.sequence import previous_in_sequence
from hirestar.schema import Star

ON_HIRE_STATUSES = ("active", "completed")
LATE_AFTER_DAYS = 30
# Hires of at least so many days are spread over blocks of these sizes.
_STEP = 64
_SIZES = [_STEP**k for k in range(7)]


def fleet_daily_occupancy(star: Star) -> DataFrame:
    """Bookings on hire per pickup branch and day.

    A booking that went ahead (status exactly 'active' or 'completed') holds
    its motorcycle from the pickup date up to, not including, the return
    date. Only the latest recorded version of a booking counts. Each booking
    contributes one row per day it spans, and the counts are combined map-side.
    Only days with a motorcycle on hire appear.
    """
    current = star.with_table("fact_rental", latest_versions(star.fact_rental))
    rows = rental_enriched(
        current, ["pickup_branch_id", "pickup_branch_name", "rental_status", "pickup_date", "return_date"]
    ).where(F.col("rental_status").isin(*ON_HIRE_STATUSES) & (F.col("return_date") > F.col("pickup_date")))
    days = rows.select(
        "pickup_branch_id",
        "pickup_branch_name",
        F.explode(F.sequence("pickup_date", F.date_sub("return_date", 1))).alias("day"),
    )
    return (
        days.groupBy(
            F.col("pickup_branch_id").alias("branch_id"), F.col("pickup_branch_name").alias("branch_name"), "day"
        )
        .agg(F.count(F.lit(1)).alias("motorcycles_on_hire"))
        .orderBy("branch_id", "day")
    )


def late_recorded_rows(star: Star, after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Stored rows recorded more than ``after_days`` days after their booking date, per recording month.

    Reads the stored fact directly; the booking date comes from its key.
    """
    fact = star.fact_rental.select(
        F.to_date(F.col("created_at")).alias("recorded"),
        F.try_to_date(F.col("booking_date_key").cast("string"), "yyyyMMdd").alias("booked"),
    ).withColumn("lag_days", F.datediff("recorded", "booked"))
    return (
        fact.where(F.col("lag_days") > after_days)
        .groupBy(F.trunc("recorded", "month").alias("recorded_month"))
        .agg(F.count(F.lit(1)).alias("late_rows"), F.max("lag_days").alias("max_lag_days"))
        .orderBy("recorded_month")
    )


def _hires(star: Star, *columns: str) -> DataFrame:
    """Bookings that went ahead, each once; only the fact is read."""
    rows = latest_versions(star.fact_rental.select("rental_id", "created_at", "motorcycle_id", "status", *columns))
    return rows.where(F.col("status").isin(*ON_HIRE_STATUSES) & F.col("motorcycle_id").isNotNull())


def _day(key: Column) -> Column:
    """A number that never falls as a yyyymmdd key rises, and rises by about one a day, also for keys that are no date."""
    in_year = key % 10000
    day = F.floor(in_year / 100) * 31 + F.least(in_year % 100, F.lit(30))
    return F.floor(key / 10000) * 403 + F.least(day, F.lit(402))


def _blocks(first: Column, last: Column) -> Column:
    """Blocks (size, number) that together hold each day from ``first`` to ``last`` once, the larger ones inside.

    Block ``number`` of a size starts at day ``number * size``. However long
    the range, each size gives fewer than twice ``_STEP`` blocks.
    """

    def numbers(start: Column, end: Column) -> Column:
        return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array().cast("array<bigint>"))

    def of_size(size: int) -> Column:
        low, high = F.ceil(first / size), F.floor((last + 1) / size)
        inner_low, inner_high = F.ceil(first / (size * _STEP)), F.floor((last + 1) / (size * _STEP))
        around = F.concat(numbers(low, inner_low * _STEP), numbers(inner_high * _STEP, high))
        own = numbers(low, high) if size == _SIZES[-1] else F.when(inner_low < inner_high, around).otherwise(numbers(low, high))
        return F.transform(own, lambda n: F.struct(F.lit(size).cast("bigint").alias("size"), n.alias("number")))

    return F.concat(*map(of_size, _SIZES))


def double_bookings(star: Star) -> DataFrame:
    """Pairs of bookings that have the same motorcycle on hire at the same time.

    A hire is spread over the days it lasts and meets the hires that start on
    one of them. Each pair therefore meets once, on the day the later hire
    starts, and hires that do not overlap hardly ever meet. A long hire, such as
    one with a mistyped return, is spread over blocks of days instead.
    """
    hires = (
        _hires(star, "pickup_date_key", "return_date_key")
        .where("pickup_date_key < return_date_key")
        .withColumns({"first": _day(F.col("pickup_date_key")), "last": _day(F.col("return_date_key"))})
    )
    is_long = F.col("last") - F.col("first") >= _STEP
    out = hires.select(
        "motorcycle_id",
        F.col("rental_id").alias("a"),
        F.col("pickup_date_key").alias("a_from"),
        F.col("return_date_key").alias("a_to"),
        "first",
        "last",
    )
    starting = hires.select(
        "motorcycle_id",
        F.col("rental_id").alias("b"),
        F.col("pickup_date_key").alias("b_from"),
        F.col("return_date_key").alias("b_to"),
        F.col("first").alias("number"),
    )
    by_day = out.where(~is_long).withColumn("number", F.explode(F.sequence("first", "last")))
    met = by_day.join(starting, ["motorcycle_id", "number"])
    long = out.where(is_long)
    in_blocks = starting.join(long.select("motorcycle_id").distinct(), "motorcycle_id", "left_semi").select(
        "motorcycle_id", "b", "b_from", "b_to", F.explode(F.lit(_SIZES)).alias("size"), "number"
    )
    met_long = long.select("*", F.inline(_blocks(F.col("first"), F.col("last")))).join(
        in_blocks.withColumn("number", F.floor(F.col("number") / F.col("size"))), ["motorcycle_id", "size", "number"]
    )
    earlier = (F.col("a_from") < F.col("b_from")) | ((F.col("a_from") == F.col("b_from")) & (F.col("a") < F.col("b")))
    return (
        met.unionByName(met_long.drop("size"))
        .where(earlier & (F.col("b_from") < F.col("a_to")))
        .select(
            "motorcycle_id",
            F.least("a", "b").alias("rental_id"),
            F.greatest("a", "b").alias("other_rental_id"),
            F.col("b_from").alias("overlap_from_key"),
            F.least("a_to", "b_to").alias("overlap_to_key"),
        )
    )


def motorcycle_idle_time(star: Star) -> DataFrame:
    """Days and longest spell without a hire, for every motorcycle of the fleet.

    The period runs from the first to the last day on which any motorcycle was
    on hire. Hires are first combined by motorcycle and pickup day, so no
    motorcycle has more rows than the calendar has days. Walking through them in
    order, a hire adds the days after the latest return so far, and a pickup
    after that return ends an idle spell.
    """
    day = star.dim_calendar.select("date_key", "date_value")
    hires = (
        _hires(star, "pickup_date_key", "return_date_key")
        .join(day.toDF("pickup_date_key", "pickup"), "pickup_date_key")
        .join(day.toDF("return_date_key", "return"), "return_date_key")
        .where("pickup < return")
        .groupBy("motorcycle_id", "pickup")
        .agg(F.max("return").alias("return"))
    )
    earlier = Window.partitionBy("motorcycle_id").orderBy("pickup").rowsBetween(Window.unboundedPreceding, -1)
    free = F.coalesce(F.max("return").over(earlier), F.col("pickup"))

    def spell(start: Column | str, end: Column | str) -> Column:
        # Of equally long spells the earliest is the greatest.
        return F.struct(F.datediff(end, start).alias("days"), (-F.unix_date(start)).alias("start"))

    used = (
        hires.withColumn("free", free)
        .groupBy("motorcycle_id")
        .agg(
            F.sum(F.greatest(F.datediff("return", F.greatest("free", "pickup")), F.lit(0))).alias("hired_days"),
            F.max(spell("free", "pickup")).alias("longest"),
            F.min("pickup").alias("first"),
            F.max("return").alias("last"),
        )
    )
    start = used.agg(F.min("first").alias("start")).scalar()
    end = used.agg(F.max("last").alias("end")).scalar()
    longest = F.greatest(spell("start", F.coalesce("first", "end")), "longest", spell("last", "end"))
    zero = F.lit(0).cast("bigint")
    return (
        star.dim_motorcycle.select("motorcycle_id")
        .join(used, "motorcycle_id", "left")
        .withColumns({"start": start, "end": end})
        .withColumn("hired_days", F.coalesce("hired_days", zero))
        .withColumn("spell", longest)
        .select(
            "motorcycle_id",
            "hired_days",
            F.coalesce(F.datediff("end", "start") - F.col("hired_days"), zero).alias("idle_days"),
            F.coalesce(F.col("spell.days").cast("bigint"), zero).alias("longest_idle_days"),
            F.when(F.col("spell.days") > 0, F.date_from_unix_date(-F.col("spell.start"))).alias("longest_idle_from"),
        )
    )


def fleet_relocations(star: Star) -> DataFrame:
    """Transfers between branches, needed where a motorcycle's next hire starts elsewhere than the last one ended."""
    hires = previous_in_sequence(
        _hires(star, "pickup_date_key", "return_date_key", "branch_pickup_id", "branch_return_id"),
        entity="motorcycle_id",
        day="pickup_date_key",
        order=["return_date_key", "rental_id"],
        value="branch_return_id",
        out="from_branch_id",
    )
    return (
        hires.where("from_branch_id <> branch_pickup_id")
        .groupBy("from_branch_id", F.col("branch_pickup_id").alias("to_branch_id"), "motorcycle_id")
        .agg(F.count("*").alias("n"))
        .groupBy("from_branch_id", "to_branch_id")
        .agg(F.sum("n").alias("transfers"), F.count("*").alias("motorcycles"))
        .orderBy("from_branch_id", "to_branch_id")
    )
