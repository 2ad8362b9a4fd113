"""The province-by-month scorecard, kept right by what each batch of bookings changes.

Next to the current bookings lie the totals behind the scorecard. For a batch,
only its own bookings are looked up: what an older version had added is taken
out, what the newer one adds is put in. The new totals are written before the
merged bookings are committed, under the name of that commit, so both become
visible together. A stopped run leaves the old state, and a batch that is sent
again finds its versions known and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestar.functions import is_completed, is_lost, month_start, percent, ratio
from hirestar.operators.enriched import SUMMARY_COLUMNS, SUMMARY_INPUT, SUMMARY_KEYS, rental_enriched
from hirestar.operators.latest import latest_versions
from hirestar.plans.report import BUCKET_WIDTH, FACT_SCHEMA, merge_bookings
from hirestar.schema import Star
from hirestar.sources import tables

_TOTALS = {
    "bookings": "bigint",
    "completed": "bigint",
    "lost": "bigint",
    "incidents": "bigint",
    "gross": "decimal(28,2)",
    "gross_known": "bigint",
    "net": "decimal(28,2)",
    "net_known": "bigint",
    "days": "bigint",
    "days_known": "bigint",
}
_SCHEMA = ", ".join(
    [f"{SUMMARY_KEYS[0]} string, {SUMMARY_KEYS[1]} string, {SUMMARY_KEYS[2]} date"] + [f"{c} {t}" for c, t in _TOTALS.items()]
)


def _totals_path(location: str, version: str) -> str:
    return f"{location.rstrip('/')}/totals-{version}"


def _read_totals(spark: SparkSession, location: str, version: str | None) -> DataFrame:
    if version is None:
        return spark.createDataFrame([], _SCHEMA)
    return spark.read.schema(_SCHEMA).parquet(_totals_path(location, version))


def _added(rows: DataFrame) -> DataFrame:
    """What enriched rows add to the totals; those with ``sign`` -1 take it out."""

    def counted(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("sign")).otherwise(0))

    def summed(c: str) -> Column:
        return F.coalesce(F.sum(F.col(c) * F.col("sign")), F.lit(0))

    totals = {
        "bookings": F.sum("sign"),
        "completed": counted(is_completed()),
        "lost": counted(is_lost()),
        "incidents": counted(F.col("has_incident")),
        "gross": summed("total_amount"),
        "gross_known": counted(F.col("total_amount").isNotNull()),
        "net": summed("net_before_tax"),
        "net_known": counted(F.col("net_before_tax").isNotNull()),
        "days": summed("rental_days"),
        "days_known": counted(F.col("rental_days").isNotNull()),
    }
    keys = (*SUMMARY_KEYS[:2], month_start("booking_date").alias(SUMMARY_KEYS[2]))
    return rows.groupBy(*keys).agg(*(v.cast(_TOTALS[c]).alias(c) for c, v in totals.items()))


def changed_versions(batch: DataFrame, known: DataFrame) -> DataFrame:
    """The fact rows that ``batch`` puts in (``sign`` 1) and takes out (-1) of the ``known`` current bookings."""
    new = latest_versions(batch)
    times = new.select("rental_id", F.col("created_at").alias("new_time"))
    old = known.join(times, "rental_id")
    replaced = old.where("new_time > created_at").drop("new_time")
    kept = old.where("new_time <= created_at").select("rental_id")
    return (
        new.join(kept, "rental_id", "left_anti")
        .withColumn("sign", F.lit(1))
        .unionByName(replaced.withColumn("sign", F.lit(-1)))
    )


def update_rental_summary(star: Star, batch: DataFrame, location: str, width: int = BUCKET_WIDTH) -> None:
    """Brings the bookings and the scorecard at ``location`` up to date with ``batch``, rows of the fact.

    The dimensions of ``star`` must not change between batches.
    """
    spark = star.spark
    base = tables.current_version(spark, location)
    rows = batch.where("rental_id is not null").select(*FACT_SCHEMA.names)
    touched = [r[0] for r in rows.select(tables.bucket_of("rental_id", width)).distinct().collect()]
    if not touched:
        return
    known = tables.read_bucketed(spark, location, FACT_SCHEMA, touched) if base else rows.limit(0)
    changes = star.with_table("fact_rental", changed_versions(rows, known))
    change = _added(rental_enriched(changes, SUMMARY_INPUT, carry=("sign",)))
    both = _read_totals(spark, location, base).unionByName(change).groupBy(*SUMMARY_KEYS)
    totals = both.agg(*(F.sum(c).cast(t).alias(c) for c, t in _TOTALS.items())).where("bookings <> 0")
    version = tables.new_version()
    totals.coalesce(1).write.parquet(_totals_path(location, version))
    merge_bookings(rows, location, width, version)


def read_updated_summary(spark: SparkSession, location: str) -> DataFrame:
    """The scorecard after all batches so far."""

    def amount(c: str, precision: int) -> Column:
        return F.when(F.col(f"{c}_known") > 0, F.col(c)).cast(f"decimal({precision},2)")

    figures = {
        "total_bookings": F.col("bookings"),
        "completed_bookings": F.col("completed"),
        "lost_bookings": F.col("lost"),
        "lost_booking_rate_pct": percent(F.col("lost"), F.col("bookings")),
        "revenue_gross_eur": amount("gross", 22),
        "revenue_net_before_tax_eur": amount("net", 23),
        "avg_rental_days": ratio(F.col("days"), F.col("days_known"), 2, 10),
        "incident_count": F.col("incidents"),
    }
    totals = _read_totals(spark, location, tables.current_version(spark, location))
    return totals.withColumns(figures).select(*SUMMARY_COLUMNS)
