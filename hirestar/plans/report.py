"""Stored results: the enriched table, the summary, the EDA run and the report.

Every result is written as a new committed version (``sources.tables``), so
reruns replace results whole and a stopped run leaves the previous complete
results in place.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestar.operators.analyses import EDA_ANALYSES, monthly_revenue_rank, top_customers
from hirestar.operators.enriched import ENRICHED_COLUMNS, rental_enriched, rental_summary
from hirestar.operators.kpis import headline_kpis, top_models
from hirestar.operators.latest import merge_latest
from hirestar.schema import SCHEMAS, Star
from hirestar.sources import tables

FACT_SCHEMA = SCHEMAS["fact_rental"]

MONTH = "booking_month"


def write_enriched(star: Star, location: str, version_folder: str | None = None) -> str:
    """Writes the enriched view partitioned by booking month, sorted by booking date.

    Rows are range-partitioned on booking date (and rental id, so that one
    busy day can still be split) before the write, so each month is written
    by few tasks into few files. Names and places are added after that, so
    they are not shuffled, and one sort serves both the months and their rows.
    """
    keys = ("booking_date", "rental_id")
    bookings = star.fact_rental.count()
    rows = rental_enriched(star, arrange=lambda df: tables.by_range(df, bookings, *keys))
    laid = rows.withColumn(MONTH, F.trunc("booking_date", "month")).sortWithinPartitions(MONTH, *keys)
    if version_folder is not None:
        laid.write.mode("errorifexists").partitionBy(MONTH).parquet(version_folder)
        return version_folder
    return tables.write_table(laid, location, partition_by=[MONTH])


def read_enriched(
    spark: SparkSession, location: str, date_from=None, date_to=None, path: str | None = None
) -> DataFrame:
    """The stored enriched view; a booking-date range prunes months and row groups."""
    df = spark.read.parquet(path) if path else tables.read_table(spark, location)
    if date_from is not None:
        df = df.where((F.col(MONTH) >= F.trunc(F.lit(date_from), "month")) & (F.col("booking_date") >= date_from))
    if date_to is not None:
        df = df.where((F.col(MONTH) <= F.lit(date_to)) & (F.col("booking_date") <= date_to))
    return df.select(*ENRICHED_COLUMNS)


def materialize_enriched(star: Star, location: str) -> DataFrame:
    """Stores the enriched view laid out by booking month and returns the stored copy."""
    write_enriched(star, location)
    return read_enriched(star.spark, location)


def refresh_rental_summary(star: Star, location: str) -> DataFrame:
    """Recomputes the province-by-month scorecard, replaces the stored one, returns it."""
    tables.write_table(rental_summary(star), location)
    return tables.read_table(star.spark, location)


# Analyses of one report submitted to Spark at the same time.
REPORT_CONCURRENCY = 4


def run_eda_report(star: Star, location: str, concurrency: int = REPORT_CONCURRENCY) -> DataFrame:
    """Runs the 24 analyses with default parameters and writes each result.

    The enriched view is stored once in the run's version folder and every
    analysis reads that copy, so the dimension joins run once per report.
    The analyses are independent jobs, submitted from a few threads so that
    the cluster runs them side by side. Results are committed together once
    all are written; returns (analysis, rows).
    """
    spark = star.spark
    version = tables.new_version()
    base = tables.version_path(location, version)
    enriched_path = f"{base}/_enriched"
    write_enriched(star, location, version_folder=enriched_path)
    stored = star.with_enriched(read_enriched(spark, location, path=enriched_path))
    stored.sizes.update(star.sizes)

    def run(name: str) -> tuple[str, int]:
        path = f"{base}/{name}"
        EDA_ANALYSES[name](stored).write.mode("errorifexists").parquet(path)
        return name, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=max(concurrency, 1)) as pool:
        counts = list(pool.map(run, EDA_ANALYSES))
    tables.commit(spark, location, version, list(EDA_ANALYSES))
    return spark.createDataFrame(counts, "analysis string, rows bigint")


def read_eda_result(spark: SparkSession, location: str, analysis: str) -> DataFrame:
    return tables.read_tables(spark, location, [analysis])[analysis]


def _text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, Decimal):
        return f"{value:.2f}"
    return str(value)


FIGURES = (
    "bookings",
    "completed",
    "active",
    "cancelled",
    "no_show",
    "first_booking_date_key",
    "last_booking_date_key",
    "revenue_gross_eur",
    "revenue_completed_eur",
    "promo_pct",
    "lost_pct",
    "incident_pct",
    "best_month",
    "best_month_revenue_eur",
    "top_customer_id",
    "top_customer_spend_eur",
    "top_model",
    "top_model_bookings",
)


def report_figures(star: Star) -> dict[str, str | None]:
    """The 18 headline figures of the executive report as text.

    Each source is an aggregate of at most a few rows, so only those rows
    reach the driver.
    """
    kpi = headline_kpis(star).first().asDict()
    figures = {k: _text(kpi[k]) for k in FIGURES[:12]}
    best = monthly_revenue_rank(star).where(F.col("revenue_rank") == 1).orderBy("month").limit(1).collect()
    figures["best_month"] = best[0]["month"].strftime("%Y-%m") if best else None
    figures["best_month_revenue_eur"] = _text(best[0]["revenue_gross_eur"]) if best else None
    top = top_customers(star, 1).collect()
    figures["top_customer_id"] = _text(top[0]["customer_id"]) if top else None
    figures["top_customer_spend_eur"] = _text(top[0]["total_spent_eur"]) if top else None
    model = top_models(star, 1).collect()
    figures["top_model"] = f"{model[0]['brand']} {model[0]['motorcycle_model']}" if model else None
    figures["top_model_bookings"] = _text(model[0]["bookings"]) if model else None
    return figures


def write_report_figures(star: Star, location: str) -> DataFrame:
    """Writes the report's figures as a (figure, value) table and returns the stored copy."""
    figures = report_figures(star)
    df = star.spark.createDataFrame([(k, figures[k]) for k in FIGURES], "figure string, value string")
    tables.write_table(df.coalesce(1), location)
    return tables.read_table(star.spark, location)


# Rental ids per bucket of the current-bookings table.
BUCKET_WIDTH = 1 << 22


def merge_bookings(feed: DataFrame, location: str, width: int = BUCKET_WIDTH, version: str | None = None) -> str:
    """Merges ``feed`` into the current-bookings table at ``location``; returns the new version.

    ``version`` names it beforehand, for a caller that has results to publish with it.

    Only the rental-id buckets the feed touches are read, merged and
    rewritten. The touched bucket numbers, at most one per ``width`` ids of
    the feed's range, are the only values brought to the driver.
    """
    spark = feed.sparkSession
    base = tables.current_version(spark, location)
    rows = feed.where(F.col("rental_id").isNotNull())
    found = rows.groupBy(tables.bucket_of("rental_id", width).alias("bucket")).count().collect()
    touched, n = sorted(r["bucket"] for r in found), sum(r["count"] for r in found)
    current = tables.read_bucketed(spark, location, FACT_SCHEMA, touched) if base else None
    merged = merge_latest(current, rows)
    n += current.count() if base else 0
    return tables.replace_buckets(merged, location, "rental_id", width, touched, base, version, n)


def upsert_bookings(feed: DataFrame, location: str, width: int = BUCKET_WIDTH) -> DataFrame:
    """Merges booking versions into the current bookings table at ``location``; latest wins.

    The table starts empty when ``location`` has no committed version.
    Returns the whole table after the merge.
    """
    merge_bookings(feed, location, width)
    return tables.read_bucketed(feed.sparkSession, location, FACT_SCHEMA)


def read_current_bookings(spark: SparkSession, location: str) -> DataFrame:
    return tables.read_bucketed(spark, location, FACT_SCHEMA)
