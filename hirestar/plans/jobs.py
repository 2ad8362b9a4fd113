"""Runnable jobs: each reads the star stored under ``root`` and returns its result.

``root`` holds one Parquet table per star table (``<root>/fact_rental.parquet``
and so on). These are the entry points a scheduler or notebook calls; the
operators they wrap take a ``Star`` and can be composed freely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestar.operators import (
    accrual,
    analyses,
    changes,
    corrections,
    current,
    enriched,
    fleet,
    kpis,
    quality,
    returning,
    scorecards,
    spotchecks,
)
from hirestar.plans import load, publish, reach, report, scorecard, warehouse
from hirestar.schema import TABLES, Star
from hirestar.session import job_folder
from hirestar.sources import catalog, inventory, layout, tables
from hirestar.sources.parquet import read_star, table_path
from hirestar.streaming import daily
from hirestar.streaming import jobs as streams


def _star(spark: SparkSession, root: str):
    return read_star(spark, root)


def rental_enriched(spark: SparkSession, root: str) -> DataFrame:
    return enriched.rental_enriched(_star(spark, root))


def rental_summary(spark: SparkSession, root: str) -> DataFrame:
    return enriched.rental_summary(_star(spark, root))


def net_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue of every booking; also registers the tables and the SQL function of the same meaning."""
    star = _star(spark, root)
    catalog.register(spark, star)
    return enriched.net_revenue(star)


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    return analyses.table_counts(_star(spark, root))


def enriched_preview(spark: SparkSession, root: str) -> DataFrame:
    return analyses.enriched_preview(_star(spark, root))


def status_distribution(spark: SparkSession, root: str) -> DataFrame:
    return analyses.status_distribution(_star(spark, root))


def revenue_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return analyses.revenue_by_channel(_star(spark, root))


def revenue_by_province(spark: SparkSession, root: str) -> DataFrame:
    return analyses.revenue_by_province(_star(spark, root))


def promo_usage(spark: SparkSession, root: str) -> DataFrame:
    return analyses.promo_usage(_star(spark, root))


def duration_segments(spark: SparkSession, root: str) -> DataFrame:
    return analyses.duration_segments(_star(spark, root))


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    return analyses.top_customers(_star(spark, root))


def customers_above_average(spark: SparkSession, root: str) -> DataFrame:
    return analyses.customers_above_average(_star(spark, root))


def monthly_running_revenue(spark: SparkSession, root: str) -> DataFrame:
    return analyses.monthly_running_revenue(_star(spark, root))


def monthly_revenue_rank(spark: SparkSession, root: str) -> DataFrame:
    return analyses.monthly_revenue_rank(_star(spark, root))


def weekend_vs_weekday(spark: SparkSession, root: str) -> DataFrame:
    return analyses.weekend_vs_weekday(_star(spark, root))


def incident_rates(spark: SparkSession, root: str) -> DataFrame:
    return analyses.incident_rates(_star(spark, root))


def net_revenue_by_rental(spark: SparkSession, root: str) -> DataFrame:
    return analyses.net_revenue_by_rental(_star(spark, root))


def tax_audit(spark: SparkSession, root: str) -> DataFrame:
    return analyses.tax_audit(_star(spark, root))


def fleet_utilization(spark: SparkSession, root: str) -> DataFrame:
    return analyses.fleet_utilization(_star(spark, root))


def repeat_customers(spark: SparkSession, root: str) -> DataFrame:
    return analyses.repeat_customers(_star(spark, root))


def customer_ticket_delta(spark: SparkSession, root: str) -> DataFrame:
    return analyses.customer_ticket_delta(_star(spark, root))


def branch_flows(spark: SparkSession, root: str) -> DataFrame:
    return analyses.branch_flows(_star(spark, root))


def pricing_by_duration(spark: SparkSession, root: str) -> DataFrame:
    return analyses.pricing_by_duration(_star(spark, root))


def brand_popularity(spark: SparkSession, root: str) -> DataFrame:
    return analyses.brand_popularity(_star(spark, root))


def motorcycles_above_category(spark: SparkSession, root: str) -> DataFrame:
    return analyses.motorcycles_above_category(_star(spark, root))


def deposit_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return analyses.deposit_outcomes(_star(spark, root))


def summary_report(spark: SparkSession, root: str) -> DataFrame:
    return analyses.summary_report(_star(spark, root))


def headline_kpis(spark: SparkSession, root: str) -> DataFrame:
    return kpis.headline_kpis(_star(spark, root))


def completed_revenue_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return kpis.completed_revenue_by_channel(_star(spark, root))


def completed_revenue_by_province(spark: SparkSession, root: str) -> DataFrame:
    return kpis.completed_revenue_by_province(_star(spark, root))


def top_models(spark: SparkSession, root: str) -> DataFrame:
    return kpis.top_models(_star(spark, root))


def tax_audit_full(spark: SparkSession, root: str) -> DataFrame:
    return scorecards.tax_audit_full(_star(spark, root))


def customer_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return scorecards.customer_scorecard(_star(spark, root))


def motorcycle_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return scorecards.motorcycle_scorecard(_star(spark, root))


def branch_net_flow(spark: SparkSession, root: str) -> DataFrame:
    return scorecards.branch_net_flow(_star(spark, root))


def approx_repeat_customers(spark: SparkSession, root: str) -> DataFrame:
    return scorecards.approx_repeat_customers(_star(spark, root))


def approx_monthly_customers(spark: SparkSession, root: str) -> DataFrame:
    return scorecards.approx_monthly_customers(_star(spark, root))


def fleet_daily_occupancy(spark: SparkSession, root: str) -> DataFrame:
    return fleet.fleet_daily_occupancy(_star(spark, root))


def late_recorded_rows(spark: SparkSession, root: str) -> DataFrame:
    return fleet.late_recorded_rows(_star(spark, root))


def date_key_to_date(spark: SparkSession, root: str) -> DataFrame:
    return spotchecks.date_key_to_date(_star(spark, root))


def rental_day_span(spark: SparkSession, root: str) -> DataFrame:
    return spotchecks.rental_day_span(_star(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(_star(spark, root))


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_primary_keys(_star(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(_star(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_foreign_keys(_star(spark, root))


def check_rules(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_rules(_star(spark, root))


def validate_star(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_star(_star(spark, root))


def flag_maintenance(spark: SparkSession, root: str) -> DataFrame:
    """Fleet count per status after flagging motorcycles with incidents."""
    return changes.fleet_by_status(changes.flag_maintenance(_star(spark, root)))


def delete_cancelled(spark: SparkSession, root: str) -> DataFrame:
    """Bookings left after removing the cancelled ones."""
    return changes.rentals_remaining(changes.delete_cancelled(_star(spark, root)))


def insert_promo(spark: SparkSession, root: str) -> DataFrame:
    """The campaign promo as stored after a checked insert."""
    star = _star(spark, root)
    return changes.promos_with_id(changes.insert_promo(star, changes.demo_promo(star)))


def load_star_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return load.load_star_quarantine(_star(spark, root), job_folder(spark, "load_star_quarantine", root))


def upsert_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Merges the stored booking versions into a new current-bookings table."""
    star = _star(spark, root)
    return report.upsert_bookings(star.fact_rental, job_folder(spark, "upsert_bookings", root))


def _fact_layout(spark: SparkSession, root: str) -> str:
    """The folder of the laid-out fact, whose current version belongs to the present source files."""
    folder = job_folder(spark, "fact_layout", root)
    state = inventory.generation(spark, table_path(root, "fact_rental"), f"{folder}/files", added=False)
    return f"{folder}/{state}"


def write_fact_layout(spark: SparkSession, root: str) -> DataFrame:
    """Writes the fact in the lookup layout and summarises the stored copy by month."""
    target = _fact_layout(spark, root)
    layout.write_fact(_star(spark, root).fact_rental, target)
    return layout.fact_by_month(layout.read_fact(spark, target))


def scan_fact(spark: SparkSession, root: str) -> DataFrame:
    """Bookings of July 2025 picked up at branch 301, from the laid-out fact, which is written only if the source changed."""
    target = _fact_layout(spark, root)
    if tables.current_version(spark, target) is None:
        layout.write_fact(_star(spark, root).fact_rental, target)
    return layout.scan_fact(spark, target, 20250701, 20250731, branch_pickup_id=301)


def register_catalog(spark: SparkSession, root: str) -> DataFrame:
    catalog.register(spark, _star(spark, root))
    return catalog.catalog_listing(spark)


def create_star_schema(spark: SparkSession, root: str) -> DataFrame:
    stored = Star(**{t: spark.read.parquet(table_path(root, t)) for t in TABLES})
    return catalog.create_star_schema(spark, like=stored)


def run_eda_report(spark: SparkSession, root: str) -> DataFrame:
    return report.run_eda_report(_star(spark, root), job_folder(spark, "eda_report", root)).orderBy("analysis")


def materialize_enriched(spark: SparkSession, root: str) -> DataFrame:
    return report.materialize_enriched(_star(spark, root), job_folder(spark, "rental_enriched", root))


def refresh_rental_summary(spark: SparkSession, root: str) -> DataFrame:
    return report.refresh_rental_summary(_star(spark, root), job_folder(spark, "rental_summary", root))


def report_figures(spark: SparkSession, root: str) -> DataFrame:
    return report.write_report_figures(_star(spark, root), job_folder(spark, "report_figures", root))


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return current.customer_cohorts(_star(spark, root))


def promo_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    return current.promo_effectiveness(_star(spark, root))


def revenue_restatement(spark: SparkSession, root: str) -> DataFrame:
    return current.revenue_restatement(_star(spark, root))


def double_bookings(spark: SparkSession, root: str) -> DataFrame:
    return fleet.double_bookings(_star(spark, root))


def accrued_revenue(spark: SparkSession, root: str) -> DataFrame:
    return accrual.accrued_revenue(_star(spark, root))


def motorcycle_idle_time(spark: SparkSession, root: str) -> DataFrame:
    return fleet.motorcycle_idle_time(_star(spark, root))


def customer_return_curve(spark: SparkSession, root: str) -> DataFrame:
    return returning.customer_return_curve(_star(spark, root))


def booking_corrections(spark: SparkSession, root: str) -> DataFrame:
    return corrections.booking_corrections(_star(spark, root).fact_rental)


def customer_reach(spark: SparkSession, root: str) -> DataFrame:
    return reach.customer_reach(_star(spark, root), job_folder(spark, "customer_reach", root))


def fleet_relocations(spark: SparkSession, root: str) -> DataFrame:
    return fleet.fleet_relocations(_star(spark, root))


def unify_customers(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.unify_customers(_star(spark, root), job_folder(spark, "unified_customers", root))


def forecast_branch_demand(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.branch_forecast(_star(spark, root), job_folder(spark, "branch_demand", root))


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.refresh_warehouse(_star(spark, root))


def publish_star(spark: SparkSession, root: str) -> DataFrame:
    return publish.publish_star(_star(spark, root), job_folder(spark, "published_star", root))


def _stream_fact(spark: SparkSession, root: str) -> DataFrame:
    return streams.fact_stream(spark, table_path(root, "fact_rental"))


def _run_stream(spark: SparkSession, root: str, job: str, start) -> str:
    """Runs a stream over the fact from where it stopped, or from the start once the fact was written anew."""
    base = job_folder(spark, job, root)
    folder = f"{base}/{inventory.generation(spark, table_path(root, 'fact_rental'), f'{base}/files')}"
    streams.run_to_end(start(f"{folder}/table", f"{folder}/checkpoint"))
    return f"{folder}/table"


def streaming_rental_summary(spark: SparkSession, root: str) -> DataFrame:
    star = _star(spark, root)
    table = _run_stream(
        spark, root, "streaming_rental_summary",
        lambda t, c: streams.start_rental_summary(star, _stream_fact(spark, root), t, c),
    )
    return tables.read_table(spark, table).orderBy(
        "booking_month", "pickup_autonomous_community", "pickup_province"
    )


def streaming_headline_kpis(spark: SparkSession, root: str) -> DataFrame:
    star = _star(spark, root)
    table = _run_stream(
        spark, root, "streaming_headline_kpis",
        lambda t, c: streams.start_headline_kpis(star, _stream_fact(spark, root), t, c),
    )
    return tables.read_table(spark, table)


def streaming_channel_revenue(spark: SparkSession, root: str) -> DataFrame:
    star = _star(spark, root)
    table = _run_stream(
        spark, root, "streaming_channel_revenue",
        lambda t, c: streams.start_channel_revenue(star, _stream_fact(spark, root), t, c),
    )
    return tables.read_table(spark, table).orderBy(F.desc("revenue_gross_eur"), "channel_name")


def update_rental_summary(spark: SparkSession, root: str) -> DataFrame:
    """Brings the stored scorecard up to date with the files that arrived since the last call."""
    star = _star(spark, root)
    table = _run_stream(
        spark, root, "update_rental_summary",
        lambda t, c: streams.start_summary_updates(star, _stream_fact(spark, root), t, c),
    )
    return scorecard.read_updated_summary(spark, table)


def streaming_current_bookings(spark: SparkSession, root: str) -> DataFrame:
    table = _run_stream(
        spark, root, "streaming_current_bookings",
        lambda t, c: streams.start_current_bookings(_stream_fact(spark, root), t, c),
    )
    return report.read_current_bookings(spark, table)


def streaming_daily_bookings(spark: SparkSession, root: str) -> DataFrame:
    star = _star(spark, root)
    table = _run_stream(
        spark, root, "streaming_daily_bookings",
        lambda t, c: daily.start_daily_bookings(star, _stream_fact(spark, root), t, c),
    )
    return daily.read_daily_bookings(spark, table)
