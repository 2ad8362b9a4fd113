"""Jobs that keep derived tables: the clean warehouse, unified customers and branch demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestar.operators.accounts import master_accounts, move_bookings
from hirestar.operators.enriched import rental_enriched, rental_summary
from hirestar.operators.forecast import branch_demand, forecast_branch_demand
from hirestar.operators.latest import latest_versions
from hirestar.plans.load import load_star_quarantine, read_quarantine, read_quarantine_loaded
from hirestar.schema import TABLES, Star
from hirestar.session import checkpoint_root
from hirestar.sources import tables
from hirestar.sources.catalog import ENRICHED_VIEW, SUMMARY_VIEW, register

VIEWS = (ENRICHED_VIEW, SUMMARY_VIEW)


def warehouse_folder(spark: SparkSession) -> str:
    """Where the session's shared folder keeps the warehouse."""
    return f"{checkpoint_root(spark)}/hirestar/warehouse/current"


def refresh_warehouse(star: Star, location: str | None = None) -> DataFrame:
    """Turns a raw export into the stored clean star and its two views; returns the scorecard.

    Only the latest version of each booking is loaded. Rows that break a
    constraint go to the quarantine with its name. Tables, views and quarantine
    form one version: readers see all of the new run or all of the one before.
    """
    spark = star.spark
    location = location or warehouse_folder(spark)
    version = tables.new_version()
    base = tables.version_path(location, version)
    tables.write_table(latest_versions(star.fact_rental), f"{base}/latest_bookings")
    load_star_quarantine(star.with_table("fact_rental", tables.read_table(spark, f"{base}/latest_bookings")), base)
    loaded = read_quarantine_loaded(spark, base)
    views = dict(zip(VIEWS, (rental_enriched(loaded), rental_summary(loaded)), strict=True))
    tables.write_tables(views, f"{base}/views")
    tables.commit(spark, location, version, [*TABLES, *VIEWS])
    return tables.read_tables(spark, f"{base}/views", [SUMMARY_VIEW])[SUMMARY_VIEW]


def _current(spark: SparkSession, location: str | None) -> str:
    location = location or warehouse_folder(spark)
    version = tables.current_version(spark, location)
    if version is None:
        raise FileNotFoundError(f"no warehouse at {location}: run refresh_warehouse first")
    return tables.version_path(location, version)


def open_warehouse(spark: SparkSession, location: str | None = None) -> Star:
    """Makes the stored tables, both views and the net-revenue function available to SQL under their names."""
    base = _current(spark, location)
    star = read_quarantine_loaded(spark, base)
    register(spark, star)
    for name, view in tables.read_tables(spark, f"{base}/views", list(VIEWS)).items():
        view.createOrReplaceTempView(name)
    return star


def read_rejected(spark: SparkSession, location: str | None = None) -> dict[str, DataFrame]:
    """The rows of each table that the last refresh did not load, with the constraints they break."""
    return read_quarantine(spark, _current(spark, location))


def unify_customers(star: Star, location: str) -> DataFrame:
    """Stores the customers and bookings with one account per person; returns each account's master and bookings."""
    tables.write_table(master_accounts(star.dim_customer), f"{location}/accounts")
    masters = tables.read_table(star.spark, f"{location}/accounts")
    own = masters.where("customer_id = master_customer_id").select("customer_id")
    current = latest_versions(star.fact_rental)
    tables.write_tables(
        {
            "dim_customer": star.dim_customer.join(own, "customer_id", "left_semi"),
            "fact_rental": move_bookings(current, masters),
        },
        f"{location}/unified",
    )
    latest = star.fact_rental.groupBy("rental_id").agg(F.max_by("customer_id", "created_at").alias("customer_id"))
    per = latest.groupBy("customer_id").agg(F.count("*").alias("bookings"))
    return masters.join(per, "customer_id", "left").select(
        "customer_id", "master_customer_id", F.coalesce("bookings", F.lit(0).cast("bigint")).alias("bookings")
    )


def read_unified(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """The tables ``dim_customer`` and ``fact_rental`` that ``unify_customers`` stored."""
    return tables.read_tables(spark, f"{location}/unified", ["dim_customer", "fact_rental"])


def branch_forecast(star: Star, location: str) -> DataFrame:
    """Stores the monthly demand per branch and returns its last months with the forecast."""
    tables.write_table(branch_demand(star), location)
    return forecast_branch_demand(tables.read_table(star.spark, location), star.dim_branch)
