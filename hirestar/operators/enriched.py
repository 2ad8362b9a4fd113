"""The enriched booking view, the province-by-month summary and net revenue.

``rental_enriched`` is the fact joined to every dimension. A row survives only
when all its references other than the promo resolve, so every dimension takes
part in the join even when none of its columns is asked for: those joins run
as semi-joins on the key alone. Columns not asked for are never read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirestar.functions import (
    NO_PROMO,
    has_incident,
    is_completed,
    is_lost,
    mean_days,
    month_start,
    net_before_tax,
    net_revenue as net_revenue_expr,
    percent,
)
from hirestar.operators.joins import is_small, join_dimension
from hirestar.schema import Star

# Output columns of the enriched view, in order, with the fact column each is
# copied from (None for dimension columns and derived ones).
FACT_COLUMNS = {
    "rental_id": "rental_id",
    "booking_reference": "booking_reference",
    "rental_status": "status",
    "deposit_status": "deposit_status",
    "created_at": "created_at",
    "customer_id": "customer_id",
    "motorcycle_id": "motorcycle_id",
    "pickup_branch_id": "branch_pickup_id",
    "return_branch_id": "branch_return_id",
    "rental_days": "rental_days",
    "daily_rate": "daily_rate",
    "subtotal": "subtotal",
    "discount_amount": "discount_amount",
    "tax_amount": "tax_amount",
    "total_amount": "total_amount",
    "deposit_amount": "deposit_amount",
    "damage_fee": "damage_fee",
    "traffic_fines": "traffic_fines",
}

DERIVED = {
    "net_before_tax": ("subtotal", "discount_amount"),
    "has_incident": ("damage_fee", "traffic_fines"),
}

ENRICHED_COLUMNS = (
    "rental_id",
    "booking_reference",
    "rental_status",
    "deposit_status",
    "created_at",
    "customer_id",
    "first_name",
    "last_name",
    "nationality",
    "is_tourist",
    "motorcycle_id",
    "brand",
    "motorcycle_model",
    "motorcycle_category",
    "engine_cc",
    "pickup_branch_id",
    "pickup_branch_name",
    "pickup_city",
    "pickup_province",
    "pickup_autonomous_community",
    "return_branch_id",
    "return_branch_name",
    "channel_name",
    "payment_method",
    "promo_code",
    "booking_date",
    "pickup_date",
    "return_date",
    "rental_days",
    "daily_rate",
    "subtotal",
    "discount_amount",
    "net_before_tax",
    "tax_amount",
    "total_amount",
    "deposit_amount",
    "damage_fee",
    "traffic_fines",
    "has_incident",
)


def _roles(star: Star) -> list[tuple[str, DataFrame, str, str, dict[str, str]]]:
    """Each dimension role: (table for sizing, dimension, fact key, dim key, {output: dim column})."""
    cal = star.dim_calendar
    pickup_branch = star.dim_branch.join(
        star.dim_province.select("province_id", "province_name", "autonomous_community"),
        "province_id",
        "inner",
    )
    return [
        ("dim_channel", star.dim_channel, "channel_id", "channel_id", {"channel_name": "channel_name"}),
        (
            "dim_payment_method",
            star.dim_payment_method,
            "payment_method_id",
            "payment_method_id",
            {"payment_method": "method_name"},
        ),
        ("dim_calendar", cal, "booking_date_key", "date_key", {"booking_date": "date_value"}),
        ("dim_calendar", cal, "pickup_date_key", "date_key", {"pickup_date": "date_value"}),
        ("dim_calendar", cal, "return_date_key", "date_key", {"return_date": "date_value"}),
        (
            "dim_branch",
            pickup_branch,
            "branch_pickup_id",
            "branch_id",
            {
                "pickup_branch_name": "branch_name",
                "pickup_city": "city",
                "pickup_province": "province_name",
                "pickup_autonomous_community": "autonomous_community",
            },
        ),
        ("dim_branch", star.dim_branch, "branch_return_id", "branch_id", {"return_branch_name": "branch_name"}),
        (
            "dim_motorcycle",
            star.dim_motorcycle,
            "motorcycle_id",
            "motorcycle_id",
            {
                "brand": "brand",
                "motorcycle_model": "model",
                "motorcycle_category": "category",
                "engine_cc": "engine_cc",
            },
        ),
        (
            "dim_customer",
            star.dim_customer,
            "customer_id",
            "customer_id",
            {
                "first_name": "first_name",
                "last_name": "last_name",
                "nationality": "nationality",
                "is_tourist": "is_tourist",
            },
        ),
    ]


def rental_enriched(
    star: Star,
    columns: Iterable[str] | None = None,
    with_customer: bool = True,
    carry: tuple[str, ...] = (),
    arrange: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """One row per stored booking whose references (other than promo) all resolve.

    ``columns`` limits the output to those enriched columns, in view order;
    the row set is the same whatever is asked for. Without ``with_customer`` the
    customer is not looked up, for callers that group by ``customer_id`` first
    and join one row per customer: one customer may hold a large share of all
    bookings. ``carry`` names further columns of the fact to pass on unchanged.
    Small dimensions (counted
    first) are broadcast; large ones, customer and motorcycle at scale, are
    shuffled joins, run first so that the names and places of the other
    dimensions are never shuffled. The customer, the largest, comes before all.
    ``arrange`` repartitions the rows by their rental id or booking date, likewise
    before the small dimensions add names and places; the result keeps its partitions.
    """
    wanted = list(ENRICHED_COLUMNS) if columns is None else list(columns)
    unknown = set(wanted) - set(ENRICHED_COLUMNS)
    if unknown:
        raise ValueError(f"not enriched columns: {sorted(unknown)}")
    if star.enriched is not None and not carry:
        rows = star.enriched.select(*wanted)
        return arrange(rows) if arrange else rows
    need = set(wanted)

    roles = [r for r in _roles(star) if with_customer or r[0] != "dim_customer"]
    fact_cols = {FACT_COLUMNS[c] for c in need if c in FACT_COLUMNS}
    for c, sources in DERIVED.items():
        if c in need:
            fact_cols.update(sources)
    fact_cols.update(r[2] for r in roles)
    fact_cols.update(carry)
    if "promo_code" in need:
        fact_cols.add("promo_id")
    df = star.fact_rental.select(*sorted(fact_cols))

    def join_role(df: DataFrame, role: tuple) -> DataFrame:
        table, dim, fact_key, dim_key, outputs = role
        picked = {out: src for out, src in outputs.items() if out in need}
        small = is_small(star, table)
        if not picked:
            return join_dimension(df, dim.select(dim_key), fact_key, dim_key, "left_semi", small)
        right = dim.select(dim_key, *[F.col(src).alias(out) for out, src in picked.items()])
        how = "left" if table == "dim_promo" else "inner"
        return join_dimension(df, right, fact_key, dim_key, how, small)

    if "promo_code" in need:
        roles.append(("dim_promo", star.dim_promo, "promo_id", "promo_id", {"promo_code": "code"}))
    late = {r[2] for r in roles if is_small(star, r[0]) and not (arrange and r[2] == "booking_date_key")}
    early = sorted((r for r in roles if r[2] not in late), key=lambda r: r[0] != "dim_customer")
    df = reduce(join_role, early, df)
    if arrange:
        df = arrange(df)
    df = reduce(join_role, (r for r in roles if r[2] in late), df)
    if "promo_code" in need:
        df = df.withColumn("promo_code", F.coalesce(F.col("promo_code"), F.lit(NO_PROMO)))

    out: list[Column] = []
    for c in wanted:
        if c in FACT_COLUMNS:
            out.append(F.col(FACT_COLUMNS[c]).alias(c))
        elif c == "net_before_tax":
            out.append(net_before_tax().alias(c))
        elif c == "has_incident":
            out.append(has_incident().alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out, *carry)


SUMMARY_KEYS = ("pickup_autonomous_community", "pickup_province", "booking_month")

SUMMARY_COLUMNS = SUMMARY_KEYS + (
    "total_bookings",
    "completed_bookings",
    "lost_bookings",
    "lost_booking_rate_pct",
    "revenue_gross_eur",
    "revenue_net_before_tax_eur",
    "avg_rental_days",
    "incident_count",
)


def summarize_by_province_month(rows: DataFrame) -> DataFrame:
    """The scorecard aggregate over enriched rows carrying the needed columns.

    All aggregates are algebraic, so each map task combines its rows before
    the shuffle and a hot group costs one row per task.
    """
    lost = F.count_if(is_lost())
    return (
        rows.groupBy(
            "pickup_autonomous_community",
            "pickup_province",
            month_start("booking_date").alias("booking_month"),
        )
        .agg(
            F.count(F.lit(1)).alias("total_bookings"),
            F.count_if(is_completed()).alias("completed_bookings"),
            lost.alias("lost_bookings"),
            F.sum("total_amount").alias("revenue_gross_eur"),
            F.sum("net_before_tax").alias("revenue_net_before_tax_eur"),
            mean_days("rental_days").alias("avg_rental_days"),
            F.count_if(F.col("has_incident")).alias("incident_count"),
        )
        .withColumn("lost_booking_rate_pct", percent(F.col("lost_bookings"), F.col("total_bookings")))
        .select(*SUMMARY_COLUMNS)
    )


SUMMARY_INPUT = (
    "pickup_autonomous_community",
    "pickup_province",
    "booking_date",
    "rental_status",
    "total_amount",
    "net_before_tax",
    "rental_days",
    "has_incident",
)


def rental_summary(star: Star) -> DataFrame:
    """Province by booking month scorecard over all statuses; unordered."""
    return summarize_by_province_month(rental_enriched(star, SUMMARY_INPUT))


def latest_net_revenue(fact: DataFrame) -> DataFrame:
    """Net revenue of each rental id, decided by its latest recorded version.

    The version choice is a ``max_by`` aggregate, so it combines map-side.
    """
    latest = fact.groupBy("rental_id").agg(
        F.max_by(F.struct("status", "subtotal", "discount_amount"), "created_at").alias("v")
    )
    return latest.select(
        "rental_id",
        F.when(is_lost("v.status"), F.lit(0).cast("decimal(12,2)"))
        .otherwise(F.col("v.subtotal") - F.col("v.discount_amount"))
        .cast("decimal(12,2)")
        .alias("net_revenue_eur"),
    )


def net_revenue(star: Star, ids: DataFrame | None = None) -> DataFrame:
    """Net revenue before tax per rental id; 0.00 when lost, unknown or null.

    ``ids`` is a DataFrame with a ``rental_id`` column; by default every
    distinct id of the fact. Unknown and null ids give 0.00.
    """
    known = latest_net_revenue(star.fact_rental.where(F.col("rental_id").isNotNull()))
    if ids is None:
        return known
    asked = ids.select(F.col("rental_id").cast("bigint").alias("rental_id"))
    return asked.join(known, "rental_id", "left").select(
        "rental_id",
        F.coalesce(F.col("net_revenue_eur"), F.lit(0).cast("decimal(12,2)")).alias("net_revenue_eur"),
    )


__all__ = [
    "ENRICHED_COLUMNS",
    "SUMMARY_COLUMNS",
    "latest_net_revenue",
    "net_revenue",
    "net_revenue_expr",
    "rental_enriched",
    "rental_summary",
    "summarize_by_province_month",
]
