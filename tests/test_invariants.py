"""Laws that tie the queries together, on the stored test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirestar.operators import analyses, changes, enriched, kpis, scorecards
from hirestar.operators.latest import merge_latest
from hirestar.sources.parquet import read_star
from tests.conftest import rows, same_rows, scale_dir


@pytest.fixture(scope="module")
def star(spark):
    return read_star(spark, scale_dir("sf0.001"))


def test_enriched_never_exceeds_fact(star):
    assert enriched.rental_enriched(star).count() <= star.fact_rental.count()


def test_summary_adds_up_to_enriched_and_kpis(star):
    n = enriched.rental_enriched(star, ["rental_id"]).count()
    summary = enriched.rental_summary(star).agg(
        F.sum("total_bookings"), F.sum("revenue_gross_eur")
    ).first()
    kpi = kpis.headline_kpis(star).first()
    assert summary[0] == n == kpi["bookings"]
    assert summary[1] == kpi["revenue_gross_eur"]


def test_running_revenue_ends_at_completed_revenue(star):
    last = analyses.monthly_running_revenue(star).orderBy(F.desc("month")).first()
    assert last["revenue_running_eur"] == kpis.headline_kpis(star).first()["revenue_completed_eur"]
    by_channel = kpis.completed_revenue_by_channel(star).agg(F.sum("revenue_gross_eur")).first()[0]
    assert by_channel == kpis.headline_kpis(star).first()["revenue_completed_eur"]


def test_status_counts_sum_to_enriched(star):
    total = analyses.status_distribution(star).agg(F.sum("bookings")).first()[0]
    assert total == enriched.rental_enriched(star, ["rental_id"]).count()


def test_branch_flows_balance(star):
    flow = scorecards.branch_net_flow(star).agg(F.sum("pickups"), F.sum("returns"), F.sum("net_inflow")).first()
    n = enriched.rental_enriched(star, ["rental_id"]).count()
    assert flow[0] == flow[1] == n and flow[2] == 0


def test_customer_scorecard_covers_every_customer(star):
    card = scorecards.customer_scorecard(star)
    assert card.count() == star.dim_customer.count()
    assert card.agg(F.sum("bookings")).first()[0] == enriched.rental_enriched(star, ["rental_id"]).count()


def test_motorcycle_scorecard_agrees_with_fleet_and_flags(star):
    card = scorecards.motorcycle_scorecard(star)
    fleet = analyses.fleet_utilization(star).select("motorcycle_id", "bookings")
    assert same_rows(rows(card.select("motorcycle_id", "bookings")), rows(fleet))
    flagged = changes.flag_maintenance(star).dim_motorcycle.where(F.col("status") == "maintenance")
    with_incidents = card.where(F.col("incident_bookings") > 0).select("motorcycle_id")
    already = star.dim_motorcycle.where(F.col("status") == "maintenance").select("motorcycle_id")
    assert set(rows(flagged.select("motorcycle_id"))) == set(rows(with_incidents.union(already)))


def test_approximate_counts_are_close(star):
    exact = {r[0]: r[1] for r in rows(analyses.repeat_customers(star).select("is_tourist", "customers"))}
    for is_tourist, approx, _ in rows(scorecards.approx_repeat_customers(star)):
        assert abs(approx - exact[is_tourist]) <= 0.05 * exact[is_tourist]
    rows_by_month = enriched.rental_enriched(star, ["customer_id", "booking_date"]).groupBy(
        F.trunc("booking_date", "month").alias("month")
    ).agg(F.count_distinct("customer_id").alias("n"))
    exact_m = {r[0]: r[1] for r in rows(rows_by_month)}
    for month, approx, _ in rows(scorecards.approx_monthly_customers(star)):
        assert abs(approx - exact_m[month]) <= 0.05 * exact_m[month]


def test_upsert_is_order_and_split_free(star):
    fact = star.fact_rental
    once = merge_latest(None, fact)
    a, b = fact.randomSplit([0.5, 0.5], seed=7)
    split = merge_latest(merge_latest(None, b), a)
    again = merge_latest(once, fact)
    assert same_rows(rows(once), rows(split))
    assert same_rows(rows(once), rows(again))
    assert once.count() == fact.select("rental_id").distinct().count()


def test_changes_leave_input_alone(star):
    before = star.fact_rental.count()
    changes.delete_cancelled(star)
    changes.flag_maintenance(star)
    assert star.fact_rental.count() == before
