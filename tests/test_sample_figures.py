"""The known report figures of the 160-booking sample star."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hirestar.operators import analyses, changes, enriched, kpis, quality
from tests.conftest import rows
from tests.seed import seed_star

D = Decimal


@pytest.fixture(scope="module")
def star(spark):
    return seed_star(spark)


def test_sample_is_valid(star):
    assert quality.validate_star(star).agg(F.sum("violations")).first()[0] == 0


def test_headline_figures(star):
    k = kpis.headline_kpis(star).first().asDict()
    assert (k["bookings"], k["completed"], k["active"], k["cancelled"], k["no_show"]) == (160, 138, 10, 8, 4)
    assert (k["first_booking_date_key"], k["last_booking_date_key"]) == (20250604, 20250915)
    assert (k["revenue_gross_eur"], k["revenue_completed_eur"]) == (D("113941.94"), D("99956.76"))
    assert (k["promo_pct"], k["lost_pct"], k["incident_pct"]) == (D("13.75"), D("7.50"), D("8.75"))


def test_status_distribution(star):
    got = {r[0]: r[1] for r in rows(analyses.status_distribution(star))}
    assert got == {"completed": 138, "active": 10, "cancelled": 8, "no_show": 4}


def test_report_breakdowns(star):
    channel = [(r[0], r[2]) for r in rows(kpis.completed_revenue_by_channel(star))]
    assert channel == [
        ("Phone", D("24195.52")),
        ("Partner OTA", D("23103.98")),
        ("WhatsApp", D("20014.61")),
        ("Walk-in", D("18197.19")),
        ("Wix Website", D("14445.46")),
    ]
    province = [(r[1], r[3]) for r in rows(kpis.completed_revenue_by_province(star))]
    assert province == [
        ("Girona", D("32642.65")),
        ("Málaga", D("24195.52")),
        ("Valencia", D("23103.98")),
        ("Barcelona", D("20014.61")),
    ]
    assert rows(kpis.top_models(star)) == [("Yamaha", "NMAX", 38)]


def test_best_month_and_top_customer(star):
    best = rows(analyses.monthly_revenue_rank(star))[0]
    assert (best[0], best[1], best[2]) == (dt.date(2025, 7, 1), D("40344.30"), 1)
    top = rows(analyses.top_customers(star))[0]
    assert (top[0], top[5], top[7]) == (4, D("4022.04"), 1)


def test_revenue_by_channel_all_statuses(star):
    got = [(r[0], r[1], r[2], r[3]) for r in rows(analyses.revenue_by_channel(star))]
    assert got == [
        ("Phone", 32, D("24823.51"), D("775.73")),
        ("Partner OTA", 32, D("24609.22"), D("769.04")),
        ("WhatsApp", 32, D("22255.53"), D("695.49")),
        ("Wix Website", 32, D("21672.79"), D("677.27")),
        ("Walk-in", 32, D("20580.89"), D("643.15")),
    ]


def test_promo_and_duration(star):
    assert [(r[0], r[1]) for r in rows(analyses.promo_usage(star))] == [
        ("NO_PROMO", 138),
        ("WEEKLY25", 8),
        ("FRIENDS15", 7),
        ("SUMMER10", 7),
    ]
    assert [(r[0], r[1], r[2]) for r in rows(analyses.duration_segments(star))] == [
        ("Larga (+7 dias)", 77, D("1058.07")),
        ("Media (3-7 dias)", 60, D("486.90")),
        ("Corta (1-2 dias)", 23, D("141.59")),
    ]


def test_above_average_customers(star):
    above = rows(analyses.customers_above_average(star))
    assert len(above) == 24
    spenders = analyses.customer_spend(star, ["customer_id"])
    total, n = spenders.agg(F.sum("total_spent_eur"), F.count("*")).first()
    assert total / n == D("1999.1352")
    assert min(r[3] for r in above) > D("1999.1352")


def test_monthly_revenue_and_weekdays(star):
    assert [r[2] for r in rows(analyses.monthly_running_revenue(star))] == [
        D("31004.19"),
        D("40344.30"),
        D("16719.78"),
        D("11888.49"),
    ]
    assert [(r[0], r[1]) for r in rows(analyses.weekend_vs_weekday(star))] == [("Weekday", 160)]


def test_tax_audit_order(star):
    got = rows(analyses.tax_audit(star))
    assert [r[0] for r in got[:4]] == [35, 98, 119, 14]
    assert {r[5] for r in got} == {D("0.00")}


def test_motorcycles_above_their_category(star):
    got = [(r[3], r[0], r[5]) for r in rows(analyses.motorcycles_above_category(star))]
    assert got == [
        ("manual", 17, D("7.250000")),
        ("manual", 19, D("7.250000")),
        ("scooter", 6, D("7.272727")),
        ("scooter", 8, D("7.272727")),
        ("scooter", 10, D("7.272727")),
    ]


def test_deposit_outcomes(star):
    got = rows(analyses.deposit_outcomes(star))
    assert [(r[0], r[1]) for r in got] == [("released", 124), ("held", 22), ("partially_used", 14)]
    assert sum(r[2] for r in got) == D("720.00") and sum(r[3] for r in got) == D("450.00")


def test_summary_and_net_revenue(star):
    summary = enriched.rental_summary(star)
    assert summary.count() == 16
    assert summary.agg(F.sum("revenue_net_before_tax_eur")).first()[0] == D("94166.90")
    assert enriched.net_revenue(star).agg(F.sum("net_revenue_eur")).first()[0] == D("88719.90")


def test_changes(star):
    fleet = {r[0]: r[1] for r in rows(changes.fleet_by_status(changes.flag_maintenance(star)))}
    assert fleet == {"maintenance": 12, "available": 8}
    assert rows(changes.rentals_remaining(changes.delete_cancelled(star))) == [(152,)]
    added = changes.insert_promo(star, changes.demo_promo(star))
    assert rows(changes.promos_with_id(added)) == [
        (999, "DEMO5", "percent", D("5.00"), "Demo campaign: 5 percent off")
    ]
    with pytest.raises(changes.ConstraintError):
        changes.insert_promo(added, changes.demo_promo(star))
