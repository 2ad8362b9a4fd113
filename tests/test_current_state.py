"""Hand-worked cases for jobs in which every booking counts once."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from hirestar.operators import analyses, current, fleet
from hirestar.operators.accounts import master_accounts
from hirestar.operators.forecast import expected_total, forecast_branch_demand
from hirestar.plans import warehouse
from hirestar.sources import tables
from hirestar.sources.parquet import read_star
from tests.builders import booking, small_star
from tests.conftest import rows, same_rows, scale_dir

JAN, FEB, MAR = (dt.date(2025, m, 10) for m in (1, 2, 3))


def first(day: dt.date) -> dt.date:
    return day.replace(day=1)


def test_cohorts_count_latest_versions_and_fill_empty_months(spark):
    opened = booking(1, JAN, status="active", created_at=dt.datetime(2025, 1, 10))
    closed = booking(1, JAN, created_at=dt.datetime(2025, 1, 20))
    facts = [opened, closed, closed, booking(2, MAR), booking(3, JAN, customer_id=2, status="cancelled"), booking(4, FEB, customer_id=3)]
    got = [r[:1] + r[2:] for r in rows(current.customer_cohorts(small_star(spark, facts)))]
    assert got == [
        (first(JAN), 0, 2, 1, 1, D("50.00")),
        (first(JAN), 1, 2, 0, 0, D("0.00")),
        (first(JAN), 2, 2, 1, 1, D("50.00")),
        (first(FEB), 0, 1, 1, 1, D("100.00")),
        (first(FEB), 1, 1, 0, 0, D("0.00")),
    ]


def test_promo_is_compared_within_its_own_months(spark):
    facts = [
        booking(1, JAN, promo=1, discount="5.00", total="100.00"),
        booking(2, JAN, promo=1, total="50.01", status="cancelled"),
        booking(3, JAN, total="80.00"),
        booking(4, JAN, promo=99, total="90.00", status="no_show"),  # no such promo
        booking(5, FEB, total="999.00"),
    ]
    assert rows(current.promo_effectiveness(small_star(spark, facts))) == [
        (1, "SAVE10", 2, D("5.00"), D("50.00"), D("75.01"), 2, D("50.00"), D("85.00")),
        (2, "FLAT25", 0, D("0.00"), None, None, 0, None, None),
    ]


def test_restatement_keeps_what_was_known_at_the_close(spark):
    facts = [
        booking(1, JAN, total="10.00", created_at=dt.datetime(2025, 1, 31, 23, 59)),
        booking(1, JAN, total="12.00", created_at=dt.datetime(2025, 2, 1)),  # corrected after the close
        booking(2, JAN, total="5.00", created_at=dt.datetime(2025, 3, 1)),  # recorded late
        booking(3, FEB, total="7.00", created_at=dt.datetime(2025, 2, 11)),
        booking(3, FEB, total="7.00", status="cancelled", created_at=dt.datetime(2025, 3, 2)),
    ]
    assert rows(current.revenue_restatement(small_star(spark, facts))) == [
        (first(JAN), 1, D("10.00"), 2, D("17.00"), D("7.00")),
        (first(FEB), 1, D("7.00"), 0, D("0.00"), D("-7.00")),
    ]


def test_clashing_hires_and_transfers(spark):
    def hire(i, start, end, **more):
        return booking(i, JAN, pickup_date=dt.date(2025, *start), return_date=dt.date(2025, *end), **more)

    facts = [
        hire(1, (1, 28), (2, 3), pickup=1, ret=2),
        hire(2, (2, 1), (2, 5), pickup=2, ret=3),
        hire(3, (2, 3), (2, 4), pickup=1, ret=1),  # starts on the day the first one ends
        hire(4, (2, 3), (2, 4), pickup=1, ret=1, motorcycle_id=2),
        hire(5, (2, 1), (2, 9), status="cancelled"),
    ]
    star = small_star(spark, facts)
    assert sorted(rows(fleet.double_bookings(star))) == [
        (1, 1, 2, 20250201, 20250203),
        (1, 2, 3, 20250203, 20250204),
    ]
    assert rows(fleet.fleet_relocations(star)) == [(3, 1, 1, 1)]


def test_accounts_with_one_email_become_one_customer(spark, workdir):
    emails = {1: "ana@example.test", 2: " ÁNA@example.test", 3: "Ana@Example.test ", 4: "ána@example.test", 5: " ", 6: ""}
    customers = [(i, "Ana", "Uno", e, None, "ES", False, 20250101) for i, e in emails.items()]
    star = small_star(spark, [booking(1, JAN, customer_id=3), booking(2, JAN, customer_id=77)], dim_customer=customers)
    got = rows(warehouse.unify_customers(star, workdir).orderBy("customer_id"))
    assert got == [(1, 1, 0), (2, 2, 0), (3, 1, 1), (4, 2, 0), (5, 5, 0), (6, 6, 0)]
    kept = warehouse.read_unified(spark, workdir)
    assert sorted(r[0] for r in rows(kept["dim_customer"])) == [1, 2, 5, 6]
    assert sorted(rows(kept["fact_rental"].select("rental_id", "customer_id"))) == [(1, 1), (2, 77)]
    assert master_accounts(kept["dim_customer"]).where("customer_id <> master_customer_id").count() == 0


def test_forecast_follows_season_growth_and_share(spark):
    months = [dt.date(2023 + k // 12, k % 12 + 1, 1) for k in range(36)]
    totals = {m: 100 * (1 + (m.month == 8)) * (m.year - 2022) for m in months}
    assert expected_total(totals, months[23], months[31]) == 800  # August of the second year, doubled
    demand = spark.createDataFrame(
        [(b, m, n * share // 100) for m, n in totals.items() for b, share in ((1, 75), (2, 25))],
        "branch_id bigint, month date, bookings bigint",
    )
    got = rows(forecast_branch_demand(demand, small_star(spark, []).dim_branch))
    assert len(got) == 18 and {r[3] for r in got if r[0] == 3} == {0.0}
    assert [r[2] for r in got if r[0] == 1] == [225, 225, 225, None, None, None]
    assert all(r[3] > 2.9 * s[3] for r, s in zip(got[:6], got[6:12], strict=True))


def test_later_session_opens_the_warehouse_by_name(spark, workdir):
    scorecard = rows(warehouse.refresh_warehouse(read_star(spark, scale_dir("sf0.001")), workdir))
    later = spark.newSession()
    star = warehouse.open_warehouse(later, workdir)
    kept = later.table("vw_rental_enriched")
    assert sum(r[3] for r in scorecard) == kept.count() == kept.select("rental_id").distinct().count() > 0
    assert later.table("fact_rental").count() == star.fact_rental.count() == kept.count()
    assert same_rows(rows(later.table("vw_rental_summary")), scorecard)
    # A run that stops before its end changes nothing for readers.
    unfinished = tables.version_path(workdir, tables.new_version())
    later.range(1).write.parquet(f"{unfinished}/loaded")
    assert warehouse.open_warehouse(later, workdir).fact_rental.count() == kept.count()
    assert warehouse.read_rejected(later, workdir)["fact_rental"].where("size(broken) = 0").count() == 0


def test_previous_ticket_reads_the_fact_once(spark):
    result = analyses.customer_ticket_delta(small_star(spark, [booking(1, JAN), booking(2, FEB)]))
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in plan
