"""Hand-worked and brute-force cases for revenue over time, idle time, clashes and corrections."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

from hirestar.operators import fleet
from hirestar.operators.accrual import accrued_revenue
from hirestar.operators.corrections import booking_corrections
from tests.builders import booking, small_star
from tests.conftest import rows

JAN = dt.date(2025, 1, 10)


def day(month, of_month):
    return dt.date(2025, month, of_month)


def hire(i, start, end, **more):
    return booking(i, JAN, pickup_date=start, return_date=end, **more)


def test_revenue_is_earned_day_by_day_and_no_cent_is_lost(spark):
    facts = [
        hire(1, day(1, 30), day(3, 2), total="100.00", rate="10.00", days=1),  # 2 + 28 + 1 days
        hire(2, day(1, 31), day(1, 31), total="5.00", rate="4.00", days=1),  # returned on the day of pickup
        hire(3, day(1, 1), day(1, 2), total="9.00", status="active"),
        hire(4, day(2, 27), day(3, 2), total="-0.03", rate="0.02", days=1),  # a correction
        hire(4, day(1, 1), day(1, 2), total="7.00", created_at=dt.datetime(2024, 1, 1)),
    ]
    assert rows(accrued_revenue(small_star(spark, facts))) == [
        (day(1, 1), 2, 3, D("11.45"), D("4.65")),
        # 100.00 * 30 / 31 = 96.77 by the end of February; -0.03 * 2 / 3 = -0.02.
        (day(2, 1), 2, 30, D("90.30"), D("9.04")),
        (day(3, 1), 2, 2, D("3.22"), D("0.33")),
    ]


def test_idle_time_equals_a_count_day_by_day(spark):
    random.seed(2)
    hires = []
    for i in range(60):
        start = day(3, 1) + dt.timedelta(days=random.randint(0, 90))
        end = start + dt.timedelta(days=random.choice([0, 1, 2, 5, 20]))
        hires.append((i, start, end, random.choice([1, 1, 2]), random.choice(["active", "completed", "cancelled"])))
    star = small_star(spark, [hire(i, a, b, motorcycle_id=m, status=s) for i, a, b, m, s in hires])
    real = [(m, a, b) for _, a, b, m, s in hires if s != "cancelled" and a < b]
    first, end = min(a for _, a, _ in real), max(b for _, _, b in real)
    expected = []
    for motorcycle in (1, 2, 3):
        busy = {a + dt.timedelta(days=k) for m, a, b in real if m == motorcycle for k in range((b - a).days)}
        spells, run = [], 0
        for k in range((end - first).days + 1):
            now = first + dt.timedelta(days=k)
            if now < end and now not in busy:
                run += 1
            elif run:
                spells.append((run, -(now - dt.timedelta(days=run)).toordinal()))
                run = 0
        days, start = max(spells, default=(0, None))
        idle = (end - first).days - len(busy)
        expected.append((motorcycle, len(busy), idle, days, dt.date.fromordinal(-start) if days else None))
    assert sorted(rows(fleet.motorcycle_idle_time(star))) == expected


def test_idle_time_without_any_hire(spark):
    got = sorted(rows(fleet.motorcycle_idle_time(small_star(spark, [hire(1, JAN, JAN)]))))
    assert got == [(m, 0, 0, 0, None) for m in (1, 2, 3)]


def test_clashes_with_any_keys_equal_all_pairs(spark):
    random.seed(3)
    ends = [20250105, 20250132, 20250310, 20250931, 20261231, 99991231, 202507150000]
    hires = [(i, random.randint(1, 2), 20250101 + random.randint(0, 30), random.choice(ends)) for i in range(120)]
    hires += [(200, 1, 20251230, 20260103), (201, 1, 20260102, 20260104), (202, 1, 99991230, 99991231)]
    facts = []
    for i, motorcycle, start, end in hires:
        row = list(booking(i, JAN, motorcycle_id=motorcycle))
        row[10:12] = start, end
        facts.append(tuple(row))
    expected = sorted(
        (m, i, j, max(a, c), min(b, d))
        for i, m, a, b in hires
        for j, n, c, d in hires
        if i < j and m == n and a < b and c < d and a < d and c < b
    )
    assert sorted(rows(fleet.double_bookings(small_star(spark, facts)))) == expected


def test_corrections_list_each_changed_field_once(spark):
    at = [dt.datetime(2025, 1, d) for d in (10, 11, 12, 13)]
    facts = [
        booking(1, JAN, status="active", deposit_status="held", created_at=at[0]),
        booking(1, JAN, status=None, fines="25.00", created_at=at[1]),
        booking(1, JAN, status=None, fines="25.00", created_at=at[1]),  # sent again
        booking(1, JAN, status=None, fines="25.00", created_at=at[2]),  # nothing changed
        booking(1, JAN, status="active ", fines="0.00", created_at=at[3]),
        booking(2, JAN, created_at=at[0]),
        booking(2, JAN, created_at=at[0]),
    ]
    assert sorted(rows(booking_corrections(small_star(spark, facts[::-1]).fact_rental)), key=str) == [
        (1, at[1], "deposit_status", "held", "released"),
        (1, at[1], "status", "active", None),
        (1, at[1], "traffic_fines", "0.00", "25.00"),
        (1, at[3], "status", None, "active "),
        (1, at[3], "traffic_fines", "25.00", "0.00"),
    ]
