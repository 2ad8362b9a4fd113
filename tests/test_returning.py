"""A hand-worked return curve."""

from __future__ import annotations

import datetime as dt

import pytest

from hirestar.operators.returning import customer_return_curve
from tests.builders import booking, small_star
from tests.conftest import rows

DAY = dt.date(2025, 5, 1)


def test_customers_who_still_may_return_count_while_they_are_watched(spark):
    def on(i, day, customer):
        return booking(i, DAY + dt.timedelta(days=day), customer_id=customer)

    # Customer 1 lives here and comes back the same day; tourist 2 returns after 2 days, tourist 3 waits since day 4.
    facts = [on(1, 0, 1), on(2, 0, 1), on(2, 0, 1), on(3, 1, 2), on(4, 3, 2), on(5, 7, 2), on(6, 4, 3), on(7, 9, 99)]
    got = rows(customer_return_curve(small_star(spark, facts)))
    shares = [(False, 0, 1, 1, 1.0), (True, 0, 2, 0, 0.0), (True, 1, 2, 0, 0.0), (True, 2, 2, 1, 0.5), (True, 3, 1, 0, 0.5)]
    assert [r[:4] for r in got] == [s[:4] for s in shares]
    assert [r[4] for r in got] == pytest.approx([s[4] for s in shares])
