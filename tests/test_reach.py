"""Customers in ranges of days against exact counts."""

from __future__ import annotations

import datetime as dt

from hirestar.operators.enriched import rental_enriched
from hirestar.plans import reach
from hirestar.sources.parquet import read_star
from tests.builders import booking, small_star
from tests.conftest import rows, scale_dir

FIRST = dt.date(2025, 1, 30)


def test_small_counts_are_exact(spark, workdir):
    days = [(0, 1), (0, 1), (3, 1), (3, 2), (40, 3), (40, 99)]  # customer 99 does not exist
    facts = [booking(i, FIRST + dt.timedelta(days=d), customer_id=c) for i, (d, c) in enumerate(days)]
    got = {(r[0], r[1]): r[2] for r in rows(reach.customer_reach(small_star(spark, facts), workdir))}
    assert len(got) == 41 * 3
    for (end, length), n in got.items():
        last = (end - FIRST).days
        assert n == len({c for d, c in days if last - length < d <= last and c != 99}), (end, length)


def test_any_range_is_within_five_percent_and_reads_no_booking(spark, workdir):
    star = read_star(spark, scale_dir("sf0.01"))
    reach.store_reach(star, workdir)
    booked = rental_enriched(star, ["customer_id", "booking_date"]).distinct().toPandas()
    asked = [(dt.date(2025, 12, 31), 1096), (dt.date(2024, 7, 9), 1), (dt.date(2024, 2, 29), 77), (dt.date(2030, 1, 1), 9000), (dt.date(2022, 1, 1), 50)]
    answers = reach.reach_of(spark, workdir, spark.createDataFrame(asked, "range_end date, range_days int"))
    assert "fact_rental" not in answers._jdf.queryExecution().toString()
    got = {(r[0], r[1]): r[2] for r in rows(answers)}
    for end, length in asked:
        inside = (booked["booking_date"] <= end) & (booked["booking_date"] > end - dt.timedelta(days=length))
        exact = booked[inside]["customer_id"].nunique()
        assert abs(got[end, length] - exact) <= 0.05 * exact
