"""Jobs over stored tables: a fact in many files, reruns, stored results, and hand-worked answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from hirestar.operators import analyses, fleet
from hirestar.plans import jobs
from hirestar.sources.csv import CsvError, read_table_csv
from tests.builders import booking, small_star
from tests.conftest import rows
from tests.test_plans import plan_text

MON = dt.date(2025, 7, 7)


@pytest.fixture()
def stored(spark, workdir):
    """A stored star whose fact is a folder of several files."""
    facts = [booking(i, MON, customer_id=1 + i % 3, pickup=1, days=2) for i in range(1, 10)]
    star = small_star(spark, [*facts, booking(20, MON, customer_id=99), booking(21, MON, status="cancelled")])
    for name, df in star.items():
        df.repartition(3 if name == "fact_rental" else 1).write.parquet(f"{workdir}/{name}.parquet")
    return workdir


def test_streams_read_a_folder_of_files_and_resume(spark, stored):
    for stream, batch in (
        (jobs.streaming_rental_summary, jobs.summary_report),
        (jobs.streaming_headline_kpis, jobs.headline_kpis),
        (jobs.streaming_channel_revenue, jobs.revenue_by_channel),
        (jobs.streaming_current_bookings, jobs.upsert_bookings),
    ):
        expected = sorted(rows(batch(spark, stored)), key=str)
        assert expected
        assert sorted(rows(stream(spark, stored)), key=str) == expected
        assert sorted(rows(stream(spark, stored)), key=str) == expected


def test_layout_is_written_again_only_when_the_fact_changed(spark, stored, monkeypatch):
    jobs.write_fact_layout(spark, stored)
    write = jobs.layout.write_fact
    written = []
    monkeypatch.setattr(jobs.layout, "write_fact", lambda *a: written.append(1) or write(*a))
    jobs.scan_fact(spark, stored)
    assert not written
    more = small_star(spark, [booking(30, MON)]).fact_rental
    more.write.mode("append").parquet(f"{stored}/fact_rental.parquet")
    jobs.scan_fact(spark, stored)
    assert written == [1]


def test_sql_function_is_there_after_the_net_revenue_job(spark, stored):
    jobs.net_revenue(spark, stored)
    got = spark.sql("select fn_rental_net_revenue(1), fn_rental_net_revenue(21), fn_rental_net_revenue(null)").first()
    assert tuple(got) == (Decimal("100.00"), Decimal("0.00"), Decimal("0.00"))


def test_running_revenue_type(spark, stored):
    assert dict(jobs.monthly_running_revenue(spark, stored).dtypes)["revenue_running_eur"] == "decimal(22,2)"


def test_customers_are_joined_after_their_bookings_are_combined(spark, stored):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        star = jobs._star(spark, stored)
        for op in (analyses.top_customers, analyses.repeat_customers):
            # The tree lists parents first: the customer join stands above the aggregate.
            tree = plan_text(op(star)).split("\n\n")[0]
            assert tree.index("SortMergeJoin") < tree.rindex("HashAggregate")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert [(r["customer_id"], r["bookings"]) for r in analyses.top_customers(star).collect()] == [(1, 3), (2, 3), (3, 3)]


def test_a_booking_occupies_one_motorcycle_whatever_its_versions(spark):
    early = dt.datetime(2025, 7, 1)
    facts = [
        booking(1, MON, days=2),
        booking(1, MON, days=2),
        booking(1, MON, days=5, status="active", created_at=early),
        booking(2, MON, days=1, status="active"),
        booking(3, MON, days=1, status="cancelled"),
    ]
    got = rows(fleet.fleet_daily_occupancy(small_star(spark, facts)))
    assert got == [(1, "Centro", MON, 2), (1, "Centro", MON + dt.timedelta(days=1), 1)]


def test_csv_ids_keep_all_decimals_and_empty_texts_stay(spark, workdir):
    header = "promo_id,code,discount_type,discount_value,description\n"
    for name, line in (("bad", "2.0000001,A,percent,5.00,x"), ("good", '2,A,percent,5.00,""\n3,B,fixed,1.00,')):
        with open(f"{workdir}/{name}.csv", "w", encoding="utf-8") as out:
            out.write(header + line + "\n")
    with pytest.raises(CsvError):
        read_table_csv(spark, f"{workdir}/bad.csv", "dim_promo")
    got = read_table_csv(spark, f"{workdir}/good.csv", "dim_promo").orderBy("promo_id").collect()
    assert [r["description"] for r in got] == ["", None]
