"""The plan large tables take: no dimension broadcast, shuffled joins only; same results."""

from __future__ import annotations

import re

import pytest

from hirestar.operators import analyses, enriched, joins, quality
from hirestar.sources.parquet import read_star
from tests.conftest import rows, same_rows, scale_dir
from tests.test_plans import plan_text


@pytest.fixture()
def no_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", -1)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_a_customer_is_spread_before_tickets_are_sorted(spark, no_broadcast):
    tree = plan_text(analyses.customer_ticket_delta(read_star(spark, scale_dir("odd"))))
    # The windows over days and id ranges have a shuffle of their own.
    assert re.search(r"hashpartitioning\(customer_id#\d+L?, booking_date#\d+, __range#\d+L?, \d+\)", tree)


@pytest.fixture()
def large_customers(spark):
    """Only small dimensions are broadcast."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield read_star(spark, scale_dir("odd"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_bookings_are_shuffled_before_names_are_added(large_customers):
    tree = plan_text(enriched.rental_enriched(large_customers))
    # The plan lists the joins in the order in which they run.
    assert tree.index("Left keys [1]: [customer_id") < tree.index("Left keys [1]: [channel_id")


def test_rows_are_arranged_before_names_are_added(large_customers):
    by_date = lambda df: df.repartitionByRange(4, "booking_date", "rental_id")
    arranged = enriched.rental_enriched(large_customers, arrange=by_date)
    tree = plan_text(arranged)
    assert tree.index("Left keys [1]: [customer_id") < tree.index("rangepartitioning(") < tree.index("Left keys [1]: [channel_id")
    assert same_rows(rows(arranged), rows(enriched.rental_enriched(large_customers)), False)


def test_preview_looks_for_the_first_bookings_among_ids(large_customers):
    preview = analyses.enriched_preview(large_customers)
    assert "first_id" in plan_text(preview)
    order = ["rental_id", "created_at"]
    assert rows(preview) == rows(enriched.rental_enriched(large_customers).orderBy(*order).limit(10))


def test_references_to_customers_are_checked_by_id_alone(large_customers):
    tree = plan_text(quality.check_foreign_keys(large_customers))
    assert re.search(r"Left keys \[1\]: \[customer_id#\d+L?\]\s+Right keys \[1\]: \[__key#", tree)


def test_bookings_are_counted_by_customer_before_customers_are_looked_up(large_customers):
    tree = plan_text(quality.validate_star(large_customers))
    shuffled = re.findall(r"Input \[\d+\]: \[(.*)\]\s+Arguments: hashpartitioning\(customer_id", tree)
    assert shuffled and not any("rental_id" in columns for columns in shuffled)
