"""The copy of the star for sharing."""

from __future__ import annotations

import datetime as dt
from hirestar.operators.enriched import rental_summary
from hirestar.plans import publish
from tests.builders import booking, small_star
from tests.conftest import rows, same_rows

JAN = dt.date(2025, 1, 10)


def test_numbers_references_and_unknown_customers(spark, workdir):
    # Made-up customers; the one with the highest id joined first.
    people = [(i, "Ana", "Uno", f"{i}@example.test", "600", "ES", False, 20250110 - i) for i in (3, 5, 9)]
    facts = [booking(1, JAN, customer_id=9), booking(1234567, JAN, customer_id=3), booking(2, JAN, customer_id=77)]
    publish.publish_star(small_star(spark, [*facts, facts[0]], dim_customer=people), workdir)
    got = publish.read_published(spark, workdir).fact_rental.select("rental_id", "booking_reference", "customer_id")
    expected = [(1, "RB000001", 1), (1, "RB000001", 1), (2, "RB000002", None), (1234567, "RB1234567", 3)]
    assert same_rows(rows(got), expected)


def test_numbering_over_many_ranges(spark, workdir):
    df = spark.range(5000).selectExpr("(id * 7919) % 5000 as x").repartition(20)
    with_adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = rows(publish.numbered(df, ["x"], "n", f"{workdir}/numbers"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", with_adaptive)
    assert sorted(got) == [(i, i + 1) for i in range(5000)]
