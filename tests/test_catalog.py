"""SQL access: registered tables, views and the net-revenue function."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hirestar.operators import enriched
from hirestar.sources import catalog
from tests.builders import booking, small_star
from tests.conftest import rows, same_rows

MON = dt.date(2025, 3, 3)


def test_register_query_and_unregister(spark):
    star = small_star(spark, [booking(1, MON, status="no_show"), booking(2, MON, rate="10.00", days=2)])
    catalog.register(spark, star)
    catalog.register(spark, star)
    listed = rows(catalog.catalog_listing(spark))
    assert len(listed) == 12
    got = rows(spark.sql("SELECT fn_rental_net_revenue(1), fn_rental_net_revenue(2), fn_rental_net_revenue(99)"))
    assert got == [(Decimal("0.00"), Decimal("20.00"), Decimal("0.00"))]
    assert same_rows(rows(spark.sql("SELECT * FROM vw_rental_summary")), rows(enriched.rental_summary(star)))
    spark.createDataFrame([(1,)], "x int").createOrReplaceTempView("unrelated_view")
    catalog.unregister(spark)
    assert rows(catalog.catalog_listing(spark)) == []
    assert spark.catalog.tableExists("unrelated_view")
    spark.catalog.dropTempView("unrelated_view")


def test_create_star_schema_declares_68_columns(spark):
    cols = rows(catalog.create_star_schema(spark))
    assert len(cols) == 68
    optional = {(r[0], r[1]) for r in cols if not r[4]}
    assert optional == {("dim_customer", "phone"), ("dim_promo", "description"), ("fact_rental", "promo_id")}
    defaults = {(r[0], r[1]): r[5] for r in cols if r[5] is not None}
    assert defaults[("fact_rental", "created_at")] == "now"
    assert defaults[("dim_calendar", "is_weekend")] == "false"
    assert spark.table("fact_rental").count() == 0
    catalog.unregister(spark)


def test_data_dictionary_and_column_comments(spark):
    assert catalog.data_dictionary(spark).count() == 20
    star = catalog.with_column_comments(small_star(spark, [booking(1, MON)]))
    field = star.fact_rental.schema["total_amount"]
    assert "VAT" in field.metadata["comment"]
