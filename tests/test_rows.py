"""Literal rows and the generated calendar."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from hirestar.sources.csv import CsvError
from hirestar.sources.parquet import read_table
from hirestar.sources.rows import build_calendar, from_rows
from tests.conftest import rows, same_rows, scale_dir


def test_calendar_equals_the_stored_one(spark):
    stored = read_table(spark, scale_dir("sf0.001"), "dim_calendar")
    lo, hi = stored.agg({"date_value": "min"}).first()[0], stored.agg({"date_value": "max"}).first()[0]
    built = build_calendar(spark, lo, hi)
    assert built.dtypes == stored.dtypes
    assert same_rows(rows(built), rows(stored))


def test_from_rows_converts_and_refuses(spark):
    promos = from_rows(
        spark,
        "dim_promo",
        [("7", "TEST7", "percent", "7.50", None), {"promo_id": 8.0, "code": "TEST8", "discount_type": "fixed",
                                                    "discount_value": Decimal("3"), "description": "made up"}],
    )
    assert rows(promos.orderBy("promo_id")) == [
        (7, "TEST7", "percent", Decimal("7.50"), None),
        (8, "TEST8", "fixed", Decimal("3.00"), "made up"),
    ]
    days = from_rows(spark, "dim_calendar", [(20250101, "2025-01-01", 1, 1, 2025, "Wednesday", "January", False)])
    assert rows(days)[0][1] == dt.date(2025, 1, 1)
    with pytest.raises(CsvError):
        from_rows(spark, "dim_promo", [("2.5", "BAD", "fixed", "1.00", None)])
