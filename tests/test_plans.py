"""Physical plans: no Python UDFs, no Cartesian products, pruned scans and partition filters."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from hirestar.operators import analyses, enriched, kpis, quality, scorecards
from hirestar.sources import layout
from hirestar.sources.parquet import read_star
from tests.conftest import scale_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def star(spark):
    return read_star(spark, scale_dir("sf0.001"))


OPERATORS = list(analyses.EDA_ANALYSES.items()) + [
    ("rental_summary", enriched.rental_summary),
    ("headline_kpis", kpis.headline_kpis),
    ("customer_scorecard", scorecards.customer_scorecard),
    ("branch_net_flow", scorecards.branch_net_flow),
    ("validate_star", quality.validate_star),
]


@pytest.mark.parametrize("name,op", OPERATORS, ids=[n for n, _ in OPERATORS])
def test_no_python_or_cartesian_operators(star, name, op):
    text = plan_text(op(star))
    for bad in FORBIDDEN:
        assert bad not in text, f"{name} plans {bad}"


def test_channel_revenue_reads_only_needed_fact_columns(star):
    text = plan_text(analyses.revenue_by_channel(star))
    scans = text.split("Scan parquet")
    fact_scan = [s for s in scans if "fact_rental.parquet" in s][0].split("\n\n")[0]
    assert "total_amount" in fact_scan and "booking_reference" not in fact_scan
    assert "LeftSemi" in text


def test_small_dimensions_are_broadcast_after_a_size_check(star):
    text = plan_text(analyses.revenue_by_channel(star))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_scan_prunes_months(spark, star, workdir):
    layout.write_fact(star.fact_rental, f"{workdir}/fact")
    df = layout.scan_fact(spark, f"{workdir}/fact", 20250701, 20250731, branch_pickup_id=301)
    text = plan_text(df)
    assert re.search(r"PartitionFilters: \[isnotnull\(booking_month#\d+\), \(booking_month#\d+ >= 202507\)", text)
    assert "EqualTo(branch_pickup_id,301)" in text
    assert "GreaterThanOrEqual(booking_date_key,20250701)" in text
