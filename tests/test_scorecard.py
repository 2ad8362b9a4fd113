"""The scorecard kept by changes equals a full recount, and streams notice a new export."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from hirestar.operators.enriched import rental_summary
from hirestar.operators.latest import latest_versions
from hirestar.plans import jobs, scorecard
from tests.builders import booking, small_star
from tests.conftest import rows, same_rows

DAYS = [dt.date(2025, m, 10) for m in (1, 2, 3)]


def _versions(seed: int, n: int = 120) -> list[tuple]:
    """Bookings that move between branches, months and statuses from one version to the next."""
    pick = random.Random(seed)
    out = []
    for _ in range(n):
        at = pick.randint(1, 5)
        i = pick.randint(1, 40)
        own = random.Random(i * 10 + at)  # rows of one booking and time are copies
        more = {
            "pickup": own.choice([1, 2, 3]),
            "status": own.choice(["completed", "active", "cancelled", None]),
            "days": own.randint(1, 9),
            "customer_id": own.choice([1, 2, 99]),
            "damage": own.choice(["0.00", "5.00"]),
        }
        out.append(booking(i, own.choice(DAYS), created_at=dt.datetime(2025, 4, at), **more))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_any_split_of_the_feed_equals_a_recount(spark, workdir, seed):
    facts = _versions(seed)
    star = small_star(spark, facts)
    expected = rows(rental_summary(star.with_table("fact_rental", latest_versions(star.fact_rental))))
    schema = star.fact_rental.schema
    cuts = sorted(random.Random(seed).sample(range(len(facts)), 3))
    batches = [facts[a:b] for a, b in zip([0, *cuts], [*cuts, len(facts)], strict=True)]
    for batch in (*batches, batches[1], []):
        scorecard.update_rental_summary(star, spark.createDataFrame(batch, schema), workdir, width=16)
    got = scorecard.read_updated_summary(spark, workdir)
    assert same_rows(rows(got), expected)
    assert got.dtypes == rental_summary(star).dtypes


def test_a_stopped_update_leaves_the_old_state(spark, workdir, monkeypatch):
    star = small_star(spark, [booking(1, DAYS[0])])
    scorecard.update_rental_summary(star, star.fact_rental, workdir)
    before = rows(scorecard.read_updated_summary(spark, workdir))
    more = small_star(spark, [booking(2, DAYS[0])]).fact_rental

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(scorecard, "merge_bookings", stop)
        scorecard.update_rental_summary(star, more, workdir)
    assert rows(scorecard.read_updated_summary(spark, workdir)) == before
    scorecard.update_rental_summary(star, more, workdir)
    assert rows(scorecard.read_updated_summary(spark, workdir))[0][3] == 2


def test_streams_start_over_after_a_new_export_and_resume_after_an_addition(spark, workdir):
    star = small_star(spark, [booking(i, DAYS[0]) for i in range(9)])
    for name, df in star.items():
        df.coalesce(1).write.parquet(f"{workdir}/{name}.parquet")
    pairs = [
        (jobs.streaming_rental_summary, jobs.summary_report),
        (jobs.streaming_headline_kpis, jobs.headline_kpis),
        (jobs.streaming_channel_revenue, jobs.revenue_by_channel),
        (jobs.update_rental_summary, jobs.rental_summary),
    ]

    def agree():
        for stream, batch in pairs:
            assert same_rows(rows(stream(spark, workdir)), rows(batch(spark, workdir)))

    agree()
    fact = f"{workdir}/fact_rental.parquet"
    small_star(spark, [booking(20, DAYS[1])]).fact_rental.write.mode("append").parquet(fact)
    agree()
    small_star(spark, [booking(i, DAYS[2]) for i in range(11)]).fact_rental.write.mode("overwrite").parquet(fact)
    agree()
    assert rows(jobs.streaming_headline_kpis(spark, workdir))[0][0] == 11
