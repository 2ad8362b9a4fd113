"""Streaming jobs: restart from saved progress, late rows, and agreement with batch."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from hirestar.operators import enriched
from hirestar.operators.latest import merge_latest
from hirestar.plans.report import read_current_bookings, upsert_bookings
from hirestar.sources import tables
from hirestar.sources.parquet import read_star
from hirestar.streaming import daily
from hirestar.streaming import jobs as streams
from tests.builders import booking, small_star
from tests.conftest import rows, same_rows, scale_dir


def _land(fact, folder: str, part: int, parts: int) -> None:
    """Writes one slice of the fact, in stored order, as a new file in the landing folder."""
    piece = fact.withColumn("__n", F.monotonically_increasing_id()).where(
        F.pmod(F.col("__n"), F.lit(parts)) == part
    ).drop("__n")
    piece.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"batch-{part}"))


def test_summary_stream_survives_restart(spark, workdir):
    star = read_star(spark, scale_dir("sf0.001"))
    landing = os.path.join(workdir, "landing")
    out, ckpt = os.path.join(workdir, "summary"), os.path.join(workdir, "ckpt")
    _land(star.fact_rental, landing, 0, 3)
    streams.run_to_end(streams.start_rental_summary(star, streams.fact_stream(spark, landing + "/*"), out, ckpt))
    _land(star.fact_rental, landing, 1, 3)
    _land(star.fact_rental, landing, 2, 3)
    # A new query on the same checkpoint resumes after the first file.
    streams.run_to_end(
        streams.start_rental_summary(star, streams.fact_stream(spark, landing + "/*", files_per_batch=1), out, ckpt)
    )
    got = rows(tables.read_table(spark, out))
    assert same_rows(got, rows(enriched.rental_summary(star)))


def test_current_bookings_stream_keeps_latest(spark, workdir):
    star = read_star(spark, scale_dir("sf0.001"))
    landing = os.path.join(workdir, "landing")
    for part in range(3):
        _land(star.fact_rental, landing, part, 3)
    out, ckpt = os.path.join(workdir, "current"), os.path.join(workdir, "ckpt")
    stream = streams.fact_stream(spark, landing + "/*", files_per_batch=1)
    streams.run_to_end(streams.start_current_bookings(stream, out, ckpt))
    streams.run_to_end(streams.start_current_bookings(streams.fact_stream(spark, landing + "/*"), out, ckpt))
    got = rows(read_current_bookings(spark, out))
    assert same_rows(got, rows(merge_latest(None, star.fact_rental)))


def test_upsert_rewrites_only_touched_buckets(spark, workdir):
    star = read_star(spark, scale_dir("sf0.001"))
    fact = star.fact_rental
    target = os.path.join(workdir, "current")
    upsert_bookings(fact, target, width=100)
    before = {p for p in tables._manifest(spark, target, tables.current_version(spark, target)).values()}
    newest = fact.agg(F.max("rental_id")).first()[0]
    upsert_bookings(fact.where(F.col("rental_id") == newest), target, width=100)
    after = {p for p in tables._manifest(spark, target, tables.current_version(spark, target)).values()}
    assert len(before - after) == 1 and len(after - before) == 1
    assert same_rows(rows(read_current_bookings(spark, target)), rows(merge_latest(None, fact)))


def test_daily_bookings_close_after_a_week(spark, workdir):
    day = dt.date(2025, 3, 1)
    last, close = dt.datetime(2025, 3, 8, 23, 59, 59), dt.datetime(2025, 3, 9)
    facts = [
        booking(1, day, created_at=last),
        booking(1, day, created_at=last),  # sent twice
        booking(1, day, created_at=close),
        booking(2, day, created_at=close),
        booking(2, day, created_at=close),
        booking(3, dt.date(2031, 1, 1)),  # not in the calendar
        booking(4, dt.date(2025, 3, 2), created_at=dt.datetime(2025, 5, 1)),
    ]
    star = small_star(spark, facts)
    landing, out, ckpt = (os.path.join(workdir, x) for x in ("landing", "daily", "ckpt"))
    for part in range(2):  # the second run resumes after the first file
        _land(star.fact_rental, landing, part, 2)
        streams.run_to_end(daily.start_daily_bookings(star, streams.fact_stream(spark, landing + "/*"), out, ckpt))
    # Everything once more without saved progress, as after a batch that was not noted as done.
    again = daily.start_daily_bookings(star, streams.fact_stream(spark, landing + "/*"), out, ckpt + "-new")
    streams.run_to_end(again)
    got = rows(daily.read_daily_bookings(spark, out))
    assert same_rows(got, [(day, 1, 2), (dt.date(2025, 3, 2), 0, 1)])
    aside = daily.read_set_aside(spark, out)
    assert same_rows(rows(aside), [facts[2], facts[3], facts[5], facts[6]])


def test_results_are_written_without_merging_the_tasks_that_made_them(spark, workdir):
    made_by = spark.range(0, 8, 1, 4).select(F.spark_partition_id().alias("task"))
    streams._replace_table(workdir)(made_by, 0)
    assert tables.read_table(spark, workdir).distinct().count() == 4
