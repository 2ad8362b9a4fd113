"""Structured Streaming jobs over the booking fact.

Booking rows arrive as Parquet files in a folder; the dimensions are static
DataFrames joined to each micro-batch. Aggregates keep their running state in
the checkpoint folder, so a restarted job resumes from its saved offsets and
state and neither loses nor double-counts a row. No watermark is set: a row
recorded months late still updates its booking month, at the cost of keeping
state for every group (province by month, channel, or one global row), which
stays small.

Results are kept queryable as committed table versions (``sources.tables``):
each micro-batch of a complete-mode aggregate replaces the table whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirestar.functions import mean_money
from hirestar.operators.enriched import SUMMARY_INPUT, rental_enriched, summarize_by_province_month
from hirestar.operators.kpis import KPI_INPUT, headline_figures
from hirestar.plans.report import merge_bookings
from hirestar.plans.scorecard import update_rental_summary
from hirestar.schema import SCHEMAS, Star
from hirestar.sources import tables


def fact_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Booking rows read as a stream from the Parquet file or folder at ``path``, oldest files first."""
    reader = spark.readStream.schema(SCHEMAS["fact_rental"]).option("latestFirst", False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A stream refuses the plain path of a file but takes a pattern that matches it.
    return reader.parquet(path if path.endswith("*") else f"{path[:-1]}[{path[-1]}]")


def start_batches(
    result: DataFrame, mode: str, sink: Callable[[DataFrame, int], None], checkpoint: str, once: bool
) -> StreamingQuery:
    """Hands every micro-batch of ``result`` to ``sink``, until no input is left or, unless ``once``, for good."""
    writer = result.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _replace_table(location: str) -> Callable[[DataFrame, int], None]:
    def sink(batch: DataFrame, epoch_id: int) -> None:
        # A shuffle into one file: merging the partitions would load all running state into one task.
        tables.write_table(batch.repartition(1), location)

    return sink


def start_rental_summary(
    star: Star, stream: DataFrame, location: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Keeps the province-by-month scorecard at ``location`` current."""
    rows = rental_enriched(star.with_table("fact_rental", stream), SUMMARY_INPUT)
    return start_batches(summarize_by_province_month(rows), "complete", _replace_table(location), checkpoint, once)


def start_headline_kpis(
    star: Star, stream: DataFrame, location: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Keeps the one-row headline figures at ``location`` current."""
    rows = rental_enriched(star.with_table("fact_rental", stream), KPI_INPUT)
    return start_batches(headline_figures(rows), "complete", _replace_table(location), checkpoint, once)


def start_channel_revenue(
    star: Star, stream: DataFrame, location: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Keeps bookings, gross revenue and mean ticket per channel at ``location`` current."""
    rows = rental_enriched(star.with_table("fact_rental", stream), ["channel_name", "total_amount"])
    result = rows.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("total_amount").alias("revenue_gross_eur"),
        mean_money("total_amount").alias("avg_ticket_eur"),
    )
    return start_batches(result, "complete", _replace_table(location), checkpoint, once)


def start_current_bookings(
    stream: DataFrame, location: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Maintains the current-state bookings table at ``location``: latest version per rental id.

    Each micro-batch is merged into the stored table with the latest-wins
    rule, which is idempotent, so a batch replayed after a restart changes
    nothing, and a version older than the stored one never replaces it. Only
    the rental-id buckets a batch touches are rewritten.
    """

    def sink(batch: DataFrame, epoch_id: int) -> None:
        merge_bookings(batch, location)

    return start_batches(stream, "append", sink, checkpoint, once)


def start_summary_updates(
    star: Star, stream: DataFrame, location: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Keeps current bookings and their scorecard at ``location``, each booking counted once, with its latest version.

    A batch costs what its own bookings cost. One replayed after a restart
    changes nothing.
    """

    def sink(batch: DataFrame, epoch_id: int) -> None:
        update_rental_summary(star, batch, location)

    return start_batches(stream, "append", sink, checkpoint, once)


def run_to_end(query: StreamingQuery) -> None:
    """Waits for a query started with ``once=True`` to process all available input."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
