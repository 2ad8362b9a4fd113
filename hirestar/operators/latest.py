"""Latest recorded version per booking, and merging feeds into a current table.

A booking may be recorded several times (re-sent copies, an earlier active
version). The current state keeps, per ``rental_id``, the row with the
greatest ``created_at``; rows equal in both are identical. The choice is a
``max_by`` aggregate, combined map-side, so merging is associative and
commutative: any split of a feed into batches, in any order, gives the same
table, and merging a batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestar.schema import SCHEMAS

FACT_COLUMNS = [f.name for f in SCHEMAS["fact_rental"].fields]


def latest_versions(rows: DataFrame, key: str = "rental_id", order: str = "created_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``."""
    cols = [c for c in rows.columns if c != key]
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("__v"))
    return latest.select(key, *[F.col(f"__v.{c}").alias(c) for c in cols]).select(*rows.columns)


def merge_latest(current: DataFrame | None, feed: DataFrame) -> DataFrame:
    """The current bookings table after merging ``feed`` into ``current``."""
    rows = feed.select(*FACT_COLUMNS)
    if current is not None:
        rows = current.select(*FACT_COLUMNS).unionByName(rows)
    return latest_versions(rows)
