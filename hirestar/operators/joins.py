"""Dimension joins with a checked broadcast.

A dimension is broadcast only after counting it: when it holds at most
``BROADCAST_MAX_ROWS`` rows the join runs map-side with no shuffle of the fact;
above that it is a shuffled join, where adaptive execution splits partitions
skewed by hot keys. The counts of a star are taken in one small job and kept
on the star.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestar.schema import TABLES, Star

BROADCAST_MAX_ROWS = 200_000
# These grow with the business; Spark decides about them by size at run time.
GROWING = ("dim_customer", "dim_motorcycle")


def dimension_rows(star: Star) -> dict[str, int]:
    """Row counts of the eight dimensions, measured in one job.

    Counting reads no column data, only Parquet row-group metadata, so the
    cost grows with the number of files rather than rows.
    """
    cached = star.sizes.get("rows")
    if cached is not None:
        return cached
    parts = [
        star.table(t).select(F.lit(t).alias("table_name"))
        for t in TABLES
        if t != "fact_rental" and t not in GROWING
    ]
    rows = reduce(DataFrame.unionByName, parts).groupBy("table_name").count().collect()
    sizes = {t: 0 for t in TABLES if t != "fact_rental"}
    sizes.update({r["table_name"]: r["count"] for r in rows})
    star.sizes["rows"] = sizes
    return sizes


def is_small(star: Star, table: str, cap: int | None = None) -> bool:
    """Whether ``table`` may be broadcast: fixed in nature and of at most ``cap`` rows (default ``BROADCAST_MAX_ROWS``)."""
    limit = BROADCAST_MAX_ROWS if cap is None else cap
    return table not in GROWING and dimension_rows(star)[table] <= limit


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str,
    small: bool,
) -> DataFrame:
    """Join ``dim`` onto ``fact`` on ``fact_key = dim_key``.

    ``dim_key`` is dropped from the result; ``how`` is ``inner``,
    ``left`` or ``left_semi``. ``small`` means the dimension was counted and
    may be broadcast.
    """
    key = f"__key_{fact_key}"
    right = dim.withColumnRenamed(dim_key, key)
    if small:
        right = F.broadcast(right)
    joined = fact.join(right, fact[fact_key] == right[key], how)
    return joined if how == "left_semi" else joined.drop(key)
