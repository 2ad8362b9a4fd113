"""Previous value within an entity's ordered rows, without hot partitions.

A window partitioned by the entity alone sends every row of one entity to one
task; a single tour-operator customer holding a large share of all bookings
would then sort that share in one task. Rows are ordered by a day column,
then by an integer id, then by further columns, so the work splits in two
levels instead:

1. Rows are grouped by (entity, day, id range), where an id range holds
   ``chunk`` consecutive ids. Within a group the previous row is a window
   ``lag``; a group holds at most ``chunk`` ids of one entity on one day.
2. The first row of a group takes the last value of the entity's previous
   non-empty group. That comes from a window over the first and last rows of
   the groups only. An entity has at most two such rows per day and id range
   it uses, far fewer than its rows.

Both levels read the same shuffled rows, so the input is computed once.
Ranges follow the id order, so the two levels together give exactly the
order (day, id, further columns).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Consecutive ids per group of the first level.
DEFAULT_CHUNK = 1 << 20


def previous_in_sequence(
    rows: DataFrame,
    entity: str,
    day: str,
    order: list[str],
    value: str,
    out: str,
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Adds ``out``: ``value`` of the row just before in (``day``, *``order``) per ``entity``.

    ``order[0]`` must be an integer id. Null for an entity's first row. Rows
    tied on every order column get some order among themselves; callers use
    keys where such rows are identical.
    """
    grouped = rows.withColumn("__range", F.floor(F.col(order[0]) / F.lit(chunk)))
    in_group = Window.partitionBy(entity, day, "__range").orderBy(*order)
    placed = grouped.select(
        "*",
        F.lag(value).over(in_group).alias(out),
        F.row_number().over(in_group).alias("__pos"),
        F.lead(F.lit(True)).over(in_group).isNull().alias("__last"),
    )
    across = Window.partitionBy(entity).orderBy(day, "__range", "__pos")
    edges = placed.where((F.col("__pos") == 1) | F.col("__last")).withColumn(out, F.lag(value).over(across))
    return placed.where(F.col("__pos") > 1).unionByName(edges.where(F.col("__pos") == 1)).drop("__range", "__pos", "__last")
