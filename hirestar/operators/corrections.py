"""What changed between the recorded versions of a booking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirestar.operators.latest import FACT_COLUMNS

COMPARED = [c for c in FACT_COLUMNS if c not in ("rental_id", "created_at")]


def booking_corrections(fact: DataFrame) -> DataFrame:
    """One row for each field that differs between a version of a booking and the one before it.

    Most bookings have one version. They are told apart by their first and last
    recording time, two values per booking, so that only the others are sorted.
    Copies are combined first: a booking sent very often costs one row per task.
    """
    first_time, last_time = F.min("created_at"), F.max("created_at")
    changed = fact.groupBy("rental_id").agg((first_time < last_time).alias("changed")).where("changed")
    versions = fact.join(changed, "rental_id", "left_semi").dropDuplicates(["rental_id", "created_at"])
    before = F.lag(F.struct(*COMPARED)).over(Window.partitionBy("rental_id").orderBy("created_at"))
    fields = F.array(
        *(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("before")[c].cast("string").alias("old_value"),
                F.col(c).cast("string").alias("new_value"),
            )
            for c in COMPARED
        )
    )
    return (
        versions.withColumn("before", before)
        .where("before is not null")
        .select("rental_id", F.col("created_at").alias("changed_at"), F.inline(fields))
        .where("not (old_value <=> new_value)")
    )
