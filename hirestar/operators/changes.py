"""Previewed changes to the star.

Each change returns a new ``Star`` and leaves its input untouched: dropping
the result undoes it, and passing it to ``plans.load.reload_star`` persists
it. Each also has an inspection query that shows its effect.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestar.functions import has_incident
from hirestar.operators.quality import apply_defaults, row_rules
from hirestar.schema import SCHEMAS, Star, not_null_columns


def flag_maintenance(star: Star) -> Star:
    """Sets status 'maintenance' on every motorcycle with damage or fines in any stored booking.

    The flagged ids are made distinct before the join, so the fleet keeps one
    row per motorcycle; fact ids with no motorcycle change nothing.
    """
    flagged = (
        star.fact_rental.where(has_incident())
        .select("motorcycle_id")
        .where(F.col("motorcycle_id").isNotNull())
        .distinct()
        .withColumn("__flagged", F.lit(True))
    )
    fleet = star.dim_motorcycle.join(flagged, "motorcycle_id", "left")
    cols = [
        F.when(F.col("__flagged"), F.lit("maintenance")).otherwise(F.col("status")).alias("status")
        if f.name == "status"
        else F.col(f.name)
        for f in SCHEMAS["dim_motorcycle"].fields
    ]
    return star.with_table("dim_motorcycle", fleet.select(*cols))


def fleet_by_status(star: Star) -> DataFrame:
    """Motorcycles per status."""
    return star.dim_motorcycle.groupBy("status").agg(F.count(F.lit(1)).alias("count")).orderBy("status")


def delete_cancelled(star: Star) -> Star:
    """Removes bookings whose status is exactly 'cancelled'; no-shows and other spellings stay."""
    keep = ~F.coalesce(F.col("status") == F.lit("cancelled"), F.lit(False))
    return star.with_table("fact_rental", star.fact_rental.where(keep))


def rentals_remaining(star: Star) -> DataFrame:
    """One row: the number of stored bookings."""
    return star.fact_rental.agg(F.count(F.lit(1)).alias("rentals_remaining"))


class ConstraintError(ValueError):
    """Rows that break a declared constraint were refused."""


# The campaign promo added by the insert preview.
DEMO_PROMO = {
    "promo_id": 999,
    "code": "DEMO5",
    "discount_type": "percent",
    "discount_value": Decimal("5.00"),
    "description": "Demo campaign: 5 percent off",
}


def insert_promo(star: Star, rows: DataFrame) -> Star:
    """Appends promos after checking them alone and against the stored promos.

    New rows must have their required columns, a valid type and a positive
    value, and neither their id nor their code may be stored already or
    repeat among themselves. Existing rows are not re-checked. On any
    failure ``ConstraintError`` is raised and nothing is added.
    """
    new = apply_defaults(rows, "dim_promo")
    flags = [F.when(F.col(c).isNull(), F.lit(n)) for t, c, n in not_null_columns() if t == "dim_promo"]
    flags += [F.when(F.col("promo_id").isNull(), F.lit("dim_promo_pkey"))]
    flags += [F.when(~cond, F.lit(n)) for n, cond in row_rules()["dim_promo"]]
    row_errors = new.select(F.filter(F.array(*flags), lambda x: x.isNotNull()).alias("e")).where(F.size("e") > 0)
    stored = star.dim_promo
    id_clash = new.join(stored.select("promo_id"), "promo_id", "left_semi").select(F.lit("dim_promo_pkey").alias("e"))
    code_clash = new.join(stored.select("code"), "code", "left_semi").select(F.lit("uq_dim_promo_code").alias("e"))
    self_id = new.groupBy("promo_id").count().where(F.col("count") > 1).select(F.lit("dim_promo_pkey").alias("e"))
    self_code = new.groupBy("code").count().where(F.col("count") > 1).select(F.lit("uq_dim_promo_code").alias("e"))
    problems = (
        row_errors.select(F.explode("e").alias("e"))
        .unionByName(id_clash)
        .unionByName(code_clash)
        .unionByName(self_id)
        .unionByName(self_code)
        .distinct()
        .collect()
    )
    if problems:
        raise ConstraintError("promo rows refused: " + ", ".join(sorted(r["e"] for r in problems)))
    return star.with_table("dim_promo", stored.unionByName(new))


def demo_promo(star: Star) -> DataFrame:
    """The campaign promo row as a one-row DataFrame."""
    return star.spark.createDataFrame([DEMO_PROMO], SCHEMAS["dim_promo"])


def promos_with_id(star: Star, promo_id: int = DEMO_PROMO["promo_id"]) -> DataFrame:
    return star.dim_promo.where(F.col("promo_id") == promo_id)
