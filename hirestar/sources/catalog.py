"""The star in the SQL catalog: tables, two views and the net-revenue function.

Registration is session-scoped (temporary views and a temporary SQL
function), repeatable, and reversible with ``unregister``. The function is a
SQL UDF: Catalyst rewrites its scalar subquery into a join, so calling it per
row stays a distributed join rather than a lookup per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestar.operators.enriched import rental_enriched, rental_summary
from hirestar.schema import DEFAULTS, DESCRIPTIONS, OPTIONAL, SCHEMAS, TABLES, Star

ENRICHED_VIEW = "vw_rental_enriched"
SUMMARY_VIEW = "vw_rental_summary"
NET_REVENUE_FUNCTION = "fn_rental_net_revenue"

NET_REVENUE_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION {NET_REVENUE_FUNCTION}(p_rental_id BIGINT)
RETURNS DECIMAL(12,2)
RETURN COALESCE(
  (SELECT CAST(max_by(CASE WHEN status IN ('cancelled', 'no_show') THEN 0
                           ELSE subtotal - discount_amount END, created_at) AS DECIMAL(12,2))
   FROM fact_rental f WHERE f.rental_id = p_rental_id),
  CAST(0 AS DECIMAL(12,2)))
"""


def registered_objects() -> list[tuple[str, str]]:
    """The twelve catalog objects as (name, kind)."""
    return (
        [(t, "table") for t in TABLES]
        + [(ENRICHED_VIEW, "view"), (SUMMARY_VIEW, "view")]
        + [(NET_REVENUE_FUNCTION, "function")]
    )


def register(spark: SparkSession, star: Star) -> None:
    """Creates or replaces the nine tables, two views and the function for SQL users."""
    for name, df in star.items():
        df.createOrReplaceTempView(name)
    rental_enriched(star).createOrReplaceTempView(ENRICHED_VIEW)
    rental_summary(star).createOrReplaceTempView(SUMMARY_VIEW)
    spark.sql(NET_REVENUE_SQL)


def unregister(spark: SparkSession) -> None:
    """Drops the twelve objects and nothing else."""
    for name, kind in registered_objects():
        if kind == "function":
            spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {name}")
        else:
            spark.catalog.dropTempView(name)


def catalog_listing(spark: SparkSession) -> DataFrame:
    """The registered objects of the star found in the session catalog, as (name, kind)."""
    views = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    functions = {f.name for f in spark.catalog.listFunctions() if f.isTemporary}
    present = [
        (n, k)
        for n, k in registered_objects()
        if (n in functions if k == "function" else n in views)
    ]
    return spark.createDataFrame(present, "name string, kind string").orderBy("kind", "name")


def column_catalog(spark: SparkSession) -> DataFrame:
    """One row per declared column: position, type, required flag and default."""
    rows = []
    for t in TABLES:
        for i, f in enumerate(SCHEMAS[t].fields, start=1):
            default = DEFAULTS.get((t, f.name))
            if isinstance(default, bool):
                default = str(default).lower()
            rows.append(
                (t, f.name, i, f.dataType.simpleString(), (t, f.name) not in OPTIONAL,
                 None if default is None else str(default))
            )
    return spark.createDataFrame(
        rows,
        "table_name string, column_name string, position int, data_type string, "
        "required boolean, default_value string",
    )


def empty_star(spark: SparkSession) -> Star:
    """Nine empty tables with the declared columns and types."""
    return Star(**{t: spark.createDataFrame([], SCHEMAS[t]) for t in TABLES})


def create_star_schema(spark: SparkSession, like: Star | None = None) -> DataFrame:
    """Defines the star from scratch: drops the objects, then registers empty tables, views and function.

    With ``like``, the stored tables' column types are checked against the
    declaration first. Returns the declared columns.
    """
    if like is not None:
        for name, df in like.items():
            declared = [(f.name, f.dataType.simpleString()) for f in SCHEMAS[name].fields]
            stored = [(c, t) for c, t in df.dtypes]
            if stored != declared:
                raise ValueError(f"{name} does not match its declaration: {stored}")
    unregister(spark)
    register(spark, empty_star(spark))
    return column_catalog(spark).orderBy(
        F.array_position(F.array(*[F.lit(t) for t in TABLES]), F.col("table_name")), "position"
    )


def data_dictionary(spark: SparkSession) -> DataFrame:
    """Descriptions of the tables, key columns, views and the function."""
    return spark.createDataFrame(sorted(DESCRIPTIONS.items()), "object string, description string")


def with_column_comments(star: Star) -> Star:
    """The star with each described column carrying its description as a ``comment`` in the schema."""
    described = {}
    for name, df in star.items():
        for obj, text in DESCRIPTIONS.items():
            table, _, column = obj.partition(".")
            if table == name and column:
                df = df.withMetadata(column, {"comment": text})
        described[name] = df
    return Star(**described)
