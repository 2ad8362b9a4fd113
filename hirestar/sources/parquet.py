"""Read the star from Parquet: one file or folder per table under a root path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestar.schema import SCHEMAS, TABLES, Star


def conform(df: DataFrame, table: str) -> DataFrame:
    """Project a DataFrame onto the declared columns and types of ``table``.

    Columns already of the declared type pass through untouched, so on typed
    Parquet this is a pure projection that Catalyst removes.
    """
    have = dict(df.dtypes)
    cols = []
    for f in SCHEMAS[table].fields:
        c = F.col(f.name)
        if have.get(f.name) != f.dataType.simpleString():
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One stored table read with its declared schema, so no file footer is read to plan it."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(root, table))


def read_star(spark: SparkSession, root: str) -> Star:
    """Lazily read the nine tables stored as ``<root>/<table>.parquet``."""
    return Star(**{t: read_table(spark, root, t) for t in TABLES})
