"""Typed tables from literal rows, and a generated calendar."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirestar.schema import SCHEMAS
from hirestar.sources.csv import CsvError, _convert


def _text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return str(value)


def from_rows(spark: SparkSession, table: str, rows: Iterable[Mapping | tuple]) -> DataFrame:
    """Builds ``table`` from literal rows, converting numbers, dates and flags to the declared types.

    Rows are tuples in column order or mappings by column name; a value that
    does not convert raises ``CsvError``. For small, hand-written inputs.
    """
    fields = SCHEMAS[table].fields
    names = [f.name for f in fields]
    text_rows = []
    for r in rows:
        values = [r.get(n) for n in names] if isinstance(r, Mapping) else list(r)
        if len(values) != len(names):
            raise CsvError(f"{table}: expected {len(names)} values, got {len(values)}")
        text_rows.append(tuple(_text(v) for v in values))
    raw = spark.createDataFrame(text_rows, T.StructType([T.StructField(n, T.StringType()) for n in names]))
    typed = raw.select(*[_convert(F.col(f.name), f.dataType).alias(f.name) for f in fields], *[F.col(n).alias(f"__raw_{n}") for n in names])
    failed = F.filter(
        F.array(*[F.when(F.col(f"__raw_{n}").isNotNull() & F.col(n).isNull(), F.lit(n)) for n in names]),
        lambda x: x.isNotNull(),
    )
    bad = typed.select(failed.alias("cols")).where(F.size("cols") > 0).limit(1).collect()
    if bad:
        raise CsvError(f"{table}: cannot convert {', '.join(bad[0]['cols'])}")
    return typed.select(*names)


def build_calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, typed as ``dim_calendar``.

    Names are English; the weekend is Saturday and Sunday.
    """
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    cal = spark.range(days).select(d.alias("date_value"))
    return cal.select(
        (F.year("date_value") * 10000 + F.month("date_value") * 100 + F.dayofmonth("date_value"))
        .cast("bigint")
        .alias("date_key"),
        "date_value",
        F.dayofmonth("date_value").cast("smallint").alias("day_of_month"),
        F.month("date_value").cast("smallint").alias("month"),
        F.year("date_value").cast("smallint").alias("year"),
        F.date_format("date_value", "EEEE").alias("day_name"),
        F.date_format("date_value", "MMMM").alias("month_name"),
        (F.weekday("date_value") >= 5).alias("is_weekend"),
    )
