"""Typed reads of the star from headed CSV files.

Dialect: UTF-8, a header line, double quotes around fields holding commas,
quotes or line breaks (inner quotes doubled), an empty field for null,
booleans ``True``/``False``, timestamps ``yyyy-MM-dd HH:mm:ss``, and integer
ids that may be written like ``2.0``. Columns are never inferred: every field
is read as text and converted to the declared type, and any field that does
not convert fails the load with its file and line. Columns missing from a
file take their declared defaults.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirestar.operators.quality import apply_defaults
from hirestar.schema import SCHEMAS, TABLES, Star


class CsvError(ValueError):
    """A CSV field could not be read as its declared type."""


def csv_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.csv"


def _convert(raw: Column, dtype: T.DataType) -> Column:
    """The typed value of a text field; null when the text does not convert."""
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        # Whole numbers only, also when written with a decimal point.
        whole = F.when(raw.rlike(r"^\s*[+-]?\d+(\.0*)?\s*$"), F.substring_index(raw, ".", 1))
        return F.trim(whole).try_cast(dtype)
    if isinstance(dtype, T.DecimalType):
        # Digits beyond the declared places may only be zeros.
        places = dtype.scale
        exact = raw.rlike(rf"^\s*[+-]?(\d+(\.\d{{0,{places}}}0*)?|\.\d{{1,{places}}}0*)\s*$")
        return F.when(exact, raw.try_cast(dtype))
    if isinstance(dtype, T.BooleanType):
        low = F.lower(raw)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    if isinstance(dtype, T.DateType):
        return F.try_to_date(raw, "yyyy-MM-dd")
    if isinstance(dtype, T.TimestampNTZType):
        return raw.try_cast("timestamp_ntz")
    return raw


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """All fields of a CSV file as text, with the file name and record order.

    Multi-line records keep a file in one task, in order, so the record
    position is the generated id's offset within the task. ``__broken`` holds a
    record whose number of fields is not that of the header.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        # No field holds this, so that "" stays an empty text and only an unquoted empty field is null.
        .option("nullValue", "\x00")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    names = [*reader.csv(path).columns, "__broken"]
    return (
        reader.option("columnNameOfCorruptRecord", "__broken")
        .schema(T.StructType([T.StructField(c, T.StringType()) for c in names]))
        .csv(path)
        .withColumn("__file", F.col("_metadata.file_path"))
        .withColumn("__pos", F.monotonically_increasing_id())
    )


def _locate(raw: DataFrame, bad: dict) -> str:
    """File and line of a bad record: header line, earlier records and their inner line breaks."""
    earlier = raw.where((F.col("__file") == bad["__file"]) & (F.col("__pos") < bad["__pos"]))
    fields = [c for c in raw.columns if not c.startswith("__")]
    breaks = sum(
        (F.coalesce(F.size(F.split(F.col(c), "\n")), F.lit(1)) - 1) for c in fields
    )
    row = earlier.agg(F.count(F.lit(1)).alias("n"), F.sum(breaks).alias("b")).first()
    line = 2 + row["n"] + (row["b"] or 0)
    return f"{bad['__file']} line {line}"


def parse_table_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The fields of ``table`` present in the file, typed, plus where each record came from.

    Extra columns: ``__file``, ``__pos`` (record order in its file) and
    ``__failed``, the names of fields whose text does not convert.
    """
    raw = read_raw(spark, path)
    schema = {f.name: f.dataType for f in SCHEMAS[table].fields}
    present = [c for c in raw.columns if c in schema]
    unknown = [c for c in raw.columns if not c.startswith("__") and c not in schema]
    if unknown:
        raise CsvError(f"{path}: columns not in {table}: {unknown}")
    failed = [
        F.when(F.col(c).isNotNull() & _convert(F.col(c), schema[c]).isNull(), F.lit(c)) for c in present
    ]
    failed.append(F.when(F.col("__broken").isNotNull(), F.lit("the number of fields")))
    return raw.select(
        *[_convert(F.col(c), schema[c]).alias(c) for c in present],
        "__file",
        "__pos",
        F.filter(F.array(*failed), lambda x: x.isNotNull()).alias("__failed"),
    )


def check_parsed(parsed: DataFrame, path: str, spark: SparkSession) -> None:
    """Raises ``CsvError`` naming file and line of the first record with a field that did not convert."""
    first = parsed.where(F.size("__failed") > 0).orderBy("__file", "__pos").limit(1).collect()
    if first:
        bad = first[0].asDict()
        raise CsvError(f"{_locate(read_raw(spark, path), bad)}: cannot read {', '.join(bad['__failed'])} as declared")


def typed_table(parsed: DataFrame, table: str) -> DataFrame:
    """The declared columns of a parsed table, defaults filled for columns the file lacks."""
    return apply_defaults(parsed.drop("__file", "__pos", "__failed"), table)


def read_table_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One table from a CSV file, typed as declared, defaults filled for absent columns."""
    parsed = parse_table_csv(spark, path, table)
    check_parsed(parsed, path, spark)
    return typed_table(parsed, table)


def read_star_csv(spark: SparkSession, folder: str) -> Star:
    """The nine tables from ``<folder>/<table>.csv``."""
    return Star(**{t: read_table_csv(spark, csv_path(folder, t), t) for t in TABLES})
