"""Stored tables that are replaced whole, and safely, on every write.

A table location holds immutable version folders plus a commit log:

    <location>/version-<id>/...    one complete copy per successful write
    <location>/_commits/           one small Parquet file per committed version

A write first fills a fresh version folder and only then appends its commit
record, so readers, who pick the newest committed version, never see a
partial or mixed write. A stopped write leaves the previous version current;
rerunning it commits a new one. A write never touches the version it may be
reading from, so a job can read a table and replace it in one run. Old
versions are kept; retention is left to the operator of the storage.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


def new_version() -> str:
    """A version id that sorts by creation time."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:12]


def version_path(location: str, version: str) -> str:
    return f"{location.rstrip('/')}/version-{version}"


def commit(spark: SparkSession, location: str, version: str, tables: list[str]) -> None:
    """Makes ``version`` the current one for readers of ``location``."""
    record = spark.createDataFrame(
        [(version, ",".join(tables))], "version string, tables string"
    ).withColumn("committed_at", F.current_timestamp())
    record.coalesce(1).write.mode("append").parquet(f"{location.rstrip('/')}/{COMMITS}")


def current_version(spark: SparkSession, location: str) -> str | None:
    """The newest committed version of ``location``, or None when it has none."""
    try:
        log = spark.read.parquet(f"{location.rstrip('/')}/{COMMITS}")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
    row = log.agg(F.max("version").alias("v")).first()
    return row["v"] if row else None


# About 50 MB of booking rows, so that a sorted write neither spills much nor makes tiny files.
ROWS_PER_PARTITION = 1 << 19


def by_range(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` in ranges of ``keys``, in partitions that hold about ``ROWS_PER_PARTITION`` of its ``rows``.

    Up to the session's number of shuffle partitions, adaptive execution
    chooses the number itself.
    """
    needed = -(-rows // ROWS_PER_PARTITION)
    if needed <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartitionByRange(*keys)
    return df.repartitionByRange(needed, *keys)


def write_table(
    df: DataFrame,
    location: str,
    partition_by: list[str] | None = None,
) -> str:
    """Writes ``df`` as a new version of the table at ``location`` and commits it."""
    spark = df.sparkSession
    version = new_version()
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version_path(location, version))
    commit(spark, location, version, ["."])
    return version


def read_table(spark: SparkSession, location: str, version: str | None = None) -> DataFrame:
    """The current (or given) version of the table at ``location``."""
    v = version or current_version(spark, location)
    if v is None:
        raise FileNotFoundError(f"no committed table at {location}")
    return spark.read.parquet(version_path(location, v))


def write_tables(tables: dict[str, DataFrame], location: str) -> str:
    """Writes several tables as one version, so all are replaced together or none is."""
    spark = next(iter(tables.values())).sparkSession
    version = new_version()
    base = version_path(location, version)
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{base}/{name}")
    commit(spark, location, version, list(tables))
    return version


def discard(spark: SparkSession, path: str) -> None:
    """Removes an uncommitted version folder that the calling job wrote in this run."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def read_tables(spark: SparkSession, location: str, names: list[str], version: str | None = None) -> dict[str, DataFrame]:
    """Tables of the current (or given) version written by ``write_tables``."""
    v = version or current_version(spark, location)
    if v is None:
        raise FileNotFoundError(f"no committed tables at {location}")
    base = version_path(location, v)
    return {n: spark.read.parquet(f"{base}/{n}") for n in names}


# Bucketed tables: rows are split into buckets by ranges of an integer key,
# and each committed version records which folder holds each bucket. A write
# replaces only the buckets it touches; the others keep pointing at the
# folders of earlier versions. Keys that grow with time (rental ids) put a
# batch of recent rows into few buckets.

BUCKET = "__bucket"


def bucket_of(key: str, width: int) -> F.Column:
    return F.floor(F.col(key) / F.lit(width)).cast("bigint")


def _manifest(spark: SparkSession, location: str, version: str | None) -> dict[int, str]:
    if version is None:
        return {}
    log = spark.read.parquet(f"{location.rstrip('/')}/{COMMITS}")
    row = log.where(F.col("version") == version).select("tables").first()
    if row is None or not row["tables"]:
        return {}
    pairs = (item.split("=", 1) for item in row["tables"].split(";"))
    return {int(b): path for b, path in pairs}


def read_bucketed(spark: SparkSession, location: str, schema, buckets: list[int] | None = None) -> DataFrame:
    """The current rows of a bucketed table, optionally of some buckets only."""
    manifest = _manifest(spark, location, current_version(spark, location))
    paths = [p for b, p in sorted(manifest.items()) if buckets is None or b in buckets]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def replace_buckets(
    df: DataFrame,
    location: str,
    key: str,
    width: int,
    touched: list[int],
    base: str | None,
    version: str | None = None,
    rows: int = 0,
) -> str:
    """Commits ``df``, the complete new rows of the ``touched`` buckets, as a new version; ``rows`` is about how many.

    Every touched bucket must have rows in ``df``. Buckets not touched keep
    the folders of version ``base``. Rows are range-partitioned on the key
    before writing, so a large bucket is written by several tasks.
    """
    spark = df.sparkSession
    version = version or new_version()
    folder = version_path(location, version)
    (
        by_range(df.withColumn(BUCKET, bucket_of(key, width)), rows, BUCKET, key)
        .write.mode("errorifexists")
        .partitionBy(BUCKET)
        .parquet(folder)
    )
    manifest = _manifest(spark, location, base)
    manifest.update({b: f"{folder}/{BUCKET}={b}" for b in touched})
    text = ";".join(f"{b}={p}" for b, p in sorted(manifest.items()))
    record = spark.createDataFrame([(version, text)], "version string, tables string").withColumn(
        "committed_at", F.current_timestamp()
    )
    record.coalesce(1).write.mode("append").parquet(f"{location.rstrip('/')}/{COMMITS}")
    return version
