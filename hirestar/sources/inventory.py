"""Which files a job has read, so that it notices when its source was written anew.

A job that keeps results between runs works from new files only. That is right
while files are added; once a file it has read is gone or changed, the source is
another one and the job has to start over.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestar.sources import tables

_FILE = ["path", "changed", "bytes"]


def source_files(spark: SparkSession, path: str) -> DataFrame:
    """(path, changed, bytes) of each file at ``path``; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select("path", F.col("modificationTime").alias("changed"), F.col("length").alias("bytes"))


def _any(df: DataFrame) -> bool:
    return bool(df.limit(1).count())


def generation(spark: SparkSession, path: str, location: str, added: bool = True) -> str:
    """The id of the results that belong to the files at ``path``.

    The id stays the same while files are only added, or, without ``added``,
    while nothing changes at all. Files and id are kept at ``location``. They are
    recorded before anything is read, so a run that stops halfway is resumed.
    """
    now = source_files(spark, path)
    known = None
    if tables.current_version(spark, location) is not None:
        seen = tables.read_table(spark, location)
        new = _any(now.join(seen, _FILE, "left_anti"))
        if not _any(seen.join(now, _FILE, "left_anti")) and (added or not new):
            known = seen.first()["generation"]
            if not new:
                return known
    current = known or uuid.uuid4().hex
    tables.write_table(now.withColumn("generation", F.lit(current)), location)
    return current
