"""Intermediate tables in the session's shared folder, and Arrow batches of bounded size."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from hirestar.session import run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """Writes ``df`` as Parquet into a fresh shared folder and reads it back.

    The copy cuts the lineage: later jobs neither recompute ``df`` nor depend
    on the executors that produced it, and row ids assigned before stay fixed.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def sliced(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that Python holds few texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def free_memory() -> None:
    """Gives memory that was freed back to the system, for the other tasks: workers live on and would keep it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)
