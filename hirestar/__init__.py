"""Rental analytics on Spark: load, check and analyse a motorcycle-hire star schema."""

from hirestar.schema import Star
from hirestar.sources.parquet import read_star

__all__ = ["Star", "read_star"]
