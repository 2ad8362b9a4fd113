"""Groups of things that are linked by chains of pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestar.session import run_folder


def kept(df: DataFrame, job: str) -> DataFrame:
    """``df`` from a written copy, so that later steps neither repeat it nor depend on its executors.

    Packed files say little about the size in memory, so joins to the copy shuffle it and never broadcast it.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).hint("merge")


def linked_groups(links: DataFrame) -> DataFrame:
    """(member, master) for everything in ``links`` (a, b): the least id that a chain of links reaches.

    In each step every id joins its least neighbour if that is smaller, and the
    links move along with their ends. Links inside a group vanish, so each step
    has fewer ids than the one before, until none are left.
    """
    links = kept(links.where("a <> b").distinct(), "linked_groups")
    masters = None
    while True:
        ends = links.unionByName(links.selectExpr("b as a", "a as b"))
        # Written first: a join to a stored table can be split where one id has very many links.
        least = kept(ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "linked_groups")
        if masters is None:
            masters = least.selectExpr("a as member", "least as master")
        else:
            step = least.withColumnRenamed("a", "master")
            moved = F.coalesce("least", "master").alias("master")
            masters = masters.join(step, "master", "left").select("member", moved)
        masters = kept(masters, "linked_groups")
        moved_a = links.join(least, "a").select(F.col("least").alias("a"), "b")
        moved_b = moved_a.join(least.withColumnRenamed("a", "b"), "b").select("a", F.col("least").alias("b"))
        links = kept(moved_b.where("a <> b").distinct(), "linked_groups")
        if not links.limit(1).count():
            return masters
