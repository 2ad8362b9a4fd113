"""Connected components of a large graph by repeated grouping and joining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestar.llm.stored import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b), ``root`` being the smallest node it is connected to.

    Each round links the larger neighbours of every node to its smallest
    neighbour, then the smaller ones, until all nodes point to their root. No
    round grows the number of edges, and a node with many neighbours is reduced
    before it is shuffled.
    """
    links = stored(edges.where("a <> b").selectExpr("greatest(a, b) as a", "least(a, b) as b").distinct(), "links")
    while True:
        both = links.unionByName(links.selectExpr("b as a", "a as b"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.where("b > a").join(smallest, "a").selectExpr("b as a", "root as b").where("a <> b").distinct()
        large = stored(large, "links")
        smallest = large.groupBy("a").agg(F.min("b").alias("root"))
        small = (
            large.join(smallest, "a")
            .select(F.explode(F.array(F.struct("b", "root"), F.struct(F.col("a").alias("b"), "root"))).alias("x"))
            .selectExpr("x.b as a", "x.root as b")
            .where("a <> b")
            .distinct()
        )
        small = stored(small, "links")
        changed = small.exceptAll(links).limit(1).count() + links.exceptAll(small).limit(1).count()
        links = small
        if not changed:
            break
    roots = links.selectExpr("a as node", "b as root")
    return roots.unionByName(links.selectExpr("b as node", "b as root").distinct())
