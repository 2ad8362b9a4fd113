"""Assignment of documents to shards by descending a tree of weighted hash draws.

Shards sit in racks and racks in regions. At each level a document draws one
exponential number per child, from a hash of its id and the child's name
divided by the child's weight, and enters the child with the smallest draw. A
child is chosen in proportion to its weight, and a changed weight moves
documents only into or out of the subtree that changed.

Null ids are a key of their own; rows with equal ids share a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirestar.llm.stored import stored

RACKS_PER_REGION = 2
SHARDS_PER_RACK = 2
# Documents of one shard are numbered in this many parts, each in its own task.
NUMBERING_PARTS = 1024

Tree = dict[str, list[tuple[str, float]]]


def even_tree(shards: int, planned: int) -> Tree:
    """Children and weights of each node for ``shards`` shards of equal weight.

    The ``planned`` first shards fill regions of racks. Each later one opens a
    region of its own, so growing by one shard changes no other subtree and
    moves documents only into the new shard.
    """
    path = []
    for shard in range(shards):
        rack = shard // SHARDS_PER_RACK
        region = rack // RACKS_PER_REGION
        path.append((f"g{region}", f"r{rack}") if shard < planned else (f"g+{shard}", f"r+{shard}"))
    weights: dict[tuple[str, str], float] = {}
    for shard, (region, rack) in enumerate(path):
        for edge in (("", region), (region, rack), (rack, str(shard))):
            weights[edge] = weights.get(edge, 0.0) + 1.0
    tree: Tree = {}
    for (parent, child), weight in weights.items():
        tree.setdefault(parent, []).append((child, weight))
    return tree


def _draw(key: Column, name: Column, weight: Column) -> Column:
    """An exponential number whose rate is ``weight``."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, name), 12) + 0.5) / float(1 << 52)
    return -F.ln(uniform) / weight


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard, as an integer, that ``key`` reaches from the root of ``tree``."""
    children = F.create_map(
        *(
            x
            for parent, nodes in tree.items()
            for x in (
                F.lit(parent),
                F.array(*(F.struct(F.lit(n).alias("name"), F.lit(float(w)).alias("weight")) for n, w in nodes)),
            )
        )
    )
    node = F.lit("")
    for _ in ("region", "rack", "shard"):
        draws = F.transform(
            F.element_at(children, node),
            lambda c: F.struct(_draw(key, c["name"], c["weight"]).alias("draw"), c["name"].alias("name")),
        )
        node = F.array_min(draws)["name"]
    return node.cast("int")


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Per document: doc_id, size, text_crc32, shard, slot, and its shard with one shard more.

    ``size`` is the UTF-8 length of the text plus one; null texts count as
    empty. ``slot`` numbers the documents of a shard without gaps from 0.
    """
    text = F.coalesce("text", F.lit(""))
    row = F.monotonically_increasing_id()
    placed = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            shard_of(F.col("doc_id"), even_tree(shards, shards)).alias("shard"),
            shard_of(F.col("doc_id"), even_tree(shards + 1, shards)).alias("grown_shard"),
            row.alias("row"),
        ).withColumn("part", F.pmod(F.xxhash64("row"), F.lit(NUMBERING_PARTS)).cast("int")),
        "placed_documents",
    )
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # At most one row per shard and part, whatever the number of documents.
    offsets = (
        placed.groupBy("shard", "part")
        .count()
        .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("shard", "part").orderBy("row")
    return (
        placed.withColumn("n", F.row_number().over(within) - 1)
        .join(F.broadcast(offsets), ["shard", "part"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            "shard",
            (F.col("offset") + F.col("n")).alias("slot"),
            "grown_shard",
        )
    )
