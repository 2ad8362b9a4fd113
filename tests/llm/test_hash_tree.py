import zlib

from docs import documents, odd
from pyspark.sql import functions as F

from hirestar.llm import hash_tree


def test_slots_have_no_gaps_and_growth_moves_rows_into_the_new_shard_only(spark):
    texts = [None, "", "ñ", *(f"text {i % 50}" for i in range(8000))]
    rows = hash_tree.assign_shards(odd(documents(spark, texts)), 16).collect()
    assert len(rows) == len(texts)
    slots = {}
    for r in rows:
        text = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        assert r["grown_shard"] in (r["shard"], 16)
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(slots) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(380 < len(s) < 620 for s in slots.values())
    assert 350 < sum(r["grown_shard"] == 16 for r in rows) < 600


def test_changed_weight_moves_rows_only_through_its_subtree(spark):
    tree = hash_tree.even_tree(16, 16)
    heavier = {p: [(n, w * 2 if n == "3" else w) for n, w in c] for p, c in tree.items()}
    ids = spark.range(20000)
    moved = ids.select(
        hash_tree.shard_of(F.col("id"), tree).alias("a"), hash_tree.shard_of(F.col("id"), heavier).alias("b")
    ).where("a <> b")
    assert {tuple(r) for r in moved.distinct().collect()} == {(2, 3)}


def test_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "b"), (5, "a"), (5, "a")], "doc_id bigint, text string")
    rows = hash_tree.assign_shards(docs, 4).collect()
    assert len({r["shard"] for r in rows if r["doc_id"] == 5}) == 1
    assert len({(r["shard"], r["slot"]) for r in rows}) == 4
    assert hash_tree.assign_shards(docs.where("false"), 4).count() == 0
