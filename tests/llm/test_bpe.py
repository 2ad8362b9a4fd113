import hashlib

from docs import documents, odd

from hirestar.llm import bpe
from hirestar.llm.jobs import ranks_file

TEXTS = [
    None,
    "",
    "It's a plain text.\n\n  It  ends here \n",
    "árbol 日本語   12345 don't\t\t\nx",
    " ".join(f"word{i}'re  the\n\nünique{i % 7}" for i in range(9000)),
    " ".join(f"word{i}'re  the\n\nünique{i % 7}" for i in range(9000)),
    "short start " + "ab1" * 20000 + " end of a text whose one word is longer than an overlap",
    "x" + " " * 40000 + "y " * 20000,
]


def test_ids_equal_those_of_the_whole_text(spark):
    encoding = bpe.rank_encoding(open(ranks_file(), "rb").read())
    docs = odd(documents(spark, TEXTS))
    got = {r["doc_id"]: r for r in bpe.token_digests(docs, ranks_file()).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = encoding.encode_ordinary(text or "")
        assert got[i]["n_tokens"] == len(ids)
        assert got[i]["ids_sha256"] == hashlib.sha256(b"".join(t.to_bytes(4, "little") for t in ids)).hexdigest()
        assert got[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_chunks_resynchronise(spark):
    long = documents(spark, TEXTS).where("doc_id in (4, 6)").selectExpr("doc_id as row", "text")
    cuts = {r["row"]: r["cuts"] for r in bpe.cuts(long).collect()}
    assert len(cuts[4]) > 3
    assert all(not TEXTS[4][c - 1].isspace() for c in cuts[4])


def test_empty_table(spark):
    assert bpe.token_digests(documents(spark, TEXTS).where("false"), ranks_file()).count() == 0


def test_vocabulary_is_the_published_one():
    assert bpe.rank_encoding(open(ranks_file(), "rb").read()).n_vocab == 50256
