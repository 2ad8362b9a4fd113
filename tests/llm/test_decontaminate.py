import hashlib
import random
import re

from docs import documents, odd

from hirestar.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_force(text, items):
    own = WORD.findall(_lower(text))
    hit, found = set(), set()
    for item, passage in items:
        words = WORD.findall(_lower(passage))
        n = min(13, len(words))
        windows = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()
        for i in range(len(own) - n + 1) if n else ():
            if tuple(own[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(item))
    names = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(own), len(hit), len(found), names, len(hit) > 0 and 20 * len(hit) >= len(own)


def _case():
    draw = random.Random(5)
    words = ["The", "of", "año", "über", "x1", "KK", "tree", "Sea", " "]
    text = lambda n: "".join(draw.choice(words) + draw.choice([" ", "\n", "-", "_", ", "]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([40, 14, 13, 12, 5, 2, 0])] + [(7, None), (10, text(30))]
    texts = [None, "", "!!", text(300), text(30), items[0][1] + text(600), text(9) + items[10 - 2][1].upper(), text(2000)]
    return items, texts


def test_same_as_brute_force_in_one_block_and_in_many(spark):
    items, texts = _case()
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for block_bytes in (decontaminate.BLOCK_BYTES, 100):
        found = decontaminate.find_benchmark_passages(odd(documents(spark, texts)), benchmark, block_bytes=block_bytes)
        got = {r["doc"]["doc_id"]: tuple(r)[1:] for r in decontaminate.contamination(found).collect()}
        assert got == {i: brute_force(t, items) for i, t in enumerate(texts)}


def test_empty_tables(spark):
    items, texts = _case()
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    docs = documents(spark, texts)
    clean = decontaminate.contamination(decontaminate.find_benchmark_passages(docs, benchmark.where("false")))
    assert clean.where("contaminated or n_hit > 0").count() == 0 and clean.count() == len(texts)
    assert decontaminate.find_benchmark_passages(docs.where("false"), benchmark).count() == 0
