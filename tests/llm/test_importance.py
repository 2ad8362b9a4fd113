"""Importance resampling against a plain computation over all texts."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from docs import documents, odd

from hirestar.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _buckets(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    own = WORD.findall(lower)
    runs = [" ".join(own[i : i + n]) for n in (1, 2, 3) for i in range(len(own) - n + 1)]
    return len(own), [crc32(r.encode()) % 10000 for r in runs]


def _expected(rows, target):
    s, t = Counter(), Counter()
    for _, text in rows:
        s.update(_buckets(text)[1])
    for text in target:
        t.update(_buckets(text)[1])
    all_s, all_t = s.total(), t.total()
    out, able = [], []
    for i, text in rows:
        n, own = _buckets(text)
        weight = sum(
            math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000)))) for b in own
        )
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([i, len(own), weight, score, None])
        if n >= 20:
            able.append(out[-1])
    able.sort(key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: 5 * len(able) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, out))


@pytest.fixture(scope="module")
def texts():
    random.seed(4)
    pool = ["Road", "sea", "niño", "42", "x", "motor", "ALGEBRA", "proof", "Σ", "straße"]
    made = [" ".join(random.choices(pool, k=random.randint(0, 60))) for _ in range(600)]
    return [*made, None, "", " .,! ", "one", "algebra, proof; " * 30]


def test_equals_plain_computation(spark, texts, monkeypatch):
    monkeypatch.setattr(importance, "_PART_BYTES", 50)
    target = ["algebra proof 42", None, "proof of algebra"]
    docs = odd(documents(spark, texts)).repartition(7)
    got = importance.resample(docs, documents(spark, target))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect())) == _expected(list(enumerate(texts)), target)


def test_features_do_not_depend_on_parts(monkeypatch):
    text = "a bb ccc Dd e, f-g é " * 40
    whole = np.sort(np.concatenate([b for _, b in importance.features(text.encode())]))
    for size in (1, 7, 50):
        monkeypatch.setattr(importance, "_PART_BYTES", size)
        parts = np.sort(np.concatenate([b for _, b in importance.features(text.encode())]))
        assert (parts == whole).all()
    assert sorted(_buckets(text)[1]) == whole.tolist()


def test_ranks_are_exact_with_ties_and_repeated_rows(spark, workdir):
    random.seed(5)
    rows = [(random.choice([None, *range(200)]), random.randint(-3, 3), random.random() < 0.9) for _ in range(3000)]
    scored = spark.createDataFrame(rows, "doc_id bigint, score bigint, eligible boolean").repartition(9)
    scored.write.parquet(f"{workdir}/scored")
    got = importance.rank_highest(spark.read.parquet(f"{workdir}/scored"), percent=40).collect()
    assert len(got) == len(rows)
    able = sorted(((-s, i is None, i or 0) for i, s, e in rows if e))
    ranked = sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, 40 * len(able) // 100 + 1))
    assert [(-r["score"], r["doc_id"] is None, r["doc_id"] or 0) for r in ranked] == able[: len(ranked)]


def test_empty_tables(spark):
    none = documents(spark, [])
    assert importance.resample(none, none).count() == 0
    assert [r["rank"] for r in importance.resample(documents(spark, ["a b", None]), none).collect()] == [None, None]
