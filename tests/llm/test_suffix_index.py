import random
from collections import Counter

import pytest
from docs import documents, odd

from hirestar.llm import suffix_index


def brute_force(texts):
    """Remaining bytes and removed runs of each text."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - 199):
            if seen[d[i : i + 200]] > 1:
                gone[i : i + 200] = [True] * 200
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), runs, bytes(b for b, g in zip(d, gone, strict=True) if not g)))
    return out


def _texts(seed):
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randrange(1, 9)))
    passage = lambda n: " ".join(word() for _ in range(n))
    shared = [passage(n) for n in (36, 40, 45, 60, 200)]
    texts = [None, "", "x" * 199, "y" * 200, "z" * 201, "ab" * 150, "ab" * 150, passage(500)]
    for _ in range(40):
        parts = []
        for _ in range(draw.randrange(1, 5)):
            base = draw.choice(shared)
            start = draw.randrange(len(base) // 2)
            end = draw.randrange(start, len(base))
            parts += [passage(draw.randrange(12)), base[start:end]]
        texts.append("".join(parts))
    return [*texts, texts[7], texts[7][3:]]


@pytest.mark.parametrize(("batch_bytes", "spans_per_task"), [(suffix_index.BATCH_BYTES, 20_000), (4000, 3)])
def test_removes_what_brute_force_removes(spark, monkeypatch, batch_bytes, spans_per_task):
    monkeypatch.setattr(suffix_index, "SPANS_PER_TASK", spans_per_task)
    texts = _texts(batch_bytes)
    got = {r[0]: (r[1], r[2], bytes(r[3])) for r in suffix_index.remove_repeats(odd(documents(spark, texts)), batch_bytes).collect()}
    assert got == dict(enumerate(brute_force(texts)))


def test_long_texts_are_hashed_in_blocks(monkeypatch):
    text = _texts(3)[7].encode()
    monkeypatch.setattr(suffix_index, "_BLOCK", 300)
    blocks = list(suffix_index._blocks(text))
    covered = [at + i for at, block in blocks for *_, a, b in [suffix_index.suffixes(block)] for x, y in zip(a, b) for i in range(x, y + 1)]
    assert covered == list(range(len(text) - 199))


def test_levels_double(spark):
    rows = spark.range(10).selectExpr("id as core", "id % 3 as span")
    index = suffix_index.SuffixIndex()
    sizes = []
    for _ in range(5):
        index.add(rows)
        sizes.append([size for size, _ in index.levels])
    assert sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert {r["n"] for r in index.shared().collect()} == {5}


def test_repeated_and_null_ids_and_empty_table(spark):
    text = "".join(chr(97 + i * i % 23) + str(i) for i in range(120))
    docs = spark.createDataFrame([(None, text), (None, text[:250]), (5, "q"), (5, "q")], "doc_id bigint, text string")
    assert sorted(len(r["kept"]) for r in suffix_index.remove_repeats(docs).collect()) == [0, 1, 1, len(text) - 250]
    assert suffix_index.remove_repeats(docs.where("false")).count() == 0


def test_a_small_corpus_builds_and_merges_levels(spark, monkeypatch):
    built, add = [], suffix_index.SuffixIndex.add

    def noted(index, rows):
        add(index, rows)
        built.append([size for size, _ in index.levels])

    monkeypatch.setattr(suffix_index.SuffixIndex, "add", noted)
    suffix_index.remove_repeats(documents(spark, ["text " * 90, "other text " * 40]))
    assert built == [[1], [2], [2, 1]]
