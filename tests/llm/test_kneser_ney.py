import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from docs import documents, odd

from hirestar.llm import kneser_ney

WORDS = ["the", "tree", "stands", "on", "a", "hill", "and", "wind", "moves", "leaves"]


def _text(draw, n):
    return " ".join(draw.choice(WORDS) for _ in range(n)) + "."


def _perplexities(spark, trusted, texts):
    """Perplexity of each of ``texts`` under a model of all the ``trusted`` ones."""
    docs = documents(spark, [*trusted, *texts])
    blocks = kneser_ney.pack(docs)
    scores = kneser_ney.perplexities(blocks, docs.where(f"doc_id < {len(trusted)}").select("doc_id"))
    ids = blocks.selectExpr("block", "posexplode(ids) as (place, doc_id)")
    rows = {r["doc_id"]: r["perplexity"] for r in scores.join(ids, ["block", "place"]).collect()}
    return [rows[len(trusted) + i] for i in range(len(texts))]


@pytest.fixture()
def nothing_held_out(monkeypatch):
    monkeypatch.setattr(kneser_ney, "_held_out", lambda texts: np.zeros(len(texts), bool))


@pytest.mark.parametrize("sizes", [(1 << 20, 1 << 20), (100, 40)])
def test_equals_a_plain_count(spark, monkeypatch, nothing_held_out, sizes):
    monkeypatch.setattr(kneser_ney, "BLOCK_BYTES", sizes[0])
    monkeypatch.setattr(kneser_ney, "SHARD_BYTES", sizes[1])
    draw = random.Random(5)
    trusted = [_text(draw, draw.randrange(1, 40)) for _ in range(60)]
    texts = [_text(draw, 20) for _ in range(9)] + ["unseen words on a hill", "", None, "The TREE."]
    pairs, after, ends = Counter(), defaultdict(dict), Counter()

    def split(text):
        return ["<s>", *re.findall(r"\w+|[^\w\s]", (text or "").lower())]

    for text in trusted:
        own = split(text)
        pairs.update(zip(own, own[1:]))
    for (v, w), n in pairs.items():
        after[v][w] = n
        ends[w] += 1
    d2 = [0, *kneser_ney.discounts([sum(n == i for n in pairs.values()) for i in range(1, 5)])]
    d1 = [0, *kneser_ney.discounts([sum(n == i for n in ends.values()) for i in range(1, 5)])]
    unseen = sum(d1[min(n, 3)] for n in ends.values()) / len(pairs) / (len(ends) + 1)

    def chance(v, w):
        alone = (ends[w] - d1[min(ends[w], 3)]) / len(pairs) + unseen
        if v not in after:
            return alone
        own, n = after[v], after[v].get(w, 0)
        return (n - d2[min(n, 3)] + sum(d2[min(k, 3)] for k in own.values()) * alone) / sum(own.values())

    for text, got in zip(texts, _perplexities(spark, trusted, texts), strict=True):
        own = split(text)
        if len(own) == 1:
            assert got is None
        else:
            bits = -sum(math.log2(chance(v, w)) for v, w in zip(own, own[1:])) / (len(own) - 1)
            assert math.isclose(got, 2**bits, rel_tol=1e-9), text


def test_probabilities_after_each_context_sum_to_one(spark, nothing_held_out):
    trusted = [_text(random.Random(i), 12) for i in range(9)] + [None, ""]
    after = [*WORDS, ".", "unseen"]
    contexts = ["the", "hill", ".", "unseen"]
    texts = contexts + [f"{c} {w}" for c in contexts for w in after] + [None]
    rows = _perplexities(spark, trusted, texts)
    assert rows[len(texts) - 1] is None
    for i in range(len(contexts)):
        first = len(contexts) + i * len(after)
        # The chance of the pair divided by that of its first word.
        chances = [rows[first + k] ** -2 * rows[i] for k in range(len(after))]
        assert math.isclose(sum(chances), 1, abs_tol=1e-9)


def test_held_out_text_is_kept_and_noise_rejected(spark):
    draw = random.Random(1)
    good = [_text(draw, draw.randrange(30, 200)) for _ in range(400)]
    noise = ["".join(draw.choice("#$%&|XYZ!*") for _ in range(300)) for _ in range(40)]
    docs = odd(documents(spark, good + noise + [None, ""], langs=["en", None] * 221))
    rows = kneser_ney.judge(docs, docs.where("doc_id < 200").select("doc_id")).collect()
    assert len(rows) == 442
    kept = {r["doc"]["doc_id"] for r in rows if r["kept"]}
    assert len(kept & set(range(200, 400))) > 195
    assert not kept & set(range(400, 442))


@pytest.mark.parametrize("trusted", ["false", "text is null"])
def test_without_trusted_text_every_document_with_words_stays(spark, trusted):
    docs = documents(spark, ["a hill", "a hill", None, ""])
    docs = docs.union(docs)
    rows = kneser_ney.judge(docs, docs.where(trusted).select("doc_id")).collect()
    assert sorted(r["doc"]["doc_id"] for r in rows if r["kept"]) == [0, 0, 1, 1]
    assert len(rows) == 8
    assert kneser_ney.judge(docs.where("false"), docs.select("doc_id")).count() == 0


def test_discounts_without_counts():
    assert kneser_ney.discounts([0, 0, 0, 0]) == [0.5, 0.5, 0.5]
    assert kneser_ney.discounts([100, 40, 20, 10])[0] < 1
