import random

import numpy as np
from docs import documents, odd

from hirestar.llm import dart_minhash
from hirestar.llm.components import components


def _words(draw, n):
    return [f"w{draw.randrange(10**6)}" for _ in range(n)]


def test_agreement_estimates_weighted_similarity():
    draw = np.random.default_rng(1)
    base = draw.integers(0, 2**63, 3000).astype(np.uint64)
    for share in (0.3, 0.6, 0.9):
        k = int(share * len(base))
        pairs = []
        for i in range(10):
            part = base[i * 200 : i * 200 + 1000]
            k = int(share * len(part))
            pairs.append((part, np.concatenate([part[:k], draw.integers(0, 2**63, len(part) - k).astype(np.uint64)])))
        agreed = np.mean([np.mean(a == b) for a, b in (dart_minhash.signatures(list(p)) for p in pairs)])
        assert abs(agreed - k / (2 * 1000 - k)) < 0.05


def test_repeated_shingles_have_weight():
    words = b"a b c d e".split()
    assert len(set(dart_minhash.shingles(words * 3).tolist())) == 11
    assert len(set(dart_minhash.runs(words * 3).tolist())) == 5


def test_classes(spark):
    draw = random.Random(2)
    origin = _words(draw, 300)
    texts = [None, "", " \n", "one two", "One  two"]  # rows 0-2 and 3-4 have equal words
    for i in range(30):  # copies that differ in one word each
        own = list(origin)
        own[10 * i] = "changed"
        texts.append(" ".join(own))
    texts += [" ".join(origin[:150] + _words(draw, 150)) for _ in range(10)]  # half shared
    texts += [" ".join(_words(draw, 100)) for _ in range(20)]
    got = {r["doc_id"]: r for r in dart_minhash.near_duplicates(odd(documents(spark, texts))).collect()}
    assert len(got) == len(texts)
    expected = {i: i for i in range(len(texts))} | dict.fromkeys(range(3), 0) | {4: 3} | dict.fromkeys(range(5, 35), 5)
    assert {i: r["class_id"] for i, r in got.items()} == expected
    assert {i for i, r in got.items() if r["first"]} == set(expected.values())


def test_a_line_repeated_many_times_does_not_part_copies(spark):
    draw = random.Random(5)
    texts = []
    for _ in range(12):
        words = _words(draw, 300)
        texts += [" ".join(words), " ".join(words + words[:10] * 60)]
    got = {r["doc_id"]: r["class_id"] for r in dart_minhash.near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: i - i % 2 for i in range(len(texts))}


def test_copies_within_one_template_are_found(spark):
    draw = random.Random(7)
    template = _words(draw, 400)
    texts = []
    for _ in range(600):  # two pages share 20 words beyond the template
        own = template + _words(draw, 20)
        texts += [" ".join(own + _words(draw, 42)) for _ in range(2)]
    sets = [set(dart_minhash.runs(t.encode().split()).tolist()) for t in texts]
    expected = {}
    for i, x in enumerate(sets):  # all pairs, one by one
        linked = [j for j in range(i) if len(x & sets[j]) >= 0.8 * len(x | sets[j])]
        assert linked == ([i - 1] if i % 2 else [])
        expected[i] = linked[0] if linked else i
    got = {r["doc_id"]: r["class_id"] for r in dart_minhash.near_duplicates(documents(spark, texts)).collect()}
    wrong = [i for i in expected if got[i] not in (i, expected[i])]
    lost = [i for i in expected if got[i] != expected[i]]
    assert not wrong
    assert len(lost) <= 6


def test_no_near_duplicates_and_empty_table(spark):
    docs = documents(spark, ["a b c d e f", "g h i j k l"])
    assert dart_minhash.near_duplicates(docs).where("first").count() == 2
    assert dart_minhash.near_duplicates(docs.where("false")).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(10, 40)] + [(3, 7), (50, 50)]
    roots = {r[0]: r[1] for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert roots == dict.fromkeys(range(100, 141), 100) | dict.fromkeys([3, 7, *range(10, 40)], 3)


def test_members_of_one_class_are_not_compared_again(spark):
    pairs = spark.createDataFrame([(2, 1), (3, 2), (4, 1), (6, 5)], "a bigint, b bigint")
    roots = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], "row bigint, root bigint")
    assert sorted(map(tuple, dart_minhash._apart(pairs, roots).collect())) == [(4, 1), (6, 5)]
