import random
import re

import pytest
from docs import documents, odd

from hirestar.llm import line_frequency

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(inside),
    }


@pytest.mark.parametrize("seed", range(30))
def test_counts_equal_brute_force(seed):
    draw = random.Random(seed)
    parts = ["a", "b", "año", "日本", "x#", "*|", " ", " ", "\n", "\n", "\t", "\x0b", "\x1c", " ", " "]
    text = "".join(draw.choice(parts) for _ in range(draw.randrange(150)))
    got = line_frequency.profile(text.encode())
    assert {k: got[k] for k in brute_force(text)} == brute_force(text)


def test_shared_lines_reject_depleted_documents_only(spark):
    own = lambda i: " ".join(f"w{i}x{j}" for j in range(60))
    notice = " ".join(f"all rights {j}" for j in range(30))
    texts = [own(i) for i in range(60)]
    texts += [f"{notice}\n{own(i)}\n{own(i + 1000)}" for i in range(60, 80)]  # the notice is a small part
    texts += [f"{notice.upper()}\nlast {i}" for i in range(80, 90)]  # hardly anything else
    texts += [own(7)] * 40 + [None, ""]  # copies of one document are no notice
    got = {r["doc_id"]: r for r in line_frequency.judge_documents(odd(documents(spark, texts))).collect()}
    assert len(got) == len(texts)
    assert {i for i, r in got.items() if not r["kept"]} == {*range(80, 90), 130, 131}
    assert got[60]["common"] == [0] and got[60]["n_common_words"] == 90


def test_a_large_host_does_not_raise_the_limit(spark):
    notice = " ".join(f"all rights {j}" for j in range(30))
    rare = " ".join(f"rare words {j}" for j in range(30))
    texts = [f"{notice}\nlast {i}" for i in range(120)] + [f"{rare}\nlast {i}" for i in range(90)]
    texts += [f"page {i}" for i in range(3000)]
    got = {r["doc_id"]: r for r in line_frequency.judge_documents(documents(spark, texts)).collect()}
    assert {i for i in range(210) if got[i]["kept"]} == set(range(120, 210))


def test_few_documents_have_no_common_lines(spark):
    text = " ".join(f"w{j}" for j in range(60))
    texts = [f"{text}\n{i}" for i in range(5)]
    assert line_frequency.judge_documents(documents(spark, texts)).where("kept").count() == 5


def test_empty_table(spark):
    assert line_frequency.judge_documents(documents(spark, ["a"]).where("false")).count() == 0
