"""Account matching against a comparison of all pairs."""

from __future__ import annotations

import random
import unicodedata

from hirestar.operators.groups import linked_groups
from hirestar.operators.matching import alike, match_customers
from hirestar.schema import SCHEMAS
from tests.conftest import rows
from tests.test_plans import plan_text


def _plain(text):
    text = unicodedata.normalize("NFD", "".join(text.lower().split()))
    return unicodedata.normalize("NFC", "".join(c for c in text if not unicodedata.category(c).startswith("M")))


def _near(a, b):
    if not a or not b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1 :] == b[i + 1 :] or a[i:] == b[i + 1 :] or a[i + 1 :] == b[i:]


def _masters(accounts):
    master = {a[0]: a[0] for a in accounts}

    def find(i):
        while master[i] != i:
            i = master[i]
        return i

    def phone(p):
        digits = "".join(c for c in p or "" if c.isdigit())
        return digits[-9:] if len(digits) >= 9 else ""

    known = [(i, _plain(f + n), _plain(e), phone(p)) for i, f, n, e, p in accounts]
    for x, (i, n, e, p) in enumerate(known):
        for j, m, f, q in known[:x]:
            if _near(n, m) + _near(e, f) + (p == q != "") >= 2:
                a, b = sorted((find(i), find(j)))
                master[b] = a
    return sorted((i, find(i)) for i in master)


def test_equals_a_comparison_of_all_pairs(spark):
    """All people here are made up for the test."""
    pick = random.Random(6)
    names = [("Ana", "Ruiz"), ("Ánna", " Ruíz"), ("Ana", "Ruz"), ("Bo", "Li"), ("B", "o"), ("", ""), ("Añá", "Ruíz"), ("Cleo", "Berg")]
    emails = ["a.ruiz@x.test", "aa.ruiz@x.test", "A.Ruiz@x.tst", "info@x.test", "info@x.test", "inf@x.test", "", "bo1@y.test", "bo2@y.test"]
    phones = [None, "600 000 001", "+34 600000001", "12345", "700000002"]
    accounts = [(i, *pick.choice(names), pick.choice(emails), pick.choice(phones)) for i in range(90)]
    table = [(i, f, n, e, p, "ES", False, 20250101) for i, f, n, e, p in accounts]
    got = match_customers(spark.createDataFrame(table, SCHEMAS["dim_customer"]))
    assert sorted(rows(got)) == _masters(accounts)
    few = accounts[:12]
    got = match_customers(spark.createDataFrame(table[:12], SCHEMAS["dim_customer"]))
    assert sorted(rows(got)) == _masters(few)


def test_long_chains_and_large_stars_become_one_group(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(i, 500) for i in range(501, 600)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (9, 3)], "a bigint, b bigint")
    got = dict(rows(linked_groups(links)))
    assert got == {i: 100 for i in range(100, 161)} | {i: 500 for i in range(500, 600)} | {9: 3, 3: 3}
    assert not rows(linked_groups(links.where("a = 7")))


def test_shortened_forms_are_never_broadcast(spark):
    """They take many times the memory that is expected of them."""
    accounts = spark.createDataFrame([("anaruiz",), ("anaruz",), ("boli",)], "name string")
    pairs = alike(accounts, "name")
    assert "Broadcast" not in plan_text(pairs)
    assert len(rows(pairs)) == 5
