"""Accounts of one person, found although a name or an email is misspelt.

Two accounts match when at least two of name, email and phone agree. Names and
emails may differ by one inserted, deleted or replaced character, so no column
can be joined on directly. Strings one edit apart become equal when each loses
at most one character; a join on all such shortened forms therefore finds every
pair of alike strings, and few others. Alike names and emails are found once
among the distinct values. An account then looks up its own alike values exactly,
so a name, email or phone that very many accounts share never pairs them all.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hirestar.operators.groups import kept, linked_groups

PHONE_DIGITS = 9


@F.pandas_udf(StringType())
def _plain(text: pd.Series) -> pd.Series:
    """Lower case, without white space and accents."""

    def plain(value: str) -> str:
        value = "".join(value.lower().split())
        if value.isascii():
            return value
        parts = unicodedata.normalize("NFD", value)
        return unicodedata.normalize("NFC", "".join(c for c in parts if not unicodedata.category(c).startswith("M")))

    return text.map(plain)


def _comparable(customers: DataFrame) -> DataFrame:
    """customer_id with name, email and phone in the form in which they are compared; null agrees with nothing."""

    def text(*columns: str) -> Column:
        return F.nullif(_plain(F.concat(*(F.coalesce(c, F.lit("")) for c in columns))), F.lit(""))

    digits = F.regexp_replace("phone", "[^0-9]", "")
    return customers.select(
        "customer_id",
        text("first_name", "last_name").alias("name"),
        text("email").alias("email"),
        F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS))).alias("phone"),
    )


def alike(accounts: DataFrame, column: str) -> DataFrame:
    """Pairs (``column``, other) of values at most one edit apart, each value with itself included."""
    values = accounts.select(F.col(column).alias("value")).where("value is not null").distinct()
    short = F.transform(
        F.sequence(F.lit(0), F.length("value")),
        lambda i: F.xxhash64(F.when(i == 0, F.col("value")).otherwise(F.overlay("value", F.lit(""), i, F.lit(1)))),
    )
    # Spark takes the forms to be as small as the values, and would broadcast them.
    forms = values.select("value", F.explode(F.array_distinct(short)).alias("form")).hint("merge")
    pairs = forms.join(forms.withColumnRenamed("value", "other"), "form").where("value < other")
    near = pairs.select("value", "other").distinct().where(F.levenshtein("value", "other", 1) == 1)
    both = near.unionByName(near.selectExpr("other as value", "value as other"))
    return both.unionByName(values.selectExpr("value", "value as other")).withColumnRenamed("value", column)


def _links(accounts: DataFrame, pair: tuple[str, str], near: dict[str, DataFrame]) -> DataFrame:
    """Links (a, b) that join all accounts whose two columns of ``pair`` agree."""
    pair = list(pair)
    known = accounts.where(" and ".join(f"{c} is not null" for c in pair))
    # Accounts with equal values are linked to the first of them, and only these are compared further.
    firsts = kept(known.groupBy(*pair).agg(F.min("customer_id").alias("b")), "customer_matches")
    equal = known.join(firsts, pair).select(F.col("customer_id").alias("a"), "b")
    asked = firsts.withColumnRenamed("b", "a")
    for column in pair:
        if column in near:
            asked = asked.join(near[column], column).drop(column).withColumnRenamed("other", column)
    return equal.unionByName(asked.join(firsts, pair).select("a", "b")).where("a <> b")


def match_customers(customers: DataFrame) -> DataFrame:
    """(customer_id, master_customer_id): the least id among the accounts that chains of matches connect."""
    accounts = kept(_comparable(customers), "customer_matches")
    near = {c: kept(alike(accounts, c), "customer_matches") for c in ("email", "name")}
    links = _links(accounts, ("email", "name"), near)
    for pair in (("email", "phone"), ("name", "phone")):
        links = links.unionByName(_links(accounts, pair, near))
    groups = linked_groups(links).withColumnRenamed("member", "customer_id")
    return accounts.join(groups, "customer_id", "left").select(
        "customer_id", F.coalesce("master", "customer_id").alias("master_customer_id")
    )
