"""One customer per person: accounts that share an email address, and their bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def master_accounts(customers: DataFrame) -> DataFrame:
    """(customer_id, master_customer_id): the least id among the accounts with the same email.

    Case and outer spaces of an email do not matter. An account without an
    email is its own master.
    """
    email = F.nullif(F.lower(F.trim("email")), F.lit(""))
    # No trimmed email starts with a space, so these keys meet no other.
    alone = F.concat(F.lit(" "), F.col("customer_id").cast("string"))
    accounts = customers.select("customer_id", F.coalesce(email, alone).alias("person"))
    masters = accounts.groupBy("person").agg(F.min("customer_id").alias("master_customer_id"))
    return accounts.join(masters, "person").select("customer_id", "master_customer_id")


def move_bookings(bookings: DataFrame, masters: DataFrame) -> DataFrame:
    """``bookings`` with each customer replaced by its master; unknown customers stay."""
    moved = masters.where("customer_id <> master_customer_id")
    owner = F.coalesce("master_customer_id", "customer_id").alias("customer_id")
    return bookings.join(moved, "customer_id", "left").select(
        *(owner if c == "customer_id" else c for c in bookings.columns)
    )
