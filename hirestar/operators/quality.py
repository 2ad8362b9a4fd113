"""Integrity checks of the star as distributed jobs.

Parquet enforces no key, reference or rule, so each declared constraint is a
query returning one ``(table_name, constraint_name, row_key)`` row per
violation. Row-level constraints (required columns, rules, references) are
evaluated in one pass per table as an array of broken names; key-level ones
(primary and natural keys) are aggregates. Only counts reach the driver, in
``validate_star``'s callers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirestar.operators.joins import is_small
from hirestar.schema import (
    DEFAULTS,
    FACT_MONEY,
    FOREIGN_KEYS,
    SCHEMAS,
    TABLES,
    UNIQUE_KEYS,
    Star,
    foreign_key_name,
    not_null_columns,
    primary_key,
    primary_key_name,
)

VIOLATION_COLUMNS = ("table_name", "constraint_name", "row_key")


def _in(c: str, *values: str) -> Column:
    return F.col(c).isin(*values)


def _between(c: str, lo: int, hi: int) -> Column:
    return F.col(c).between(lo, hi)


def row_rules() -> dict[str, list[tuple[str, Column]]]:
    """The 24 row rules per table as (constraint name, condition that must not be false)."""
    fact = [("ck_fact_rental_rental_days", F.col("rental_days") > 0)]
    fact += [(f"ck_fact_rental_{c}", F.col(c) >= 0) for c in FACT_MONEY]
    fact += [
        ("ck_fact_rental_deposit_status", _in("deposit_status", "held", "released", "partially_used")),
        ("ck_fact_rental_status", _in("status", "active", "completed", "cancelled", "no_show")),
        ("ck_fact_rental_date_order_1", F.col("booking_date_key") <= F.col("pickup_date_key")),
        ("ck_fact_rental_date_order_2", F.col("pickup_date_key") <= F.col("return_date_key")),
    ]
    return {
        "dim_calendar": [
            ("ck_dim_calendar_day", _between("day_of_month", 1, 31)),
            ("ck_dim_calendar_month", _between("month", 1, 12)),
            ("ck_dim_calendar_year", _between("year", 1900, 2100)),
            ("ck_dim_calendar_date_key", _between("date_key", 19000101, 29991231)),
        ],
        "dim_promo": [
            ("ck_dim_promo_discount_type", _in("discount_type", "percent", "fixed")),
            ("ck_dim_promo_discount_value", F.col("discount_value") > 0),
        ],
        "dim_motorcycle": [
            ("ck_dim_motorcycle_category", _in("category", "scooter", "manual")),
            ("ck_dim_motorcycle_engine_cc", F.col("engine_cc") > 0),
            ("ck_dim_motorcycle_model_year", _between("model_year", 1990, 2100)),
            ("ck_dim_motorcycle_status", _in("status", "available", "maintenance", "unavailable")),
        ],
        "dim_customer": [
            # A fixed-width two-letter code: trailing spaces do not count.
            ("ck_dim_customer_nationality", F.char_length(F.rtrim(F.col("nationality"))) == 2),
        ],
        "fact_rental": fact,
    }


def not_null_flags(table: str) -> list[Column]:
    return [F.when(F.col(c).isNull(), F.lit(name)) for t, c, name in not_null_columns() if t == table]


def rule_flags(table: str) -> list[Column]:
    # ``when`` on a null condition yields null, so only a false rule is flagged.
    return [F.when(~cond, F.lit(name)) for name, cond in row_rules().get(table, [])]


def with_reference_flags(df: DataFrame, table: str, parents: dict[str, DataFrame], small: dict[str, bool]) -> tuple[DataFrame, list[Column]]:
    """Marks each reference of ``table`` to a small table as found or not, against ``parents``.

    Parent keys are made distinct first, so the left joins never multiply
    rows, and broadcast. For the other references see ``lost_references``.
    """
    flags = []
    for child, col, parent, key in FOREIGN_KEYS:
        if child != table or not small.get(parent, False):
            continue
        found = f"__found_{col}"
        keys = (
            parents[parent]
            .select(F.col(key).alias(f"__k_{col}"))
            .where(F.col(f"__k_{col}").isNotNull())
            .distinct()
            .withColumn(found, F.lit(True))
        )
        df = df.join(F.broadcast(keys), df[col] == keys[f"__k_{col}"], "left").drop(f"__k_{col}")
        flags.append(
            F.when(F.col(col).isNotNull() & F.col(found).isNull(), F.lit(foreign_key_name(table, col)))
        )
    return df, flags


def lost_references(
    df: DataFrame, table: str, parents: dict[str, DataFrame], small: dict[str, bool]
) -> list[tuple[str, str, DataFrame]]:
    """(column, constraint, rows of ``df`` whose value matches no key) per reference of ``table`` to a large table.

    Both sides are joined as they are, so that a parent with very many rows can be split over tasks.
    """
    out = []
    for child, col, parent, key in FOREIGN_KEYS:
        if child == table and not small.get(parent, False):
            keys = parents[parent].select(F.col(key).alias("__key"))
            lost = df.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("__key"), "left_anti")
            out.append((col, foreign_key_name(table, col), lost))
    return out


def lost_values(
    df: DataFrame, table: str, parents: dict[str, DataFrame], small: dict[str, bool]
) -> list[tuple[str, str, DataFrame]]:
    """(column, constraint, values that match no key with their number of rows ``n``) per reference to a large table.

    Rows are counted before values are looked up, so a value held by very many rows is shuffled once per task.
    """
    out = []
    for child, col, parent, key in FOREIGN_KEYS:
        if child == table and not small.get(parent, False):
            keys = parents[parent].select(F.col(key).alias("__key"))
            held = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
            out.append((col, foreign_key_name(table, col), held.join(keys, F.col(col) == F.col("__key"), "left_anti")))
    return out


def _explode(df: DataFrame, table: str, flags: list[Column]) -> DataFrame:
    broken = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return df.select(
        F.lit(table).alias("table_name"),
        F.explode(broken).alias("constraint_name"),
        F.col(primary_key(table)).cast("string").alias("row_key"),
    )


def _empty(star: Star) -> DataFrame:
    return star.spark.createDataFrame([], "table_name string, constraint_name string, row_key string")


def _union(parts: list[DataFrame], star: Star) -> DataFrame:
    return reduce(DataFrame.unionByName, parts) if parts else _empty(star)


def _parents(star: Star) -> tuple[dict[str, DataFrame], dict[str, bool]]:
    parents = {t: star.table(t) for t in TABLES}
    small = {t: is_small(star, t) for t in TABLES if t != "fact_rental"}
    return parents, small


ROW_KINDS = ("not_null", "check", "foreign_key", "primary_key")
KEY_KINDS = ("primary_key", "unique")


def row_violations(star: Star, table: str, kinds=ROW_KINDS, parents=None, small=None, lost_rows=True) -> DataFrame | None:
    """Row-level violations of one table in a single pass over it.

    Covers required columns, row rules, references and null primary keys, as
    selected by ``kinds``; one output row per stored row and broken constraint.
    Without ``lost_rows``, references to large tables are left to ``lost_values``.
    """
    df = star.table(table)
    flags: list[Column] = []
    lost: list[DataFrame] = []
    if "primary_key" in kinds:
        flags.append(F.when(F.col(primary_key(table)).isNull(), F.lit(primary_key_name(table))))
    if "not_null" in kinds:
        flags += not_null_flags(table)
    if "check" in kinds:
        flags += rule_flags(table)
    if "foreign_key" in kinds and any(c == table for c, _, _, _ in FOREIGN_KEYS):
        if parents is None:
            parents, small = _parents(star)
        if lost_rows:
            lost = [_explode(rows, table, [F.lit(name)]) for _, name, rows in lost_references(df, table, parents, small)]
        df, ref_flags = with_reference_flags(df, table, parents, small)
        flags += ref_flags
    parts = [_explode(df, table, flags), *lost] if flags else lost
    return reduce(DataFrame.unionByName, parts) if parts else None


def key_violations(star: Star, table: str, kinds=KEY_KINDS) -> list[DataFrame]:
    """Key values of ``table`` held by more than one row, each reported once; nulls never collide.

    Each key is counted in its own type, so only the bare key is shuffled.
    """
    keys = [(primary_key(table), primary_key_name(table))] if "primary_key" in kinds else []
    if "unique" in kinds:
        keys += [(c, name) for t, c, name in UNIQUE_KEYS if t == table]
    return [
        star.table(table)
        .where(F.col(c).isNotNull())
        .groupBy(c)
        .count()
        .where(F.col("count") > 1)
        .select(
            F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"), F.col(c).cast("string").alias("row_key")
        )
        for c, name in keys
    ]


def _collect(star: Star, row_kinds=(), key_kinds=(), lost_rows=True) -> DataFrame:
    parents, small = _parents(star) if "foreign_key" in row_kinds else (None, None)
    parts = []
    for t in TABLES:
        if row_kinds:
            part = row_violations(star, t, row_kinds, parents, small, lost_rows)
            if part is not None:
                parts.append(part)
        if key_kinds:
            parts += key_violations(star, t, key_kinds)
    return _union(parts, star)


def check_not_null(star: Star) -> DataFrame:
    """One row per stored row and required column holding null."""
    return _collect(star, row_kinds=("not_null",))


def check_rules(star: Star) -> DataFrame:
    """One row per stored row and row rule that evaluates to false."""
    return _collect(star, row_kinds=("check",))


def check_foreign_keys(star: Star) -> DataFrame:
    """One row per stored row and non-null reference that matches no parent key."""
    return _collect(star, row_kinds=("foreign_key",))


def check_primary_keys(star: Star) -> DataFrame:
    """Key values held by more than one row, and one row per row with a null key."""
    return _collect(star, row_kinds=("primary_key",), key_kinds=("primary_key",))


def check_unique(star: Star) -> DataFrame:
    """Natural-key values stored in more than one row; values compare exactly and nulls never collide."""
    return _collect(star, key_kinds=("unique",))


def declared_constraints() -> list[tuple[str, str, str]]:
    """All 110 constraints as (table, constraint name, kind)."""
    out = [(t, primary_key_name(t), "primary_key") for t in TABLES]
    out += [(t, name, "not_null") for t, _, name in not_null_columns()]
    out += [(t, name, "unique") for t, _, name in UNIQUE_KEYS]
    out += [(t, foreign_key_name(t, c), "foreign_key") for t, c, _, _ in FOREIGN_KEYS]
    out += [(t, name, "check") for t, rules in row_rules().items() for name, _ in rules]
    return out


def all_violations(star: Star) -> DataFrame:
    """Every violation of every kind, as the five checks report them.

    Each table is read once for all row-level constraints and once, for one
    column, per key.
    """
    return _collect(star, row_kinds=ROW_KINDS, key_kinds=KEY_KINDS)


def validate_star(star: Star) -> DataFrame:
    """Violation count of each declared constraint, zero counts included."""
    declared = star.spark.createDataFrame(
        declared_constraints(), "table_name string, constraint_name string, kind string"
    )
    rows = _collect(star, row_kinds=ROW_KINDS, key_kinds=KEY_KINDS, lost_rows=False)
    parents, small = _parents(star)
    lost = [
        values.select(F.lit(t).alias("table_name"), F.lit(name).alias("constraint_name"), "n")
        for t in TABLES
        for _, name, values in lost_values(star.table(t), t, parents, small)
    ]
    found = reduce(DataFrame.unionByName, lost, rows.select("table_name", "constraint_name", F.lit(1).cast("bigint").alias("n")))
    counts = found.groupBy("table_name", "constraint_name").agg(F.sum("n").alias("violations"))
    # At most one count per declared constraint, so the broadcast is bounded by 110 rows.
    return (
        declared.join(F.broadcast(counts), ["table_name", "constraint_name"], "left")
        .select(
            "table_name",
            "constraint_name",
            "kind",
            F.coalesce(F.col("violations"), F.lit(0).cast("bigint")).alias("violations"),
        )
        .orderBy("table_name", "constraint_name")
    )


def apply_defaults(df: DataFrame, table: str) -> DataFrame:
    """Fills declared defaults into columns ``df`` lacks; present columns keep their values.

    The ``now`` default of ``created_at`` is the local time at the start of
    the query, one value for every row. Other absent columns are null. The
    result has the table's columns in declared order and types.
    """
    have = set(df.columns)
    cols = []
    for f in SCHEMAS[table].fields:
        if f.name in have:
            c = F.col(f.name)
        else:
            default = DEFAULTS.get((table, f.name))
            if default == "now":
                c = F.localtimestamp()
            else:
                c = F.lit(default)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)
