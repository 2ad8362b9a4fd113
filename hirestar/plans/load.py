"""Loading the star: validated full refresh, CSV load and quarantine load.

All writes go through ``sources.tables``: the nine tables of a load are one
version of the target, committed only after every table is written, so a
reader sees either the previous star or the new one. A stopped load is
completed by rerunning it, and a rerun replaces rather than appends.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestar.operators.quality import (
    lost_values,
    not_null_flags,
    rule_flags,
    validate_star,
    with_reference_flags,
)
from hirestar.operators.joins import GROWING, is_small
from hirestar.schema import SCHEMAS, TABLES, UNIQUE_KEYS, Star, primary_key, primary_key_name
from hirestar.sources import tables
from hirestar.sources.csv import check_parsed, csv_path, parse_table_csv, typed_table

LOAD_COLUMNS = "table_name string, rows_read bigint, violations bigint, written boolean"


def table_rows(star: Star) -> dict[str, int]:
    """Stored row count of each table, in one job."""
    parts = [star.table(t).select(F.lit(t).alias("table_name")) for t in TABLES]
    counted = reduce(DataFrame.unionByName, parts).groupBy("table_name").count().collect()
    rows = {t: 0 for t in TABLES}
    rows.update({r["table_name"]: r["count"] for r in counted})
    return rows


def violations_per_table(star: Star) -> dict[str, int]:
    counts = validate_star(star).groupBy("table_name").agg(F.sum("violations").alias("v")).collect()
    out = {t: 0 for t in TABLES}
    out.update({r["table_name"]: int(r["v"]) for r in counts})
    return out


def reload_star(star: Star, target: str) -> DataFrame:
    """Validates the star, then replaces all nine tables at ``target`` or writes nothing.

    Returns one row per table with its stored rows, its violations and
    whether the star was written.
    """
    spark = star.spark
    rows = table_rows(star)
    bad = violations_per_table(star)
    ok = sum(bad.values()) == 0
    if ok:
        tables.write_tables({t: df for t, df in star.items()}, target)
    return spark.createDataFrame(
        [(t, rows[t], bad[t], ok) for t in TABLES], LOAD_COLUMNS
    )


def read_loaded_star(spark: SparkSession, target: str) -> Star:
    """The current star at ``target``."""
    return Star(**tables.read_tables(spark, target, list(TABLES)))


def load_star_csv(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Typed CSV load of the nine tables, validated, written together only when valid.

    Each file is parsed once, into a staging copy in Parquet next to the
    target; unreadable fields, validation and the final write all read that
    copy. The new version is committed only when every constraint holds, so
    the current tables at ``target`` never change on a failed load. The
    staging copy, made by this run, is removed at the end.
    """
    version = tables.new_version()
    staging = f"{target.rstrip('/')}/_staging-{version}"
    try:
        staged = {}
        for t in TABLES:
            parse_table_csv(spark, csv_path(folder, t), t).write.mode("errorifexists").parquet(f"{staging}/{t}")
            parsed = spark.read.parquet(f"{staging}/{t}")
            check_parsed(parsed, csv_path(folder, t), spark)
            staged[t] = typed_table(parsed, t)
        star = Star(**staged)
        rows = table_rows(star)
        bad = violations_per_table(star)
        ok = sum(bad.values()) == 0
        if ok:
            base = tables.version_path(target, version)
            for t, df in star.items():
                df.write.mode("errorifexists").parquet(f"{base}/{t}")
            tables.commit(spark, target, version, list(TABLES))
    finally:
        tables.discard(spark, staging)
    return spark.createDataFrame([(t, rows[t], bad[t], ok) for t in TABLES], LOAD_COLUMNS)


# Tables that grow with the business.
LARGE = ("fact_rental", *GROWING)

QUARANTINE_COLUMNS = "table_name string, rows_in bigint, rows_loaded bigint, rows_quarantined bigint"


def _stored(values: DataFrame, folder: str) -> DataFrame:
    """``values`` from a written copy: its size is known, so that few values do not make Spark shuffle the rows they mark."""
    values.write.mode("errorifexists").parquet(folder)
    return values.sparkSession.read.schema(values.schema).parquet(folder)


def _key_flags(df: DataFrame, table: str, folder: str) -> tuple[DataFrame, list]:
    """Marks rows holding a repeated or null primary key, or a repeated natural key."""
    flags = []
    pk = primary_key(table)
    keys = [(pk, primary_key_name(table))] + [(c, n) for t, c, n in UNIQUE_KEYS if t == table]
    for col, name in keys:
        mark = f"__dup_{col}"
        repeated = (
            df.where(F.col(col).isNotNull())
            .groupBy(col)
            .count()
            .where(F.col("count") > 1)
            .select(F.col(col).alias(f"__k_{col}"), F.lit(True).alias(mark))
        )
        if table in LARGE:
            repeated = _stored(repeated, f"{folder}/{mark}")
        df = df.join(repeated, df[col] == repeated[f"__k_{col}"], "left").drop(f"__k_{col}")
        cond = F.col(mark).isNotNull()
        if col == pk:
            cond = cond | F.col(col).isNull()
        flags.append(F.when(cond, F.lit(name)))
    return df, flags


def _lost_flags(
    df: DataFrame, table: str, loaded: dict[str, DataFrame], small: dict[str, bool], folder: str
) -> tuple[DataFrame, list]:
    """Marks rows whose reference to a large table matches none of its loaded rows."""
    flags = []
    for col, name, lost in lost_values(df, table, loaded, small):
        mark = f"__lost_{col}"
        values = lost.select(F.col(col).alias(f"__k_{col}"), F.lit(True).alias(mark))
        values = _stored(values, f"{folder}/{mark}")
        df = df.join(values, df[col] == values[f"__k_{col}"], "left").drop(f"__k_{col}")
        flags.append(F.when(F.col(mark), F.lit(name)))
    return df, flags


def load_star_quarantine(star: Star, target: str) -> DataFrame:
    """Loads every valid row and sets each invalid row aside with the constraints it breaks.

    Tables are processed parents first; a reference counts as resolved only
    against the loaded rows of its parent, which are read back from the
    written version, so a row pointing at a quarantined parent is
    quarantined too. Loaded tables go to ``<target>/loaded`` and rejected
    rows, with a sorted ``broken`` array, to ``<target>/quarantine``; both
    are committed together as versions of their own.
    """
    spark = star.spark
    small = {t: is_small(star, t) for t in TABLES if t != "fact_rental"}
    loaded_loc, quarantine_loc = f"{target}/loaded", f"{target}/quarantine"
    version = tables.new_version()
    loaded_base = tables.version_path(loaded_loc, version)
    quarantine_base = tables.version_path(quarantine_loc, version)
    loaded: dict[str, DataFrame] = {}
    # Judged rows are kept here until both sides are written, so that each row is judged once.
    staging = f"{target.rstrip('/')}/_judged-{version}"
    for t in TABLES:
        cols = [f.name for f in SCHEMAS[t].fields]
        found = f"{staging}/_found/{t}"
        df, lost_flags = _lost_flags(star.table(t), t, loaded, small, found)
        df, key_flags = _key_flags(df, t, found)
        df, ref_flags = with_reference_flags(df, t, loaded, small)
        flags = key_flags + not_null_flags(t) + rule_flags(t) + ref_flags + lost_flags
        marked = df.select(*cols, F.array_sort(F.filter(F.array(*flags), lambda x: x.isNotNull())).alias("broken"))
        marked.write.mode("errorifexists").parquet(f"{staging}/{t}")
        marked = spark.read.schema(marked.schema).parquet(f"{staging}/{t}")
        good = marked.where(F.size("broken") == 0).select(*cols)
        bad = marked.where(F.size("broken") > 0).select(*cols, "broken")
        good.write.mode("errorifexists").parquet(f"{loaded_base}/{t}")
        bad.write.mode("errorifexists").parquet(f"{quarantine_base}/{t}")
        loaded[t] = spark.read.parquet(f"{loaded_base}/{t}")
    tables.discard(spark, staging)
    tables.commit(spark, quarantine_loc, version, list(TABLES))
    tables.commit(spark, loaded_loc, version, list(TABLES))
    counts = []
    for t in TABLES:
        n_in = star.table(t).count()
        n_good = loaded[t].count()
        n_bad = spark.read.parquet(f"{quarantine_base}/{t}").count()
        counts.append((t, n_in, n_good, n_bad))
    return spark.createDataFrame(counts, QUARANTINE_COLUMNS)


def read_quarantine(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    return tables.read_tables(spark, f"{target}/quarantine", list(TABLES))


def read_quarantine_loaded(spark: SparkSession, target: str) -> Star:
    return read_loaded_star(spark, f"{target}/loaded")
