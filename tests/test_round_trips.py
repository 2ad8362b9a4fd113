"""Exact round trips through the stored forms: CSV load, fact layout, stored enriched view, reload."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirestar.operators import enriched
from hirestar.plans import load, report
from hirestar.schema import SCHEMAS, TABLES
from hirestar.sources import layout
from hirestar.sources.parquet import read_star
from tests.conftest import rows, same_rows, scale_dir
from tests.seed import seed_star


def _write_csv(star, folder: str) -> None:
    """Writes the star in the load dialect: True/False flags, ids of the promo written like 2.0."""
    for t in TABLES:
        cols = []
        for f in SCHEMAS[t].fields:
            c = F.col(f.name)
            if isinstance(f.dataType, T.BooleanType):
                c = F.when(c, F.lit("True")).when(~c, F.lit("False"))
            elif f.name == "promo_id" and t == "fact_rental":
                c = F.when(c.isNotNull(), F.format_string("%d.0", c))
            elif isinstance(f.dataType, T.TimestampNTZType):
                c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
            cols.append(c.cast("string").alias(f.name))
        (
            star.table(t).select(*cols).coalesce(1).write.option("header", True)
            .option("escape", '"').option("nullValue", "").option("emptyValue", '""')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(f"{folder}/{t}.csv")
        )


def test_csv_load_of_a_valid_star_writes_every_table(spark, workdir):
    star = seed_star(spark)
    _write_csv(star, f"{workdir}/csv")
    result = {r[0]: r for r in rows(load.load_star_csv(spark, f"{workdir}/csv", f"{workdir}/star"))}
    assert all(r[3] for r in result.values()) and all(r[2] == 0 for r in result.values())
    stored = load.read_loaded_star(spark, f"{workdir}/star")
    for t in TABLES:
        assert stored.table(t).dtypes == star.table(t).dtypes
        assert same_rows(rows(stored.table(t)), rows(star.table(t))), t
    again = rows(load.load_star_csv(spark, f"{workdir}/csv", f"{workdir}/star"))
    assert sum(r[1] for r in again) == sum(r[1] for r in result.values())
    assert load.read_loaded_star(spark, f"{workdir}/star").fact_rental.count() == 160


def test_fact_layout_holds_exactly_the_input(spark, workdir):
    fact = read_star(spark, scale_dir("odd")).fact_rental
    layout.write_fact(fact, f"{workdir}/fact")
    back = layout.read_fact(spark, f"{workdir}/fact").select(*fact.columns)
    assert [t for _, t in back.dtypes] == [t for _, t in fact.dtypes]
    assert back.exceptAll(fact).count() == 0 and fact.exceptAll(back).count() == 0


def test_stored_enriched_view_equals_the_view(spark, workdir):
    star = read_star(spark, scale_dir("sf0.001"))
    stored = report.materialize_enriched(star, f"{workdir}/enriched")
    view = enriched.rental_enriched(star)
    assert stored.dtypes == view.dtypes
    assert stored.exceptAll(view).count() == 0 and view.exceptAll(stored).count() == 0
    july = report.read_enriched(spark, f"{workdir}/enriched", "2025-07-01", "2025-07-31")
    assert july.count() == view.where(F.col("booking_date").between("2025-07-01", "2025-07-31")).count()


def test_quarantined_load_passes_the_reload_gate(spark, workdir):
    star = read_star(spark, scale_dir("sf0.001"))
    load.load_star_quarantine(star, f"{workdir}/q")
    loaded = load.read_quarantine_loaded(spark, f"{workdir}/q")
    result = rows(load.reload_star(loaded, f"{workdir}/star"))
    assert all(r[3] for r in result)
