"""Loads: CSV typing, validation gate, atomic replace and quarantine."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hirestar.operators import quality
from hirestar.plans import load
from hirestar.schema import SCHEMAS, TABLES
from hirestar.sources import tables
from hirestar.sources.csv import CsvError, read_table_csv
from tests.builders import booking, small_star
from tests.conftest import rows

MON = dt.date(2025, 3, 3)

PROMO_HEADER = "promo_id,code,discount_type,discount_value,description\n"


def _write(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_csv_promo_ids_written_as_floats(spark, workdir):
    path = _write(
        workdir,
        "dim_promo.csv",
        PROMO_HEADER
        + '2.0,A,percent,5.00,"with, comma"\n,B,fixed,1.00,\n3,C,fixed,2.00,"say ""hi""\nnext"\n'
        + "4, D ,fixed,1.00,trailing \n",
    )
    got = rows(read_table_csv(spark, path, "dim_promo").orderBy("promo_id"))
    assert got == [
        (None, "B", "fixed", Decimal("1.00"), None),
        (2, "A", "percent", Decimal("5.00"), "with, comma"),
        (3, "C", "fixed", Decimal("2.00"), 'say "hi"\nnext'),
        (4, " D ", "fixed", Decimal("1.00"), "trailing "),
    ]


def test_csv_fractional_id_fails_with_file_and_line(spark, workdir):
    path = _write(workdir, "dim_promo.csv", PROMO_HEADER + '1,A,percent,5.00,"two\nlines"\n2.5,B,fixed,1.00,\n')
    with pytest.raises(CsvError) as err:
        read_table_csv(spark, path, "dim_promo")
    assert "dim_promo.csv line 4" in str(err.value) and "promo_id" in str(err.value)


@pytest.mark.parametrize(
    "line,fault", [("5,E,fixed,5.00000000001,x", "discount_value"), ("5,E,fixed", "fields"), ("5,E,fixed,1.00,x,y", "fields")]
)
def test_csv_inexact_amounts_and_records_of_other_length_fail_with_their_line(spark, workdir, line, fault):
    path = _write(workdir, "dim_promo.csv", PROMO_HEADER + f"1,A,percent,5.000,x\n2,B,fixed,.5,x\n{line}\n6,F,fixed,1.00,x\n")
    with pytest.raises(CsvError) as err:
        read_table_csv(spark, path, "dim_promo")
    assert "dim_promo.csv line 4" in str(err.value) and fault in str(err.value)


def test_csv_table_of_several_files(spark, workdir):
    for i in (1, 2):
        _write(f"{workdir}/dim_promo.csv", f"part-{i}.csv", PROMO_HEADER + f"{i},P{i},fixed,1.{i}0,x\n")
    got = rows(read_table_csv(spark, f"{workdir}/dim_promo.csv", "dim_promo").select("promo_id", "discount_value"))
    assert sorted(got) == [(1, Decimal("1.10")), (2, Decimal("1.20"))]


def test_omitted_column_takes_default_but_explicit_null_stays(spark):
    star = small_star(spark, [booking(1, MON, deposit_status=None)])
    omitted = quality.apply_defaults(star.fact_rental.drop("deposit_status"), "fact_rental")
    assert rows(omitted.select("deposit_status")) == [("held",)]
    explicit = quality.apply_defaults(star.fact_rental, "fact_rental")
    assert rows(explicit.select("deposit_status")) == [(None,)]
    names = {r[1] for r in rows(quality.all_violations(star.with_table("fact_rental", explicit)))}
    assert names == {"nn_fact_rental_deposit_status"}


def test_clean_star_has_no_violations_and_reload_is_idempotent(spark, workdir):
    star = small_star(spark, [booking(1, MON), booking(2, MON, customer_id=2)])
    assert quality.validate_star(star).agg(F.sum("violations")).first()[0] == 0
    target = f"{workdir}/star"
    first = rows(load.reload_star(star, target))
    assert all(r[3] for r in first)
    load.reload_star(star, target)
    stored = load.read_loaded_star(spark, target)
    assert stored.fact_rental.count() == 2 and stored.dim_customer.count() == 3


@pytest.mark.parametrize(
    "fact,expected",
    [
        (booking(1, MON, status="refunded"), "ck_fact_rental_status"),
        (booking(1, MON, customer_id=99), "fact_rental_customer_id_fkey"),
        (booking(1, MON, fines="-1.00"), "ck_fact_rental_traffic_fines"),
        (booking(1, MON, days=0), "ck_fact_rental_rental_days"),
        (booking(1, MON, channel=None), "nn_fact_rental_channel_id"),
    ],
)
def test_bad_row_is_named_and_blocks_the_reload(spark, workdir, fact, expected):
    star = small_star(spark, [fact, booking(2, MON)])
    found = {r[1] for r in rows(quality.all_violations(star))}
    assert expected in found
    target = f"{workdir}/star"
    result = rows(load.reload_star(star, target))
    assert not any(r[3] for r in result)
    assert tables.current_version(spark, target) is None


def test_repeated_keys_are_reported_once_per_value(spark):
    facts = [booking(1, MON), booking(1, MON), booking(1, MON, status="active")]
    star = small_star(spark, facts)
    pk = rows(quality.check_primary_keys(star))
    assert pk == [("fact_rental", "fact_rental_pkey", "1")]
    uq = rows(quality.check_unique(star))
    assert uq == [("fact_rental", "uq_fact_rental_booking_reference", "RB000000001")]


def test_quarantine_loads_only_valid_rows(spark, workdir):
    customers = [
        (1, "Ana", "Uno", "ana@example.test", None, "ES", False, 20250101),
        (2, "Ben", "Dos", "ben@example.test", None, "FRA", True, 20250101),  # bad nationality
        (3, "Cai", "Tres", "cai@example.test", None, "DE", True, 20250101),
    ]
    facts = [booking(1, MON, customer_id=1), booking(2, MON, customer_id=2), booking(3, MON, status="refunded")]
    star = small_star(spark, facts, dim_customer=customers)
    out = {r[0]: r[1:] for r in rows(load.load_star_quarantine(star, workdir))}
    assert out["dim_customer"] == (3, 2, 1)
    assert out["fact_rental"] == (3, 1, 2)
    loaded = load.read_quarantine_loaded(spark, workdir)
    assert quality.validate_star(loaded).agg(F.sum("violations")).first()[0] == 0
    bad = load.read_quarantine(spark, workdir)["fact_rental"]
    reasons = {r[0]: list(r[1]) for r in rows(bad.select("rental_id", "broken"))}
    assert reasons == {2: ["fact_rental_customer_id_fkey"], 3: ["ck_fact_rental_status"]}
    for t in TABLES:
        assert [f.name for f in loaded.table(t).schema.fields] == [f.name for f in SCHEMAS[t].fields]
