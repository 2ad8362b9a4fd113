"""Small hand-built stars for edge cases.

All names, ids and amounts here are made up for the tests. ``small_star``
builds a consistent set of dimensions; each test supplies the bookings that
exercise its case.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from hirestar.schema import SCHEMAS, TABLES, Star

D = Decimal


def calendar_rows(start: dt.date, days: int) -> list[tuple]:
    out = []
    for i in range(days):
        d = start + dt.timedelta(days=i)
        out.append(
            (
                d.year * 10000 + d.month * 100 + d.day,
                d,
                d.day,
                d.month,
                d.year,
                d.strftime("%A"),
                d.strftime("%B"),
                d.weekday() >= 5,
            )
        )
    return out


def key(d: dt.date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def booking(
    rental_id: int,
    booked: dt.date,
    *,
    customer_id: int = 1,
    motorcycle_id: int = 1,
    pickup: int = 1,
    ret: int = 2,
    channel: int = 1,
    payment: int = 1,
    promo: int | None = None,
    days: int = 3,
    rate: str = "50.00",
    discount: str = "0.00",
    tax: str | None = None,
    total: str | None = None,
    deposit_status: str | None = "released",
    damage: str = "0.00",
    fines: str = "0.00",
    status: str | None = "completed",
    created_at: dt.datetime | None = None,
    pickup_date: dt.date | None = None,
    return_date: dt.date | None = None,
) -> tuple:
    """One fact row; tax and total follow the 21% rule unless given."""
    subtotal = D(rate) * days
    net = subtotal - D(discount)
    tax_v = D(tax) if tax is not None else (net * D("0.21")).quantize(D("0.01"))
    total_v = D(total) if total is not None else net + tax_v
    p = pickup_date or booked
    r = return_date or (p + dt.timedelta(days=days))
    return (
        rental_id,
        f"RB{rental_id:09d}",
        customer_id,
        motorcycle_id,
        pickup,
        ret,
        channel,
        payment,
        promo,
        key(booked),
        key(p),
        key(r),
        days,
        D(rate),
        subtotal,
        D(discount),
        tax_v,
        total_v,
        D("300.00"),
        deposit_status,
        D(damage),
        D(fines),
        status,
        created_at or dt.datetime.combine(booked, dt.time(10, 0)),
    )


def small_star(spark: SparkSession, facts: list[tuple], **overrides) -> Star:
    """A star with three customers, three motorcycles, three branches and 2025 in the calendar."""
    rows = {
        "dim_province": [(1, "Provincia Uno", "Comunidad A"), (2, "Provincia Dos", "Comunidad B")],
        "dim_calendar": calendar_rows(dt.date(2025, 1, 1), 365),
        "dim_channel": [(1, "Website"), (2, "Counter")],
        "dim_payment_method": [(1, "Card"), (2, "Cash")],
        "dim_promo": [
            (1, "SAVE10", "percent", D("10.00"), "Ten percent"),
            (2, "FLAT25", "fixed", D("25.00"), None),
        ],
        "dim_branch": [
            (1, "Centro", "Ciudad A", 1, "Calle 1", "Europe/Madrid"),
            (2, "Aeropuerto", "Ciudad A", 1, "Calle 2", "Europe/Madrid"),
            (3, "Puerto", "Ciudad B", 2, "Calle 3", "Europe/Madrid"),
        ],
        "dim_motorcycle": [
            (1, "0001AAA", "Marca", "Uno", "scooter", 125, 2022, "red", True, "available"),
            (2, "0002AAA", "Marca", "Dos", "scooter", 125, 2022, "blue", False, "available"),
            (3, "0003AAA", "Otra", "Tres", "manual", 650, 2023, "black", True, "available"),
        ],
        "dim_customer": [
            (1, "Ana", "Uno", "ana@example.test", None, "ES", False, 20250101),
            (2, "Ben", "Dos", "ben@example.test", "600000000", "FR", True, 20250101),
            (3, "Cai", "Tres", "cai@example.test", None, "DE", True, 20250101),
        ],
        "fact_rental": facts,
    }
    rows.update(overrides)
    return Star(**{t: spark.createDataFrame(rows[t], SCHEMAS[t]) for t in TABLES})
