"""The 160-booking sample star, regenerated from the rule its rows follow.

The sample's known report figures are asserted in ``test_sample_figures``.
Dimension values that the figures depend on are listed plainly below; other
dimension columns are filled with placeholders.
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import SparkSession

from hirestar.schema import SCHEMAS, TABLES, Star
from tests.builders import calendar_rows, key

CENT = Decimal("0.01")

# Provinces of the sample: id, name, autonomous community (3 and 6-8 have no branch).
PROVINCES = [
    (1, "Girona", "Cataluña"),
    (2, "Barcelona", "Cataluña"),
    (3, "Tarragona", "Cataluña"),
    (4, "Valencia", "Comunitat Valenciana"),
    (5, "Málaga", "Andalucía"),
    (6, "Madrid", "Comunidad de Madrid"),
    (7, "Sevilla", "Andalucía"),
    (8, "Alicante", "Comunitat Valenciana"),
]
# Branches: id, name, province id.
BRANCHES = [
    (1, "Girona Centro", 1),
    (2, "Girona Aeropuerto", 1),
    (3, "Barcelona Sants", 2),
    (4, "Valencia Centro", 4),
    (5, "Málaga Aeropuerto", 5),
]
# Booking channels and payment methods, in id order from 1.
CHANNELS = ["Wix Website", "Walk-in", "WhatsApp", "Partner OTA", "Phone"]
PAYMENTS = ["Stripe Card", "Stripe Link", "Cash", "Bank Transfer"]
# Promos: id, code, type, value.
PROMOS = [(1, "SUMMER10", "percent", "10"), (2, "WEEKLY25", "fixed", "25"), (3, "FRIENDS15", "percent", "15")]
# Fleet: (first id, last id, brand, model); ids 1-12 are scooters; only 19 is in maintenance.
FLEET = [
    (1, 5, "Honda", "PCX"),
    (6, 10, "Yamaha", "NMAX"),
    (11, 14, "Piaggio", "Vespa Primavera"),
    (15, 17, "Kymco", "Agility"),
    (18, 20, "BMW", "G 310 GS"),
]
# Nationality by last digit of the customer id.
NATIONALITY = ["ES", "ES", "ES", "ES", "FR", "FR", "DE", "DE", "IT", "IT"]


def _cents(x: Decimal) -> Decimal:
    return x.quantize(CENT, rounding=ROUND_HALF_UP)


def fact_row(i: int) -> tuple:
    m = i % 20 + 1
    d = i % 14 + 1
    pickup = dt.date(2025, 6, 10) + dt.timedelta(days=i % 103)
    booked, returned = pickup - dt.timedelta(days=d), pickup + dt.timedelta(days=d)
    promo = (i // 7) % 3 + 1 if i % 7 == 0 else None
    rate = Decimal(55 + 5 * (m % 6)) if m <= 12 else Decimal(85 + 7 * (m % 6))
    subtotal = rate * d
    if promo == 1:
        discount = _cents(subtotal * Decimal("0.10"))
    elif promo == 2:
        discount = min(Decimal(25), _cents(subtotal * Decimal("0.30")))
    elif promo == 3:
        discount = _cents(subtotal * Decimal("0.15"))
    else:
        discount = Decimal(0)
    tax = _cents((subtotal - discount) * Decimal("0.21"))
    if i % 20 == 0:
        status = "cancelled"
    elif i % 33 == 0:
        status = "no_show"
    elif i % 11 == 0:
        status = "active"
    else:
        status = "completed"
    damage = Decimal(45 + 35 * (i % 3)) if i % 17 == 0 else Decimal(0)
    fines = Decimal(90) if i % 29 == 0 else Decimal(0)
    if status != "completed":
        deposit_status = "held"
    elif damage > 0 or fines > 0:
        deposit_status = "partially_used"
    else:
        deposit_status = "released"
    return (
        i,
        f"RB{i:06d}",
        i % 50 + 1,
        m,
        i % 5 + 1,
        (i + 1) % 5 + 1,
        i % 5 + 1,
        i % 4 + 1,
        promo,
        key(booked),
        key(pickup),
        key(returned),
        d,
        rate.quantize(CENT),
        subtotal.quantize(CENT),
        discount.quantize(CENT),
        tax,
        (subtotal - discount + tax).quantize(CENT),
        Decimal(300 if m <= 12 else 500).quantize(CENT),
        deposit_status,
        damage.quantize(CENT),
        fines.quantize(CENT),
        status,
        dt.datetime(2025, 10, 1, 12, 0) - dt.timedelta(days=i),
    )


def seed_star(spark: SparkSession) -> Star:
    motorcycles = []
    for lo, hi, brand, model in FLEET:
        for mid in range(lo, hi + 1):
            motorcycles.append(
                (
                    mid,
                    f"{mid:04d}MOT",
                    brand,
                    model,
                    "scooter" if mid <= 12 else "manual",
                    125 if mid <= 12 else 310,
                    2023,
                    "white",
                    False,
                    "maintenance" if mid == 19 else "available",
                )
            )
    customers = [
        (
            c,
            f"Name{c}",
            f"Surname{c}",
            f"customer{c}@example.test",
            None,
            NATIONALITY[c % 10],
            NATIONALITY[c % 10] != "ES",
            20250601,
        )
        for c in range(1, 51)
    ]
    rows = {
        "dim_province": PROVINCES,
        "dim_calendar": calendar_rows(dt.date(2025, 6, 1), 137),
        "dim_channel": list(enumerate(CHANNELS, start=1)),
        "dim_payment_method": list(enumerate(PAYMENTS, start=1)),
        "dim_promo": [(p, c, t, Decimal(v).quantize(CENT), None) for p, c, t, v in PROMOS],
        "dim_branch": [(b, n, n.split()[0], p, f"Address {b}", "Europe/Madrid") for b, n, p in BRANCHES],
        "dim_motorcycle": motorcycles,
        "dim_customer": customers,
        "fact_rental": [fact_row(i) for i in range(1, 161)],
    }
    return Star(**{t: spark.createDataFrame(rows[t], SCHEMAS[t]) for t in TABLES})
