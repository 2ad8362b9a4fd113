"""The rental star: declared tables, columns, defaults and constraints.

Everything here is metadata. The ``Star`` bundle holds one DataFrame per table;
the constraint lists drive the distributed checks in ``operators.quality`` and
the catalog in ``sources.catalog``.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import types as T

ID = T.LongType()
MONEY = T.DecimalType(12, 2)
PROMO_VALUE = T.DecimalType(10, 2)
SMALL = T.ShortType()

# Table order: parents before children, the fact last.
TABLES = (
    "dim_province",
    "dim_calendar",
    "dim_channel",
    "dim_payment_method",
    "dim_promo",
    "dim_branch",
    "dim_motorcycle",
    "dim_customer",
    "fact_rental",
)

FACT_MONEY = (
    "daily_rate",
    "subtotal",
    "discount_amount",
    "tax_amount",
    "total_amount",
    "deposit_amount",
    "damage_fee",
    "traffic_fines",
)


def _struct(*cols: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in cols])


# Every column is nullable in the Spark schema: files are read before validation,
# and required columns are enforced by ``check_not_null`` instead.
SCHEMAS: dict[str, T.StructType] = {
    "dim_province": _struct(
        ("province_id", ID, True),
        ("province_name", T.StringType(), True),
        ("autonomous_community", T.StringType(), True),
    ),
    "dim_calendar": _struct(
        ("date_key", ID, True),
        ("date_value", T.DateType(), True),
        ("day_of_month", SMALL, True),
        ("month", SMALL, True),
        ("year", SMALL, True),
        ("day_name", T.StringType(), True),
        ("month_name", T.StringType(), True),
        ("is_weekend", T.BooleanType(), True),
    ),
    "dim_channel": _struct(
        ("channel_id", ID, True),
        ("channel_name", T.StringType(), True),
    ),
    "dim_payment_method": _struct(
        ("payment_method_id", ID, True),
        ("method_name", T.StringType(), True),
    ),
    "dim_promo": _struct(
        ("promo_id", ID, True),
        ("code", T.StringType(), True),
        ("discount_type", T.StringType(), True),
        ("discount_value", PROMO_VALUE, True),
        ("description", T.StringType(), True),
    ),
    "dim_branch": _struct(
        ("branch_id", ID, True),
        ("branch_name", T.StringType(), True),
        ("city", T.StringType(), True),
        ("province_id", ID, True),
        ("address", T.StringType(), True),
        ("timezone", T.StringType(), True),
    ),
    "dim_motorcycle": _struct(
        ("motorcycle_id", ID, True),
        ("plate", T.StringType(), True),
        ("brand", T.StringType(), True),
        ("model", T.StringType(), True),
        ("category", T.StringType(), True),
        ("engine_cc", T.IntegerType(), True),
        ("model_year", SMALL, True),
        ("color", T.StringType(), True),
        ("has_gps", T.BooleanType(), True),
        ("status", T.StringType(), True),
    ),
    "dim_customer": _struct(
        ("customer_id", ID, True),
        ("first_name", T.StringType(), True),
        ("last_name", T.StringType(), True),
        ("email", T.StringType(), True),
        ("phone", T.StringType(), True),
        ("nationality", T.StringType(), True),
        ("is_tourist", T.BooleanType(), True),
        ("created_date_key", ID, True),
    ),
    "fact_rental": _struct(
        ("rental_id", ID, True),
        ("booking_reference", T.StringType(), True),
        ("customer_id", ID, True),
        ("motorcycle_id", ID, True),
        ("branch_pickup_id", ID, True),
        ("branch_return_id", ID, True),
        ("channel_id", ID, True),
        ("payment_method_id", ID, True),
        ("promo_id", ID, True),
        ("booking_date_key", ID, True),
        ("pickup_date_key", ID, True),
        ("return_date_key", ID, True),
        ("rental_days", T.IntegerType(), True),
        ("daily_rate", MONEY, True),
        ("subtotal", MONEY, True),
        ("discount_amount", MONEY, True),
        ("tax_amount", MONEY, True),
        ("total_amount", MONEY, True),
        ("deposit_amount", MONEY, True),
        ("deposit_status", T.StringType(), True),
        ("damage_fee", MONEY, True),
        ("traffic_fines", MONEY, True),
        ("status", T.StringType(), True),
        ("created_at", T.TimestampNTZType(), True),
    ),
}


def primary_key(table: str) -> str:
    """The key of every table is its first column."""
    return SCHEMAS[table].fields[0].name


# Columns that may hold null; every other non-key column is required.
OPTIONAL = {
    ("dim_customer", "phone"),
    ("dim_promo", "description"),
    ("fact_rental", "promo_id"),
}

# Declared defaults, applied only to columns a load omits. "now" means the
# start time of the run, one value for all rows.
DEFAULTS: dict[tuple[str, str], object] = {
    ("dim_calendar", "is_weekend"): False,
    ("dim_branch", "timezone"): "Europe/Madrid",
    ("dim_motorcycle", "has_gps"): False,
    ("dim_motorcycle", "status"): "available",
    ("dim_customer", "is_tourist"): False,
    ("fact_rental", "discount_amount"): 0,
    ("fact_rental", "tax_amount"): 0,
    ("fact_rental", "deposit_amount"): 0,
    ("fact_rental", "deposit_status"): "held",
    ("fact_rental", "damage_fee"): 0,
    ("fact_rental", "traffic_fines"): 0,
    ("fact_rental", "created_at"): "now",
}

# Natural keys: (table, column, constraint name).
UNIQUE_KEYS = (
    ("dim_province", "province_name", "uq_dim_province_name"),
    ("dim_calendar", "date_value", "uq_dim_calendar_date_value"),
    ("dim_channel", "channel_name", "uq_dim_channel_name"),
    ("dim_payment_method", "method_name", "uq_dim_payment_method_name"),
    ("dim_promo", "code", "uq_dim_promo_code"),
    ("dim_branch", "branch_name", "uq_dim_branch_name"),
    ("dim_motorcycle", "plate", "uq_dim_motorcycle_plate"),
    ("dim_customer", "email", "uq_dim_customer_email"),
    ("fact_rental", "booking_reference", "uq_fact_rental_booking_reference"),
)

# References: (child table, child column, parent table, parent key).
FOREIGN_KEYS = (
    ("dim_branch", "province_id", "dim_province", "province_id"),
    ("dim_customer", "created_date_key", "dim_calendar", "date_key"),
    ("fact_rental", "customer_id", "dim_customer", "customer_id"),
    ("fact_rental", "motorcycle_id", "dim_motorcycle", "motorcycle_id"),
    ("fact_rental", "branch_pickup_id", "dim_branch", "branch_id"),
    ("fact_rental", "branch_return_id", "dim_branch", "branch_id"),
    ("fact_rental", "channel_id", "dim_channel", "channel_id"),
    ("fact_rental", "payment_method_id", "dim_payment_method", "payment_method_id"),
    ("fact_rental", "promo_id", "dim_promo", "promo_id"),
    ("fact_rental", "booking_date_key", "dim_calendar", "date_key"),
    ("fact_rental", "pickup_date_key", "dim_calendar", "date_key"),
    ("fact_rental", "return_date_key", "dim_calendar", "date_key"),
)


def not_null_columns() -> list[tuple[str, str, str]]:
    """Required non-key columns as (table, column, constraint name), 56 in all."""
    out = []
    for table in TABLES:
        for f in SCHEMAS[table].fields[1:]:
            if (table, f.name) not in OPTIONAL:
                out.append((table, f.name, f"nn_{table}_{f.name}"))
    return out


def foreign_key_name(table: str, column: str) -> str:
    return f"{table}_{column}_fkey"


def primary_key_name(table: str) -> str:
    return f"{table}_pkey"


# Human descriptions of the objects of the star, exposed by the catalog.
DESCRIPTIONS: dict[str, str] = {
    "dim_province": "Provinces and their autonomous communities; branches point here.",
    "dim_calendar": "One row per day, keyed by the integer yyyymmdd.",
    "dim_channel": "Booking channels such as the website or the counter.",
    "dim_payment_method": "Ways a booking is paid.",
    "dim_promo": "Promotion codes with a percent or fixed discount.",
    "dim_branch": "Hire branches; each lies in one province.",
    "dim_motorcycle": "The fleet: one row per motorcycle with its current status.",
    "dim_customer": "Customers; tourists are those not resident in Spain.",
    "fact_rental": "One row per recorded version of one booking of one motorcycle.",
    "fact_rental.total_amount": "Gross amount: subtotal less discount plus VAT; damage and fines excluded.",
    "fact_rental.tax_amount": "VAT charged on subtotal less discount.",
    "fact_rental.discount_amount": "Discount granted by the promo, in euros.",
    "fact_rental.damage_fee": "Damage charged against the deposit.",
    "fact_rental.traffic_fines": "Traffic fines passed on to the customer.",
    "fact_rental.status": "Booking state: active, completed, cancelled or no_show.",
    "fact_rental.created_at": "When this version of the booking was recorded.",
    "dim_calendar.date_key": "Calendar date as the integer yyyymmdd.",
    "vw_rental_enriched": "Each booking joined to all its dimensions with derived amounts.",
    "vw_rental_summary": "Province by booking month scorecard over all statuses.",
    "fn_rental_net_revenue": "Net revenue before tax of one booking; zero when lost or unknown.",
}


@dataclass(frozen=True)
class Star:
    """The nine tables of the rental star as DataFrames."""

    dim_province: DataFrame
    dim_calendar: DataFrame
    dim_channel: DataFrame
    dim_payment_method: DataFrame
    dim_promo: DataFrame
    dim_branch: DataFrame
    dim_motorcycle: DataFrame
    dim_customer: DataFrame
    fact_rental: DataFrame
    # A stored copy of the enriched view to read instead of joining again.
    enriched: DataFrame | None = field(default=None, compare=False, repr=False)
    # Dimension row counts once measured; see operators.joins.
    sizes: dict = field(default_factory=dict, compare=False, repr=False)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(t, getattr(self, t)) for t in TABLES]

    def with_table(self, name: str, df: DataFrame) -> Star:
        """A new star with one table replaced; this star is left alone."""
        sizes = {} if name != "fact_rental" else dict(self.sizes)
        return replace(self, sizes=sizes, enriched=None, **{name: df})

    def with_enriched(self, enriched: DataFrame) -> Star:
        """This star with a stored enriched view that analyses read instead of joining."""
        return replace(self, enriched=enriched)

    @property
    def spark(self):
        return self.fact_rental.sparkSession
