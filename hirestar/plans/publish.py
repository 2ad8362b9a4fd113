"""A copy of the star to share with others: customers cannot be recognised, the analyses keep their figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirestar.schema import SCHEMAS, TABLES, Star
from hirestar.session import run_folder
from hirestar.sources import tables

# Spark numbers the rows of each partition from a multiple of this.
_PARTITION = 1 << 33


def numbered(df: DataFrame, keys: list[str], out: str, folder: str) -> DataFrame:
    """``df`` with ``out``, its row numbers from 1 in the order of ``keys``, without a sort in one task.

    The rows are sorted in ranges and stored in ``folder``. Only the ranges'
    sizes are then summed in order.
    """
    place = F.monotonically_increasing_id()
    df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("__place", place).write.parquet(folder)
    placed = df.sparkSession.read.parquet(folder).withColumn("__part", F.floor(F.col("__place") / _PARTITION))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("__part").agg(F.count("*").alias("__size"))
    offsets = sizes.select("__part", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    return (
        placed.join(offsets, "__part")
        .withColumn(out, F.col("__offset") + F.col("__place") % _PARTITION + 1)
        .drop("__part", "__place", "__offset")
    )


def publish_star(star: Star, location: str) -> DataFrame:
    """Writes the copy to ``location``, all nine tables at once, and returns its customers.

    Customers get new numbers in the order they joined, and made-up names and
    addresses. Bookings follow the new numbers and get a reference made from
    their id. A booking without a known customer has none in the copy. The
    tables that lead from old to new numbers are removed at the end.
    """
    spark = star.spark
    folder = run_folder(spark, "customer_numbers")
    customers = numbered(star.dim_customer, ["created_date_key", "customer_id"], "number", folder)
    number = F.col("number").cast("string")
    public = customers.withColumns(
        {
            "customer_id": F.col("number"),
            "first_name": F.concat(F.lit("Name"), number),
            "last_name": F.concat(F.lit("Surname"), number),
            "email": F.concat(F.lit("customer"), number, F.lit("@example.com")),
            "phone": F.lit(None).cast("string"),
        }
    )
    # Stored first: a join to a stored table can be split where one customer has very many bookings.
    # Numbers fit in memory part by part, so the bookings need not be sorted.
    by_customer = run_folder(spark, "customer_numbers")
    customers.groupBy("customer_id").agg(F.min("number").alias("number")).write.parquet(by_customer)
    numbers = spark.read.parquet(by_customer).hint("shuffle_hash")
    bookings = star.fact_rental.join(numbers, "customer_id", "left").withColumns(
        {"customer_id": F.col("number"), "booking_reference": F.format_string("RB%06d", "rental_id")}
    )
    copied = dict(star.items()) | {"dim_customer": public, "fact_rental": bookings}
    try:
        tables.write_tables({t: copied[t].select(*SCHEMAS[t].fieldNames()) for t in TABLES}, location)
    finally:
        tables.discard(spark, folder)
        tables.discard(spark, by_customer)
    return read_published(spark, location).dim_customer


def read_published(spark: SparkSession, location: str) -> Star:
    """The shared copy that ``publish_star`` stored."""
    return Star(**tables.read_tables(spark, location, list(TABLES)))
