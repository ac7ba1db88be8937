"""Synthetic customer records for setting up a demo catalog.

Rows come from ``spark.range``; every random draw is a hash of
``(row id, seed, field)``, so the output does not depend on how the range is
partitioned and the same seed always gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.timeparts import AsOf, instant

_RESOLUTION = 1_000_000_000


def _draw(seed: int, field: str) -> Column:
    """A uniform draw in [0, 1) from the row id, the seed and the field name."""
    h = F.xxhash64(F.col("id"), F.lit(seed), F.lit(field))
    return F.pmod(h, F.lit(_RESOLUTION)) / F.lit(float(_RESOLUTION))


def generate_customers(spark: SparkSession, n: int = 1000, seed: int = 0, as_of: AsOf = None,
                       partitions: int | None = None) -> DataFrame:
    """``n`` raw customer records shaped like ``raw_customer_data``.

    Sequential ids ``CUST_000000`` upwards; a name with probability 0.8, an
    email with 0.9 and a ``+1-555-`` phone with 0.85; an amount uniform in
    10-5000 rounded to cents; ``created_at`` (ISO text without zone, UTC) a
    whole number of days, 0 to 30, before ``as_of``.
    """
    rows = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)
    now_us = F.unix_micros(instant(as_of))
    created_us = now_us - F.floor(_draw(seed, "age") * 31).cast("long") * F.lit(86_400_000_000)
    created_day = F.date_from_unix_date(F.floor(created_us / F.lit(86_400_000_000)).cast("int"))
    second_of_day = F.pmod(F.floor(created_us / F.lit(1_000_000)), F.lit(86_400)).cast("int")
    clock = F.format_string("%02d:%02d:%02d", (second_of_day / 3600).cast("int"),
                            ((second_of_day % 3600) / 60).cast("int"), second_of_day % 60)
    digits = F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit("digits")), F.lit(10_000_000))
    return rows.select(
        F.format_string("CUST_%06d", F.col("id")).alias("customer_id"),
        F.when(_draw(seed, "name") < 0.8, F.concat(F.lit("Customer "), F.col("id").cast("string")))
        .alias("customer_name"),
        F.when(_draw(seed, "email") < 0.9, F.format_string("customer%d@example.com", F.col("id"))).alias("email"),
        F.when(_draw(seed, "phone") < 0.85, F.format_string("+1-555-%07d", digits)).alias("phone"),
        F.round(F.lit(10.0) + _draw(seed, "amount") * F.lit(4990.0), 2).alias("amount"),
        F.concat(created_day.cast("string"), F.lit("T"), clock).alias("created_at"),
    )
