"""The synthetic customer generator: deterministic, partition-independent, with the stated rates."""

from __future__ import annotations

from pyspark.sql import functions as F

from recordflow.sources.generate import generate_customers


def test_same_rows_whatever_the_partitioning(spark):
    a = generate_customers(spark, 500, seed=3, as_of="2026-08-01T12:00:00", partitions=1).collect()
    b = generate_customers(spark, 500, seed=3, as_of="2026-08-01T12:00:00", partitions=13).collect()
    assert sorted(a) == sorted(b)


def test_shape_and_rates(spark):
    df = generate_customers(spark, 20000, seed=1, as_of="2026-08-01T12:00:00")
    r = df.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("customer_name").isNotNull().cast("int")).alias("name"),
               F.avg(F.col("email").isNotNull().cast("int")).alias("email"),
               F.avg(F.col("phone").isNotNull().cast("int")).alias("phone"),
               F.min("amount").alias("lo"), F.max("amount").alias("hi"),
               F.min("created_at").alias("first"), F.max("created_at").alias("last")).first()
    assert r["n"] == 20000
    assert abs(r["name"] - 0.8) < 0.02 and abs(r["email"] - 0.9) < 0.02 and abs(r["phone"] - 0.85) < 0.02
    assert 10.0 <= r["lo"] and r["hi"] <= 5000.0
    assert r["first"] >= "2026-07-02T12:00:00" and r["last"] == "2026-08-01T12:00:00"
    assert df.where(~F.col("customer_id").rlike(r"^CUST_\d{6}$")).count() == 0
