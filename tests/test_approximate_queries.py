"""Approximate distinct customers against the exact count, and its independence of partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recordflow.operators.profiling import approx_distinct_keys
from recordflow.plans import customer_queries as cq


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_within_stated_error(spark, request, folder):
    data = request.getfixturevalue(folder)
    records = cq.customer_records(spark, data)
    exact = records.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"),
                                            F.count_distinct("customer_id").alias("exact"))
    got = cq.approx_distinct_customers_by_batch(spark, data).join(exact, "batch_id", "full")
    for r in got.collect():
        assert r["approx_customers"] is not None and r["exact"] is not None
        assert abs(r["approx_customers"] - r["exact"]) <= max(1, 0.1 * r["exact"])


def test_large_group_within_error_and_partition_independent(spark):
    df = spark.range(200_000).select(F.lit("b").alias("batch_id"),
                                     F.format_string("CUST_%010d", F.col("id") % 150_000).alias("customer_id"))
    one = approx_distinct_keys(df.coalesce(1)).first()
    many = approx_distinct_keys(df.repartition(13)).first()
    assert one["approx_customers"] == many["approx_customers"]
    assert abs(one["approx_customers"] - 150_000) <= 15_000 and one["rows"] == 200_000
