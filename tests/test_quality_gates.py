"""Every check and gate both ways: passing, failing, at the threshold and on empty input."""

from __future__ import annotations

import pytest

from recordflow.operators.quality import DataQualityError, validation_checks, validation_summary
from recordflow.plans.customer_etl import run_customer_etl
from recordflow.plans.customer_queries import customer_records

SCHEMA = "customer_id string, data_quality_score double, is_active boolean"


def _checks(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return {r["check"]: (r["observed"], r["passed"]) for r in validation_checks(df).collect()}


def test_exactly_at_thresholds_pass(spark):
    rows = [(f"K{i}", 1.0 if i % 2 else 0.0, i % 2 == 1) for i in range(100)]
    got = _checks(spark, rows)
    assert got["min_rows"] == (100.0, True)
    assert got["mean_score"] == (0.5, True)
    assert got["active_share"] == (50.0, True)
    assert got["unique_key"] == (0.0, True) and got["key_not_null"] == (0.0, True)


def test_just_below_thresholds_fail(spark):
    rows = [(f"K{i}", 1.0 if i % 2 else 0.0, i % 2 == 1) for i in range(99)]
    got = _checks(spark, rows)
    assert got["min_rows"] == (99.0, False)
    assert got["mean_score"][1] is False and got["active_share"][1] is False


def test_null_and_repeated_keys_fail(spark):
    rows = [(None, 1.0, True), (None, 1.0, True), ("A", 1.0, True), ("A", 1.0, True), ("B", 1.0, True)]
    got = _checks(spark, rows)
    assert got["key_not_null"] == (2.0, False)
    assert got["unique_key"] == (2.0, False)  # NULL counts as one repeated key value, plus A


def test_empty_input_fails_every_observation(spark):
    got = _checks(spark, [])
    assert got["min_rows"] == (0.0, False)
    assert got["mean_score"] == (None, False) and got["active_share"] == (None, False)
    summary = validation_summary(spark.createDataFrame([], SCHEMA), as_of="2026-08-01").first()
    assert summary["status"] == "FAILED" and summary["mean_score"] is None


def test_etl_does_not_publish_and_raises_on_failed_checks(spark, sf0001):
    records = customer_records(spark, sf0001)
    with pytest.raises(DataQualityError) as err:
        run_customer_etl(records, namespace="gate_fail_ns", as_of="2026-08-01")
    assert any(not c[3] for c in err.value.checks)
    assert not spark.catalog.tableExists("gate_fail_ns.final_data")
    assert spark.catalog.tableExists("gate_fail_ns.transformed_data")


def test_etl_publishes_when_checks_pass(spark, sf0001):
    from pyspark.sql import functions as F
    records = customer_records(spark, sf0001).where(F.col("customer_id").isNotNull())
    run = run_customer_etl(records, namespace="gate_pass_ns", as_of="2026-08-01")
    assert run.published and spark.table("gate_pass_ns.final_data").count() == run.final.count()
    stats = run.statistics.first()
    assert stats["row_count"] == run.final.count() and stats["size_in_bytes"] > 0
