"""Model invariants (never exact trees): grid order, probabilities, importances, reload, gate logging."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from recordflow.operators.features import FEATURES
from recordflow.operators.quality import DataQualityError
from recordflow.plans import ml_training as ml
from recordflow.plans.customer_etl import final_rows
from recordflow.plans.customer_queries import customer_records


@pytest.fixture(scope="module")
def split_tables(spark, sf0001):
    tables = ml.FeatureTables("training_ns")
    ml.prepare_training_data(final_rows(customer_records(spark, sf0001), as_of="2026-08-01"), tables)
    return tables


def test_prepare_writes_consistent_splits(spark, split_tables):
    all_rows = spark.table(split_tables.all).count()
    train, test = spark.table(split_tables.train), spark.table(split_tables.test)
    assert train.count() + test.count() == all_rows
    assert "random_value" not in train.columns and "split" not in test.columns
    assert train.join(test, "customer_id", "left_semi").count() == 0


def test_registration_without_passed_run_fails(spark, sf0001):
    from recordflow.sources.tables import read_source
    registry = ml.copy_log(read_source(spark, sf0001, "model_registrations"), "training_ns.registry")
    with pytest.raises(DataQualityError):
        ml.register_best_passed(spark, read_source(spark, sf0001, "training_runs"),
                                read_source(spark, sf0001, "run_evaluations"), registry,
                                experiment="/experiments/does-not-exist")


def _rows(spark, n, label):
    """``n`` rows whose first feature has 1000 values and whose others have three."""
    few = [(F.col("id") % 3).cast("double").alias(f) for f in FEATURES[1:]]
    return spark.range(n).select(F.concat(F.lit("c"), "id").alias("customer_id"), (F.col("id") % 1000).cast("double").alias(FEATURES[0]),
                                 *few).withColumn("target", label.cast("int"))
