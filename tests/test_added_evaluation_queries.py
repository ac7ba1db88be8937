"""Calibration table and threshold sweep against their DuckDB statements and a hand case."""

from __future__ import annotations

import pytest

from recordflow.operators import evaluation as ev
from recordflow.plans import evaluation_queries as eq
from recordflow.plans import result_sql
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("name", ["calibration_by_run", "threshold_sweep"])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_result_sql(spark, request, name, folder):
    data = request.getfixturevalue(folder)
    assert_same_rows(getattr(eq, name)(spark, data), result_sql(name), data)


def test_sweep_hand_case(spark):
    rows = [("r", 1, 0.9), ("r", 1, 0.55), ("r", 0, 0.55), ("r", 0, 0.2), ("r", 1, 1.0), ("r", None, 0.7)]
    df = spark.createDataFrame(rows, "run_id string, label int, score double")
    got = {round(r["threshold"], 1): (r["true_positives"], r["false_positives"], r["recall"])
           for r in ev.threshold_sweep(df).collect()}
    assert got[0.5] == (3, 1, 1.0)
    assert got[0.6] == (2, 0, pytest.approx(2 / 3))
    assert got[0.1] == (3, 2, 1.0)
