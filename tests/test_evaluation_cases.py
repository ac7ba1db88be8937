"""Metric cases with literal expectations, brute-force ROC areas and the binned-area bound."""

from __future__ import annotations

import random

import pytest

from recordflow.operators import evaluation as ev
from recordflow.plans import evaluation_queries as eq

POS = [0.9, 0.8, 0.6, 0.6, 0.4, 0.3]
NEG = [0.6, 0.4, 0.2, 0.1]


def _pred(spark, always_one=False):
    rows = [("r", i, 1, s, 1 if always_one or s > 0.5 else 0) for i, s in enumerate(POS)]
    rows += [("r", 100 + i, 0, s, 1 if always_one or s > 0.5 else 0) for i, s in enumerate(NEG)]
    return spark.createDataFrame(rows, "run_id string, id long, label int, score double, prediction int")


def test_small_case(spark):
    pred = _pred(spark)
    cells = {(r["actual"], r["predicted"]): r["n"] for r in ev.confusion_matrix(pred).collect()}
    assert cells == {(0, 0): 3, (0, 1): 1, (1, 0): 2, (1, 1): 4}
    m = ev.classification_metrics(pred).first()
    assert m["accuracy"] == pytest.approx(0.7) and m["weighted_recall"] == pytest.approx(0.7)
    assert m["weighted_precision"] == pytest.approx(0.72) and m["weighted_f1"] == pytest.approx(0.703030, abs=1e-6)
    report = {r["row_label"]: r for r in ev.classification_report(pred).collect()}
    assert report["0"]["precision"] == pytest.approx(0.6) and report["0"]["recall"] == pytest.approx(0.75)
    assert report["1"]["f1_score"] == pytest.approx(0.727273, abs=1e-6)
    assert report["accuracy"]["precision"] is None and report["accuracy"]["support"] == 10
    assert ev.exact_roc_auc(pred).first()["auc"] == pytest.approx(0.8125)
    gate = ev.accuracy_gate(pred).first()
    assert gate["status"] == "FAILED"


def test_always_predicting_one(spark):
    m = ev.classification_metrics(_pred(spark, always_one=True)).first()
    assert m["weighted_precision"] == pytest.approx(0.36) and m["weighted_f1"] == pytest.approx(0.45)
    pct = {(r["actual"], r["predicted"]): r["pct"] for r in ev.confusion_percent(ev.confusion_matrix(
        _pred(spark, always_one=True))).collect()}
    assert pct[(0, 0)] == 0.0 and pct[(0, 1)] == 100.0


def test_gate_is_inclusive(spark):
    rows = [("r", i, 1, 0.9, 1 if i < 3 else 0) for i in range(4)]  # accuracy exactly 0.75
    pred = spark.createDataFrame(rows, "run_id string, id long, label int, score double, prediction int")
    assert ev.accuracy_gate(pred).first()["status"] == "PASSED"


def test_one_class_and_zero_area(spark):
    one = spark.createDataFrame([("r", 1, 1, 0.3, 0)], "run_id string, id long, label int, score double, prediction int")
    assert ev.exact_roc_auc(one).first()["auc"] is None
    assert ev.binned_roc_auc(one).first()["approx_auc"] is None
    inverted = spark.createDataFrame([("r", 1, 1, 0.1, 0), ("r", 2, 0, 0.9, 1)],
                                     "run_id string, id long, label int, score double, prediction int")
    assert ev.exact_roc_auc(inverted).first()["auc"] == 0.0


def _brute_force(pos, neg):
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_exact_area_against_all_pairs(spark):
    rnd = random.Random(7)
    rows, truth = [], {}
    for run in range(4):
        pos = [round(rnd.random(), 2) for _ in range(120)]
        neg = [round(rnd.random() * 0.8, 2) for _ in range(90)]
        rows += [(f"r{run}", 1, s) for s in pos] + [(f"r{run}", 0, s) for s in neg]
        truth[f"r{run}"] = _brute_force(pos, neg)
    df = spark.createDataFrame(rows, "run_id string, label int, score double")
    for ranges in (None, 1, 4, 64):
        got = {r["run_id"]: r["auc"] for r in ev.exact_roc_auc(df, ranges=ranges).collect()}
        for run, want in truth.items():
            assert got[run] == pytest.approx(want, abs=1e-12)


def test_binned_area_within_bound_on_distinct_scores(spark):
    rnd = random.Random(11)
    pos = [rnd.gauss(0.6, 0.15) for _ in range(3000)]
    neg = [rnd.gauss(0.45, 0.15) for _ in range(2000)]
    df = spark.createDataFrame([("r", 1, s) for s in pos] + [("r", 0, s) for s in neg],
                               "run_id string, label int, score double")
    exact = ev.exact_roc_auc(df).first()["auc"]
    approx = ev.binned_roc_auc(df).first()
    assert approx["rows"] == 5000
    assert abs(approx["approx_auc"] - exact) <= 0.005


def test_binned_area_within_bound_on_logged_predictions(spark, sf001):
    pred = eq.test_predictions(spark, sf001)
    exact = {r["run_id"]: r["auc"] for r in ev.exact_roc_auc(pred).collect()}
    for r in ev.binned_roc_auc(pred).collect():
        if exact[r["run_id"]] is None:
            assert r["approx_auc"] is None
        else:
            assert abs(r["approx_auc"] - exact[r["run_id"]]) <= 0.005


def test_run_gate_logs_statuses_before_raising(spark):
    from recordflow.operators.quality import DataQualityError
    rows = [("good", i, 1, 0.9, 1) for i in range(4)] + [("bad", i, 1, 0.9, 0) for i in range(4)]
    pred = spark.createDataFrame(rows, "run_id string, id long, label int, score double, prediction int")
    spark.sql("CREATE NAMESPACE IF NOT EXISTS gate_ns")
    with pytest.raises(DataQualityError):
        eq.run_accuracy_gate(pred, "gate_ns.gate_log")
    logged = {r["run_id"]: r["status"] for r in spark.table("gate_ns.gate_log").collect()}
    assert logged == {"good": "PASSED", "bad": "FAILED"}


def test_confusion_cells_sum_to_counted_rows(spark, odd_dir):
    from pyspark.sql import functions as F
    pred = eq.test_predictions(spark, odd_dir)
    cells = ev.confusion_matrix(pred).groupBy("run_id").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("cells"))
    counted = pred.where(F.col("label").isNotNull()).groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"))
    joined = cells.join(counted, "run_id", "full").collect()
    assert joined and all(r["n"] == r["rows"] for r in joined)
    classes = pred.where(F.col("label").isNotNull()).select("run_id", F.explode(F.array("label", "prediction")).alias("c")) \
        .groupBy("run_id").agg(F.count_distinct("c").alias("k"))
    for r in cells.join(classes, "run_id").collect():
        assert r["cells"] == r["k"] * r["k"]
