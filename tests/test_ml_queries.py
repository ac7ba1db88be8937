"""Training queries checked by round trips: logged metrics against reloaded models, and the
registered champion against the registry and run-history queries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recordflow.operators.evaluation import classification_metrics
from recordflow.plans import ml_queries as mq
from recordflow.plans import ml_training as ml
from recordflow.plans import registry_queries as rq
from recordflow.sources.tables import read_source


def test_evaluation_matches_reloaded_model(spark, sf0001):
    row = mq.evaluate_champion_model(spark, sf0001).first()
    tables, run = mq._grid(spark, sf0001, 10)
    assert row["trial"] == run.best and row["eval_recall"] == pytest.approx(row["eval_accuracy"])
    assert row["evaluation_status"] == ("PASSED" if row["eval_accuracy"] >= 0.75 else "FAILED")
    scores = mq.batch_score_customers(spark, sf0001)
    assert scores.count() == spark.table(tables.all).count()
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_registration_agrees_with_history_queries(spark, sf0001):
    row = mq.register_champion_model(spark, sf0001).first()
    best = [r for r in rq.best_passed_run_per_experiment(spark, sf0001).collect()
            if r["experiment"] == "/experiments/customer-quality/dev"]
    assert best and row["run_id"] == best[0]["run_id"] and row["accuracy"] == best[0]["test_accuracy"]
    existing = read_source(spark, sf0001, "model_registrations").where(F.col("model_name") == row["model_name"]).count()
    assert row["version"] == existing + 1
    assert (row["stage"], row["alias"], row["source"]) == ("Staging", "dev_champion", f"runs:/{row['run_id']}/model")


def test_feature_importances_rank(spark, sf0001):
    rows = mq.feature_importances(spark, sf0001).collect()
    assert abs(sum(r["importance"] for r in rows) - 1.0) < 1e-9
    ranked = sorted(rows, key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == [1, 2, 3, 4, 5]
    assert all(a["importance"] >= b["importance"] for a, b in zip(ranked, ranked[1:]))


def test_champions_are_scored_in_another_session(spark, sf0001):
    scored = mq.champion_batch_scoring(spark, sf0001, "champions_ns")
    rows = scored.collect()
    assert {(r["alias"], r["version"]) for r in rows} == {("dev_champion", 3), ("prod_champion", 2)}
    assert len(rows) == 2 * spark.table("champions_ns.ml_features").count()
    assert all(0 <= r["score"] <= 1 and r["prediction"] == int(r["score"] > 0.5) for r in rows if r["score"] != 0.5)
    with pytest.raises(LookupError):
        ml.load_run_model(spark, "champions_ns.training_runs", "no such run")
