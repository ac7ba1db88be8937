"""Named queries over logged predictions (``test_predictions``) and run metrics."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators import evaluation as ev
from recordflow.operators.history import latest_evaluations
from recordflow.operators.quality import DataQualityError
from recordflow.session import new_namespace
from recordflow.sources.tables import append_rows, ensure_namespace, read_source

GATE_THRESHOLD = 0.75


def test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "test_predictions")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: rows, accuracy and support-weighted precision, recall, F1."""
    return ev.classification_metrics(test_predictions(spark, data_dir))


def exact_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: positives, negatives and the exact ROC area (ties counted half)."""
    return ev.exact_roc_auc(test_predictions(spark, data_dir))


def binned_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: counted rows and an approximate ROC area within 0.005 of the exact one."""
    return ev.binned_roc_auc(test_predictions(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: every (actual, predicted) cell, zero cells included."""
    return ev.confusion_matrix(test_predictions(spark, data_dir))


def confusion_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: each confusion cell as a percentage of its actual class."""
    return ev.confusion_percent(ev.confusion_matrix(test_predictions(spark, data_dir)))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: per-class precision/recall/F1/support plus accuracy, macro and weighted rows."""
    return ev.classification_report(test_predictions(spark, data_dir))


def run_accuracy_gate(pred: DataFrame, log_table: str, minimum: float = GATE_THRESHOLD,
                      raise_on_failure: bool = True) -> DataFrame:
    """Gate every scored run on hold-out accuracy and append the statuses to ``log_table``.

    The statuses are written first; only then, with ``raise_on_failure``, a
    :class:`DataQualityError` names how many runs of THIS gate failed (and a
    few of them). The per-run statuses are cached between the write and the
    check, so the predictions are scanned once. Returns the rows of this gate, read
    back from the log, where ``gate_id`` marks them.
    """
    gate_id = uuid.uuid4().hex
    gate = ev.accuracy_gate(pred, minimum).persist()
    try:
        append_rows(gate.withColumn("gate_id", F.lit(gate_id)), log_table)
        if raise_on_failure:
            failed = gate.where(F.col("status") == "FAILED")
            count = failed.count()
            if count:
                sample = [r["run_id"] for r in failed.select("run_id").take(5)]
                raise DataQualityError(f"{count} run(s) below accuracy {minimum}, e.g. {', '.join(sample)}")
    finally:
        gate.unpersist()
    return pred.sparkSession.table(log_table).where(F.col("gate_id") == gate_id).drop("gate_id")


def accuracy_gate(spark: SparkSession, data_dir: str, namespace: str | None = None,
                  minimum: float = GATE_THRESHOLD) -> DataFrame:
    """Per run: pass or fail on hold-out accuracy; statuses are appended to a gate log table.

    The log is written before anything could raise, so a failing run always
    has its status recorded. Returns the rows of this run of the gate.
    """
    namespace = namespace or new_namespace()
    ensure_namespace(spark, namespace)
    return run_accuracy_gate(test_predictions(spark, data_dir), f"{namespace}.gate_results", minimum,
                             raise_on_failure=False)


def metric_reconciliation(spark: SparkSession, data_dir: str, tolerance: float = 1e-6) -> DataFrame:
    """Per predicted run: recomputed accuracy against the logged test and latest evaluation accuracy."""
    pred = test_predictions(spark, data_dir)
    recomputed = pred.groupBy("run_id").agg(F.try_divide(
        F.count_if(F.col("label").isNotNull() & (F.col("label") == F.col("prediction"))).cast("double"),
        F.count("label")).alias("recomputed_accuracy"))
    runs = read_source(spark, data_dir, "training_runs").select(
        "run_id", F.col("test_accuracy").alias("logged_test_accuracy"))
    latest = latest_evaluations(read_source(spark, data_dir, "run_evaluations"), ["eval_accuracy"]) \
        .select("run_id", F.col("eval_accuracy").alias("latest_eval_accuracy"))
    out = recomputed.join(runs, "run_id", "left").join(latest, "run_id", "left")
    r, t, e = F.col("recomputed_accuracy"), F.col("logged_test_accuracy"), F.col("latest_eval_accuracy")
    close = lambda logged: logged.isNull() | (F.abs(logged - r) <= F.lit(tolerance))
    matches = F.when(r.isNull() | (t.isNull() & e.isNull()), F.lit(None).cast("boolean")) \
        .otherwise(close(t) & close(e))
    return out.select("run_id", "recomputed_accuracy", "logged_test_accuracy", "latest_eval_accuracy",
                      matches.alias("matches"))


def calibration_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and tenth of the score range: rows, mean score and observed positive rate."""
    return ev.calibration_table(test_predictions(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, class-1 precision and recall at score thresholds 0.1, 0.2, ..., 0.9."""
    return ev.threshold_sweep(test_predictions(spark, data_dir))
