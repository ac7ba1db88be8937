"""The weekly training job: features and split -> forest grid with run logging
-> evaluation of the best run -> accuracy gate -> registration.

Run, evaluation and registry logs are append-only catalog tables shaped like
``training_runs``, ``run_evaluations`` and ``model_registrations``; stages
and aliases are derived from the registry log (see
:mod:`recordflow.operators.history`), so appending a registration is what
archives the previous stage holder and moves the alias.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators import evaluation as ev
from recordflow.operators import history as h
from recordflow.operators.features import FEATURES, LABEL, class_distribution, feature_table, split_sizes
from recordflow.operators.quality import DataQualityError
from recordflow.operators.training import (SearchResult, best_trial, cross_validate, feature_importances, grid,
                                           load_model, predict, save_model, search_grid)
from recordflow.session import new_work_folder
from recordflow.sources.schemas import MODEL_REGISTRATIONS, RUN_EVALUATIONS, TRAINING_RUNS
from recordflow.sources.tables import append_rows, ensure_namespace, overwrite_rows, replace_table

log = logging.getLogger(__name__)

MODEL_NAME = "customer_quality_classifier"
GATE_THRESHOLD = 0.75


def experiment_path(environment: str = "dev") -> str:
    return f"/experiments/customer-quality/{environment}"


@dataclass
class FeatureTables:
    namespace: str

    @property
    def all(self) -> str:
        return f"{self.namespace}.ml_features"

    @property
    def train(self) -> str:
        return f"{self.namespace}.ml_features_train"

    @property
    def test(self) -> str:
        return f"{self.namespace}.ml_features_test"


def prepare_training_data(final: DataFrame, tables: FeatureTables, test_size: float = 0.2) -> DataFrame:
    """Write the feature table (with split value and split) and its train and test tables.

    Train and test are rewritten with :func:`overwrite_rows`, which refuses a
    schema that differs from the stored table. Logs split sizes and class
    counts. Returns the stored feature rows.
    """
    spark = final.sparkSession
    ensure_namespace(spark, tables.namespace)
    replace_table(feature_table(final, test_size), tables.all)
    features = spark.table(tables.all)
    columns = [c for c in features.columns if c not in ("random_value", "split")]
    overwrite_rows(features.where(F.col("split") == "train").select(*columns), tables.train)
    overwrite_rows(features.where(F.col("split") == "test").select(*columns), tables.test)
    for r in split_sizes(features).collect():
        log.info("split %s: %s rows (%.2f%%)", r["split"], r["rows"], r["pct"])
    for r in class_distribution(features).collect():
        log.info("split %s target %s: %s rows", r["split"], r["target"], r["rows"])
    return features


def _locations(runs_table: str) -> str:
    """The table beside a run log that tells where each run's model is stored."""
    return f"{runs_table}_models"


def load_run_model(spark: SparkSession, runs_table: str, run_id: str) -> PipelineModel:
    """The saved model of a logged run, found through the stored records alone."""
    stored = spark.table(_locations(runs_table)).where(F.col("run_id") == run_id).first()
    if stored is None:
        raise LookupError(f"no model is stored for run {run_id} of {runs_table}")
    return load_model(stored["path"])


def score_champions(spark: SparkSession, features: DataFrame, runs_table: str, registry_table: str,
                    model_name: str = MODEL_NAME) -> DataFrame:
    """Every feature row scored with the saved model behind each alias of ``model_name``."""
    versions = h.model_versions(spark.table(registry_table).where(F.col("model_name") == model_name))
    parts = [predict(load_run_model(spark, runs_table, champion["run_id"]), features, keep=["customer_id"]).select(
        F.lit(champion["alias"]).alias("alias"), F.lit(champion["version"]).alias("version"),
        "customer_id", "prediction", "score") for champion in h.champion_aliases(versions).collect()]
    if not parts:
        raise LookupError(f"{model_name} has no registered version in {registry_table}")
    return reduce(DataFrame.unionByName, parts)


@dataclass
class GridRun:
    """A logged grid search: run ids and model paths per trial, and the winner."""

    result: SearchResult
    run_ids: dict[int, str]
    model_paths: dict[int, str]
    best: int
    runs_table: str


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def log_trials(result: SearchResult, experiment: str, runs_table: str, model_root: str,
               features: list[str] = FEATURES, parallelism: int = 4) -> GridRun:
    """Save every trial's model under its run and append one run row per trial.

    Models are written by a few driver threads at once (each save is its own
    small Spark job); the run rows are appended in one write.
    """
    spark = result.metrics.sparkSession
    parent = uuid.uuid4().hex
    metrics = {r["trial"]: r for r in result.metrics.collect()}
    run_ids = {t.trial: uuid.uuid4().hex for t in result.trials}
    jobs = [(t, m, f"{model_root}/{run_ids[t.trial]}/model") for t, m in zip(result.trials, result.models)]
    with ThreadPool(max(1, min(parallelism, len(jobs)))) as pool:
        pool.map(lambda job: save_model(job[1], job[2]), jobs)
    rows, paths = [], {}
    for t, model, path in jobs:
        run_id = run_ids[t.trial]
        importances = [imp for _, imp, _ in feature_importances(model, features)]
        m = metrics[t.trial]
        rows.append((run_id, experiment, parent, t.trial, "FINISHED", _now(), t.trees, t.max_depth, t.min_split,
                     m["train_accuracy"], m["test_accuracy"], m["precision"], m["recall"], m["f1_score"],
                     list(features), importances, f"runs:/{run_id}/model"))
        paths[t.trial] = path
    stored = [(run_ids[trial], path) for trial, path in paths.items()]
    append_rows(spark.createDataFrame(stored, "run_id string, path string"), _locations(runs_table))
    append_rows(spark.createDataFrame(rows, TRAINING_RUNS), runs_table)
    best = best_trial(list(metrics.values()))
    log.info("best trial %s (run %s)", best, run_ids[best])
    return GridRun(result, run_ids, paths, best, runs_table)


def run_grid(train: DataFrame, test: DataFrame, runs_table: str, experiment: str, max_trials: int = 10,
             model_root: str | None = None) -> GridRun:
    """Fit the first ``max_trials`` grid points, log them and choose the best."""
    model_root = model_root or new_work_folder(train.sparkSession, "models")
    result = search_grid(train, test, grid(max_trials))
    return log_trials(result, experiment, runs_table, model_root)


def choose_by_cross_validation(train: DataFrame, test: DataFrame, max_trials: int | None = None, folds: int = 3,
                               model_root: str | None = None) -> DataFrame:
    """One row per trial with its accuracies over the folds of ``train``; the best one is refitted, saved and tested.

    The test rows judge only the refitted winner (the highest mean accuracy,
    the earliest trial on ties), so its ``test_accuracy`` is not the best of
    many. ``model_path`` tells where it is saved; both are NULL for other trials.
    """
    spark = train.sparkSession
    trials = grid(max_trials)
    validated = {r["trial"]: r for r in cross_validate(train, trials, folds).collect()}
    chosen = min(trials, key=lambda t: (-validated[t.trial]["mean_accuracy"], t.trial))
    refitted = search_grid(train, test, [chosen])
    path = save_model(refitted.models[0], f"{model_root or new_work_folder(spark, 'models')}/trial-{chosen.trial}")
    accuracy = refitted.metrics.first()["test_accuracy"]
    rows = [(t.trial, t.trees, t.max_depth, t.min_split, *validated[t.trial][1:], t == chosen,
             *((accuracy, path) if t == chosen else (None, None))) for t in trials]
    return spark.createDataFrame(rows, "trial int, trees int, max_depth int, min_split int, mean_accuracy double, lowest_accuracy double, "
                                       "highest_accuracy double, chosen boolean, test_accuracy double, model_path string")


def evaluate_run(model_path: str, test: DataFrame, run_id: str, trial: int, evaluations_table: str,
                 environment: str = "dev", minimum: float = GATE_THRESHOLD, namespace: str | None = None,
                 raise_on_failure: bool = True) -> DataFrame:
    """Score the hold-out rows with the RELOADED model, log the evaluation, then gate.

    The evaluation row (metrics, exact AUC, status, environment) is appended
    to the evaluation log before a failing gate raises, so a failed run is
    never left without a status. The confusion matrix and the importances are
    stored beside it when ``namespace`` is given.
    """
    spark = test.sparkSession
    model = load_model(model_path)
    scored = predict(model, test, keep=["customer_id", LABEL]).withColumnRenamed(LABEL, "label") \
        .withColumn("run_id", F.lit(run_id))
    scored = scored.persist()
    try:
        metrics = ev.classification_metrics(scored).select("run_id", "accuracy", "weighted_precision",
                                                           "weighted_recall", "weighted_f1")
        auc = ev.exact_roc_auc(scored).select("run_id", "auc")
        row = metrics.join(auc, "run_id", "left").select(
            F.lit(trial).cast("int").alias("trial"),
            F.col("accuracy").alias("eval_accuracy"), F.col("weighted_precision").alias("eval_precision"),
            F.col("weighted_recall").alias("eval_recall"), F.col("weighted_f1").alias("eval_f1_score"),
            F.col("auc").alias("eval_auc"),
            F.when(F.col("accuracy") >= F.lit(minimum), F.lit("PASSED")).otherwise(F.lit("FAILED"))
            .alias("evaluation_status"),
            F.lit(environment).alias("environment")).collect()
        if namespace:
            replace_table(ev.confusion_matrix(scored), f"{namespace}.confusion_matrix_{run_id}")
    finally:
        scored.unpersist()
    result = spark.createDataFrame(row, "trial int, eval_accuracy double, eval_precision double, "
                                        "eval_recall double, eval_f1_score double, eval_auc double, "
                                        "evaluation_status string, environment string")
    log_row = result.select(F.lit(run_id).alias("run_id"), F.current_timestamp().alias("evaluated_at"),
                            "eval_accuracy", "eval_precision", "eval_recall", "eval_f1_score", "eval_auc",
                            "evaluation_status", "environment")
    append_rows(log_row.select(*[F.col(f.name).cast(f.dataType) for f in RUN_EVALUATIONS.fields]),
                evaluations_table)
    if namespace:
        imps = feature_importances(model)
        replace_table(spark.createDataFrame(imps, "feature string, importance double, rank int"),
                      f"{namespace}.feature_importances_{run_id}")
    status = row[0]["evaluation_status"] if row else "FAILED"
    if status != "PASSED" and raise_on_failure:
        raise DataQualityError(f"run {run_id} failed the accuracy gate ({minimum})")
    return result


def register_run(spark: SparkSession, registry_table: str, run_id: str, accuracy: float, environment: str = "dev",
                 model_name: str = MODEL_NAME, description: str | None = None) -> int:
    """Append a registration of ``run_id`` to the registry log; returns its version number."""
    seq, version = 0, 0
    if spark.catalog.tableExists(registry_table):
        seq, version = spark.table(registry_table).agg(
            F.coalesce(F.max("seq"), F.lit(0)), F.count_if(F.col("model_name") == model_name)).first()
    row = (int(seq) + 1, model_name, run_id, environment, float(accuracy), f"runs:/{run_id}/model", description, _now())
    append_rows(spark.createDataFrame([row], MODEL_REGISTRATIONS), registry_table)
    return int(version) + 1


def register_best_passed(spark: SparkSession, runs: DataFrame, evaluations: DataFrame, registry_table: str,
                         model_name: str = MODEL_NAME, experiment: str = "/experiments/customer-quality/dev",
                         environment: str = "dev", description: str | None = None) -> DataFrame:
    """Register the experiment's best PASSED run as the model's next version.

    Candidates: runs of ``experiment`` whose latest evaluation is exactly
    ``PASSED`` and whose test accuracy is known. Fails, with no fallback, when
    there is none. The registration is appended to the registry log; stage
    and alias follow from the log.
    """
    candidates = h.passed_runs(runs.where(F.col("experiment") == experiment), evaluations)
    best = h.best_runs(candidates, ["run_id", "test_accuracy"]).collect()
    if not best:
        raise DataQualityError(f"no PASSED run in {experiment}; nothing registered")
    run_id, accuracy = best[0]["run_id"], best[0]["test_accuracy"]
    version = register_run(spark, registry_table, run_id, accuracy, environment, model_name, description)
    stage = "Production" if environment == "prod" else "Staging"
    return spark.createDataFrame(
        [(model_name, version, run_id, float(accuracy), stage, f"{environment}_champion",
          f"runs:/{run_id}/model")],
        "model_name string, version int, run_id string, accuracy double, stage string, alias string, source string")


def copy_log(source: DataFrame, name: str) -> str:
    """Stage a log in the catalog so the job can append to it; returns the table name."""
    replace_table(source, name)
    return name


@dataclass
class TrainingRun:
    """What the weekly job produced."""

    grid: GridRun
    evaluation: DataFrame
    registration: DataFrame | None


def run_training(final: DataFrame, namespace: str, runs_table: str, evaluations_table: str, registry_table: str,
                 model_name: str = MODEL_NAME, environment: str = "dev", test_size: float = 0.2,
                 max_trials: int = 10, min_accuracy: float = GATE_THRESHOLD,
                 raise_on_failure: bool = True) -> TrainingRun:
    """The weekly training job over the final customer rows.

    Features and split tables -> grid of ``max_trials`` forests, each run
    logged with its model -> evaluation of the best trial's RELOADED model,
    logged before the gate -> registration of the experiment's best PASSED
    run. After a failed gate nothing is registered: with ``raise_on_failure``
    the job raises once the evaluation is logged, otherwise the result has no
    registration.
    """
    spark = final.sparkSession
    tables = FeatureTables(namespace)
    prepare_training_data(final, tables, test_size)
    experiment = experiment_path(environment)
    grid_run = run_grid(spark.table(tables.train), spark.table(tables.test), runs_table, experiment, max_trials)
    evaluation = evaluate_run(grid_run.model_paths[grid_run.best], spark.table(tables.test),
                              grid_run.run_ids[grid_run.best], grid_run.best, evaluations_table, environment,
                              min_accuracy, namespace, raise_on_failure)
    registration = None
    if not evaluation.where("evaluation_status = 'PASSED'").isEmpty():
        registration = register_best_passed(spark, spark.table(runs_table), spark.table(evaluations_table),
                                            registry_table, model_name, experiment, environment)
    return TrainingRun(grid_run, evaluation, registration)
