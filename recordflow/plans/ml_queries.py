"""Named queries of feature preparation and model training on ``customer_records``.

The grid search behind several queries (best model, importances, batch
scoring, evaluation) is fitted once per session and data folder; later
queries reuse its logged runs and saved models instead of refitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.operators import features as fx
from recordflow.operators.training import Trial, feature_importances as _importances, load_model, predict, train_forest
from recordflow.plans import ml_training as ml
from recordflow.plans.customer_queries import REPORT_AS_OF, customer_records
from recordflow.plans.customer_etl import final_rows
from recordflow.session import new_namespace
from recordflow.sources.tables import ensure_namespace, read_source, replace_table

TEST_SIZE = 0.2
DEFAULT_TRIAL = Trial(1, 50, 5, 2)

_grids: dict[tuple, tuple[ml.FeatureTables, ml.GridRun]] = {}


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows (with split) as one lazy plan over the raw records."""
    return fx.feature_table(final_rows(customer_records(spark, data_dir), as_of=REPORT_AS_OF), TEST_SIZE)


def prepare_training_data(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Write ml_features, ml_features_train and ml_features_test; return the feature rows."""
    tables = ml.FeatureTables(namespace or new_namespace())
    final = final_rows(customer_records(spark, data_dir), as_of=REPORT_AS_OF)
    return ml.prepare_training_data(final, tables, TEST_SIZE)


def hash_split_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket and split of every distinct stored key (NULL as one key)."""
    keys = customer_records(spark, data_dir).select("customer_id").distinct()
    return fx.split_assignment(keys, "customer_id", TEST_SIZE)


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and percentage of the feature table in the train and test splits."""
    return fx.split_sizes(_features(spark, data_dir))


def class_distribution_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows per (split, target) pair, to see class balance."""
    return fx.class_distribution(_features(spark, data_dir)).select("split", "target", "rows")


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample deviation, min and max of every numeric feature-table column."""
    return fx.feature_summary(_features(spark, data_dir))


def feature_summary_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature summary computed within each split, to compare train and test."""
    return fx.feature_summary(_features(spark, data_dir), by=["split"])


def hash_bucket_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows per split bucket 0-99 with its split, to check the hash spreads keys evenly."""
    return fx.bucket_balance(_features(spark, data_dir), TEST_SIZE)


def _grid(spark: SparkSession, data_dir: str, max_trials: int) -> tuple[ml.FeatureTables, ml.GridRun]:
    key = (spark.conf.get("spark.app.id", ""), data_dir, max_trials)
    if key not in _grids:
        tables = ml.FeatureTables(new_namespace())
        final = final_rows(customer_records(spark, data_dir), as_of=REPORT_AS_OF)
        ml.prepare_training_data(final, tables, TEST_SIZE)
        run = ml.run_grid(spark.table(tables.train), spark.table(tables.test),
                          f"{tables.namespace}.training_runs", ml.experiment_path("dev"), max_trials)
        _grids[key] = (tables, run)
    return _grids[key]


def train_forest_grid(spark: SparkSession, data_dir: str, max_trials: int = 10) -> DataFrame:
    """Fit and log the first ten grid trials; one row of parameters and metrics per trial."""
    return _grid(spark, data_dir, max_trials)[1].result.metrics


def full_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 36 parameter combinations, logged, with their metrics."""
    return _grid(spark, data_dir, 36)[1].result.metrics


def cross_validated_grid_search(spark: SparkSession, data_dir: str, max_trials: int | None = None) -> DataFrame:
    """All parameter combinations judged by cross-validation on train; only the refitted winner meets the test split."""
    tables = ml.FeatureTables(new_namespace())
    ml.prepare_training_data(final_rows(customer_records(spark, data_dir), as_of=REPORT_AS_OF), tables, TEST_SIZE)
    return ml.choose_by_cross_validation(spark.table(tables.train), spark.table(tables.test), max_trials).drop("model_path")


def score_test_customers(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Fit the default forest (50 trees, depth 5, min split 2) on train; score every test row."""
    tables = ml.FeatureTables(namespace or new_namespace())
    final = final_rows(customer_records(spark, data_dir), as_of=REPORT_AS_OF)
    ml.prepare_training_data(final, tables, TEST_SIZE)
    model = train_forest(spark.table(tables.train), DEFAULT_TRIAL)
    return predict(model, spark.table(tables.test), keep=["customer_id", "target"])


def batch_score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the best trial's saved model and score every feature row; the scores are written to a table."""
    tables, run = _grid(spark, data_dir, 10)
    model = ml.load_run_model(spark, run.runs_table, run.run_ids[run.best])
    scored = predict(model, spark.table(tables.all), keep=["customer_id"])
    replace_table(scored, f"{tables.namespace}.scored_customers")
    return spark.table(f"{tables.namespace}.scored_customers")


def champion_batch_scoring(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Register three forests for dev, prod and dev, then score all customers by each champion alias.

    Scoring runs in a session of its own, which knows the models only from the
    run and registry logs; the scores are written to a table.
    """
    tables = ml.FeatureTables(namespace or new_namespace())
    final = final_rows(customer_records(spark, data_dir), as_of=REPORT_AS_OF)
    ml.prepare_training_data(final, tables, TEST_SIZE)
    runs, registry = f"{tables.namespace}.training_runs", f"{tables.namespace}.model_registrations"
    run = ml.run_grid(spark.table(tables.train), spark.table(tables.test), runs, ml.experiment_path("dev"), 3)
    accuracy = {r["trial"]: r["test_accuracy"] for r in run.result.metrics.collect()}
    for trial, environment in ((1, "dev"), (2, "prod"), (3, "dev")):
        ml.register_run(spark, registry, run.run_ids[trial], accuracy[trial], environment)
    scorer = spark.newSession()
    scored = f"{tables.namespace}.champion_scores"
    replace_table(ml.score_champions(scorer, scorer.table(tables.all), runs, registry), scored)
    return spark.table(scored)


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance and rank of each feature of the best trial's forest."""
    _, run = _grid(spark, data_dir, 10)
    rows = _importances(load_model(run.model_paths[run.best]))
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def evaluate_champion_model(spark: SparkSession, data_dir: str, environment: str = "dev") -> DataFrame:
    """Evaluate the reloaded best model on the test split; log the evaluation on its run, then gate."""
    tables, run = _grid(spark, data_dir, 10)
    return ml.evaluate_run(run.model_paths[run.best], spark.table(tables.test), run.run_ids[run.best], run.best,
                           f"{tables.namespace}.run_evaluations", environment, ml.GATE_THRESHOLD,
                           namespace=tables.namespace, raise_on_failure=False)


def register_champion_model(spark: SparkSession, data_dir: str, namespace: str | None = None,
                            model_name: str = ml.MODEL_NAME, environment: str = "dev") -> DataFrame:
    """Register the best PASSED run of the dev experiment as the next version of the model."""
    namespace = namespace or new_namespace()
    ensure_namespace(spark, namespace)
    registry = ml.copy_log(read_source(spark, data_dir, "model_registrations"), f"{namespace}.model_registrations")
    return ml.register_best_passed(
        spark, read_source(spark, data_dir, "training_runs"), read_source(spark, data_dir, "run_evaluations"),
        registry, model_name, ml.experiment_path(environment), environment)


def ml_training_end_to_end(spark: SparkSession, data_dir: str, environment: str = "dev",
                           max_trials: int = 10) -> DataFrame:
    """The weekly job: features, grid with run logging, evaluation, gate and registration.

    The run, evaluation and registry logs start as copies of the given logs,
    so the new runs compete with the experiment's history. Returns one row
    describing the run: chosen trial, its evaluation and its registration.
    """
    namespace = new_namespace()
    ensure_namespace(spark, namespace)
    runs_t = ml.copy_log(read_source(spark, data_dir, "training_runs"), f"{namespace}.training_runs")
    evals_t = ml.copy_log(read_source(spark, data_dir, "run_evaluations"), f"{namespace}.run_evaluations")
    registry_t = ml.copy_log(read_source(spark, data_dir, "model_registrations"), f"{namespace}.model_registrations")
    final = final_rows(customer_records(spark, data_dir), as_of=REPORT_AS_OF)
    run = ml.run_training(final, namespace, runs_t, evals_t, registry_t, ml.MODEL_NAME, environment, TEST_SIZE,
                          max_trials, raise_on_failure=False)
    evaluation = run.evaluation.first()
    registered = run.registration.first() if run.registration is not None else None
    best = run.grid.best
    return spark.createDataFrame(
        [(best, run.grid.run_ids[best], evaluation["eval_accuracy"], evaluation["evaluation_status"],
          ml.MODEL_NAME, registered["version"] if registered else None,
          registered["run_id"] if registered else None, registered["stage"] if registered else None,
          registered["alias"] if registered else None)],
        "best_trial int, best_run_id string, eval_accuracy double, evaluation_status string, model_name string, "
        "version int, registered_run_id string, stage string, alias string")
