"""Named queries over the run log, evaluation log and model registry log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions.timeparts import utc_date, week_monday
from recordflow.operators import history as h
from recordflow.operators.ranking import best_per_group, running_sums, top_k
from recordflow.sources.tables import read_source


def _runs(spark, data_dir):
    return read_source(spark, data_dir, "training_runs")


def _evals(spark, data_dir):
    return read_source(spark, data_dir, "run_evaluations")


def _registrations(spark, data_dir):
    return read_source(spark, data_dir, "model_registrations")


def _versions(spark, data_dir):
    return h.model_versions(_registrations(spark, data_dir))


def runs_with_evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run with its latest evaluation's metrics, status and environment, and its evaluation count."""
    runs = _runs(spark, data_dir).select("run_id", "experiment", "trial", "test_accuracy")
    return h.attach_evaluations(runs, _evals(spark, data_dir),
                                ["eval_accuracy", "eval_auc", "evaluation_status", "environment", "evaluated_at"]).select(
        "run_id", "experiment", "trial", "test_accuracy", "eval_accuracy", "eval_auc", "evaluation_status",
        "environment", "evaluated_at", "evaluations")


def best_run_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, the most accurate run whatever its status."""
    return h.best_runs(_runs(spark, data_dir),
                       ["run_id", "test_accuracy", "started_at", "trial", "parent_run_id"])


def best_passed_run_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, the most accurate run whose latest evaluation passed."""
    passed = h.passed_runs(_runs(spark, data_dir), _evals(spark, data_dir))
    return h.best_runs(passed, ["run_id", "test_accuracy", "eval_accuracy", "started_at"])


def model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registration numbered as a version of its model, in seq order."""
    return _versions(spark, data_dir).select(
        "model_name", "version", "seq", "run_id", "environment", "accuracy", "source", "description",
        "registered_at")


def model_version_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current registry stage of every version after all registrations."""
    return h.version_stages(_versions(spark, data_dir)).select(
        "model_name", "version", "environment", "target_stage", "current_stage")


def champion_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each environment's champion alias of each model points."""
    return h.champion_aliases(_versions(spark, data_dir))


def registry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: version count and the latest version's details."""
    return h.registry_summary(_versions(spark, data_dir))


def recent_model_versions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per model, the five newest versions with their current stage."""
    stages = h.version_stages(_versions(spark, data_dir))
    return h.recent_versions(stages, k).select("model_name", "recency", "version", "current_stage",
                                               "registered_at")


def run_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered version traced to its run's parameters, metrics and latest evaluation."""
    stages = h.version_stages(_versions(spark, data_dir)).select("model_name", "version", "current_stage",
                                                                 "run_id")
    runs = _runs(spark, data_dir).select("run_id", "experiment", "trial", "trees", "max_depth", "min_split",
                                         "test_accuracy", F.lit(True).alias("run_found"))
    latest = h.latest_evaluations(_evals(spark, data_dir), ["evaluation_status", "eval_accuracy"]) \
        .select("run_id", "evaluation_status", "eval_accuracy")
    return stages.join(runs, "run_id", "left").join(latest, "run_id", "left").select(
        "model_name", "version", "current_stage", "run_id", "experiment", "trial", "trees", "max_depth",
        "min_split", "test_accuracy", "evaluation_status", "eval_accuracy",
        F.coalesce("run_found", F.lit(False)).alias("run_found"))


def registrations_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and UTC Monday-week: registrations, production ones, mean and best accuracy."""
    regs = _registrations(spark, data_dir)
    return regs.groupBy("model_name", week_monday(utc_date("registered_at")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("registrations"),
        F.count_if(F.col("environment") == "prod").alias("prod_registrations"),
        F.avg("accuracy").alias("mean_accuracy"),
        F.max("accuracy").alias("max_accuracy"))


def run_leaderboard(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per experiment, the three most accurate runs with their forest parameters."""
    runs = _runs(spark, data_dir).where(F.col("test_accuracy").isNotNull())
    order = [F.col("test_accuracy").desc(), F.col("started_at").desc(), F.col("run_id").asc()]
    return top_k(runs, ["experiment"], order, k, "position").select(
        "experiment", F.col("position").cast("int").alias("position"), "run_id", "test_accuracy", "trees",
        "max_depth", "min_split", "started_at")


def experiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: runs, sessions, finished runs, accuracy, evaluated and passed runs."""
    runs = h.attach_evaluations(
        _runs(spark, data_dir).select("run_id", "experiment", "parent_run_id", "run_status", "test_accuracy"),
        _evals(spark, data_dir), ["evaluation_status"])
    return runs.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct("parent_run_id").alias("sessions"),
        F.count_if(F.col("run_status") == "FINISHED").alias("finished_runs"),
        F.avg("test_accuracy").alias("mean_test_accuracy"),
        F.max("test_accuracy").alias("max_test_accuracy"),
        F.count_if(F.col("evaluations") > 0).alias("evaluated_runs"),
        F.count_if(F.col("evaluation_status") == "PASSED").alias("passed_runs"))


def unevaluated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished runs with no evaluation row at all."""
    finished = _runs(spark, data_dir).where(F.col("run_status") == "FINISHED")
    evaluated = _evals(spark, data_dir).select("run_id")
    return finished.join(evaluated, "run_id", "left_anti").select(
        "run_id", "experiment", "parent_run_id", "trial", "test_accuracy", "started_at")


def orphan_run_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluations, registrations and predictions naming a run missing from the run log.

    Each referencing table is first reduced to rows per run id (a partial
    aggregate), then anti-joined with the run ids.
    """
    known = _runs(spark, data_dir).select("run_id")
    parts = []
    for name in ("run_evaluations", "model_registrations", "test_predictions"):
        refs = read_source(spark, data_dir, name).groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(refs.join(known, "run_id", "left_anti")
                     .select(F.lit(name).alias("source_table"), "run_id", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def grid_parameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and (trees, depth, min split): tries, scored tries, mean/best accuracy, mean overfit gap."""
    runs = _runs(spark, data_dir)
    return runs.groupBy("experiment", "trees", "max_depth", "min_split").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("test_accuracy").alias("scored_runs"),
        F.avg("test_accuracy").alias("mean_test_accuracy"),
        F.max("test_accuracy").alias("max_test_accuracy"),
        F.avg(F.col("train_accuracy") - F.col("test_accuracy")).alias("mean_gap"))


def environment_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per environment label as stored: evaluations, passed, failed, missing status, pass percentage."""
    return _evals(spark, data_dir).groupBy("environment").agg(
        F.count(F.lit(1)).alias("evaluations"),
        F.count_if(F.col("evaluation_status") == "PASSED").alias("passed"),
        F.count_if(F.col("evaluation_status") == "FAILED").alias("failed"),
        F.count_if(F.col("evaluation_status").isNull()).alias("no_status"),
    ).withColumn("pass_pct", F.col("passed") * F.lit(100.0) / F.col("evaluations"))


def best_trial_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, the most accurate trial (earliest trial, then smallest run id, on ties)."""
    runs = _runs(spark, data_dir)
    order = [-F.col("test_accuracy"), F.col("trial"), F.col("run_id")]
    return best_per_group(runs, ["parent_run_id"], order, ["run_id", "trial", "experiment", "test_accuracy"],
                          when=F.col("test_accuracy").isNotNull(),
                          extra=[F.count(F.lit(1)).alias("trials")])


def training_activity_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and UTC Monday-week of start: runs, sessions, how they ended, best accuracy."""
    runs = _runs(spark, data_dir)
    return runs.groupBy("experiment", week_monday(utc_date("started_at")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct("parent_run_id").alias("sessions"),
        F.count_if(F.col("run_status") == "FINISHED").alias("finished_runs"),
        F.count_if(F.col("run_status") == "FAILED").alias("failed_runs"),
        F.count_if(F.col("run_status") == "RUNNING").alias("running_runs"),
        F.max("test_accuracy").alias("max_test_accuracy"))


def reevaluation_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run evaluated more than once: first and latest evaluation, accuracy change, status change.

    First is the earliest ``evaluated_at`` (lowest accuracy on ties), latest
    the greatest (highest accuracy on ties); both come from one hash
    aggregate per run.
    """
    evals = _evals(spark, data_dir)
    payload = F.struct("evaluated_at", "eval_accuracy", "evaluation_status")
    first = F.min_by(payload, F.struct("evaluated_at", "eval_accuracy"))
    latest = F.max_by(payload, F.struct("evaluated_at", "eval_accuracy"))
    per_run = evals.groupBy("run_id").agg(F.count(F.lit(1)).alias("evaluations"), first.alias("f"),
                                          latest.alias("l"))
    return per_run.where(F.col("evaluations") >= 2).select(
        "run_id", "evaluations",
        F.col("f.evaluated_at").alias("first_evaluated_at"), F.col("l.evaluated_at").alias("latest_evaluated_at"),
        F.col("f.eval_accuracy").alias("first_accuracy"), F.col("l.eval_accuracy").alias("latest_accuracy"),
        (F.col("l.eval_accuracy") - F.col("f.eval_accuracy")).alias("accuracy_change"),
        (~F.col("f.evaluation_status").eqNullSafe(F.col("l.evaluation_status"))).alias("status_changed"))


def run_metric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and UTC Monday-week: finished runs, their accuracy, and its change from the week before."""
    accuracy = F.col("test_accuracy")
    runs = _runs(spark, data_dir).where((F.col("run_status") == "FINISHED") & accuracy.isNotNull() & ~F.isnan(accuracy))
    weekly = runs.groupBy("experiment", week_monday(utc_date("started_at")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("runs"), F.avg(accuracy).alias("mean_accuracy"), F.max(accuracy).alias("best_accuracy"))
    weeks = Window.partitionBy("experiment").orderBy("week_start")
    follows = F.lag("week_start").over(weeks) == F.date_sub("week_start", 7)
    change = lambda c: F.when(follows, F.round(F.col(c) - F.lag(c).over(weeks), 9))
    return weekly.select("*", change("mean_accuracy").alias("mean_change"), change("best_accuracy").alias("best_change"))


def batch_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, how far its scores moved between consecutive scoring runs.

    ``max_gap`` is the greatest distance between the two runs' cumulative
    score distributions (the Kolmogorov-Smirnov statistic).
    """
    scores = read_source(spark, data_dir, "batch_scores").where(F.col("score").isNotNull() & ~F.isnan("score"))
    totals = scores.groupBy("scoring_id").agg(F.count(F.lit(1)).alias("scores"), F.avg("score").alias("mean_score"))
    in_order = Window.partitionBy("run_id").orderBy("scored_at", "scoring_id")
    before = lambda c: F.lag(c).over(in_order).alias(f"previous_{c}")
    pairs = read_source(spark, data_dir, "scoring_runs").join(totals, "scoring_id").select(
        "run_id", "scoring_id", before("scoring_id"), "scored_at", "scores", before("scores"), "mean_score",
        before("mean_score")).where(F.col("previous_scoring_id").isNotNull())
    # each run's scores count for its own comparison and for the one with the next run
    sides = pairs.select(F.col("scoring_id").alias("pair"), F.inline(F.array(
        F.struct(F.col("scoring_id"), F.lit(True).alias("later")),
        F.struct(F.col("previous_scoring_id").alias("scoring_id"), F.lit(False).alias("later")))))
    counts = scores.groupBy("scoring_id", "score").agg(F.count(F.lit(1)).alias("n")).join(sides, "scoring_id") \
        .groupBy("pair", "score").agg(F.sum(F.when(F.col("later"), F.col("n")).otherwise(0)).alias("now"),
                                      F.sum(F.when(F.col("later"), 0).otherwise(F.col("n"))).alias("then"))
    upto = running_sums(counts, ["pair"], "score", {"now_upto": "now", "then_upto": "then"})
    gap = F.abs(F.col("now_upto") / F.col("scores") - F.col("then_upto") / F.col("previous_scores"))
    gaps = upto.join(pairs.select(F.col("scoring_id").alias("pair"), "scores", "previous_scores"), "pair") \
        .groupBy("pair").agg(F.max(gap).alias("max_gap"))
    return pairs.join(gaps.withColumnRenamed("pair", "scoring_id"), "scoring_id").select(*pairs.columns, "max_gap")
