"""Run-history and model-registry questions as set-based queries over log tables.

The run log (``training_runs``), the evaluation log (``run_evaluations``) and
the append-only registry log (``model_registrations``) answer what a
tracking or registry service would, for every experiment and model at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.operators.ranking import best_per_group, sequence_numbers, top_k

EVAL_COLUMNS = ["evaluated_at", "eval_accuracy", "eval_precision", "eval_recall", "eval_f1_score",
                "eval_auc", "evaluation_status", "environment"]


def latest_evaluations(evaluations: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per run: the number of evaluation rows and the latest one (its ``columns``, all by default).

    Latest is the greatest ``evaluated_at``, then the greatest
    ``eval_accuracy``; the remaining fields only make the pick deterministic.
    A later evaluation replaces an earlier one entirely, NULL status included.
    One hash aggregate (``max_by``), so a run with many evaluations is
    pre-combined on every task; naming only the needed ``columns`` keeps the
    scan narrow.
    """
    columns = list(columns or EVAL_COLUMNS)
    order = F.struct(
        F.col("evaluated_at"), F.col("eval_accuracy"), F.col("eval_auc"), F.col("evaluation_status"),
        F.col("environment"), F.col("eval_precision"), F.col("eval_f1_score"))
    latest = F.max_by(F.struct(*[F.col(c) for c in columns]), order)
    return evaluations.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("evaluations"), latest.alias("__latest")
    ).select("run_id", "evaluations", *[F.col(f"__latest.{c}").alias(c) for c in columns])


def attach_evaluations(runs: DataFrame, evaluations: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each run with its latest evaluation (NULLs when never evaluated) and evaluation count."""
    return runs.join(latest_evaluations(evaluations, columns), "run_id", "left") \
        .withColumn("evaluations", F.coalesce("evaluations", F.lit(0)).cast("long"))


def run_order() -> list[Column]:
    """Best-run order as ascending keys: accuracy high, start late, run id small."""
    return [-F.col("test_accuracy"), -F.unix_micros("started_at"), F.col("run_id")]


def best_runs(runs: DataFrame, keep: list[str], by: str = "experiment") -> DataFrame:
    """Per experiment, the run with the highest test accuracy (latest start, then smallest id, on ties)."""
    return best_per_group(runs, [by], run_order(), keep, when=F.col("test_accuracy").isNotNull())


def passed_runs(runs: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Runs whose LATEST evaluation has status exactly ``PASSED``, with that evaluation's accuracy."""
    latest = latest_evaluations(evaluations, ["evaluation_status", "eval_accuracy"]) \
        .where(F.col("evaluation_status") == "PASSED") \
        .select("run_id", "eval_accuracy")
    return runs.join(latest, "run_id", "inner")


def target_stage(environment: Column | str) -> Column:
    """``Production`` for exactly ``prod``, otherwise ``Staging``."""
    env = F.col(environment) if isinstance(environment, str) else environment
    return F.when(env == F.lit("prod"), F.lit("Production")).otherwise(F.lit("Staging"))


def model_versions(registrations: DataFrame) -> DataFrame:
    """Version numbers 1, 2, 3 ... per model name (as stored) in ascending ``seq``."""
    return sequence_numbers(registrations, ["model_name"], "seq", "version")


def version_stages(versions: DataFrame, order: str = "seq") -> DataFrame:
    """Target and current stage of every version.

    A registration moves its version to its target stage and archives earlier
    holders of that stage, so a version is ``Archived`` exactly when a later
    registration (greater ``order``, which is what numbers versions) of the
    model has the same target stage. The latest registration per (model,
    stage) is a tiny aggregate joined back, instead of a window over a whole
    model, and the version numbering is not needed a second time.
    """
    staged = versions.withColumn("target_stage", target_stage("environment"))
    newest = staged.groupBy("model_name", "target_stage").agg(F.max(order).alias("__newest"))
    return staged.join(newest, ["model_name", "target_stage"], "left").withColumn(
        "current_stage",
        F.when(F.col(order) < F.col("__newest"), F.lit("Archived")).otherwise(F.col("target_stage")),
    ).drop("__newest")


def champion_aliases(versions: DataFrame) -> DataFrame:
    """``<environment>_champion`` points at the newest version registered from that environment."""
    newest = F.max_by(F.struct("version", "run_id", "accuracy"), F.col("version"))
    return versions.groupBy("model_name", "environment").agg(newest.alias("__v")).select(
        "model_name", F.concat(F.col("environment"), F.lit("_champion")).alias("alias"),
        F.col("__v.version").alias("version"), F.col("__v.run_id").alias("run_id"),
        F.col("__v.accuracy").alias("accuracy"))


def registry_summary(versions: DataFrame) -> DataFrame:
    """Per model: version count and the latest version's number, stage, accuracy, run and time."""
    latest = F.max_by(F.struct("version", "environment", "accuracy", "run_id", "registered_at"), F.col("version"))
    return versions.groupBy("model_name").agg(F.count(F.lit(1)).alias("version_count"), latest.alias("__v")) \
        .select("model_name", "version_count", F.col("__v.version").alias("latest_version"),
                target_stage(F.col("__v.environment")).alias("latest_stage"),
                F.col("__v.accuracy").alias("latest_accuracy"), F.col("__v.run_id").alias("latest_run_id"),
                F.col("__v.registered_at").alias("latest_registered_at"))


def recent_versions(stages: DataFrame, k: int = 5) -> DataFrame:
    """Per model, its ``k`` highest versions numbered by recency 1..k."""
    return top_k(stages, ["model_name"], [F.col("version").desc()], k, "recency") \
        .withColumn("recency", F.col("recency").cast("int"))
