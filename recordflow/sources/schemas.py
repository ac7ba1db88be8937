"""Declared schemas of the tables this library reads and writes."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw customer extracts as landed: eight columns, nothing parsed.
CUSTOMER_RECORDS = _schema(
    ("customer_id", StringType()),
    ("customer_name", StringType()),
    ("email", StringType()),
    ("phone", StringType()),
    ("amount", DoubleType()),
    ("created_at", StringType()),
    ("batch_id", StringType()),
    ("ingested_at", TimestampType()),
)

# One row per training trial.
TRAINING_RUNS = _schema(
    ("run_id", StringType()),
    ("experiment", StringType()),
    ("parent_run_id", StringType()),
    ("trial", IntegerType()),
    ("run_status", StringType()),
    ("started_at", TimestampType()),
    ("trees", IntegerType()),
    ("max_depth", IntegerType()),
    ("min_split", IntegerType()),
    ("train_accuracy", DoubleType()),
    ("test_accuracy", DoubleType()),
    ("precision", DoubleType()),
    ("recall", DoubleType()),
    ("f1_score", DoubleType()),
    ("feature_names", ArrayType(StringType())),
    ("importances", ArrayType(DoubleType())),
    ("model_path", StringType()),
)

# Evaluation log of chosen runs; a run may be evaluated more than once.
RUN_EVALUATIONS = _schema(
    ("run_id", StringType()),
    ("evaluated_at", TimestampType()),
    ("eval_accuracy", DoubleType()),
    ("eval_precision", DoubleType()),
    ("eval_recall", DoubleType()),
    ("eval_f1_score", DoubleType()),
    ("eval_auc", DoubleType()),
    ("evaluation_status", StringType()),
    ("environment", StringType()),
)

# Append-only registry log, one row per registered model version.
MODEL_REGISTRATIONS = _schema(
    ("seq", LongType()),
    ("model_name", StringType()),
    ("run_id", StringType()),
    ("environment", StringType()),
    ("accuracy", DoubleType()),
    ("source", StringType()),
    ("description", StringType()),
    ("registered_at", TimestampType()),
)

# Scored hold-out rows of evaluated runs.
TEST_PREDICTIONS = _schema(
    ("run_id", StringType()),
    ("customer_id", StringType()),
    ("label", IntegerType()),
    ("score", DoubleType()),
    ("prediction", IntegerType()),
)

# Log of batch scoring runs, and the customers each of them scored.
SCORING_RUNS = _schema(
    ("scoring_id", LongType()),
    ("run_id", StringType()),
    ("scored_at", TimestampType()),
)
BATCH_SCORES = _schema(
    ("scoring_id", LongType()),
    ("customer_id", StringType()),
    ("score", DoubleType()),
    ("prediction", IntegerType()),
)

SOURCE_SCHEMAS = {
    "customer_records": CUSTOMER_RECORDS,
    "training_runs": TRAINING_RUNS,
    "run_evaluations": RUN_EVALUATIONS,
    "model_registrations": MODEL_REGISTRATIONS,
    "test_predictions": TEST_PREDICTIONS,
    "scoring_runs": SCORING_RUNS,
    "batch_scores": BATCH_SCORES,
}

# Columns added by the ETL stages, in order.
EXTRACT_COLUMNS = [("extraction_timestamp", TimestampType()), ("source_system", StringType()),
                   ("environment", StringType())]
TRANSFORM_COLUMNS = [("transformation_timestamp", TimestampType()), ("data_quality_score", DoubleType())]
LOAD_COLUMNS = [("load_timestamp", TimestampType()), ("load_date", StringType()),
                ("is_active", BooleanType())]

RAW_DATA = _schema(*[(f.name, f.dataType) for f in CUSTOMER_RECORDS.fields], *EXTRACT_COLUMNS)
TRANSFORMED_DATA = _schema(*[(f.name, f.dataType) for f in RAW_DATA.fields], *TRANSFORM_COLUMNS)
FINAL_DATA = _schema(*[(f.name, f.dataType) for f in TRANSFORMED_DATA.fields], *LOAD_COLUMNS)

# The model feature table (all rows, before the split column is added).
ML_FEATURES = _schema(
    ("customer_id", StringType()),
    ("customer_name_length", IntegerType()),
    ("has_email", IntegerType()),
    ("has_phone", IntegerType()),
    ("customer_id_hash", IntegerType()),
    ("data_quality_score", DoubleType()),
    ("target", IntegerType()),
    ("random_value", DoubleType()),
)
