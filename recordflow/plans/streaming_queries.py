"""Named queries that run the streaming jobs over the landed files until drained.

Each run uses a fresh namespace and checkpoint folder; the result is the
sink's content once the stream has consumed every available file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.functions.timeparts import AsOf
from recordflow.plans.customer_queries import MERGE_PARTS, REPORT_AS_OF
from recordflow.session import new_namespace, new_work_folder
from recordflow.sources.tables import KEY_PART, ensure_namespace
from recordflow.streaming import jobs


def _source(data_dir: str, table: str) -> str:
    # A glob naming the table's file: the file source accepts a file only
    # through a pattern (a plain path must be a landing directory).
    return f"{data_dir.rstrip('/')}/{{{table}.parquet}}"


def _namespace(spark: SparkSession) -> str:
    namespace = new_namespace()
    ensure_namespace(spark, namespace)
    return namespace


def streaming_customer_etl(spark: SparkSession, data_dir: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """The customer ETL as a stream; the final table once drained."""
    table = f"{_namespace(spark)}.final_data"
    jobs.stream_customer_etl(spark, _source(data_dir, "customer_records"), table,
                             new_work_folder(spark, "customer-etl-stream"), as_of=as_of, key_parts=MERGE_PARTS)
    return spark.table(table).drop(KEY_PART)


def streaming_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly arrival counts by score and missing key, once the stream is drained."""
    table = f"{_namespace(spark)}.hourly_quality"
    jobs.stream_quality_monitor(spark, _source(data_dir, "customer_records"), table,
                                new_work_folder(spark, "quality-monitor-stream"))
    return jobs.hourly_quality(spark, table)


def streaming_gate_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for evaluations that did not pass the gate, once the stream is drained."""
    table = f"{_namespace(spark)}.gate_alerts"
    jobs.stream_gate_failures(spark, _source(data_dir, "run_evaluations"), table,
                              new_work_folder(spark, "gate-alert-stream"))
    return jobs.alerts(spark, table)


def streaming_registry_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stage per model version, maintained from the registration stream."""
    namespace = _namespace(spark)
    stages = f"{namespace}.version_stages"
    jobs.stream_registry_stages(spark, _source(data_dir, "model_registrations"), f"{namespace}.registry_log",
                                stages, new_work_folder(spark, "registry-stream"))
    return spark.table(stages)
