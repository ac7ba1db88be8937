"""Streaming jobs over landed Parquet files."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow.functions.cleaning import raw_customer_score
from recordflow.functions.timeparts import AsOf, utc_hour_start
from recordflow.operators import history as h
from recordflow.plans.customer_etl import KEY
from recordflow.plans.customer_merge import merge_increment
from recordflow.sources.schemas import (CUSTOMER_RECORDS, FINAL_DATA, MODEL_REGISTRATIONS,
                                        RUN_EVALUATIONS)
from recordflow.sources.tables import (overwrite_partitions, overwrite_through_staging, recover_staged, replace_table,
                                       write_keyed)

BATCH = "stream_batch"

#: The stream a batch belongs to, by its checkpoint: every stream numbers its own batches from 0.
STREAM = "stream_checkpoint"

#: What the quality monitor counts per hour.
COUNTS = ("rows", "null_key_rows", "score_0_rows", "score_half_rows", "score_1_rows")


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_to_completion(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                      available_now: bool = True, sinks: tuple[str, ...] = ()):
    """Run ``handler`` on every micro-batch; with ``available_now`` stop once all input is consumed.

    Micro-batches run in a session of their own, so the caller's cached
    listing of each sink table is refreshed afterwards.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        session = stream.sparkSession
        for table in sinks:
            if session.catalog.tableExists(table):
                session.catalog.refreshTable(table)
    return query


def stream_id(checkpoint: str) -> str:
    """A short name for the stream with this checkpoint."""
    return hashlib.md5(checkpoint.encode()).hexdigest()


def _write_batch_partition(df: DataFrame, table: str, checkpoint: str, batch_id: int, *by: str) -> None:
    """Replace this stream's partitions of ``table`` for the batch (create the table on first use)."""
    spark = df.sparkSession
    rows = df.withColumns({STREAM: F.lit(stream_id(checkpoint)), BATCH: F.lit(batch_id).cast("long")})
    if spark.catalog.tableExists(table):
        spark.catalog.refreshTable(table)
    if not spark.catalog.tableExists(table):
        spark.createDataFrame([], rows.schema).write.format("parquet").partitionBy(*by, STREAM, BATCH).saveAsTable(table)
    overwrite_partitions(rows, table)


# -- customer ETL ---------------------------------------------------------------------------

def stream_customer_etl(spark: SparkSession, source: str, final_table: str, checkpoint: str,
                        as_of: AsOf = None, max_files: int | None = None, available_now: bool = True,
                        key_parts: int | None = None):
    """Keep one current cleaned and scored row per customer in ``final_table``.

    Each micro-batch is cleaned, scored and de-duplicated, then merged into
    the table by key under the ETL's survivor order; arrival order and
    repeated rows do not change the result, and no row is dropped for being
    late. With ``key_parts`` a new table is partitioned by key, so that a
    micro-batch rewrites only the partitions whose customers it changes.
    """
    if not spark.catalog.tableExists(final_table):
        empty = spark.createDataFrame([], FINAL_DATA)
        write_keyed(empty, final_table, KEY, key_parts) if key_parts else replace_table(empty, final_table)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_increment(batch.sparkSession, final_table, batch, as_of=as_of)

    return run_to_completion(read_stream(spark, source, CUSTOMER_RECORDS, max_files), upsert, checkpoint,
                             available_now, (final_table,))


# -- hourly quality monitor ----------------------------------------------------------------

def stream_quality_monitor(spark: SparkSession, source: str, table: str, checkpoint: str,
                           max_files: int | None = None, available_now: bool = True):
    """Count arriving records per UTC arrival hour, by row score and missing key.

    ``table`` holds one row per hour. Each micro-batch's counts are added to
    it and the table is rewritten through a staging copy, together with the
    id of the last batch folded in; a replayed batch (id not above that one)
    is skipped, so every row is counted exactly once. No window state is
    held, so arbitrarily late rows are still counted, and the table grows
    with the number of hours, not with the number of batches.
    """
    def count_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        score = raw_customer_score()
        counts = batch.groupBy(utc_hour_start("ingested_at").alias("window_start")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("customer_id").isNull()).alias("null_key_rows"),
            F.count_if(score == 0.0).alias("score_0_rows"),
            F.count_if(score == 0.5).alias("score_half_rows"),
            F.count_if(score == 1.0).alias("score_1_rows"),
        ).withColumn(BATCH, F.lit(batch_id).cast("long")).withColumn(STREAM, F.lit(checkpoint))
        if not session.catalog.tableExists(table):
            replace_table(counts, table)
            return
        recover_staged(session, table)
        session.catalog.refreshTable(table)
        current = session.table(table)
        last = current.where(F.col(STREAM) == checkpoint).agg(F.max(BATCH)).first()[0]
        if last is not None and last >= batch_id:
            return
        folded = current.unionByName(counts).groupBy("window_start", STREAM).agg(
            *[F.sum(c).cast("long").alias(c) for c in COUNTS], F.max(BATCH).alias(BATCH)).select(*current.columns)
        overwrite_through_staging(folded, table)

    return run_to_completion(read_stream(spark, source, CUSTOMER_RECORDS, max_files), count_batch, checkpoint,
                             available_now, (table,))


def hourly_quality(spark: SparkSession, table: str) -> DataFrame:
    """Current hourly counts of the monitor over all its streams."""
    return spark.table(table).groupBy("window_start").agg(*[F.sum(c).cast("long").alias(c) for c in COUNTS])


# -- accuracy-gate alerts ------------------------------------------------------------------

def gate_alerts(evaluations: DataFrame, minimum: float = 0.75) -> DataFrame:
    """Evaluations that did not pass: missing status, accuracy below the gate, or another status."""
    status, acc = F.col("evaluation_status"), F.col("eval_accuracy")
    reason = (F.when(status.isNull(), F.lit("status_missing"))
              .when(acc < F.lit(minimum), F.lit("failed_gate"))
              .when(status != F.lit("PASSED"), F.lit("status_not_passed")))
    return evaluations.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "run_id", "evaluated_at", "eval_accuracy", "evaluation_status", "environment", "reason")


def stream_gate_failures(spark: SparkSession, source: str, table: str, checkpoint: str, minimum: float = 0.75,
                         max_files: int | None = None, available_now: bool = True):
    """Append one alert per failing evaluation as evaluations arrive (exactly once per input row)."""
    def alert(batch: DataFrame, batch_id: int) -> None:
        _write_batch_partition(gate_alerts(batch, minimum), table, checkpoint, batch_id)

    return run_to_completion(read_stream(spark, source, RUN_EVALUATIONS, max_files), alert, checkpoint,
                             available_now, (table,))


def alerts(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).drop(STREAM, BATCH)


# -- registry stages -----------------------------------------------------------------------

#: Registrations are kept in partitions of so many ``seq`` numbers.
SEQ_RANGE, SEQS = "seq_range", 10_000

_STAGES = """
CREATE OR REPLACE VIEW {stages} AS
WITH ranges AS (
  SELECT model_name, seq_range, sum(sum(versions)) OVER (PARTITION BY model_name ORDER BY seq_range) - sum(versions) AS lower
  FROM {counts} GROUP BY model_name, seq_range
), newest AS (
  SELECT model_name, target_stage, max(newest) AS newest FROM {counts} GROUP BY model_name, target_stage
)
SELECT model_name, CAST(lower + place AS INT) AS version, environment, target_stage,
       CASE WHEN seq < newest THEN 'Archived' ELSE target_stage END AS current_stage
FROM {places} JOIN ranges USING (model_name, seq_range) JOIN newest USING (model_name, target_stage)
"""


def _refresh_ranges(df: DataFrame, table: str) -> None:
    """Replace the ranges of ``table`` that ``df`` has rows for."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        spark.createDataFrame([], df.schema).write.format("parquet").partitionBy(SEQ_RANGE).saveAsTable(table)
    overwrite_partitions(df, table)
    spark.catalog.refreshTable(table)


def stream_registry_stages(spark: SparkSession, source: str, log_table: str, stages_table: str, checkpoint: str,
                           max_files: int | None = None, available_now: bool = True):
    """Keep the current stage of every model version as registrations arrive, in any seq order.

    The registry log is partitioned by ranges of ``seq``, then by stream and
    batch, so a replay replaces its own rows. A batch only touches the ranges
    of its registrations: their versions are numbered anew within the range,
    and the range's version counts and latest registrations per stage are
    stored beside them. ``stages_table`` is a view that adds the counts of
    lower ranges, so an early ``seq`` that arrives late shifts all later
    versions without rewriting them.
    """
    places, counts = f"{stages_table}_places", f"{stages_table}_ranges"

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = batch.withColumn(SEQ_RANGE, F.coalesce(F.floor(F.col("seq") / SEQS), F.lit(-1)).cast("long"))
        _write_batch_partition(rows, log_table, checkpoint, batch_id, SEQ_RANGE)
        session.catalog.refreshTable(log_table)
        touched = [r[0] for r in rows.select(SEQ_RANGE).distinct().collect()]
        log = session.table(log_table).where(F.col(SEQ_RANGE).isin(touched))
        place = F.row_number().over(Window.partitionBy("model_name", SEQ_RANGE).orderBy("seq"))
        _refresh_ranges(log.select("model_name", "seq", place.alias("place"), "environment",
                                   h.target_stage("environment").alias("target_stage"), SEQ_RANGE), places)
        numbered = session.table(places).where(F.col(SEQ_RANGE).isin(touched))
        _refresh_ranges(numbered.groupBy("model_name", "target_stage", SEQ_RANGE).agg(
            F.count("*").alias("versions"), F.max("seq").alias("newest")), counts)
        session.sql(_STAGES.format(stages=stages_table, places=places, counts=counts))

    return run_to_completion(read_stream(spark, source, MODEL_REGISTRATIONS, max_files), apply, checkpoint,
                             available_now, (log_table, places, counts))
