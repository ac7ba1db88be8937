"""Streaming jobs: drained results equal the batch statements, and restarts resume exactly."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from recordflow.plans.customer_etl import final_rows
from recordflow.plans.customer_queries import REPORT_AS_OF, customer_records
from recordflow.sources.schemas import CUSTOMER_RECORDS
from recordflow.streaming import jobs
from tests.oracle import canonical

QUERIES = ["streaming_customer_etl", "streaming_quality_monitor", "streaming_gate_failures",
           "streaming_registry_stages"]


def test_restart_resumes_without_loss_or_repeats(spark, sf001):
    """Land the records in two halves; stop after the first, restart on the same checkpoint."""
    landing = tempfile.mkdtemp(prefix="landing-")
    checkpoint = tempfile.mkdtemp(prefix="ckpt-")
    records = customer_records(spark, sf001)
    cutoff = F.timestamp_micros(F.lit(1_775_000_000_000_000))
    records.where(F.col("ingested_at") < cutoff).write.parquet(os.path.join(landing, "part1"))
    spark.sql("CREATE NAMESPACE IF NOT EXISTS stream_restart")
    final_t, monitor_t = "stream_restart.final_data", "stream_restart.hourly"
    src = os.path.join(landing, "*")
    jobs.stream_customer_etl(spark, src, final_t, os.path.join(checkpoint, "etl"), as_of=REPORT_AS_OF)
    jobs.stream_quality_monitor(spark, src, monitor_t, os.path.join(checkpoint, "mon"))
    first = spark.table(final_t).count()
    records.where(F.col("ingested_at") >= cutoff).write.parquet(os.path.join(landing, "part2"))
    jobs.stream_customer_etl(spark, src, final_t, os.path.join(checkpoint, "etl"), as_of=REPORT_AS_OF)
    jobs.stream_quality_monitor(spark, src, monitor_t, os.path.join(checkpoint, "mon"))
    # a third run with nothing new changes nothing
    jobs.stream_customer_etl(spark, src, final_t, os.path.join(checkpoint, "etl"), as_of=REPORT_AS_OF)
    assert first > 0
    assert canonical(spark.table(final_t).collect()) == canonical(final_rows(records, as_of=REPORT_AS_OF).collect())
    totals = jobs.hourly_quality(spark, monitor_t).agg(F.sum("rows")).first()[0]
    assert totals == records.count()


def test_replayed_batch_is_not_double_counted(spark):
    """Writing the same batch id twice leaves one copy of its rows."""
    spark.sql("CREATE NAMESPACE IF NOT EXISTS stream_replay")
    table = "stream_replay.alerts"
    df = spark.createDataFrame([("r1", 0.5)], "run_id string, eval_accuracy double")
    jobs._write_batch_partition(df, table, "one", 7)
    jobs._write_batch_partition(df, table, "one", 7)
    jobs._write_batch_partition(df, table, "one", 8)
    assert spark.table(table).count() == 2
    jobs._write_batch_partition(df, table, "another", 7)
    assert spark.table(table).count() == 3


def test_two_streams_share_an_alert_table_and_a_registry(spark, sf001):
    """Each stream numbers its batches from 0; neither replaces what the other wrote."""
    from recordflow.operators import history as h
    from recordflow.sources.tables import read_source
    landing = tempfile.mkdtemp(prefix="landing-two-")
    spark.sql("CREATE NAMESPACE IF NOT EXISTS stream_two")
    evals, regs = read_source(spark, sf001, "run_evaluations"), read_source(spark, sf001, "model_registrations")
    for half in (0, 1):
        evals.where(F.pmod(F.hash("run_id"), F.lit(2)) == half).write.parquet(os.path.join(landing, f"evals{half}/a"))
        regs.where(F.col("seq") % 2 == half).write.parquet(os.path.join(landing, f"regs{half}/a"))
        jobs.stream_gate_failures(spark, os.path.join(landing, f"evals{half}/*"), "stream_two.alerts", os.path.join(landing, f"c{half}"))
        jobs.stream_registry_stages(spark, os.path.join(landing, f"regs{half}/*"), "stream_two.log", "stream_two.stages",
                                    os.path.join(landing, f"d{half}"))
    assert canonical(jobs.alerts(spark, "stream_two.alerts").collect()) == canonical(jobs.gate_alerts(evals).collect())
    want = h.version_stages(h.model_versions(regs)).select("model_name", "version", "environment", "target_stage", "current_stage")
    assert canonical(spark.table("stream_two.stages").collect()) == canonical(want.collect())


def test_a_late_registration_rewrites_only_its_own_range(spark):
    """A first version that arrives last shifts later ones, whose files stay as they were."""
    from recordflow.sources.schemas import MODEL_REGISTRATIONS
    landing, checkpoint = tempfile.mkdtemp(prefix="landing-late-"), tempfile.mkdtemp(prefix="ckpt-late-")
    spark.sql("CREATE NAMESPACE IF NOT EXISTS stream_late")
    row = lambda seq, environment: (seq, "m", f"r{seq}", environment, 0.9, None, None, None)
    places = "stream_late.stages_places"
    later = lambda: {f for f in spark.table(places).inputFiles() if "seq_range=0" not in f}

    def arrive(name, *rows):
        spark.createDataFrame(rows, MODEL_REGISTRATIONS).write.parquet(os.path.join(landing, name))
        jobs.stream_registry_stages(spark, os.path.join(landing, "*"), "stream_late.log", "stream_late.stages", checkpoint)
        return sorted(tuple(r)[1:] for r in spark.table("stream_late.stages").collect())

    assert arrive("a", row(10_001, "prod"), row(25_000, "prod"), row(25_001, "dev")) == [
        (1, "prod", "Production", "Archived"), (2, "prod", "Production", "Production"), (3, "dev", "Staging", "Staging")]
    before = later()
    assert arrive("b", row(7, "dev")) == [(1, "dev", "Staging", "Archived"), (2, "prod", "Production", "Archived"),
                                          (3, "prod", "Production", "Production"), (4, "dev", "Staging", "Staging")]
    assert later() == before and before


def test_registry_stream_out_of_order_and_restarted(spark, sf001):
    """Registrations land in two batches, later seqs first; the final stages equal the batch view."""
    from recordflow.operators import history as h
    from recordflow.sources.tables import read_source
    landing = tempfile.mkdtemp(prefix="landing-reg-")
    checkpoint = tempfile.mkdtemp(prefix="ckpt-reg-")
    regs = read_source(spark, sf001, "model_registrations")
    regs.where(F.col("seq") % 2 == 1).write.parquet(os.path.join(landing, "late_seqs"))
    spark.sql("CREATE NAMESPACE IF NOT EXISTS stream_reg")
    src = os.path.join(landing, "*")
    jobs.stream_registry_stages(spark, src, "stream_reg.log", "stream_reg.stages", checkpoint)
    regs.where(F.col("seq") % 2 == 0).write.parquet(os.path.join(landing, "early_seqs"))
    jobs.stream_registry_stages(spark, src, "stream_reg.log", "stream_reg.stages", checkpoint)
    want = h.version_stages(h.model_versions(regs)).select(
        "model_name", "version", "environment", "target_stage", "current_stage")
    assert canonical(spark.table("stream_reg.stages").collect()) == canonical(want.collect())
    assert spark.table("stream_reg.log").count() == regs.count()


def test_gate_alerts_exactly_once_across_restarts(spark, sf001):
    from recordflow.sources.tables import read_source
    landing = tempfile.mkdtemp(prefix="landing-eval-")
    checkpoint = tempfile.mkdtemp(prefix="ckpt-eval-")
    evals = read_source(spark, sf001, "run_evaluations")
    cut = F.timestamp_micros(F.lit(1_775_000_000_000_000))
    evals.where(F.col("evaluated_at") < cut).write.parquet(os.path.join(landing, "a"))
    spark.sql("CREATE NAMESPACE IF NOT EXISTS stream_gate")
    src = os.path.join(landing, "*")
    jobs.stream_gate_failures(spark, src, "stream_gate.alerts", checkpoint)
    evals.where(F.col("evaluated_at") >= cut).write.parquet(os.path.join(landing, "b"))
    jobs.stream_gate_failures(spark, src, "stream_gate.alerts", checkpoint)
    jobs.stream_gate_failures(spark, src, "stream_gate.alerts", checkpoint)
    want = jobs.gate_alerts(evals)
    assert canonical(jobs.alerts(spark, "stream_gate.alerts").collect()) == canonical(want.collect())


def test_monitor_skips_a_replayed_batch(spark, sf0001):
    """A batch id already folded into the monitor (as after a lost commit) is not counted again."""
    from recordflow.plans.streaming_queries import _source
    spark.sql("CREATE NAMESPACE IF NOT EXISTS stream_mon")
    table = "stream_mon.hourly"
    src = _source(sf0001, "customer_records")
    checkpoint = tempfile.mkdtemp(prefix="ckpt-mon-")
    jobs.stream_quality_monitor(spark, src, table, checkpoint)
    first = jobs.hourly_quality(spark, table).orderBy("window_start").collect()
    for lost in ("0", ".0.crc"):  # the batch was folded in, but its commit got lost
        os.unlink(os.path.join(checkpoint, "commits", lost))
    jobs.stream_quality_monitor(spark, src, table, checkpoint)
    assert jobs.hourly_quality(spark, table).orderBy("window_start").collect() == first
    jobs.stream_quality_monitor(spark, src, table, tempfile.mkdtemp(prefix="ckpt-mon-"))  # another stream's batch 0
    both = jobs.hourly_quality(spark, table).orderBy("window_start").collect()
    assert [r["rows"] for r in both] == [2 * r["rows"] for r in first]
    total = sum(r["rows"] for r in first)
    assert total == customer_records(spark, sf0001).count()
