"""Table writers, compaction, statistics, quarantine and the incremental merge laws."""

from __future__ import annotations

import os
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from recordflow.operators.dedup import customer_survivor_order
from recordflow.operators.kept_figures import refresh_figures, score_distribution, table_checks
from recordflow.operators.profiling import value_distribution
from recordflow.operators.quality import validation_checks
from recordflow.plans import customer_queries as cq
from recordflow.plans.customer_etl import final_rows
from recordflow.plans.customer_merge import merge_increment
from recordflow.sources.tables import (analyze_table, compact_table, ensure_namespace, file_count,
                                       overwrite_rows, replace_table, staging_name, write_keyed)
from tests.oracle import canonical

AUDIT = ["extraction_timestamp", "transformation_timestamp", "load_timestamp", "load_date"]


def test_compaction_keeps_rows_and_lowers_file_count(spark, sf001):
    ensure_namespace(spark, "tables_ns")
    records = cq.customer_records(spark, sf001)
    replace_table(records.repartition(24), "tables_ns.many_files")
    before = file_count(spark, "tables_ns.many_files")
    compact_table(spark, "tables_ns.many_files")
    after = file_count(spark, "tables_ns.many_files")
    assert after < before
    assert canonical(spark.table("tables_ns.many_files").collect()) == canonical(records.collect())
    compact_table(spark, "tables_ns.many_files")
    assert file_count(spark, "tables_ns.many_files") <= after


def test_overwrite_rows_rejects_a_different_schema(spark):
    ensure_namespace(spark, "tables_ns")
    replace_table(spark.createDataFrame([(1, "a")], "k int, v string"), "tables_ns.fixed")
    overwrite_rows(spark.createDataFrame([(2, "b")], "k int, v string"), "tables_ns.fixed")
    assert spark.table("tables_ns.fixed").collect()[0]["k"] == 2
    with pytest.raises(ValueError):
        overwrite_rows(spark.createDataFrame([(3, 4.0)], "k int, v double"), "tables_ns.fixed")


def test_statistics_are_stored(spark, sf001):
    stats = cq.table_statistics(spark, sf001, namespace="stats_ns").first()
    assert stats["row_count"] == cq.customer_records(spark, sf001).count() and stats["size_in_bytes"] > 0
    described = spark.sql("DESCRIBE TABLE EXTENDED stats_ns.raw_customer_data").where("col_name = 'Statistics'")
    assert described.count() == 1


def test_quarantine_and_accepted_rows_partition_the_input(spark, odd_dir):
    quarantined = cq.quarantine_null_keys(spark, odd_dir, namespace="quarantine_ns")
    accepted = spark.table("quarantine_ns.raw_customer_data")
    records = cq.customer_records(spark, odd_dir)
    assert accepted.where(F.col("customer_id").isNull()).count() == 0
    both = accepted.unionByName(quarantined.drop("reason"))
    assert canonical(both.collect()) == canonical(records.collect())


def test_ingest_round_trip_is_exact(spark, odd_dir):
    landed = cq.ingest_raw_customers(spark, odd_dir, namespace="ingest_ns").collect()
    assert canonical(landed) == canonical(cq.customer_records(spark, odd_dir).collect())
    rerun = cq.ingest_raw_customers(spark, odd_dir, namespace="ingest_ns")
    assert rerun.count() == len(landed)


def _data_columns(df):
    return df.drop(*AUDIT)


def test_merge_in_slices_equals_full_run_and_replay_is_noop(spark, odd_dir):
    records = cq.customer_records(spark, odd_dir)
    ensure_namespace(spark, "merge_ns")
    table = "merge_ns.final_data"
    cuts = ["2026-02-01", "2026-03-15", "2026-05-01"]
    bounds = [None, *cuts, None]
    first = records.where(F.col("ingested_at") < F.lit(cuts[0]).cast("timestamp"))
    replace_table(final_rows(first, as_of="2026-08-01"), table)
    for lo, hi in zip(bounds[1:-1], bounds[2:]):
        part = records.where(F.col("ingested_at") >= F.lit(lo).cast("timestamp"))
        if hi:
            part = part.where(F.col("ingested_at") < F.lit(hi).cast("timestamp"))
        merge_increment(spark, table, part, as_of="2026-08-02")
    full = final_rows(records, as_of="2026-08-01")
    assert canonical(_data_columns(spark.table(table)).collect()) == canonical(_data_columns(full).collect())
    before = canonical(spark.table(table).collect())
    files = sorted(spark.table(table).inputFiles())
    rewritten = merge_increment(spark, table, records.where(F.col("ingested_at") >= F.lit(cuts[-1]).cast("timestamp")),
                                as_of="2026-08-03")
    assert rewritten is False and sorted(spark.table(table).inputFiles()) == files
    assert canonical(spark.table(table).collect()) == before
    assert customer_survivor_order()  # the order the merge and the batch job share


def test_merge_into_a_keyed_table_rewrites_only_touched_partitions(spark, odd_dir):
    records = cq.customer_records(spark, odd_dir)
    ensure_namespace(spark, "keyed_ns")
    table, cut = "keyed_ns.final_data", F.lit("2026-05-01").cast("timestamp")
    write_keyed(final_rows(records.where(F.col("ingested_at") < cut), as_of="2026-08-01"), table, "customer_id", 16)
    later = records.where(F.col("ingested_at") >= cut)
    files = lambda: set(spark.table(table).inputFiles())
    size = lambda names: sum(os.path.getsize(urlparse(n).path) for n in names)
    before = files()
    whole = size(before)
    one = later.where(F.col("customer_id") == later.agg(F.max("customer_id")).first()[0])
    assert merge_increment(spark, table, one, as_of="2026-08-02")
    written = files() - before
    assert written and size(written) < whole / 8
    assert merge_increment(spark, table, later, as_of="2026-08-02")
    full = final_rows(records, as_of="2026-08-01")
    merged = lambda: canonical(_data_columns(spark.table(table).drop("key_part")).collect())
    assert merged() == canonical(_data_columns(full).collect())
    # the figures kept beside the table equal a count of the whole table
    assert table_checks(spark, table).collect() == validation_checks(spark.table(table)).collect()
    assert canonical(score_distribution(spark, table).collect()) == canonical(
        value_distribution(spark.table(table), "data_quality_score").collect())
    before = files()
    assert merge_increment(spark, table, later, as_of="2026-08-03") is False and files() == before
    # a stop after the staging copy was ready and while one partition was being replaced
    staging = staging_name(table)
    spark.table(table).where("key_part = 3").write.partitionBy("key_part").saveAsTable(staging)
    spark.sql(f"ALTER TABLE {staging} SET TBLPROPERTIES ('recordflow.staging_ready' = 'true')")
    spark.sql(f"ALTER TABLE {table} DROP PARTITION (key_part = 3)")
    assert merged() != canonical(_data_columns(full).collect())
    merge_increment(spark, table, records.limit(0), as_of="2026-08-03")
    assert merged() == canonical(_data_columns(full).collect())


def test_kept_figures_name_repeated_and_missing_keys(spark):
    ensure_namespace(spark, "figures_ns")
    rows = [("a", 1.0, True), ("a", 0.0, False), ("b", None, None), (None, 0.5, True), (None, 0.5, True)]
    df = spark.createDataFrame(rows, "customer_id string, data_quality_score double, is_active boolean")
    for table, part in (("figures_ns.some", df), ("figures_ns.none", df.limit(0))):
        write_keyed(part, table, "customer_id", 4)
        refresh_figures(spark, table)
        assert table_checks(spark, table, min_rows=2).collect() == validation_checks(part, min_rows=2).collect()


def test_merge_stopped_during_publish_is_completed_on_restart(spark, sf0001):
    from recordflow.sources.tables import recover_staged, staging_name
    records = cq.customer_records(spark, sf0001)
    ensure_namespace(spark, "merge_stop_ns")
    table = "merge_stop_ns.final_data"
    full = final_rows(records, as_of="2026-08-01")
    replace_table(full, table)
    expected = canonical(spark.table(table).collect())
    # a stop after the ready staging copy was written and while the final table was being replaced
    staging = staging_name(table)
    replace_table(spark.table(table), staging)
    spark.sql(f"ALTER TABLE {staging} SET TBLPROPERTIES ('recordflow.staging_ready' = 'true')")
    spark.table(staging).limit(0).write.insertInto(table, overwrite=True)
    assert spark.table(table).count() == 0
    merge_increment(spark, table, records.limit(0), as_of="2026-08-01")
    assert canonical(spark.table(table).collect()) == expected
    assert not spark.catalog.tableExists(staging)
    assert recover_staged(spark, table) is False


def test_transform_is_idempotent_on_its_own_output(spark, odd_dir):
    from recordflow.plans import customer_etl as etl
    raw = etl.extract(cq.customer_records(spark, odd_dir), as_of="2026-08-01")
    once = etl.transform(raw, as_of="2026-08-01")
    twice = etl.transform(once, as_of="2026-08-01")
    assert canonical(twice.collect()) == canonical(once.collect())


def _stop_rewrite_during_publish(spark, table):
    """Leave what a rewrite leaves when it stops while overwriting the table: a ready copy and no rows."""
    from recordflow.sources.tables import staging_name
    replace_table(spark.table(table), staging_name(table))
    spark.sql(f"ALTER TABLE {staging_name(table)} SET TBLPROPERTIES ('recordflow.staging_ready' = 'true')")
    spark.table(staging_name(table)).limit(0).write.insertInto(table, overwrite=True)


def test_a_stopped_rewrite_is_completed_by_compaction_and_discarded_by_replacement(spark):
    ensure_namespace(spark, "stopped_ns")
    table = "stopped_ns.t"
    replace_table(spark.range(3), table)
    _stop_rewrite_during_publish(spark, table)
    compact_table(spark, table)
    assert spark.table(table).count() == 3
    _stop_rewrite_during_publish(spark, table)
    replace_table(spark.range(100, 110), table)
    compact_table(spark, table)
    assert sorted(r["id"] for r in spark.table(table).collect()) == list(range(100, 110))


def test_files_of_a_killed_write_do_not_block_a_table(spark):
    ensure_namespace(spark, "killed_ns")
    folder = spark.sql("DESCRIBE NAMESPACE killed_ns").where("info_name = 'Location'").first()["info_value"]
    spark.range(5).write.parquet(f"{folder}/t")
    for n in (2, 3):
        replace_table(spark.range(n), "killed_ns.t")
        assert spark.table("killed_ns.t").count() == n


def test_sources_pass_extra_columns_and_refuse_missing_ones(spark, tmp_path):
    from recordflow.sources.tables import read_source
    runs = spark.createDataFrame([(1, "r", "now")], "scoring_id long, run_id string, more string")
    runs.write.parquet(f"{tmp_path}/runs.parquet")
    schema = spark.createDataFrame([], "scoring_id long, run_id string").schema
    assert read_source(spark, str(tmp_path), "runs", schema).first()["more"] == "now"
    with pytest.raises(ValueError, match="absent"):
        read_source(spark, str(tmp_path), "runs", schema.add("absent", "string"))
