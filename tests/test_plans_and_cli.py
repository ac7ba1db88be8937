"""Plan shape of the core jobs, and the command line."""

from __future__ import annotations

import re

from recordflow.__main__ import main
from recordflow.plans import customer_queries as cq
from recordflow.plans.customer_etl import final_rows
from recordflow.plans import evaluation_queries as eq


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_raw_to_final_has_one_keyed_shuffle_and_no_python(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(final_rows(cq.customer_records(spark, sf0001), as_of="2026-08-01"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(re.findall(r"Exchange hashpartitioning\(customer_id", plan)) == 1
    assert len(re.findall(r"Exchange ", plan)) == 1
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert not re.search(r"EvalPython|InPandas", plan)


def test_metrics_scan_only_needed_columns(spark, sf0001):
    plan = _plan(eq.classification_metrics(spark, sf0001))
    read = re.findall(r"ReadSchema: struct<([^>]*)>", plan) or re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert read and all("customer_id" not in r and "score" not in r for r in read)


def test_cli_query_and_etl(spark, sf0001, capsys):
    assert main(["query", "quality_stats", sf0001]) == 0
    assert "mean_score" in capsys.readouterr().out
    code = main(["etl", sf0001, "--namespace", "cli_etl_ns"])
    out = capsys.readouterr().out
    assert "key_not_null" in out and code == 1  # the sample has NULL keys, so nothing is published
