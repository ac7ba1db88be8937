"""Command line: run the daily ETL, the weekly training job, or any named query.

    python -m recordflow etl DATA_DIR|--table NS.RAW_TABLE [--namespace NS] [--environment dev]
    python -m recordflow train DATA_DIR [--namespace NS] [--max-trials 10]
    python -m recordflow query NAME DATA_DIR [--rows 20]
    python -m recordflow setup NAMESPACE [--rows 1000] [--seed 0]

``DATA_DIR`` holds one Parquet file per source table. Named queries are the
functions of ``recordflow.plans.*_queries`` taking ``(spark, data_dir)``.
"""

from __future__ import annotations

import argparse
import logging
import sys

from recordflow.session import build_session, new_namespace

QUERY_MODULES = ["customer_queries", "evaluation_queries", "registry_queries", "ml_queries", "streaming_queries"]


def _find_query(name: str):
    import importlib
    for module in QUERY_MODULES:
        fn = getattr(importlib.import_module(f"recordflow.plans.{module}"), name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="recordflow")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)
    etl = sub.add_parser("etl", help="run the customer ETL and publish final_data when every check passes")
    source = etl.add_mutually_exclusive_group(required=True)
    source.add_argument("data_dir", nargs="?")
    source.add_argument("--table", help="read a raw catalog table, such as setup writes, instead of a folder")
    etl.add_argument("--namespace", default=None)
    etl.add_argument("--environment", default="dev")
    train = sub.add_parser("train", help="run the weekly training job over a fresh ETL result")
    train.add_argument("data_dir")
    train.add_argument("--namespace", default=None)
    train.add_argument("--environment", default="dev")
    train.add_argument("--max-trials", type=int, default=10)
    query = sub.add_parser("query", help="show the rows of a named query")
    query.add_argument("name")
    query.add_argument("data_dir")
    query.add_argument("--rows", type=int, default=20)
    setup = sub.add_parser("setup", help="write synthetic raw customer records to NAMESPACE.raw_customer_data")
    setup.add_argument("namespace")
    setup.add_argument("--rows", type=int, default=1000)
    setup.add_argument("--seed", type=int, default=0)
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session(args.master)
    from recordflow.plans import customer_etl, customer_queries
    if args.command == "etl":
        records = (customer_etl.catalog_records(spark, args.table) if args.table
                   else customer_queries.customer_records(spark, args.data_dir))
        run = customer_etl.run_customer_etl(records, args.namespace, args.environment, raise_on_failure=False)
        for check in run.checks:
            print("%-14s observed=%-12s threshold=%-8s passed=%s" % check)
        print(f"published {run.tables.final}" if run.published else "not published: a check failed")
        return 0 if run.published else 1
    if args.command == "setup":
        from recordflow.sources.generate import generate_customers
        from recordflow.sources.tables import ensure_namespace, replace_table, table_schema
        ensure_namespace(spark, args.namespace)
        name = f"{args.namespace}.raw_customer_data"
        replace_table(generate_customers(spark, args.rows, args.seed), name)
        table_schema(spark, name).show(truncate=False)
        print(f"{spark.table(name).count()} rows in {name}")
        return 0
    if args.command == "train":
        from recordflow.plans import ml_training
        from recordflow.sources.tables import ensure_namespace, read_source
        namespace = args.namespace or new_namespace()
        ensure_namespace(spark, namespace)
        logs = {}
        for table in ("training_runs", "run_evaluations", "model_registrations"):
            logs[table] = ml_training.copy_log(read_source(spark, args.data_dir, table), f"{namespace}.{table}")
        final = customer_etl.final_rows(customer_queries.customer_records(spark, args.data_dir),
                                        environment=args.environment)
        run = ml_training.run_training(final, namespace, logs["training_runs"], logs["run_evaluations"],
                                       logs["model_registrations"], environment=args.environment,
                                       max_trials=args.max_trials, raise_on_failure=False)
        run.evaluation.show(truncate=False)
        if run.registration is not None:
            run.registration.show(truncate=False)
        return 0 if run.registration is not None else 1
    _find_query(args.name)(spark, args.data_dir).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
