"""The customer ETL: extract -> transform -> load -> validate -> publish.

Stages are pure DataFrame functions; the job functions add the table writes
between them. Every write replaces rows and schema, so a rerun after a stop
never appends a second copy, and each stage reads its input back from the
written table, which cuts the lineage at every stage boundary (a lost
executor recomputes one stage, not the whole job).

The only shuffle from raw rows to final rows is the keyed de-duplication.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.timeparts import AsOf
from recordflow.operators.cleansing import clean_and_score
from recordflow.operators.dedup import catalog_survivor_order, customer_survivor_order, deduplicate
from recordflow.operators.lineage import add_lineage, stamp_load, stamp_stage
from recordflow.operators.profiling import quality_stats, row_counts, share_true
from recordflow.operators.quality import (DataQualityError, raise_on_failed, require_not_empty,
                                          validation_checks)
from recordflow.session import new_namespace
from recordflow.sources.tables import (analyze_table, compact_table, ensure_namespace,
                                       replace_table, write_balanced)

log = logging.getLogger(__name__)

KEY = "customer_id"
#: What a raw catalog table must have; further columns pass through.
CATALOG_COLUMNS = ["customer_id", "customer_name", "email", "phone", "amount", "created_at"]
SCORE = "data_quality_score"


def extract(records: DataFrame, source_system: str = "sample_dataset", environment: str = "dev",
            as_of: AsOf = None) -> DataFrame:
    """Stamp lineage on every raw row; nothing is dropped or cleaned."""
    return add_lineage(records, source_system, environment, as_of)


def transform(raw: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Clean, score, keep one survivor per key, stamp the transformation time.

    Rows without the landing columns ``ingested_at`` and ``batch_id`` are
    ranked by their contact fields alone.
    """
    columns = [c for c in raw.columns if c not in ("transformation_timestamp", SCORE)]
    scored = clean_and_score(raw.select(*columns))
    landed = {"ingested_at", "batch_id"} <= set(columns)
    order = customer_survivor_order(SCORE) if landed else catalog_survivor_order(SCORE)
    survivors = deduplicate(scored, [KEY], order)
    return stamp_stage(survivors, "transformation_timestamp", as_of) \
        .select(*columns, "transformation_timestamp", SCORE)


def load(transformed: DataFrame, as_of: AsOf = None, active_threshold: float = 0.5) -> DataFrame:
    """Add load time, UTC load date and the active flag."""
    base = [c for c in transformed.columns if c not in ("load_timestamp", "load_date", "is_active")]
    return stamp_load(transformed.select(*base), as_of, SCORE, active_threshold)


def final_rows(records: DataFrame, source_system: str = "sample_dataset", environment: str = "dev",
               as_of: AsOf = None) -> DataFrame:
    """The final customer rows as one lazy plan (no writes)."""
    return load(transform(extract(records, source_system, environment, as_of), as_of), as_of)


@dataclass
class EtlTables:
    """Names of the three ETL tables inside one namespace."""

    namespace: str
    raw: str = field(init=False)
    transformed: str = field(init=False)
    final: str = field(init=False)

    def __post_init__(self):
        self.raw = f"{self.namespace}.raw_data"
        self.transformed = f"{self.namespace}.transformed_data"
        self.final = f"{self.namespace}.final_data"


@dataclass
class EtlRun:
    """What a run produced: the final rows, every check, and whether it published."""

    tables: EtlTables
    final: DataFrame
    checks: list[tuple]
    passed: bool
    published: bool
    statistics: DataFrame | None = None


def run_extract(records: DataFrame, tables: EtlTables, source_system: str = "sample_dataset",
                environment: str = "dev", as_of: AsOf = None) -> DataFrame:
    """Replace ``raw_data`` with the stamped records; read it back and fail when empty."""
    spark = records.sparkSession
    ensure_namespace(spark, tables.namespace)
    replace_table(extract(records, source_system, environment, as_of), tables.raw)
    raw = spark.table(tables.raw)
    require_not_empty(raw, tables.raw)
    return raw


def run_transform(spark: SparkSession, tables: EtlTables, as_of: AsOf = None) -> DataFrame:
    """Replace ``transformed_data``; log the mean score and keyed-customer count."""
    replace_table(transform(spark.table(tables.raw), as_of), tables.transformed)
    transformed = spark.table(tables.transformed)
    stats = quality_stats(transformed, SCORE, KEY).first()
    log.info("transformed %s: mean score %s, keyed customers %s", tables.transformed,
             stats["mean_score"], stats["customers"])
    return transformed


def run_load(spark: SparkSession, tables: EtlTables, as_of: AsOf = None) -> DataFrame:
    """Replace ``final_data`` in well-sized files, compact, record statistics."""
    write_balanced(load(spark.table(tables.transformed), as_of), tables.final)
    compact_table(spark, tables.final)
    analyze_table(spark, tables.final)
    final = spark.table(tables.final)
    shares = share_true(final, "is_active").first()
    log.info("loaded %s: %s rows, %s active", tables.final, shares["total_rows"], shares["active_rows"])
    return final


def run_validate(final: DataFrame, min_rows: int = 100, raise_on_failure: bool = True) -> list[tuple]:
    """Evaluate all five checks; raise after reporting them when any fails."""
    checks = validation_checks(final, min_rows=min_rows)
    if raise_on_failure:
        return raise_on_failed(checks, "customer validation")
    return [tuple(r) for r in checks.orderBy("pos").select("check", "observed", "threshold", "passed").collect()]


def run_customer_etl(records: DataFrame, namespace: str | None = None, environment: str = "dev",
                     source_system: str = "sample_dataset", as_of: AsOf = None, min_rows: int = 100,
                     raise_on_failure: bool = True) -> EtlRun:
    """The whole daily job. Validation runs BEFORE publishing ``final_data``.

    ``raw_data`` and ``transformed_data`` are always replaced; ``final_data``
    is written (balanced files, statistics recorded) only when every check
    passes. With ``raise_on_failure`` a failed check raises
    :class:`DataQualityError` after all checks have been evaluated and logged.
    """
    spark = records.sparkSession
    tables = EtlTables(namespace or new_namespace())
    run_extract(records, tables, source_system, environment, as_of)
    transformed = run_transform(spark, tables, as_of)
    final = load(transformed, as_of)
    checks = run_validate(final, min_rows, raise_on_failure=False)
    passed = all(c[3] for c in checks)
    for c in checks:
        log.info("check %s: observed %s threshold %s passed %s", *c)
    statistics = None
    if passed:
        write_balanced(final, tables.final)
        statistics = analyze_table(spark, tables.final)
        final = spark.table(tables.final)
    elif raise_on_failure:
        failed = ", ".join(c[0] for c in checks if not c[3])
        raise DataQualityError(f"customer ETL not published; failed checks: {failed}", checks)
    return EtlRun(tables, final, checks, passed, passed, statistics)


def catalog_records(spark: SparkSession, table: str) -> DataFrame:
    """Raw customer rows of a catalog table; a missing column is named in the error."""
    records = spark.table(table)
    missing = [c for c in CATALOG_COLUMNS if c not in records.columns]
    if missing:
        raise ValueError(f"{table} lacks the columns {', '.join(missing)}")
    return records


def stage_row_counts(records: DataFrame, tables: EtlTables, as_of: AsOf = None) -> DataFrame:
    """Run extract, transform and load, and count the rows that each read and wrote."""
    spark = records.sparkSession
    raw = run_extract(records, tables, as_of=as_of)
    transformed = run_transform(spark, tables, as_of)
    final = run_load(spark, tables, as_of)
    stages = [("extract", records, raw), ("transform", raw, transformed), ("load", transformed, final)]
    return row_counts(stages).select("stage", "rows_in", "rows_out")
