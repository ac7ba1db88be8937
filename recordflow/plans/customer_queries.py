"""Named queries over raw customer extracts (``customer_records``).

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame; the
ones that are jobs also write catalog tables in a fresh namespace and return
a read of what they wrote. Report times default to :data:`REPORT_AS_OF` so
a rerun reproduces the same rows; pass ``as_of=None`` for the wall clock.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions.cleaning import raw_customer_score
from recordflow.functions.timeparts import AsOf, instant, leading_date, parse_iso_utc, utc_date
from recordflow.operators.cleansing import clean_and_score
from recordflow.operators.components import connected_components
from recordflow.operators.dedup import deduplicate
from recordflow.operators.kept_figures import table_checks
from recordflow.operators.profiling import (approx_distinct_keys, duplicate_keys, key_variants, null_profile,
                                            quality_stats as _quality_stats, share_true,
                                            value_distribution)
from recordflow.operators.quality import (require_not_empty, validation_checks,
                                          validation_summary as _summary)
from recordflow.plans import customer_etl as etl
from recordflow.plans.customer_merge import merge_increment
from recordflow.session import checkpoint_root, new_namespace
from recordflow.sources.schemas import CUSTOMER_RECORDS
from recordflow.sources.tables import (KEY_PART, analyze_table, compact_table, ensure_namespace,
                                       file_count, read_source, replace_table, table_schema, write_keyed)

log = logging.getLogger(__name__)

# Pinned report time of the audit columns, so reruns reproduce their output.
REPORT_AS_OF = "2026-08-01T00:00:00+00:00"
# Arrival time splitting the history replayed before a merge from the increment merged after it.
MERGE_CUTOFF = "2026-04-01T00:00:00+00:00"

#: Partitions by customer key of the tables that increments are merged into.
MERGE_PARTS = 8

RAW_COLUMNS = CUSTOMER_RECORDS.fieldNames()


def customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw customer extracts with their declared schema."""
    return read_source(spark, data_dir, "customer_records")


def _transformed(spark: SparkSession, data_dir: str, as_of: AsOf) -> DataFrame:
    return etl.transform(etl.extract(customer_records(spark, data_dir), as_of=as_of), as_of)


def _final(spark: SparkSession, data_dir: str, as_of: AsOf) -> DataFrame:
    return etl.final_rows(customer_records(spark, data_dir), as_of=as_of)


def score_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record with cleaned contact fields and a completeness score; repeats kept."""
    return clean_and_score(customer_records(spark, data_dir))


def quality_score_distribution(spark: SparkSession, data_dir: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Customers per quality-score level after cleaning and de-duplication."""
    return value_distribution(_transformed(spark, data_dir, as_of), "data_quality_score", "customers")


def quality_stats(spark: SparkSession, data_dir: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Mean score over all transformed rows and the count of rows with a key."""
    return _quality_stats(_transformed(spark, data_dir, as_of))


def duplicate_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys on several raw rows, with their row and distinct-row counts."""
    return duplicate_keys(customer_records(spark, data_dir), "customer_id")


def active_share(spark: SparkSession, data_dir: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Final rows, active rows and the active percentage."""
    return share_true(_final(spark, data_dir, as_of), "is_active")


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and percentage for every raw column, from one scan."""
    return null_profile(customer_records(spark, data_dir))


def stage_row_counts(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Rows in and out of extract, transform and load, counted on a run of these stages."""
    return etl.stage_row_counts(customer_records(spark, data_dir), etl.EtlTables(namespace or new_namespace()),
                                REPORT_AS_OF)


def validation_summary(spark: SparkSession, data_dir: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """One-line summary of the five checks over the final rows."""
    return _summary(_final(spark, data_dir, as_of), as_of=as_of)


def etl_validate(spark: SparkSession, data_dir: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """The five quality checks over the final rows, each reported (the job gate raises on failure)."""
    return validation_checks(_final(spark, data_dir, as_of)).drop("pos")


def customer_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys stored in several spellings that differ only by ASCII case or surrounding spaces."""
    return key_variants(customer_records(spark, data_dir), "customer_id")


def land_raw_customers(spark: SparkSession, data_dir: str, namespace: str | None = None,
                       table: str = "raw_customer_data") -> str:
    """Land the raw extracts as a catalog table, row for row, with the declared schema.

    Creates the namespace, replaces rows and schema, reads back and requires
    at least one row, and logs the stored column names and types. Returns
    the table name.
    """
    namespace = namespace or new_namespace()
    ensure_namespace(spark, namespace)
    name = f"{namespace}.{table}"
    replace_table(customer_records(spark, data_dir), name)
    require_not_empty(spark.table(name), name)
    for row in table_schema(spark, name).collect():
        log.info("%s column %s %s", name, row["col_name"], row["data_type"])
    return name


def ingest_raw_customers(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Land the raw extracts (see :func:`land_raw_customers`) and read the table back."""
    return spark.table(land_raw_customers(spark, data_dir, namespace))


def table_statistics(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Write the raw table, compute and store its statistics, report row count and size."""
    return analyze_table(spark, land_raw_customers(spark, data_dir, namespace))


def compact_customer_table(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Land the raw table, then rewrite it into fewer, larger files; rows are unchanged."""
    name = land_raw_customers(spark, data_dir, namespace)
    before = file_count(spark, name)
    compact_table(spark, name)
    log.info("compacted %s from %d to %d files", name, before, file_count(spark, name))
    return spark.table(name)


def quarantine_null_keys(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Accepted rows (non-NULL key) go to the raw table, NULL-key rows to a quarantine table.

    Returns the quarantine rows with ``reason``.
    """
    namespace = namespace or new_namespace()
    ensure_namespace(spark, namespace)
    records = customer_records(spark, data_dir)
    replace_table(records.where(F.col("customer_id").isNotNull()), f"{namespace}.raw_customer_data")
    replace_table(records.where(F.col("customer_id").isNull())
                  .withColumn("reason", F.lit("missing customer_id")),
                  f"{namespace}.quarantined_customer_data")
    return spark.table(f"{namespace}.quarantined_customer_data")


def customer_etl(spark: SparkSession, data_dir: str, namespace: str | None = None,
                 as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Run the full ETL job; returns the final rows whether or not the checks let it publish."""
    run = etl.run_customer_etl(customer_records(spark, data_dir), namespace, as_of=as_of,
                               raise_on_failure=False)
    return run.final


def catalog_customer_etl(spark: SparkSession, data_dir: str, namespace: str | None = None,
                         as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Run the ETL from a raw catalog table that has only the six contact and amount columns."""
    namespace = namespace or new_namespace()
    ensure_namespace(spark, namespace)
    table = f"{namespace}.raw_customer_data"
    replace_table(customer_records(spark, data_dir).select(*etl.CATALOG_COLUMNS), table)
    run = etl.run_customer_etl(etl.catalog_records(spark, table), namespace, as_of=as_of, raise_on_failure=False)
    return run.final


def etl_extract(spark: SparkSession, data_dir: str, namespace: str | None = None,
                as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Extract stage: replace ``raw_data`` with the stamped records and read it back."""
    tables = etl.EtlTables(namespace or new_namespace())
    return etl.run_extract(customer_records(spark, data_dir), tables, as_of=as_of)


def etl_transform(spark: SparkSession, data_dir: str, namespace: str | None = None,
                  as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Extract and transform stages; returns ``transformed_data``."""
    tables = etl.EtlTables(namespace or new_namespace())
    etl.run_extract(customer_records(spark, data_dir), tables, as_of=as_of)
    return etl.run_transform(spark, tables, as_of)


def etl_load(spark: SparkSession, data_dir: str, namespace: str | None = None,
             as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Extract, transform and load stages; returns ``final_data``."""
    tables = etl.EtlTables(namespace or new_namespace())
    etl.run_extract(customer_records(spark, data_dir), tables, as_of=as_of)
    etl.run_transform(spark, tables, as_of)
    return etl.run_load(spark, tables, as_of)


def incremental_customer_merge(spark: SparkSession, data_dir: str, namespace: str | None = None,
                               cutoff: AsOf = MERGE_CUTOFF, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Publish the ETL over arrivals before ``cutoff``, then merge the later arrivals by key."""
    records = customer_records(spark, data_dir)
    moment = instant(cutoff)
    tables = etl.EtlTables(namespace or new_namespace())
    ensure_namespace(spark, tables.namespace)
    write_keyed(etl.final_rows(records.where(F.col("ingested_at") < moment), as_of=as_of), tables.final, etl.KEY, MERGE_PARTS)
    merge_increment(spark, tables.final, records.where(F.col("ingested_at") >= moment), as_of=as_of)
    for c in table_checks(spark, tables.final).orderBy("pos").collect():
        log.info("merged %s check %s: observed %s passed %s", tables.final, c["check"], c["observed"], c["passed"])
    return spark.table(tables.final).drop(KEY_PART)


def quality_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing batch: rows, distinct keyed customers, NULL-key rows, re-delivered rows, mean score.

    Rows are first combined into distinct full rows with a copy count, then
    into (batch, key) groups, then into batches; every level pre-aggregates
    before its shuffle.
    """
    records = customer_records(spark, data_dir)
    copies = records.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_key = copies.groupBy("batch_id", "customer_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(raw_customer_score() * F.col("copies")).alias("score_sum"),
    )
    return per_key.groupBy("batch_id").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count("customer_id").cast("long").alias("distinct_customers"),
        F.coalesce(F.sum(F.when(F.col("customer_id").isNull(), F.col("rows"))), F.lit(0)).cast("long")
        .alias("null_key_rows"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("long").alias("repeated_rows"),
        (F.sum("score_sum") / F.sum("rows")).alias("mean_score"),
    )


def quality_by_created_day(spark: SparkSession, data_dir: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Per creation day of the final customers: count, mean score, active count (unreadable days form one NULL group)."""
    final = _final(spark, data_dir, as_of)
    return final.groupBy(leading_date("created_at").alias("created_day")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("data_quality_score").alias("mean_score"),
        F.count_if(F.col("is_active")).alias("active_customers"),
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC arrival day: rows, rows with a readable creation time, rows a day or more late, worst lag.

    The creation time is parsed once per row in a projection below the
    aggregate, which then only compares and sums.
    """
    records = customer_records(spark, data_dir)
    parsed = records.select(utc_date("ingested_at").alias("arrival_day"),
                            F.unix_micros("ingested_at").alias("arrived_us"),
                            F.unix_micros(parse_iso_utc("created_at")).alias("created_us"))
    lagged = parsed.select("arrival_day", "created_us",
                           ((F.col("arrived_us") - F.col("created_us")) / F.lit(3_600_000_000.0)).alias("lag_hours"))
    return lagged.groupBy("arrival_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("created_us").alias("readable_rows"),
        F.count_if(F.col("lag_hours") >= 24.0).alias("late_rows"),
        F.max("lag_hours").alias("max_lag_hours"),
    )


def approx_distinct_customers_by_batch(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Per batch: exact rows and a HyperLogLog++ estimate of distinct keyed customers.

    ``rsd=0.02`` gives 4096 registers (3 KB per batch and task) and a
    standard error of about 1.6%, so the 10% bound sits six standard errors
    out; small batches are counted almost exactly by the sketch's
    linear-counting range.
    """
    return approx_distinct_keys(customer_records(spark, data_dir), "batch_id", "customer_id", rsd)


def customer_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored key: raw rows, distinct versions, first and last arrival, best row score."""
    records = customer_records(spark, data_dir)
    copies = records.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return copies.groupBy("customer_id").agg(
        F.sum("copies").cast("long").alias("raw_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.max(raw_customer_score()).alias("best_score"),
    )


def customer_survivor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, every record version that survived a daily merge, and when a later merge replaced it.

    Each day is first reduced to its best record per key. A day's best is a
    survivor when it beats all earlier days; those differ in arrival time, so
    score, creation text and arrival decide. The windows hold one row per key
    and day.
    """
    scored = customer_records(spark, data_dir).select(
        "customer_id", utc_date("ingested_at").alias("merged_on"), raw_customer_score().alias("data_quality_score"),
        "created_at", "ingested_at", "batch_id")
    daily = deduplicate(scored, ["customer_id", "merged_on"], [
        F.col("data_quality_score").desc(), F.col("created_at").desc_nulls_last(), F.col("ingested_at").desc(),
        F.col("batch_id").asc()])
    in_order = Window.partitionBy("customer_id").orderBy("merged_on")
    rank = F.struct("data_quality_score", F.col("created_at").isNotNull().alias("dated"),
                    F.coalesce("created_at", F.lit("")).alias("created"), "ingested_at")
    best_before = F.max("rank").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    survivors = daily.withColumn("rank", rank).withColumn("before", best_before) \
        .where(F.col("before").isNull() | (F.col("rank") > F.col("before")))
    return survivors.select(
        "customer_id", F.row_number().over(in_order).alias("survivor_no"), "merged_on",
        F.lead("merged_on").over(in_order).alias("replaced_on"), "data_quality_score", "created_at", "ingested_at",
        "batch_id")


def published_quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily merge, size, quality figures and failed checks of the published customer table as it stood afterwards.

    Every survivor adds one row of its score on the day it was merged and
    takes one away on the day it was replaced; running sums of these signed
    changes give the table of each day without building it. The last window
    holds one row per day. Keys are unique by the merge, so that check never
    fails.
    """
    days = customer_records(spark, data_dir).select(utc_date("ingested_at").alias("merged_on")).distinct()
    change = lambda day, sign: F.struct(F.col(day).alias("merged_on"), F.lit(sign).alias("sign"))
    changes = customer_survivor_history(spark, data_dir).select(
        (F.col("survivor_no") == 1).alias("first"), F.isnull("customer_id").alias("no_key"), "data_quality_score",
        F.inline(F.array(change("merged_on", 1), change("replaced_on", -1))))
    added = lambda which: F.sum(F.when(which, F.col("sign")).otherwise(0))
    score = F.col("data_quality_score")
    daily = changes.where(F.col("merged_on").isNotNull()).groupBy("merged_on").agg(
        added(F.col("first") & (F.col("sign") == 1)).alias("new_customers"), added(F.col("no_key")).alias("no_key"),
        added(score == 0.0).alias("score_0_rows"), added(score == 0.5).alias("score_half_rows"), added(score == 1.0).alias("score_1_rows"))
    so_far = Window.orderBy("merged_on").rowsBetween(Window.unboundedPreceding, 0)
    levels = ("score_0_rows", "score_half_rows", "score_1_rows")
    table = days.join(daily, "merged_on", "left").fillna(0).withColumns(
        {c: F.sum(c).over(so_far).cast("long") for c in ("no_key", *levels)})
    table = table.withColumn("customers", sum(F.col(c) for c in levels)).withColumns({
        "mean_score": (F.col("score_half_rows") * 0.5 + F.col("score_1_rows")) / F.col("customers"),
        "active_pct": (F.col("score_half_rows") + F.col("score_1_rows")) * 100.0 / F.col("customers")})
    failed = [(F.col("customers") < 100, "min_rows"), (F.col("no_key") > 0, "key_not_null"),
              (F.col("mean_score") < 0.5, "mean_score"), (F.col("active_pct") < 50, "active_share")]
    return table.select("merged_on", "customers", F.col("new_customers").cast("long").alias("new_customers"), *levels,
                        "mean_score", "active_pct",
                        F.concat_ws(",", *[F.when(fails, F.lit(name)) for fails, name in failed]).alias("failed_checks"))


def linked_customer_groups(spark: SparkSession, data_dir: str, min_phone_digits: int = 7) -> DataFrame:
    """Groups of customers connected by shared emails or phones, however long the chain.

    Everyone with the same email or phone is linked to the smallest key that
    has it, so a widely shared value gives one link per customer, not pairs.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    checkpoint_root(spark)
    customers = _final(spark, data_dir, REPORT_AS_OF).where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.translate("email", upper, upper.lower()).alias("email"), "phone").checkpoint()
    email = F.when(F.col("email") != "", F.concat(F.lit("email "), "email"))
    phone = F.when(F.length("phone") >= min_phone_digits, F.concat(F.lit("phone "), "phone"))
    contacts = customers.select("customer_id", F.explode(F.array_compact(F.array(email, phone))).alias("contact"))
    first = contacts.groupBy("contact").agg(F.min("customer_id").alias("first"), F.count(F.lit(1)).alias("n")) \
        .where("n > 1").select("contact", "first")
    groups = connected_components(contacts.join(first, "contact"), "customer_id", "first")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    linked = groups.join(sizes, "component").withColumnRenamed("node", "customer_id")
    return customers.join(linked, "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"))
