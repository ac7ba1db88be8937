"""Size and quality of a keyed table, kept current while increments are merged into it.

A keyed table has all rows of a key in one partition, so every figure of the
table, even the number of repeated keys, is a sum over its partitions. They are
stored per partition and score, and counted anew only for partitions that a merge
may have changed. Nothing is added or taken off, so a merge that is stopped and
run again leaves the same figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.quality import checks_of
from recordflow.sources.tables import KEY_PART, figures_table, overwrite_partitions

COUNTS = ("rows", "keyed_rows", "active_rows", "repeated_keys")


def refresh_figures(spark: SparkSession, table: str, parts: list[int] | None = None, key: str = "customer_id",
                    score: str = "data_quality_score", flag: str = "is_active") -> None:
    """Count the given partitions of a keyed table, or all of them, and store the result beside the table."""
    rows, kept = spark.table(table), figures_table(table)
    if parts is not None:
        rows = rows.where(F.col(KEY_PART).isin(parts))
    by_score = rows.groupBy(F.col(score).alias("score"), KEY_PART).agg(
        F.count("*").alias("rows"), F.count(key).alias("keyed_rows"), F.count_if(flag).alias("active_rows"))
    repeated = rows.groupBy(KEY_PART, key).agg(F.count("*").alias("n")).where("n > 1").groupBy(KEY_PART).agg(
        F.count("*").alias("repeated_keys"))
    found = by_score.unionByName(repeated, allowMissingColumns=True).groupBy("score", KEY_PART).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS])
    if not spark.catalog.tableExists(kept):
        spark.createDataFrame([], found.schema).write.format("parquet").partitionBy(KEY_PART).saveAsTable(kept)
    overwrite_partitions(found, kept)
    spark.catalog.refreshTable(kept)


def score_distribution(spark: SparkSession, table: str) -> DataFrame:
    """Customers per quality-score level, from the stored figures."""
    return spark.table(figures_table(table)).groupBy("score").agg(F.sum("rows").alias("customers")).where("customers > 0")


def table_observations(spark: SparkSession, table: str) -> DataFrame:
    """What :func:`recordflow.operators.quality.check_observations` finds in the table, from the stored figures."""
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    scored = F.when(F.col("score").isNotNull(), F.col("rows"))
    return spark.table(figures_table(table)).agg(
        total("rows").alias("total_rows"), (total("rows") - total("keyed_rows")).alias("null_key_rows"),
        F.try_divide(F.sum(F.col("score") * F.col("rows")), F.sum(scored)).alias("mean_score"),
        total("repeated_keys").alias("repeated_keys"), total("active_rows").alias("active_rows"),
    ).withColumn("active_pct", F.try_divide(F.col("active_rows") * F.lit(100.0), F.col("total_rows")))


def table_checks(spark: SparkSession, table: str, **limits: float) -> DataFrame:
    """The five quality checks of the whole table, without reading it."""
    return checks_of(table_observations(spark, table), **limits)
