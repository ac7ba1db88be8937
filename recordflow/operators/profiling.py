"""Profiling aggregates over raw and final customer tables.

Each is one declarative aggregate; Spark plans partial (map-side)
aggregation before every shuffle, so a key holding a large share of the
rows is pre-combined on each task instead of arriving whole at one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_distribution(df: DataFrame, column: str, count_name: str = "rows") -> DataFrame:
    """Rows per value of ``column``; values with no rows are absent."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def quality_stats(df: DataFrame, score: str = "data_quality_score", key: str = "customer_id") -> DataFrame:
    """Mean score over all rows and the number of rows with a non-NULL key."""
    return df.agg(F.avg(score).alias("mean_score"), F.count(key).alias("customers"))


def share_true(df: DataFrame, flag: str = "is_active") -> DataFrame:
    """Rows, rows where ``flag`` is true, and their percentage (NULL flags stay in the denominator)."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(flag)).alias("active_rows"),
    ).withColumn("active_pct", F.try_divide(F.col("active_rows") * F.lit(100.0), F.col("total_rows")))


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """NULL count and percentage per column from one aggregate pass.

    NaN, empty strings and placeholder words count as present.
    """
    columns = list(columns or df.columns)
    counted = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(columns)],
    )
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"__null_{i}").alias("null_count"))
             for i, c in enumerate(columns)]
    return counted.select("__rows", F.inline(F.array(*pairs))).select(
        "column_name",
        F.col("null_count").cast("long").alias("null_count"),
        F.try_divide(F.col("null_count") * F.lit(100.0), F.col("__rows")).alias("null_pct"),
    )


def duplicate_keys(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """Keys on two or more rows, with all their rows and their distinct full rows.

    Two aggregates: rows are first grouped on every column (a well spread
    hash of the whole row, NULLs equal), then those groups are combined per
    key. A hot key reaches the second shuffle as one partial row per task.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = per_row.groupBy(key).agg(
        F.sum("__copies").cast("long").alias("row_count"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    )
    return per_key.where(F.col("row_count") >= 2)


def key_variants(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """Normal forms (U+0020-trimmed, ASCII upper-cased) that have several stored spellings."""
    lower = "abcdefghijklmnopqrstuvwxyz"
    normal = F.translate(F.trim(F.col(key)), lower, lower.upper())
    spellings = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    return spellings.groupBy(normal.alias("normalized_key")).agg(
        F.count(F.lit(1)).cast("long").alias("variants"),
        F.sum("__n").cast("long").alias("row_count"),
    ).where(F.col("variants") >= 2)


def row_counts(stages: Sequence[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """Rows entering and leaving each named stage: ``[(stage, input, output), ...]``.

    Every input and output contributes one count row; the rows are unioned
    and summed per stage, keeping the stage order in ``position``.
    """
    parts = []
    for pos, (name, before, after) in enumerate(stages, start=1):
        for frame, side in ((before, "rows_in"), (after, "rows_out")):
            parts.append(frame.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(pos).alias("position"), F.lit(name).alias("stage"),
                (F.col("n") if side == "rows_in" else F.lit(0).cast("long")).alias("rows_in"),
                (F.col("n") if side == "rows_out" else F.lit(0).cast("long")).alias("rows_out")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("position", "stage").agg(F.sum("rows_in").alias("rows_in"), F.sum("rows_out").alias("rows_out"))


def approx_distinct_keys(df: DataFrame, by: str = "batch_id", key: str = "customer_id",
                         rsd: float = 0.02) -> DataFrame:
    """Per group: exact rows and a HyperLogLog++ estimate of distinct non-NULL keys.

    Sketches merge map-side (one fixed-size sketch per group and task crosses
    the shuffle) and merging is order-independent, so the estimate does not
    depend on partitioning.
    """
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(key, rsd).cast("long").alias("approx_customers"),
    )
