"""Feature engineering and the stable hash split.

The split is a pure function of the key (its Murmur3 bucket), so a row
lands in the same split whatever the data order, partitioning or run, and
no shuffle is needed to assign it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.hashing import hash_bucket

FEATURES = ["customer_name_length", "has_email", "has_phone", "customer_id_hash", "data_quality_score"]
LABEL = "target"
NUMERIC_COLUMNS = FEATURES[:4] + ["data_quality_score", "target", "random_value"]


def threshold_label(score: Column | str, threshold: float = 0.8) -> Column:
    """1 when score >= threshold, else 0 (NULL included)."""
    score = F.col(score) if isinstance(score, str) else score
    return F.when(score >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def text_length(c: Column | str) -> Column:
    """Characters (code points) of a string, 0 for NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.length(c), F.lit(0)).cast("int")


def presence_flags(df: DataFrame, flags: Mapping[str, str]) -> DataFrame:
    """``{flag: column}``: 1 when the column is not NULL (even when empty), else 0."""
    return df.withColumns({flag: F.col(c).isNotNull().cast("int") for flag, c in flags.items()})


def split_value(key: Column | str) -> Column:
    """``(|hash(key)| mod 100) / 100``: the key's position in 1% steps."""
    return hash_bucket(key, 100) / F.lit(100.0)


def hash_split(df: DataFrame, key: str = "customer_id", test_size: float = 0.2,
               value_col: str = "random_value", split_col: str = "split") -> DataFrame:
    """Add the split value and ``test`` (value below ``test_size``) or ``train``."""
    return df.withColumn(value_col, split_value(key)).withColumn(
        split_col, F.when(F.col(value_col) < F.lit(test_size), F.lit("test")).otherwise(F.lit("train")))


def feature_table(final: DataFrame, test_size: float = 0.2, key: str = "customer_id") -> DataFrame:
    """Final customer rows -> key, five features, label, split value and split."""
    rows = final.select(
        F.col(key),
        text_length("customer_name").alias("customer_name_length"),
        F.col("email").isNotNull().cast("int").alias("has_email"),
        F.col("phone").isNotNull().cast("int").alias("has_phone"),
        hash_bucket(key, 1000).alias("customer_id_hash"),
        F.col("data_quality_score"),
        threshold_label("data_quality_score", 0.8).alias("target"),
    )
    return hash_split(rows, key, test_size)


def split_assignment(keys: DataFrame, key: str = "customer_id", test_size: float = 0.2) -> DataFrame:
    """Bucket (0-99), split value and split for every key."""
    return keys.select(key, hash_bucket(key, 100).alias("bucket")).select(
        key, "bucket", (F.col("bucket") / F.lit(100.0)).alias("split_value"),
        F.when(F.col("bucket") / F.lit(100.0) < F.lit(test_size), F.lit("test")).otherwise(F.lit("train"))
        .alias("split"))


def split_sizes(features: DataFrame, split_col: str = "split") -> DataFrame:
    """Rows and percentage per split (the window spans only the per-split counts)."""
    counts = features.groupBy(split_col).agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("pct", F.col("rows") * F.lit(100.0) / F.sum("rows").over(Window.partitionBy()))


def class_distribution(features: DataFrame, label: str = LABEL, by: str = "split") -> DataFrame:
    """Rows per (split, label) pair that occurs."""
    return features.groupBy(by, label).agg(F.count(F.lit(1)).alias("rows"))


def feature_summary(features: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS,
                    by: Sequence[str] = ()) -> DataFrame:
    """count, mean, sample deviation, min, max per column (and group), from one aggregate."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"c{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    stats = features.groupBy(*by).agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("count"), F.col(f"m{i}").alias("mean"),
                        F.col(f"s{i}").alias("stddev"), F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
               for i, c in enumerate(columns)]
    return stats.select(*by, F.inline(F.array(*entries)))


def bucket_balance(features: DataFrame, test_size: float = 0.2) -> DataFrame:
    """Rows per split bucket 0-99 with its split."""
    bucket = F.round(F.col("random_value") * 100).cast("int")
    return features.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows")).select(
        "bucket",
        F.when(F.col("bucket") < F.lit(round(test_size * 100)), F.lit("test")).otherwise(F.lit("train"))
        .alias("split"),
        "rows")
