"""Data-quality checks over the final customer table.

Every check yields a row ``(check, observed, threshold, passed)``; bounds
are inclusive and a NULL observation (empty input) fails. All five checks
come from ONE pass: a keyed partial aggregate (rows, NULL keys, score sum,
active rows per key) followed by a global aggregate over the keys, so the
uniqueness check costs no extra scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.timeparts import AsOf, instant


class DataQualityError(AssertionError):
    """Raised by a gate after all of its checks have been reported."""

    def __init__(self, message: str, checks: list[tuple] | None = None):
        super().__init__(message)
        self.checks = checks or []


def check_observations(df: DataFrame, key: str = "customer_id", score: str = "data_quality_score",
                       flag: str = "is_active") -> DataFrame:
    """One row of raw observations: rows, NULL-key rows, score mean, repeated keys, active rows."""
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(score).alias("score_sum"),
        F.count(score).alias("score_n"),
        F.count_if(F.col(flag)).alias("active_n"),
    )
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_key_rows"),
        (F.sum("score_sum") / F.sum("score_n")).alias("mean_score"),
        F.count_if(F.col("n") > 1).cast("long").alias("repeated_keys"),
        F.coalesce(F.sum("active_n"), F.lit(0)).cast("long").alias("active_rows"),
    ).withColumn("active_pct", F.try_divide(F.col("active_rows") * F.lit(100.0), F.col("total_rows")))


def validation_checks(df: DataFrame, min_rows: int = 100, min_mean: float = 0.5,
                      min_active_pct: float = 50.0, key: str = "customer_id",
                      score: str = "data_quality_score", flag: str = "is_active") -> DataFrame:
    """The five checks as rows, in order: min_rows, key_not_null, mean_score, unique_key, active_share."""
    return checks_of(check_observations(df, key, score, flag), min_rows, min_mean, min_active_pct)


def checks_of(obs: DataFrame, min_rows: int = 100, min_mean: float = 0.5, min_active_pct: float = 50.0) -> DataFrame:
    """The five checks from one row of observations, however these were gathered."""
    def check(pos: int, name: str, observed: str, threshold: float, at_least: bool):
        return F.struct(F.lit(pos).alias("pos"), F.lit(name).alias("check"),
                        F.col(observed).cast("double").alias("observed"),
                        F.lit(float(threshold)).alias("threshold"), F.lit(at_least).alias("at_least"))

    rows = obs.select(F.inline(F.array(
        check(1, "min_rows", "total_rows", min_rows, True),
        check(2, "key_not_null", "null_key_rows", 0.0, False),
        check(3, "mean_score", "mean_score", min_mean, True),
        check(4, "unique_key", "repeated_keys", 0.0, False),
        check(5, "active_share", "active_pct", min_active_pct, True),
    )))
    passed = F.when(F.col("at_least"), F.col("observed") >= F.col("threshold")) \
        .otherwise(F.col("observed") <= F.col("threshold"))
    return rows.select("pos", "check", "observed", "threshold",
                       F.coalesce(passed, F.lit(False)).alias("passed"))


def validation_summary(df: DataFrame, as_of: AsOf = None, min_rows: int = 100, min_mean: float = 0.5,
                       min_active_pct: float = 50.0, key: str = "customer_id",
                       score: str = "data_quality_score", flag: str = "is_active") -> DataFrame:
    """One row: total_rows, mean_score, active_pct, status (PASSED only when all checks pass), validated_at."""
    obs = check_observations(df, key, score, flag)
    ok = (
        (F.col("total_rows") >= F.lit(min_rows))
        & (F.col("null_key_rows") == 0)
        & F.coalesce(F.col("mean_score") >= F.lit(min_mean), F.lit(False))
        & (F.col("repeated_keys") == 0)
        & F.coalesce(F.col("active_pct") >= F.lit(min_active_pct), F.lit(False))
    )
    return obs.select(
        "total_rows", "mean_score", "active_pct",
        F.when(ok, F.lit("PASSED")).otherwise(F.lit("FAILED")).alias("status"),
        instant(as_of).alias("validated_at"),
    )


def check_not_empty(df: DataFrame) -> DataFrame:
    """One row: the table has at least one row."""
    return df.agg(F.count(F.lit(1)).cast("double").alias("observed")).select(
        F.lit("not_empty").alias("check"), "observed", F.lit(1.0).alias("threshold"),
        (F.col("observed") >= 1).alias("passed"))


def require_not_empty(df: DataFrame, what: str = "table") -> int:
    """Count rows and raise when there are none; returns the count."""
    n = df.count()
    if n < 1:
        raise DataQualityError(f"{what} is empty")
    return n


def raise_on_failed(checks: DataFrame, what: str = "validation") -> list[tuple]:
    """Collect the (small) check rows and raise when any failed, after listing them all."""
    rows = [tuple(r) for r in checks.orderBy("pos").select("check", "observed", "threshold", "passed").collect()]
    failed = [r for r in rows if not r[3]]
    if failed:
        detail = "; ".join(f"{c}: observed {o} vs threshold {t}" for c, o, t, _ in failed)
        raise DataQualityError(f"{what} failed: {detail}", rows)
    return rows
