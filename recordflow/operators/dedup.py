"""Keeping one row per key under an explicit survivor order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__survivor_rank"


def deduplicate(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order_by``.

    Keys compare as stored and NULL keys form one group. Planned as a
    ``row_number() = 1`` window, which Spark turns into a partial
    ``WindowGroupLimit`` before the shuffle: each map task forwards at most
    one row per key, so a key holding a large share of the rows does not
    overload the task that owns it. Make ``order_by`` total (end it with
    tie-breakers) for a deterministic survivor.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def customer_survivor_order(score: str = "data_quality_score") -> list[Column]:
    """Survivor order of the customer ETL.

    Highest score, then the greatest ``created_at`` text (NULL lowest), then
    the latest arrival, then the smallest batch; the remaining columns break
    any tie left so the survivor never depends on input order.
    """
    return [
        F.col(score).desc_nulls_last(),
        F.col("created_at").desc_nulls_last(),
        F.col("ingested_at").desc_nulls_last(),
        F.col("batch_id").asc_nulls_last(),
        F.col("customer_name").asc_nulls_first(),
        F.col("email").asc_nulls_first(),
        F.col("phone").asc_nulls_first(),
        F.col("amount").asc_nulls_first(),
    ]


def catalog_survivor_order(score: str = "data_quality_score") -> list[Column]:
    """Survivor order of customer rows that carry no arrival time or batch.

    Highest score, then the greatest ``created_at`` text, cleaned name, email,
    phone and amount; NULL is lowest and NaN highest.
    """
    return [F.col(c).desc_nulls_last()
            for c in (score, "created_at", "customer_name", "email", "phone", "amount")]
