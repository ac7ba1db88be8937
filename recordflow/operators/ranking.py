"""Top-k, best-per-group and range bucketing, all without one task per group.

* :func:`top_k` keeps ``row_number() <= k``; Spark inserts a partial
  ``WindowGroupLimit`` before the shuffle, so each map task forwards at most
  ``k`` rows per group however large the group.
* :func:`best_per_group` uses ``min_by`` over an ordering struct: a plain
  hash aggregate with map-side partial aggregation, no sort at all.
* :func:`running_sums` and :func:`sequence_numbers` order rows inside a group
  by cutting all groups into value ranges, whose number follows the size of
  the data, and starting each range at the sum of the lower ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.session import checkpoint_root

_RN = "__rank"


def top_k(df: DataFrame, by: Sequence[str], order_by: Sequence[Column], k: int,
          rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows per group under ``order_by``, optionally numbered 1..k.

    Without groups this is ``orderBy().limit(k)``, which Spark runs as a
    per-partition top-k merged at the end; only the ``k`` survivors are
    numbered.
    """
    if not by:
        best = df.orderBy(*order_by).limit(k)
        if not rank_col:
            return best
        return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    w = Window.partitionBy(*by).orderBy(*order_by)
    out = df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) <= k)
    return out.withColumnRenamed(_RN, rank_col) if rank_col else out.drop(_RN)


def best_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], keep: Sequence[str],
                   when: Column | None = None, extra: Sequence[Column] = ()) -> DataFrame:
    """Per group, the row whose ``order`` struct is smallest; rows failing ``when`` never win.

    ``order`` lists ascending sort keys (negate numbers for descending).
    ``extra`` are further aggregates of the whole group computed in the same
    pass. Groups where no row qualifies are absent.
    """
    ordering = F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)])
    if when is not None:
        ordering = F.when(when, ordering)
    best = F.min_by(F.struct(*[F.col(c) for c in keep]), ordering)
    out = df.groupBy(*by).agg(best.alias("__best"), *extra).where(F.col("__best").isNotNull())
    others = [c for c in out.columns if c not in (*by, "__best")]
    return out.select(*by, *[F.col(f"__best.{c}").alias(c) for c in keep], *others)


def _value_ranges(df: DataFrame, by: Sequence[str], order: str, out: str, ranges: int | None) -> DataFrame:
    """Number the value range of every row; within a group the numbers rise with ``order``.

    One range partitioning over group and value cuts all groups at once, so a
    large group covers many ranges. The checkpoint fixes the cut points,
    however often the rows are read or recomputed.
    """
    checkpoint_root(df.sparkSession)
    count = [ranges] if ranges else []
    return df.repartitionByRange(*count, *by, order).withColumn(out, F.spark_partition_id()).checkpoint()


def running_sums(df: DataFrame, by: Sequence[str], order: str, sums: Mapping[str, str],
                 ranges: int | None = None) -> DataFrame:
    """Add running sums within each group in ascending ``order`` (unique within a group).

    ``sums`` maps each new column to the column it adds up, the row itself
    included. Rows are summed within their value range, after one row that
    holds the total of the group's lower ranges, so no task sorts a whole
    group and nothing is joined. ``ranges`` defaults to the session's shuffle
    partitions.
    """
    tagged = _value_ranges(df, by, order, "__range", ranges)
    totals = tagged.groupBy(*by, "__range").agg(*[F.sum(c).alias(out) for out, c in sums.items()])
    lower = Window.partitionBy(*by).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*by, "__range", F.lit(False).alias("__row"),
                           *[F.sum(out).over(lower).alias(out) for out in sums])
    rows = tagged.withColumns({"__row": F.lit(True), **{out: F.col(c) for out, c in sums.items()}})
    upto = Window.partitionBy(*by, "__range").orderBy("__row", order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.unionByName(starts, allowMissingColumns=True) \
        .withColumns({out: F.sum(out).over(upto) for out in sums}).where("__row").drop("__row", "__range")


def sequence_numbers(df: DataFrame, by: Sequence[str], order: str, out: str, ranges: int | None = None) -> DataFrame:
    """Number rows 1, 2, 3 ... within each group in ascending ``order`` (unique within a group).

    Equal to ``row_number()`` over the group, without one task per group.
    """
    return running_sums(df.withColumn("__one", F.lit(1)), by, order, {out: "__one"}, ranges) \
        .withColumn(out, F.col(out).cast("int")).drop("__one")
