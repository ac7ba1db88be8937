"""Upserting newly arrived customer records into the published final table.

The merge keeps, per key, the survivor under the ETL's order among the
current row and the arriving rows, so the table always equals a full ETL run
over everything that has arrived (apart from the audit timestamps of the run
that last wrote a row). The current row wins exact ties, which makes
re-merging an increment a no-op and merging in any number of slices give the
same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.timeparts import AsOf
from recordflow.operators.dedup import customer_survivor_order, deduplicate
from recordflow.operators.kept_figures import refresh_figures
from recordflow.plans import customer_etl as etl
from recordflow.sources.tables import (KEY_PART, figures_table, key_part, key_parts, overwrite_through_staging,
                                       recover_staged)

_ORIGIN = "__arriving"


def merge_survivors(current: DataFrame, incoming: DataFrame, flag: str | None = None) -> DataFrame:
    """Per key, the better of the current row and the arriving candidates.

    With ``flag``, a boolean column of that name marks survivors that came
    from the arriving rows, i.e. the keys the merge changes.
    """
    columns = current.columns
    both = current.withColumn(_ORIGIN, F.lit(0)).unionByName(
        incoming.select(*columns).withColumn(_ORIGIN, F.lit(1)))
    order = customer_survivor_order(etl.SCORE) + [F.col(_ORIGIN).asc()]
    survivors = deduplicate(both, [etl.KEY], order)
    if flag:
        return survivors.select(*columns, (F.col(_ORIGIN) == 1).alias(flag))
    return survivors.select(*columns)


def merge_increment(spark: SparkSession, final_table: str, increment: DataFrame, as_of: AsOf = None,
                    source_system: str = "sample_dataset", environment: str = "dev") -> bool:
    """Clean, score and de-duplicate ``increment``, then upsert it into ``final_table``.

    Of a table written by :func:`~recordflow.sources.tables.write_keyed`, only
    the partitions that the arriving keys belong to are read and only those
    with a new survivor are rewritten; any other table is rewritten as a whole.
    The merged rows pass through a staging copy
    (:func:`~recordflow.sources.tables.overwrite_through_staging`). A run
    stopped during the final overwrite is completed by the next call before
    it merges anything new, so a restart neither loses nor doubles an
    increment. When no arriving row beats a current one (a replayed
    increment, for instance) the final table is not rewritten at all.
    The stored figures of a keyed table (:mod:`~recordflow.operators.kept_figures`)
    follow the partitions that the increment touched. Returns whether the
    table changed.
    """
    recover_staged(spark, final_table)
    incoming = etl.final_rows(increment, source_system, environment, as_of)
    spark.catalog.refreshTable(final_table)
    current, parts = spark.table(final_table), key_parts(spark, final_table)
    if parts:
        touched = [r[0] for r in increment.select(key_part(etl.KEY, parts)).distinct().collect()]
        current = current.where(F.col(KEY_PART).isin(touched))
        incoming = incoming.withColumn(KEY_PART, key_part(etl.KEY, parts))
    merged = merge_survivors(current, incoming, flag="__changed")
    changed = overwrite_through_staging(merged, final_table, changed="__changed")
    if parts:
        refresh_figures(spark, final_table, touched if spark.catalog.tableExists(figures_table(final_table)) else None)
    return changed
