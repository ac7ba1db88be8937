"""Audit and lineage columns stamped by the ETL stages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.timeparts import AsOf, instant, to_utc_datetime, utc_date_text


def add_lineage(df: DataFrame, source_system: str = "sample_dataset", environment: str = "dev",
                as_of: AsOf = None) -> DataFrame:
    """Append ``extraction_timestamp``, ``source_system`` and ``environment``.

    Extra input columns pass through untouched.
    """
    return df.withColumns({
        "extraction_timestamp": instant(as_of),
        "source_system": F.lit(source_system),
        "environment": F.lit(environment),
    })


def stamp_stage(df: DataFrame, column: str = "transformation_timestamp", as_of: AsOf = None) -> DataFrame:
    """Append a stage timestamp (``as_of``, or the query start time)."""
    return df.withColumn(column, instant(as_of))


def flag_active(score: Column | str, threshold: float = 0.5) -> Column:
    """True when the score reaches the threshold (inclusive)."""
    score = F.col(score) if isinstance(score, str) else score
    return score >= F.lit(threshold)


def stamp_load(df: DataFrame, as_of: AsOf = None, score: str = "data_quality_score",
               threshold: float = 0.5) -> DataFrame:
    """Append ``load_timestamp``, its UTC ``load_date`` text and ``is_active``."""
    moment = to_utc_datetime(as_of)
    load_date = F.lit(moment.strftime("%Y-%m-%d")) if moment else utc_date_text(F.current_timestamp())
    return df.withColumns({
        "load_timestamp": instant(as_of),
        "load_date": load_date,
        "is_active": flag_active(score, threshold),
    })
