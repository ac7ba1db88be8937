"""Catalog-table reads, writes and maintenance.

Writers replace rows and schema (never append unless asked), so a job that is
rerun after a failure leaves exactly one copy of its output.
"""

from __future__ import annotations

import uuid

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow.sources.schemas import SOURCE_SCHEMAS


def read_source(spark: SparkSession, folder: str, name: str,
                schema: StructType | None = None) -> DataFrame:
    """Scan ``<folder>/<name>.parquet`` with the declared types of its known columns.

    A declared column that the file lacks is an error, and so is one that
    cannot take its declared type. Columns beyond the declared ones pass through.
    """
    schema = schema if schema is not None else SOURCE_SCHEMAS.get(name)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if schema is None:
        return spark.read.parquet(path)
    stored = spark.read.parquet(path).schema
    missing = [c for c in schema.names if c not in stored.names]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    more = [f for f in stored.fields if f.name not in schema.names]
    return spark.read.schema(StructType([*schema.fields, *more])).parquet(path)


def ensure_namespace(spark: SparkSession, name: str, make_current: bool = False) -> None:
    """Create the namespace when missing; optionally make it current."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{name}`")
    if make_current:
        spark.catalog.setCurrentDatabase(name)


def replace_table(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Overwrite a catalog table's rows and schema with ``df``.

    A rewrite of the old rows that is still pending in a staging table is
    discarded, so it can never come back over the new ones.
    """
    df.sparkSession.sql(f"DROP TABLE IF EXISTS {staging_name(name)}")
    _save(df, name, fmt)


def _save(df: DataFrame, name: str, fmt: str, *partitions: str) -> None:
    """Write a table; files that a killed write left at its usual place are kept out of it."""
    try:
        df.write.mode("overwrite").format(fmt).partitionBy(*partitions).saveAsTable(name)
    except PySparkException as error:
        if error.getCondition() != "LOCATION_ALREADY_EXISTS":
            raise
        spark = df.sparkSession
        namespace, _, table = name.rpartition(".")
        described = spark.sql(f"DESCRIBE NAMESPACE {namespace or spark.catalog.currentDatabase()}")
        folder = described.where("info_name = 'Location'").first()["info_value"]
        place = f"{folder.rstrip('/')}/{table.strip('`')}-{uuid.uuid4().hex[:12]}"
        df.write.mode("overwrite").format(fmt).partitionBy(*partitions).option("path", place).saveAsTable(name)


def append_rows(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Append rows to a log table, creating it on first use."""
    df.write.mode("append").format(fmt).saveAsTable(name)


def _same_columns(a: StructType, b: StructType) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def overwrite_rows(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Overwrite rows only: a schema different from the stored table is rejected."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        stored = spark.table(name).schema
        if not _same_columns(stored, df.schema):
            raise ValueError(
                f"schema of {name} is {stored.simpleString()}, refusing rows of {df.schema.simpleString()}")
    replace_table(df, name, fmt)


def write_balanced(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Replace a table, letting adaptive execution size its output files.

    The ``rebalance`` hint adds one round-robin exchange whose partitions AQE
    coalesces (or splits) to the advisory partition size, so each task writes
    one well-sized file whatever the upstream partitioning.
    """
    replace_table(df.hint("rebalance"), name, fmt)


def file_count(spark: SparkSession, name: str) -> int:
    """Number of data files behind a table (a metadata listing)."""
    return len(spark.table(name).inputFiles())


def overwrite_partitions(df: DataFrame, name: str) -> None:
    """Replace those partitions of a table that ``df`` has rows for; the others stay as they are.

    A table without partitions is replaced as a whole.
    """
    spark = df.sparkSession
    mode = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        df.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(mode, previous)


#: Partition column of keyed tables, and the table property that holds the number of partitions.
KEY_PART, _KEY_PARTS = "key_part", "recordflow.key_parts"


def key_part(key: str, parts: int) -> Column:
    """The partition of a keyed table that a key belongs to; all NULL keys share one."""
    return F.pmod(F.hash(F.col(key)), F.lit(parts)).cast("int")


def table_property(spark: SparkSession, name: str, key: str) -> str | None:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}.get(key)


def figures_table(name: str) -> str:
    """The table beside a keyed one that holds its figures."""
    return f"{name}_figures"


def write_keyed(df: DataFrame, name: str, key: str, parts: int, fmt: str = "parquet") -> None:
    """Replace a table with ``df`` in ``parts`` partitions by a hash of ``key``, so that a merge rewrites only some.

    Choose ``parts`` so that a partition fills one or a few files. The table has one more column, ``key_part``.
    """
    spark = df.sparkSession
    rows = df.withColumn(KEY_PART, key_part(key, parts))
    for outdated in (staging_name(name), figures_table(name)):
        spark.sql(f"DROP TABLE IF EXISTS {outdated}")
    _save(rows.limit(0), name, fmt, KEY_PART)
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{_KEY_PARTS}' = '{parts}')")
    overwrite_partitions(rows.hint("rebalance", F.col(KEY_PART)), name)


def key_parts(spark: SparkSession, name: str) -> int | None:
    """The number of partitions of a keyed table; None for any other table."""
    found = table_property(spark, name, _KEY_PARTS)
    return int(found) if found else None


_READY = "recordflow.staging_ready"


def staging_name(target: str) -> str:
    """The one staging table through which every job rewrites ``target``."""
    return f"{target}__staging"


def _publish(spark: SparkSession, staging: str, target: str, parts: list[int] | None = None) -> None:
    rows = spark.table(staging)
    overwrite_partitions(rows if parts is None else rows.where(F.col(KEY_PART).isin(parts)), target)
    spark.sql(f"DROP TABLE IF EXISTS {staging}")
    spark.catalog.refreshTable(target)


def recover_staged(spark: SparkSession, target: str) -> bool:
    """Redo the publish of a rewrite that stopped while overwriting ``target``.

    A staging table marked ready holds the complete new content; copying it
    into the target again is harmless. Returns whether anything was redone.
    """
    staging = staging_name(target)
    if not spark.catalog.tableExists(staging):
        return False
    if table_property(spark, staging, _READY) != "true":
        return False
    _publish(spark, staging, target)
    return True


def overwrite_through_staging(df: DataFrame, target: str, balanced: bool = False,
                              fmt: str = "parquet", changed: str | None = None) -> bool:
    """Replace ``target``'s rows with ``df``, which may read ``target`` itself.

    ``df`` is written to a staging table (a table cannot be overwritten while
    it is being read), which is then marked ready; the target is overwritten
    from that copy and the staging table dropped. A stop during the final
    overwrite is repaired by :func:`recover_staged` on the next call, which
    every caller makes first.

    With ``changed`` naming a boolean column of ``df``, the target is left
    alone when no staged row is flagged (the rewrite would change nothing);
    the column itself is not published. Of a keyed table ``df`` may hold only
    some partitions, all of their rows: the others stay, and so do those
    without a flagged row. Returns whether the target was rewritten.
    """
    spark = df.sparkSession
    staging = staging_name(target)
    keyed = [KEY_PART] if key_parts(spark, target) else []
    _save(df.hint("rebalance", *keyed) if balanced else df, staging, fmt, *keyed)
    parts = None
    if changed is not None:
        flagged = spark.table(staging).where(F.col(changed))
        if flagged.isEmpty():
            spark.sql(f"DROP TABLE IF EXISTS {staging}")
            return False
        parts = [r[0] for r in flagged.select(*keyed).distinct().collect()] if keyed else None
    spark.sql(f"ALTER TABLE {staging} SET TBLPROPERTIES ('{_READY}' = 'true')")
    _publish(spark, staging, target, parts)
    return True


def compact_table(spark: SparkSession, name: str, fmt: str = "parquet") -> None:
    """Rewrite a table into fewer, larger files without changing its rows.

    A rewrite that stopped earlier is completed first. The rows then pass
    through a staging table in balanced files (:func:`overwrite_through_staging`).
    """
    recover_staged(spark, name)
    overwrite_through_staging(spark.table(name), name, balanced=True, fmt=fmt)


def analyze_table(spark: SparkSession, name: str) -> DataFrame:
    """Compute table-level statistics, store them in the catalog and report them.

    Returns one row ``(table_name, row_count, size_in_bytes)`` read back from
    the catalog, so what is reported is what later planning will see.
    """
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS")
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
    stats = described.where(F.col("col_name") == "Statistics").select(
        F.lit(name).alias("table_name"),
        F.regexp_extract("data_type", r"(\d+) rows", 1).cast("long").alias("row_count"),
        F.regexp_extract("data_type", r"(\d+) bytes", 1).cast("long").alias("size_in_bytes"),
    )
    return stats


def table_schema(spark: SparkSession, name: str) -> DataFrame:
    """Column names and types of a catalog table."""
    return spark.sql(f"DESCRIBE TABLE {name}").where(~F.col("col_name").startswith("#")) \
        .select("col_name", "data_type")
