"""From raw documents to packed training windows.

Every stage takes ``(spark, docs, data_dir)`` and works on all that the stage
before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.llm.benchmark_leaks import without_leaks
from recordflow.llm.exact_copies import without_exact_copies
from recordflow.llm.near_copies import without_near_copies
from recordflow.llm.queries import TOXIC_SCORE, packed_pieces, table, toxicity_model
from recordflow.llm.toxicity import without_toxic
from recordflow.session import new_work_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not score as toxic."""
    return without_toxic(docs, toxicity_model(docs, table(spark, data_dir, "labels")), TOXIC_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_leaks(docs, table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of the remaining documents in windows of 1024 tokens."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written to shared storage and read again."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        folder = new_work_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
