"""Steps that several corpus operators share: reading ids and texts, bounded
slices of Arrow batches, groups of documents and cutting lineage."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from recordflow.session import checkpoint_root

#: Bytes of text that one Python call works on at a time.
SLICE_BYTES = 8 << 20


def id_and_text(docs: DataFrame, id_col: str, text_col: str, *more: str) -> DataFrame:
    """``doc`` (the id as long), ``text`` (NULL becomes empty) and the named columns."""
    return docs.select(F.col(id_col).cast("long").alias("doc"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), *more)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder and read from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def one_row_each(docs: DataFrame, key: Column, rank: Column, kept: DataFrame) -> DataFrame:
    """Of the rows of ``docs`` with each ``key`` in ``kept``, the one of the highest ``rank``, all columns unchanged.

    Keys are never NULL. The join leaves rows of a key together, so choosing needs no shuffle of its own.
    """
    rows = docs.select(key.alias("key"), rank.alias("rank"), F.struct("*").alias("row"))
    return rows.join(kept, "key", "left_semi").groupBy("key").agg(F.max_by("row", "rank").alias("row")).select("row.*")


def text_groups(texts: DataFrame, group_bytes: int) -> int:
    """How many groups of about ``group_bytes`` the whole texts make."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, math.ceil(total / group_bytes))


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text",
                  limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``limit`` bytes of text; a longer text is one slice.

    What the caller no longer uses of a slice goes back to the system before the next one,
    since Python workers stay for later tasks.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
                pa.default_memory_pool().release_unused()


def gathered_batches(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least ``limit`` bytes of ``column``, but for the last."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.column(column).nbytes
        if size >= limit:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, size = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()
