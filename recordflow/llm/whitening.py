"""Embeddings turned into uncorrelated components of equal variance.

Entries become integers, so the covariance is exact whatever the order of the rows.
Each block of rows is sliced into bit planes: one bit of one dimension across all
rows, packed into 64-bit words. The cross-product of two dimensions is the number
of rows that have bit a of one and bit b of the other, weighted by 2^(a+b), over
all pairs of planes. Blocks are summed by Spark; the matrix is centred while still
an integer and only then decomposed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from recordflow.llm.frames import checkpointed, gathered_batches

#: An entry c becomes floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 1024, 100_000

#: Vectors with an entry of this size or more are left out, as their products would pass 38 digits.
LARGEST = float(1 << 20)

#: Bytes of vectors that are sliced at a time.
BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class Whitening:
    """What turns a vector into components."""

    rows: int
    sums: list[int]           # of the integer entries, for each dimension
    components: np.ndarray    # unit eigenvectors as columns, by falling eigenvalue
    eigenvalues: np.ndarray
    explained: np.ndarray     # each eigenvalue's share of the whole variance


def usable(vector: Column) -> Column:
    """Whether a vector has entries, and all are present and smaller than ``LARGEST``."""
    entries = vector.cast("array<double>")
    return F.coalesce((F.size(entries) > 0) & F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST)), F.lit(False))


def _integers(column: pa.Array) -> np.ndarray:
    """Entries of vectors of one length as integers, less ``OFFSET``."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * entries).astype(np.int64).reshape(len(column), -1)


def bit_planes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bits of each column of numbers from 0 up: words of 64 rows, and the column and weight of each plane."""
    widths = [int(v).bit_length() for v in values.max(axis=0)]
    column = np.repeat(np.arange(len(widths)), widths)
    bit = np.concatenate([np.arange(w) for w in widths]).astype(np.int64)
    padded = np.zeros((len(bit), -(-len(values) // 64) * 64), np.uint8)
    padded[:, :len(values)] = (values.T[column] >> bit[:, None]) & 1
    return np.packbits(padded, axis=1).view(np.uint64), column, bit


def cross_products(values: np.ndarray) -> np.ndarray:
    """For each pair of columns of an integer matrix the sum of their products, as exact Python integers."""
    rows, size = values.shape
    least = values.min(axis=0)
    planes, column, bit = bit_planes(values - least)
    common = np.zeros((len(bit), len(bit)), np.int64)
    for k in range(len(bit)):
        common[k, k:] = np.bitwise_count(planes[k:] & planes[k]).sum(axis=1, dtype=np.int64)
    weights = np.array([1 << int(b) for b in bit], object)
    common = np.maximum(common, common.T) * weights * weights[:, None]
    columns, total = np.zeros((size, len(bit)), object), np.zeros((size, size), object)
    np.add.at(columns, column, common)
    np.add.at(total, column, columns.T)
    # the least value of each column was taken off before slicing
    sums, least = (values - least).sum(axis=0).astype(object), least.astype(object)
    return total + np.outer(least, sums) + np.outer(sums, least) + rows * np.outer(least, least)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each length of vectors: rows (-1, -1), sums (i, -1) and cross-products (i, j) with i <= j."""
    found: dict[int, list] = {}
    for batch in gathered_batches(batches, "vector", BLOCK_BYTES):
        lengths = np.asarray(batch.column("vector").value_lengths())
        for size in np.unique(lengths).tolist():
            x = _integers(batch.column("vector").filter(pa.array(lengths == size)))
            new = [len(x), x.sum(axis=0).astype(object), cross_products(x)]
            found[size] = [a + b for a, b in zip(found[size], new)] if size in found else new
    for size, (rows, sums, products) in found.items():
        i, j = np.triu_indices(size)
        totals = [rows, *sums, *products[i, j]]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(len(totals), size)), pa.array([-1, *range(size), *i.tolist()]), pa.array([-1, *[-1] * size, *j.tolist()]),
            pa.array(map(Decimal, totals), pa.decimal128(38, 0))], ["size", "i", "j", "total"])


def fit_whitening(vectors: DataFrame, components: int = 8, *, vector_col: str = "embedding") -> Whitening | None:
    """Learn the components from every usable vector; None if there is none.

    Only sums reach the driver: one number for each pair of dimensions. If vectors differ in length, those of the most
    frequent length count (of equally frequent ones, the longest).
    """
    usable_rows = vectors.where(usable(F.col(vector_col))).select(F.col(vector_col).cast("array<double>").alias("vector"))
    totals = (usable_rows.mapInArrow(_sums, "size long, i long, j long, total decimal(38,0)")
              .groupBy("size", "i", "j").agg(F.sum("total").alias("total")))
    totals = checkpointed(totals)
    most = totals.where("i = -1").orderBy(F.desc("total"), F.desc("size")).first()
    if most is None:
        return None
    size, n = most["size"], int(most["total"])
    sums, centred = [0] * size, np.zeros((size, size), object)
    found = totals.where((F.col("size") == size) & (F.col("i") >= 0)).select("i", "j", "total").toArrow()
    for i, j, total in zip(*(column.to_pylist() for column in found.columns)):
        if j < 0:
            sums[i] = int(total)
        else:
            centred[i, j] = centred[j, i] = int(total)
    centred = n * centred - np.outer(np.array(sums, object), np.array(sums, object))
    covariance = np.array([[int(v) / (n * n) for v in row] for row in centred])
    values, columns = np.linalg.eigh(covariance)
    values, columns = values[::-1][:components], columns[:, ::-1][:, :components]
    trace = int(np.trace(centred)) / (n * n)
    values = np.where(values > 1e-12 * trace, values, 0.0)
    return Whitening(n, [s + n * OFFSET for s in sums], columns, values, values / trace if trace else values)


def whitened_vectors(vectors: DataFrame, model: Whitening, *, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id``, ``deviation``, ``squared_distance`` and ``whitened``, an array with one number for each component.

    ``squared_distance`` is that of the vector's integers from their mean and ``deviation`` the same times n^2, an exact
    integer; NULL where it passes 64 bits. A component without variance is 0. Rows that :func:`usable` or the vectors'
    common length rules out are left out; repeated rows stay.
    """
    n, size = model.rows, len(model.sums)
    # distances are taken from the whole number next to the mean, which keeps every product small
    middle = [round(s / n) - OFFSET for s in model.sums]
    rest = [s - n * (m + OFFSET) for s, m in zip(model.sums, middle)]
    scales = np.divide(1.0, np.sqrt(model.eigenvalues), out=np.zeros_like(model.eigenvalues), where=model.eigenvalues > 0)
    turn = model.components * scales

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _integers(batch.column("vector")) - np.array(middle, np.int64)
            squares, mixed = (x.astype(object) ** 2).sum(axis=1), x.astype(object) @ np.array(rest, object)
            exact = [n * n * int(a) - 2 * n * int(b) + sum(r * r for r in rest) for a, b in zip(squares, mixed)]
            turned = (x - np.array(rest) / n) @ turn
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id"), pa.array([v if v < 1 << 63 else None for v in exact], pa.int64()),
                pa.array([v / (n * n) for v in exact], pa.float64()), pa.array(list(turned), pa.list_(pa.float64()))],
                ["vec_id", "deviation", "squared_distance", "whitened"])

    vector = F.col(vector_col)
    rows = vectors.where(usable(vector) & (F.size(vector) == size)).select(
        F.col(id_col).cast("long").alias("vec_id"), vector.cast("array<double>").alias("vector"))
    return rows.mapInArrow(whiten, "vec_id long, deviation long, squared_distance double, whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest difference between the covariance of all whitened vectors and the identity."""
    entry = lambda i: F.col("whitened")[i]
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    found = whitened.agg(*[F.covar_pop(entry(i), entry(j)) for i, j in pairs]).first()
    return max(abs(v - (i == j)) for v, (i, j) in zip(found, pairs))


def whitened_embeddings(vectors: DataFrame, components: int = 8, *, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row for each usable vector and component, numbered from 1 by falling variance.

    Returns ``vec_id, component, n, deviation, whitened, explained, identity_error, squared_distance``; see
    :func:`whitened_vectors`. ``explained`` is the component's share of the whole variance. A table without usable
    vectors gives no rows.
    """
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double, squared_distance double")
    model = fit_whitening(vectors, components, vector_col=vector_col)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = checkpointed(whitened_vectors(vectors, model, id_col=id_col, vector_col=vector_col))
    error = identity_error(rows, len(model.eigenvalues))
    explained = F.array(*map(F.lit, model.explained.tolist()))
    return (rows.select("*", F.posexplode("whitened").alias("at", "value"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation",
                    F.col("value").alias("whitened"), F.get(explained, F.col("at")).alias("explained"),
                    F.lit(error).alias("identity_error"), "squared_distance"))
