"""Whitened embeddings against exact fractions and numpy."""

from __future__ import annotations

import math

import numpy as np

from recordflow.llm.whitening import OFFSET, SCALE, cross_products, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, whitened string"


def _frame(spark, rows):
    return spark.createDataFrame([(i, v, 1, "x", "y") for i, v in rows], SCHEMA).repartition(4)


def _rows(count=300, size=12):
    rng = np.random.default_rng(5)
    mixed = rng.normal(size=(count, size)) @ rng.normal(size=(size, size)) / 8 + rng.normal(size=size)
    return [(i, [float(np.float32(c)) for c in v]) for i, v in enumerate(mixed)]


def test_cross_products_of_bit_planes():
    rng = np.random.default_rng(6)
    for high in (2, 1000, 1 << 30):
        x = rng.integers(-high, high, (130, 5))
        x[:, 2] = 7
        wide = x.astype(object)
        assert (cross_products(x) == wide.T @ wide).all()


def test_components_match_exact_covariance(spark):
    rows = _rows()
    rows += [rows[3], rows[3], (None, rows[4][1])]
    odd = [(900, None), (901, []), (902, [1.0, None] + [0.0] * 10), (903, [math.nan] + [0.0] * 11), (904, [math.inf] + [0.0] * 11),
           (905, [0.5] * 11)]
    got = whitened_embeddings(_frame(spark, rows + odd), 5).collect()
    x = np.array([[math.floor(SCALE * c) + OFFSET for c in v] for _, v in rows], object)
    n, sums = len(x), x.sum(axis=0)
    covariance = ((n * (x.T @ x) - np.outer(sums, sums)) / (n * n)).astype(float)
    values, vectors = np.linalg.eigh(covariance)
    assert len(got) == 5 * n and {r["n"] for r in got} == {n}
    deviations = {i: int(((n * row - sums) ** 2).sum()) for (i, _), row in zip(rows, x)}
    centred = {i: ((n * row - sums) / n).astype(float) for (i, _), row in zip(rows, x)}
    for r in got:
        value, vector = values[-r["component"]], vectors[:, -r["component"]]
        assert r["deviation"] == deviations[r["vec_id"]]
        assert math.isclose(r["squared_distance"], deviations[r["vec_id"]] / n ** 2)
        assert math.isclose(abs(r["whitened"]), abs(centred[r["vec_id"]] @ vector) / math.sqrt(value), rel_tol=1e-6, abs_tol=1e-8)
        assert math.isclose(r["explained"], value / np.trace(covariance), rel_tol=1e-9) and r["identity_error"] < 1e-8


def test_tables_without_spread(spark):
    assert whitened_embeddings(_frame(spark, [])).count() == 0
    assert whitened_embeddings(_frame(spark, [(1, None), (2, [])])).count() == 0
    same = whitened_embeddings(_frame(spark, [(1, [0.5, 1.0]), (2, [0.5, 1.0])])).collect()
    assert len(same) == 4 and {(r["deviation"], r["whitened"], r["explained"]) for r in same} == {(0, 0.0, 0.0)}
    large = whitened_embeddings(_frame(spark, [(i, [1e6 * (i % 2), 1.0]) for i in range(6000)]), 1).collect()
    assert {r["deviation"] for r in large} == {None} and len({r["squared_distance"] for r in large}) == 1
