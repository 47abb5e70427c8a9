"""Whitening against numpy's eigenvectors of the whole covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.llm import whitening
from meterflow.llm.queries import whitened_vectors


def scatter(rows):
    centred = rows - rows.mean(axis=0)
    return centred.T @ centred


def spectrum_of(rows):
    found = whitening.Spectrum.empty(rows.shape[1])
    for row in rows:
        found.add(row)
    return found


def drawn(kind):
    draw = np.random.default_rng(3)
    if kind == "full":
        return draw.normal(size=(400, 12)) * np.linspace(0.01, 5, 12) + 1_000
    if kind == "repeated rows":
        return np.repeat(draw.normal(size=(5, 12)), 40, axis=0)
    if kind == "equal variances":
        return np.concatenate([np.eye(12), -np.eye(12)])
    return np.ones((30, 12))


@pytest.mark.parametrize("kind", ["full", "repeated rows", "equal variances", "constant"])
def test_updates_and_merges_keep_the_eigenvectors(kind):
    rows = drawn(kind)
    one, other = spectrum_of(rows[::2]), spectrum_of(rows[1::2])
    one.merge(other)
    want = scatter(rows)
    assert one.basis.T @ one.basis == pytest.approx(np.eye(12), abs=1e-12)
    assert (one.basis * one.values) @ one.basis.T == pytest.approx(want, abs=1e-11 * max(np.abs(want).max(), 1))


def test_secular_roots_lie_between_the_poles():
    poles, squares = np.array([0.0, 1e-9, 1.0, 1e6]), np.array([1e-12, 3.0, 1e-20, 5.0])
    roots, distances = whitening.secular_roots(poles, squares)
    assert (roots >= poles).all() and (roots[:-1] <= poles[1:]).all()
    assert roots == pytest.approx(np.linalg.eigvalsh(np.diag(poles) + np.sqrt(np.outer(squares, squares))), abs=1e-8)


def test_query_equals_eigenvectors_of_the_covariance(spark, tmp_path):
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(300, 10)) * np.linspace(0.2, 3, 10)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(i, vectors[0].tolist()) for i in range(300, 320)]
    unusable = [(900, None), (901, [None] * 10), (902, [float("nan")] * 10), (903, [float("inf")] * 10), (904, [])]
    table = spark.createDataFrame(rows + unusable, "vec_id long, embedding array<float>")
    table.repartition(40).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitened_vectors(spark, str(tmp_path)).collect()

    steps = np.array([np.floor(np.array(v, np.float64) * 1024) + 100_000 for _, v in rows])
    n = len(steps)
    values, components = np.linalg.eigh(scatter(steps) / n)
    assert len(found) == 8 * n
    for row in found:
        i, at = row.vec_id, -row.component
        want = (steps[i] - steps.mean(axis=0)) @ components[:, at] / np.sqrt(values[at])
        assert abs(row.whitened) == pytest.approx(abs(want), abs=1e-9)
        assert row.deviation == sum(int(d) ** 2 for d in n * steps[i] - steps.sum(axis=0))
        assert row.n == n and row.explained == pytest.approx(values[at] / values.sum()) and row.identity_error < 1e-9


def test_vectors_without_variance_and_empty_tables(spark, tmp_path):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    table.write.parquet(f"{tmp_path}/same/embeddings.parquet")
    found = whitened_vectors(spark, f"{tmp_path}/same").collect()
    assert len(found) == 4 and {(r.whitened, r.explained, r.identity_error, r.deviation) for r in found} == {(None, None, None, 0)}
    table.where(F.lit(False)).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert whitened_vectors(spark, f"{tmp_path}/none").count() == 0
