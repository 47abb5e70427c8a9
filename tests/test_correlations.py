"""Correlations against numpy, with missing values and constant columns."""

from __future__ import annotations

import numpy as np

from meterflow.operators.trends import correlation_matrix


def test_correlations_equal_numpy_and_readings_are_read_in_batches(spark):
    draw = np.random.default_rng(4)
    a = draw.normal(1e6, 1, 30_000)
    b = a + draw.normal(0, 2, 30_000)
    rows = [(x, None if i % 7 == 0 else y, 0.1, None) for i, (x, y) in enumerate(zip(a.tolist(), b.tolist()))]
    table = spark.createDataFrame(rows, "a double, b double, constant double, missing double")
    matrix = correlation_matrix(table, table.columns)
    found = {(r.row_measure, r.col_measure): r.corr for r in matrix.collect()}
    both = np.arange(30_000) % 7 > 0
    assert len(found) == 16 and abs(found["a", "b"] - np.corrcoef(a[both], b[both])[0, 1]) < 1e-9
    assert found["a", "a"] == found["b", "b"] == 1 and found["a", "b"] == found["b", "a"]
    assert {pair for pair, corr in found.items() if corr is None} == {pair for pair in found if {"constant", "missing"} & {*pair}}
    assert "regr_sxy" not in matrix._jdf.queryExecution().executedPlan().toString()
    one = correlation_matrix(table.limit(1), table.columns)
    assert one.count() == correlation_matrix(table.limit(0), table.columns).count() == 16 and one.where("corr IS NOT NULL").isEmpty()
