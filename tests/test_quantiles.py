"""The exact quantile engine against a brute-force computation."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from meterflow.operators import quantiles
from meterflow.operators.cleaning import fit_cleaning
from meterflow.operators.quantiles import COLLECTED, approx_quantiles, exact_quantile_by, exact_quantile_values, select_column_ranks


def brute_quantile(values, p):
    v = sorted(values)
    n = len(v)
    h = p * (n - 1)
    lo = math.floor(h)
    hi = min(lo + 1, n - 1)
    if h == lo:
        return v[lo]
    if p == 0.5:
        return (v[lo] + v[hi]) / 2
    return v[lo] + (h - lo) * (v[hi] - v[lo])


def test_fixture_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    n, (median, cap) = exact_quantile_values(df, ["x"], [0.5, 0.99])["x"]
    assert n == 4 and median == 2.5 and cap == pytest.approx(9.79)


@pytest.mark.parametrize("seed", [1, 2])
def test_grouped_quantiles_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for g in range(3):
        size = [1, 40, 900][g]
        for _ in range(size):
            # heavy duplicates, a hot value and some nulls
            v = rnd.choice([None, 0.0, 0.0, 5.5, rnd.randint(0, 50) / 4, rnd.gauss(10, 3)])
            rows.append((g, v, rnd.randint(-3, 3) * 1.0))
    df = spark.createDataFrame(rows, "g int, a double, b double")
    for p in [0.0, 0.25, 0.5, 0.99, 1.0]:
        got = {r.g: r for r in exact_quantile_by(df, ["a", "b"], p, ["g"], "q_").collect()}
        for g in range(3):
            for col, idx in (("a", 1), ("b", 2)):
                vals = [r[idx] for r in rows if r[0] == g and r[idx] is not None]
                want = pytest.approx(brute_quantile(vals, p), rel=1e-14, abs=1e-14) if vals else None
                assert got[g][f"q_{col}"] == want, (g, col, p)


def test_approx_quantiles_rank_error(spark):
    data = np.random.default_rng(7).gamma(2.0, 10.0, 20_000).round(2)
    df = spark.createDataFrame([(float(x),) for x in data], "u double")
    row = approx_quantiles(df, ["u"], [0.5, 0.9, 0.99], names=["p50", "p90", "p99"]).first()
    s = np.sort(data)
    n = len(s)
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        below = np.searchsorted(s, v, side="left")
        at_or_below = np.searchsorted(s, v, side="right")
        assert below < q * n + 0.001 * n and at_or_below >= q * n - 0.001 * n


@pytest.mark.parametrize("sample_size", [50, 10_000_000])
def test_whole_column_path_matches_brute_force(spark, sample_size):
    rnd = random.Random(11)
    rows = [(rnd.choice([None, 1.0, rnd.gauss(20, 5), rnd.randint(0, 9) * 1.0]), float(i % 13)) for i in range(3000)]
    df = spark.createDataFrame(rows, "a double, b double")
    probs = [0.0, 0.5, 0.99, 1.0]
    got = exact_quantile_values(df, ["a", "b"], probs, sample_size=sample_size)
    for idx, c in enumerate(["a", "b"]):
        vals = [r[idx] for r in rows if r[idx] is not None]
        assert got[c][0] == len(vals)
        assert got[c][1] == [brute_quantile(vals, p) for p in probs]


def test_ties_long_columns_and_several_rounds(spark, monkeypatch):
    """A value that fills half a column, and whole numbers beyond the range in which doubles are exact."""
    draw = np.random.default_rng(5)
    tied = np.where(draw.random(60_000) < 0.5, 7.25, draw.normal(7, 3, 60_000).round(3))
    whole = draw.integers(-(2**62), 2**62, 60_000)
    table = spark.createDataFrame(list(zip(tied.tolist(), whole.tolist())), "a double, b long")
    ranks = [0, 14_999, 30_000, 59_400, 59_999]
    for limit in (COLLECTED, 100):
        found = select_column_ranks(table, {c: [(k, k) for k in ranks] for c in "ab"}, {"a": 60_000, "b": 60_000}, limit)
        assert [found["a", k] for k in ranks] == np.sort(tied)[ranks].tolist()
        assert [found["b", k] for k in ranks] == np.sort(whole)[ranks].tolist()


@pytest.mark.parametrize("values", [[1.0, 2.0, 3.0, 10.0, None], [5.0, None, None, None], [None, None], [1.0, 1.0, 9.0] + [None] * 40])
def test_medians_and_caps_of_filled_columns(spark, values):
    params = fit_cleaning(spark.createDataFrame([(v,) for v in values], "x double"), ["x"])
    known = [v for v in values if v is not None]
    median = brute_quantile(known, 0.5) if known else None
    assert params.medians["x"] == median and params.nulls["x"] == len(values) - len(known)
    assert params.caps["x"] == (brute_quantile([median if v is None else v for v in values], 0.99) if known else None)


def test_ranks_of_a_long_column_take_two_passes_that_send_on_few_values(spark, monkeypatch):
    draw = np.random.default_rng(8).normal(0, 1e9, 80_000)
    table = spark.createDataFrame([(v,) for v in draw.tolist()], "x double").repartition(4)
    sent, summaries = [], quantiles._summaries

    def counted(df, spans, most):
        found = summaries(df, spans, most)
        sent.append((found.count(), len(spans)))
        return found

    monkeypatch.setattr(quantiles, "_summaries", counted)
    ranks = [0, 40_000, 79_200]
    found = select_column_ranks(table, {"x": [(k, k) for k in ranks]}, {"x": 80_000}, 500)
    assert [found["x", k] for k in ranks] == np.sort(draw)[ranks].tolist()
    assert len(sent) == 2 and all(rows <= 4 * spans * 501 for rows, spans in sent)


def test_ranks_of_infinite_missing_and_extreme_values(spark):
    rows = [(-(2**63), float("nan")), (2**63 - 1, float("-inf")), (7, -0.0), (5, float("inf")), (None, None)]
    found = select_column_ranks(spark.createDataFrame(rows, "a long, b double"), {c: [(k, k) for k in range(4)] for c in "ab"}, {"a": 4, "b": 4})
    assert [found["a", k] for k in range(4)] == [-(2**63), 5, 7, 2**63 - 1]
    assert [found["b", k] for k in range(3)] == [float("-inf"), 0.0, float("inf")] and math.isnan(found["b", 3])


@pytest.mark.parametrize("limit", [4, 1_000])
def test_ranks_where_a_few_values_fill_the_column(spark, limit):
    """Ranks at the edges between long runs of equal values, and among the few values between two runs."""
    values = np.sort(np.concatenate([np.repeat([1.0, 2.0, 9.0], 20_000), np.linspace(3, 8, 3_000)]))
    table = spark.createDataFrame([(v,) for v in values.tolist()], "x double").repartition(3)
    ranks = [0, 19_999, 20_000, 39_999, 40_000, 41_500, 42_999, 43_000, 62_999]
    found = select_column_ranks(table, {"x": [(k, k) for k in ranks]}, {"x": len(values)}, limit)
    assert [found["x", k] for k in ranks] == values[ranks].tolist()
