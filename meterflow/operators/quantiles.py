"""Exact and approximate quantiles.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer.  That suits groups of bounded size (``exact_quantile_by``),
but not a whole table.  ``exact_quantile_values`` therefore selects the order
statistics of whole columns in a few passes: sorted blocks of rows send on
some of their values, which bound the wanted one from both sides.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accuracy of percentile_approx (relative rank error 1 / accuracy).
SKETCH_ACCURACY = 10_000


def to_long(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """One row per (row, column) with a non-null value: by..., column_name, v."""
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])
    )
    return (
        df.select(*by, cells.alias("cell"))
        .select(*by, "cell.column_name", "cell.v")
        .where(F.col("v").isNotNull())
    )


def rank_targets(n: int, probs: Sequence[float]) -> list[tuple[int, int]]:
    out = []
    for j, p in enumerate(probs):
        k0 = math.floor(float(p) * (n - 1))
        out.append((2 * j, k0))
        out.append((2 * j + 1, min(k0 + 1, n - 1)))
    return out


def interpolate(p: float, n: int, v0: float, v1: float) -> float:
    h = float(p) * (n - 1)
    frac = h - math.floor(h)
    if frac == 0:
        return v0
    if p == 0.5:
        return (v0 + v1) / 2
    return v0 + frac * (v1 - v0)


# Values of a column that a block of rows sends on in one pass, at most.
COLLECTED = 1_000
# Rows that a task sorts at a time.
BLOCK_ROWS = 1_000_000
LEAST, MOST = -(2**63), 2**63 - 1


def _keys(column: pa.ChunkedArray) -> np.ndarray:
    """The non-null values as whole numbers in the same order; NaN comes last."""
    values = column.drop_null().to_numpy()
    if values.dtype.kind != "f":
        return values.astype(np.int64)
    bits = np.where(np.isnan(values), np.nan, values + 0.0).astype(np.float64).view(np.int64)
    return bits ^ ((bits >> 63) & MOST)


def _value(key: int, whole: bool) -> float | int:
    return key if whole else float(np.int64(key ^ ((key >> 63) & MOST)).view(np.float64))


def _summaries(df: DataFrame, spans: list[tuple[str, int, int]], most: int) -> DataFrame:
    """(span, key, below, upto): some different values of each span, per block of rows.

    A span is a column and the least and greatest key wanted.  ``below`` summed
    over all keys less than a value is the most values that can lie below it,
    ``upto`` summed up to a value the fewest that lie there or below.
    """
    names = df.columns

    def summary(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        keys = {c: _keys(rows[c]) for c in {c for c, _, _ in spans}}
        for number, (c, low, high) in enumerate(spans):
            inside, times = np.unique(keys[c][(keys[c] >= low) & (keys[c] <= high)], return_counts=True)
            ends = np.cumsum(times)
            size, half, at = times.sum(), most // 2, np.arange(len(inside))
            if len(inside) > half:
                # Half of them are evenly spaced among all values, half among the different ones.
                evenly = np.searchsorted(ends, np.linspace(0, size - 1, half).astype(np.int64), side="right")
                at = np.union1d(evenly, np.linspace(0, len(inside) - 1, half).astype(np.int64))
            under = np.count_nonzero(keys[c] < low)
            columns = [
                pa.array(np.full(len(at) + 1, number, np.int32)),
                # what lies below the span has no key and sorts first
                pa.array(np.append(inside[at], 0), mask=np.arange(len(at) + 1) == len(at)),
                pa.array(np.append(np.diff((ends - times)[at], append=size), under).astype(np.int64)),
                pa.array(np.append(np.diff(ends[at], prepend=0), under).astype(np.int64)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["span", "key", "below", "upto"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.num_rows
            if size >= BLOCK_ROWS:
                yield from summary(pa.Table.from_batches(waiting).rename_columns(names))
                waiting, size = [], 0
        if size:
            yield from summary(pa.Table.from_batches(waiting).rename_columns(names))

    return df.mapInArrow(run, "span int, key long, below long, upto long")


def select_column_ranks(
    df: DataFrame, targets: dict[str, list[tuple[int, int]]], counts: dict[str, int], sample_size: int = COLLECTED
) -> dict[tuple[str, int], float]:
    """k-th smallest non-null value of whole columns: ``{(column, tid): value}``.

    ``targets`` maps a column to ``(tid, k)`` pairs, ``counts`` to its number of
    values.  In each pass, blocks of rows are sorted and send on about
    ``sample_size`` values of each column.  These bound the rank of every
    value, and so give two values between which the wanted one surely lies.
    The next pass looks only between them, until both are the same.  A pass
    that brings no bound closer is followed by one that sends on more.
    """
    whole = {c: isinstance(df.schema[c].dataType, T.IntegralType) for c in targets}
    df = df.select(*[F.col(c) if whole[c] else F.col(c).cast("double").alias(c) for c in targets])
    bounds = {(c, k): (LEAST, MOST) for c, pairs in targets.items() for _, k in pairs}
    most = max(sample_size, 4)
    while spans := sorted({(c, *bounds[c, k]) for c, k in bounds if bounds[c, k][0] < bounds[c, k][1]}):
        sums = _summaries(df, spans, most).groupBy("span", "key").agg(F.sum("below").alias("below"), F.sum("upto").alias("upto"))
        # a few values for each block of rows
        order = Window.partitionBy("span").orderBy("key")
        ranked = sums.select("span", "key", (F.sum("below").over(order) - F.col("below")).alias("below"), F.sum("upto").over(order).alias("upto"))
        open_ranks = [(spans.index((c, *bounds[c, k])), c, k) for c, k in bounds if (c, *bounds[c, k]) in spans]
        found = ranked.agg(*[
            limit
            for span, _, k in open_ranks
            for limit in (
                F.max(F.when((F.col("span") == span) & (F.col("below") <= k), F.col("key"))),
                F.min(F.when((F.col("span") == span) & (F.col("upto") > k), F.col("key"))),
            )
        ]).first()
        before = dict(bounds)
        for i, (_, c, k) in enumerate(open_ranks):
            bounds[c, k] = (found[2 * i], found[2 * i + 1])
        if any(bounds[c, k] == before[c, k] for _, c, k in open_ranks):
            most *= 2
    return {(c, tid): _value(bounds[c, k][0], whole[c]) for c, pairs in targets.items() for tid, k in pairs}


def exact_quantile_values(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    counts: dict[str, int] | None = None,
    sample_size: int = COLLECTED,
) -> dict[str, tuple[int, list[float | None]]]:
    """Whole-table exact quantiles as ``{column: (n, [value per prob])}``.

    Only aggregated statistics reach the driver.  ``counts`` (non-null values
    per column) may be passed when already known, saving a pass.
    """
    cols = list(columns)
    if counts is None:
        row = df.agg(*[F.count(c).alias(f"_n{i}") for i, c in enumerate(cols)]).first()
        counts = {c: int(row[f"_n{i}"]) for i, c in enumerate(cols)}
    targets = {c: rank_targets(counts[c], probs) for c in cols if counts.get(c, 0) > 0}
    result: dict[str, tuple[int, list[float | None]]] = {c: (counts.get(c, 0), [None] * len(probs)) for c in cols}
    if not targets:
        return result
    found = select_column_ranks(df, targets, counts, sample_size=sample_size)
    for c in targets:
        n = counts[c]
        result[c] = (n, [interpolate(p, n, found[(c, 2 * j)], found[(c, 2 * j + 1)]) for j, p in enumerate(probs)])
    return result


def exact_quantile_by(df: DataFrame, columns: Sequence[str], p: float, by: Sequence[str], prefix: str) -> DataFrame:
    """``by..., <prefix><column>...``: each column's exact quantile per group, null where it has no value.

    For groups of bounded size, such as a meter with its 96 intervals a day:
    ``percentile`` keeps a group's distinct values in one task.
    """
    return df.groupBy(*by).agg(*[F.percentile(F.col(c).cast("double"), float(p)).alias(f"{prefix}{c}") for c in columns])


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Quantiles from mergeable sketches (relative rank error 1/accuracy).

    One partial aggregate; no group is ever gathered in one task.  Returns
    ``by..., column_name, n`` and one column per probability.
    """
    by = list(by)
    names = list(names) if names else [f"q{i}" for i in range(len(probs))]
    long = to_long(df, columns, by)
    agg = long.groupBy(*by, "column_name").agg(
        F.count("*").alias("n"),
        F.percentile_approx("v", [float(p) for p in probs], accuracy).alias("_qs"),
    )
    return agg.select(*by, "column_name", "n", *[F.col("_qs")[i].alias(nm) for i, nm in enumerate(names)])
