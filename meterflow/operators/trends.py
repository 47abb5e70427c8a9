"""Daily series, rolling sums, peaks and correlations of cleaned readings."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.schema import MEASURES
from meterflow.session import cut_lineage

# What a batch of rows tells about a pair of columns.
MOMENTS = ["i", "j", "n", "mean_x", "mean_y", "sxx", "syy", "sxy", "min_x", "max_x", "min_y", "max_y"]


def epoch_seconds(ts: str = "record_datetime"):
    """Seconds since 1970-01-01 of a zone-less timestamp (no session zone)."""
    return F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {ts})")


def daily_usage(cleaned: DataFrame) -> DataFrame:
    """Usage per calendar day from the first to the last day, gaps as 0.

    The per-day totals are materialised once (one row per day); the day
    spine comes from their min and max, and both sides of the join hold one
    row per day.
    """
    daily = cut_lineage(
        cleaned.groupBy(F.to_date("record_datetime").alias("day")).agg(F.sum("usage_kwh").alias("usage_kwh"))
    )
    spine = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    return (
        spine.join(daily, "day", "left")
        .select("day", F.coalesce("usage_kwh", F.lit(0.0)).alias("usage_kwh"))
    )


def daily_trend(cleaned: DataFrame, days: int = 60) -> DataFrame:
    """The first ``days`` rows of the daily series (a top-k over days)."""
    return daily_usage(cleaned).orderBy("day").limit(days)


def daily_usage_by_meter(cleaned: DataFrame) -> DataFrame:
    """Per meter, one row per day from its first to its last day, gaps as 0."""
    daily = cut_lineage(
        cleaned.groupBy("meter_id", F.to_date("record_datetime").alias("day")).agg(
            F.sum("usage_kwh").alias("usage_kwh"), F.count("*").alias("readings")
        )
    )
    spine = daily.groupBy("meter_id").agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        "meter_id", F.explode(F.sequence("lo", "hi")).alias("day")
    )
    return spine.join(daily, ["meter_id", "day"], "left").select(
        "meter_id",
        "day",
        F.coalesce("usage_kwh", F.lit(0.0)).alias("usage_kwh"),
        F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
    )


def rolling_usage(cleaned: DataFrame, hours: int = 24) -> DataFrame:
    """Per distinct (meter, interval): usage and row count over (t - hours, t].

    Rows are first reduced to one per meter interval, so each window
    partition holds one meter's distinct intervals: at most 96 a day, however
    many copies were delivered.
    """
    per_interval = cleaned.groupBy("meter_id", "record_datetime").agg(
        F.sum("usage_kwh").alias("_u"), F.count("*").alias("_n")
    )
    span = hours * 3600
    w = (
        Window.partitionBy("meter_id")
        .orderBy(epoch_seconds())
        .rangeBetween(-(span - 1), 0)
    )
    return per_interval.select(
        "meter_id",
        "record_datetime",
        F.coalesce(F.sum("_u").over(w), F.lit(0.0)).alias(f"usage_{hours}h"),
        F.sum("_n").over(w).cast("long").alias(f"rows_{hours}h"),
    )


def daily_peak_interval(cleaned: DataFrame) -> DataFrame:
    """Per meter and day: the largest usage and the earliest time holding it."""
    best = F.min(
        F.when(
            F.col("usage_kwh").isNotNull(),
            F.struct((-F.col("usage_kwh")).alias("neg"), F.col("record_datetime").alias("at")),
        )
    )
    agg = cleaned.groupBy("meter_id", F.to_date("record_datetime").alias("day")).agg(
        best.alias("_b"), F.count("*").alias("readings")
    )
    return agg.where(F.col("_b").isNotNull()).select(
        "meter_id", "day", (-F.col("_b.neg")).alias("peak_usage"), F.col("_b.at").alias("peak_at"), "readings"
    )


def _moments(columns: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per batch and pair of columns: count, means and centred sums of the rows that hold both, and whether each varies."""
    pairs = list(combinations_with_replacement(range(columns), 2))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            known = [None if c.null_count == 0 else c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns]
            rows = []
            for i, j in pairs:
                both = [k for k in (known[i], known[j]) if k is not None]
                x, y = (values[i], values[j]) if not both else (v[np.logical_and.reduce(both)] for v in (values[i], values[j]))
                if len(x):
                    mean_x, mean_y = x.mean(), y.mean()
                    dx, dy = x - mean_x, y - mean_y
                    rows.append((i, j, len(x), mean_x, mean_y, dx @ dx, dy @ dy, dx @ dy, x.min(), x.max(), y.min(), y.max()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], MOMENTS)

    return run


def correlation_matrix(cleaned: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Pearson correlations in long form: ``row_measure, col_measure, corr``.

    Batches of rows give the co-moments of every distinct pair over rows where
    both values are present, which are then merged; a constant column or fewer
    than two rows gives null.  The lower triangle mirrors the upper one, so the
    matrix is exactly symmetric.
    """
    cols = list(columns)
    moments = cleaned.select(*[F.col(c).cast("double").alias(c) for c in cols]).mapInArrow(
        _moments(len(cols)), "i long, j long, " + ", ".join(f"{name} {'long' if name == 'n' else 'double'}" for name in MOMENTS[2:])
    )
    pair = Window.partitionBy("i", "j")
    mean = lambda c: F.sum(F.col("n") * F.col(c)).over(pair) / F.sum("n").over(pair)
    off = moments.withColumns({"off_x": F.col("mean_x") - mean("mean_x"), "off_y": F.col("mean_y") - mean("mean_y")})
    merged = lambda within, a, b: F.sum(F.col(within) + F.col("n") * F.col(a) * F.col(b))
    varies = (F.min("min_x") < F.max("max_x")) & (F.min("min_y") < F.max("max_y"))
    scale = F.sqrt(merged("sxx", "off_x", "off_x") * merged("syy", "off_y", "off_y"))
    corr = F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(F.try_divide(merged("sxy", "off_x", "off_y"), scale))
    found = off.groupBy("i", "j").agg(F.when(varies, corr).alias("corr"))
    names = F.array(*map(F.lit, cols))
    cells = F.explode(F.sequence(F.lit(0), F.lit(len(cols) - 1)))
    wanted = cleaned.sparkSession.range(len(cols)).select(F.col("id").alias("row"), cells.alias("col"))
    ordered = wanted.select("row", "col", F.least("row", "col").alias("i"), F.greatest("row", "col").alias("j"))
    return ordered.join(F.broadcast(found), ["i", "j"], "left").select(
        F.get(names, F.col("row").cast("int")).alias("row_measure"), F.get(names, "col").alias("col_measure"), "corr"
    )
