"""Synthetic raw readings of any size, with injected faults, as one Spark job.

Every random draw is a function of (seed, step name, row key) through a
64-bit hash, so the same parameters give the same rows for any number of
partitions or executors.  Rows come from ``spark.range``; nothing is built on
the driver.

Per row: a 15-minute time spine, calendar fields, a load type drawn with
hour-dependent weights, usage around the load type's base with normal noise
(floored at 0), one weekend factor shared by all rows, reactive energies,
CO2 and power factors.  Then exactly ``missing`` rows lose their usage and
exactly ``glitches`` rows get the -999 glitch marker (a separate draw, which
may hit a row already missing).
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.time import day_name, seconds_since_midnight, week_status
from meterflow.operators.quantiles import select_column_ranks

# Base usage (kWh) of each load type.
BASE_USAGE = {"Light_Load": 8.0, "Medium_Load": 25.0, "Maximum_Load": 55.0}
# Load-type weights by hour band: 6-13, 14-21, otherwise.
LOAD_WEIGHTS_DAY = [("Maximum_Load", 0.6), ("Medium_Load", 0.4)]
LOAD_WEIGHTS_EVENING = [("Medium_Load", 0.5), ("Maximum_Load", 0.3), ("Light_Load", 0.2)]
LOAD_WEIGHTS_NIGHT = [("Light_Load", 0.7), ("Medium_Load", 0.3)]
GLITCH_VALUE = -999.0

RAW_NAMES = [
    "date",
    "day_of_week",
    "WeekStatus",
    "NSM",
    "Load_Type",
    "Usage_kWh",
    "Lagging_Current_Reactive_Power_kVarh",
    "Leading_Current_Reactive_Power_kVarh",
    "CO2(tCO2)",
    "Lagging_Current_Power_Factor",
    "Leading_Current_Power_Factor",
]


def _hash(seed: int, step: str) -> Column:
    return F.xxhash64(F.lit(f"{seed}:{step}"), F.col("id"))


def uniform(seed: int, step: str) -> Column:
    """U[0, 1) from the top 53 bits of a hash of (seed, step, row id)."""
    return F.shiftrightunsigned(_hash(seed, step), 11).cast("double") / float(1 << 53)


def normal(seed: int, step: str) -> Column:
    """Standard normal by Box-Muller from two uniform draws."""
    u1 = F.greatest(uniform(seed, step + ":a"), F.lit(1e-300))
    u2 = uniform(seed, step + ":b")
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2 * math.pi * u2)


def _weighted_choice(u: Column, weights: list[tuple[str, float]]) -> Column:
    expr = None
    acc = 0.0
    for label, w in weights[:-1]:
        acc += w
        expr = (expr if expr is not None else F).when(u < acc, F.lit(label))
    return expr.otherwise(F.lit(weights[-1][0]))


def _scalar_uniform(seed: int, step: str) -> float:
    digest = hashlib.sha256(f"{seed}:{step}".encode()).digest()
    return int.from_bytes(digest[:8], "big") / 2**64


def _pick_exactly(df: DataFrame, n: int, seed: int, step: str) -> Column:
    """A flag true on exactly ``n`` rows: the n smallest (hash, id) pairs."""
    if n <= 0:
        return F.lit(False)
    total = df.count()
    n = min(n, total)
    keyed = df.select(_hash(seed, step).alias("_k"), "id")
    t = select_column_ranks(keyed, {"_k": [(0, n - 1)]}, {"_k": total})[("_k", 0)]
    below = keyed.where(F.col("_k") < F.lit(t)).count()
    ties = [r.id for r in keyed.where(F.col("_k") == F.lit(t)).orderBy("id").limit(n - below).collect()]
    return (_hash(seed, step) < F.lit(t)) | F.col("id").isin(ties)


def generate_readings(
    spark: SparkSession,
    start: str = "2018-01-01 00:00:00",
    periods: int = 35_040,
    minutes: int = 15,
    meters: int = 1,
    missing: int = 150,
    glitches: int = 30,
    seed: int = 42,
    weekend_factor: float | None = None,
) -> DataFrame:
    """Raw readings: ``meters`` x ``periods`` rows in the exporter's column names.

    With more than one meter a leading ``meter_id`` column tells them apart.
    """
    base = spark.range(0, meters * periods)
    factor = weekend_factor if weekend_factor is not None else 0.4 + 0.2 * _scalar_uniform(seed, "weekend")
    ts = F.expr(
        f"timestampadd(MINUTE, CAST((id % {periods}) * {minutes} AS INT), TIMESTAMP_NTZ'{start}')"
    )
    rows = base.select("id", (F.col("id") / periods).cast("long").alias("meter_id"), ts.alias("ts"))
    hour = F.hour("ts")
    u_load = uniform(seed, "load")
    load = (
        F.when((hour >= 6) & (hour < 14), _weighted_choice(u_load, LOAD_WEIGHTS_DAY))
        .when((hour >= 14) & (hour < 22), _weighted_choice(u_load, LOAD_WEIGHTS_EVENING))
        .otherwise(_weighted_choice(u_load, LOAD_WEIGHTS_NIGHT))
    )
    rows = rows.withColumn("Load_Type", load).withColumn("WeekStatus", week_status("ts"))
    base_usage = F.element_at(
        F.create_map(*[x for k, v in BASE_USAGE.items() for x in (F.lit(k), F.lit(v))]), F.col("Load_Type")
    )
    usage = F.greatest(base_usage + 3.0 * normal(seed, "usage"), F.lit(0.0))
    usage = F.when(F.col("WeekStatus") == "Weekend", usage * factor).otherwise(usage)
    rows = rows.withColumn("u", usage)
    co2 = F.greatest(F.col("u") * 0.0005 + 0.0001 * normal(seed, "co2"), F.lit(0.0))
    rows = rows.select(
        "id",
        "meter_id",
        F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("date"),
        day_name("ts").alias("day_of_week"),
        "WeekStatus",
        seconds_since_midnight("ts").alias("NSM"),
        "Load_Type",
        F.col("u").alias("Usage_kWh"),
        F.round(F.col("u") * (0.2 + 0.2 * uniform(seed, "lagging")), 3).alias("Lagging_Current_Reactive_Power_kVarh"),
        F.round(F.col("u") * (0.05 * uniform(seed, "leading")), 3).alias("Leading_Current_Reactive_Power_kVarh"),
        F.round(co2, 6).alias("CO2(tCO2)"),
        F.round(65 + 34 * uniform(seed, "lagging_pf"), 2).alias("Lagging_Current_Power_Factor"),
        F.round(90 + 10 * uniform(seed, "leading_pf"), 2).alias("Leading_Current_Power_Factor"),
    )
    is_missing = _pick_exactly(base, missing, seed, "missing")
    is_glitch = _pick_exactly(base, glitches, seed, "glitch")
    usage_out = (
        F.when(is_glitch, F.lit(GLITCH_VALUE))
        .when(is_missing, F.lit(None).cast("double"))
        .otherwise(F.col("Usage_kWh"))
    )
    rows = rows.withColumn("Usage_kWh", usage_out)
    cols = (["meter_id"] if meters > 1 else []) + RAW_NAMES
    return rows.select(*[F.col(f"`{c}`") for c in cols])
