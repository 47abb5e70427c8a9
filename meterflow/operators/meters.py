"""Per-meter coverage, gaps, load states and registry checks.

Window functions here always run over *distinct* meter intervals, so a
window partition holds at most one row per 15-minute interval of one meter
(96 a day), however many copies of a reading were delivered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.text import trimmed
from meterflow.operators.merge import epoch_micros

INTERVAL_SECONDS = 15 * 60


def interval_coverage(valid: DataFrame) -> DataFrame:
    """Expected, delivered, missing and extra 15-minute intervals per meter."""
    per_interval = valid.groupBy("meter_id", "record_datetime").agg(F.count("*").alias("_copies"))
    agg = per_interval.groupBy("meter_id").agg(
        F.min("record_datetime").alias("first_interval"),
        F.max("record_datetime").alias("last_interval"),
        F.count("*").alias("delivered_intervals"),
        F.sum("_copies").alias("_rows"),
    )
    minutes = F.expr("timestampdiff(MINUTE, first_interval, last_interval)")
    expected = (F.floor(minutes / 15) + 1).cast("long")
    return agg.select(
        "meter_id",
        "first_interval",
        "last_interval",
        expected.alias("expected_intervals"),
        F.col("delivered_intervals").cast("long"),
        (expected - F.col("delivered_intervals")).cast("long").alias("missing_intervals"),
        (F.col("_rows") - F.col("delivered_intervals")).cast("long").alias("extra_rows"),
    )


def outage_gaps(valid: DataFrame) -> DataFrame:
    """Each stretch of missing intervals between two delivered intervals."""
    intervals = valid.select("meter_id", "record_datetime").distinct()
    w = Window.partitionBy("meter_id").orderBy("record_datetime")
    with_next = intervals.withColumn("_next", F.lead("record_datetime").over(w))
    gap_seconds = F.expr("timestampdiff(SECOND, record_datetime, _next)")
    return with_next.where(gap_seconds > INTERVAL_SECONDS).select(
        "meter_id",
        (F.col("record_datetime") + F.expr("INTERVAL 15 MINUTES")).alias("gap_start"),
        (F.col("_next") - F.expr("INTERVAL 15 MINUTES")).alias("gap_end"),
        (F.floor(gap_seconds / INTERVAL_SECONDS) - 1).cast("long").alias("missing_intervals"),
    )


def single_state_intervals(cleaned: DataFrame, key: Sequence[str] = ("meter_id", "record_datetime")) -> DataFrame:
    """Distinct (meter, interval, load_type), dropping intervals with two types."""
    return (
        cleaned.where(F.col("load_type").isNotNull())
        .groupBy(*key)
        .agg(F.min("load_type").alias("load_type"), F.max("load_type").alias("_other"))
        .where(F.col("load_type") == F.col("_other"))
        .drop("_other")
    )


def load_type_transitions(cleaned: DataFrame) -> DataFrame:
    """Counts of load type pairs of consecutive intervals (15 minutes apart).

    A meter's day is looked at in one place, together with the first 15
    minutes of its next day, so readings are shuffled and sorted only once.
    """
    day = F.to_date("record_datetime")
    before = F.to_date(F.col("record_datetime") - F.expr("INTERVAL 15 MINUTES"))
    days = F.explode(F.when(day == before, F.array(day)).otherwise(F.array(day, before)))
    readings = cleaned.where(F.col("load_type").isNotNull()).select("meter_id", "record_datetime", "load_type", days.alias("_day"))
    states = single_state_intervals(readings.repartition("meter_id", "_day"), ["meter_id", "_day", "record_datetime"])
    later = INTERVAL_SECONDS * 1_000_000
    next_interval = Window.partitionBy("meter_id", "_day").orderBy(epoch_micros("record_datetime")).rangeBetween(later, later)
    pairs = states.withColumn("to_load_type", F.max("load_type").over(next_interval)).where(
        F.col("to_load_type").isNotNull() & F.col("meter_id").isNotNull() & (day == F.col("_day"))
    )
    return pairs.groupBy(F.col("load_type").alias("from_load_type"), "to_load_type").agg(F.count("*").alias("transitions"))


def load_state_hours(cleaned: DataFrame) -> DataFrame:
    states = single_state_intervals(cleaned)
    return (
        states.groupBy("meter_id", F.to_date("record_datetime").alias("day"), "load_type")
        .agg(F.count("*").alias("intervals"))
        .withColumn("hours", F.col("intervals") * 0.25)
    )


def unregistered_meters(raw: DataFrame, meters: DataFrame) -> DataFrame:
    """Reporting meters absent from the registry (aggregate first, then anti-join)."""
    per_meter = raw.groupBy("meter_id").agg(
        F.min("plant_code").alias("plant_code"),
        F.count("*").alias("readings"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return per_meter.join(meters.select("meter_id"), "meter_id", "left_anti")


def registry_plant_code_mismatch(meters: DataFrame, plants: DataFrame) -> DataFrame:
    codes = plants.select("plant_code")
    odd = meters.join(codes, "plant_code", "left_anti").select(
        "meter_id", "plant_code", F.upper(trimmed(F.col("plant_code"))).alias("normalized_code")
    )
    matched = codes.select(F.col("plant_code").alias("normalized_code"), F.col("plant_code").alias("matched_code"))
    return odd.join(matched, "normalized_code", "left").select(
        "meter_id", "plant_code", "normalized_code", "matched_code"
    )


def readings_outside_service(valid: DataFrame, meters: DataFrame) -> DataFrame:
    """Per registered meter, rows before commissioning or after decommissioning."""
    per_meter = (
        valid.groupBy("meter_id", "record_datetime").agg(F.count("*").alias("_n"))
    )
    reg = meters.select("meter_id", "commissioned_at", "decommissioned_at")
    joined = per_meter.join(reg, "meter_id")
    agg = joined.groupBy("meter_id").agg(
        F.sum(F.when(F.col("record_datetime") < F.col("commissioned_at"), F.col("_n")).otherwise(0)).alias("before"),
        F.sum(
            F.when(
                F.col("decommissioned_at").isNotNull() & (F.col("record_datetime") >= F.col("decommissioned_at")),
                F.col("_n"),
            ).otherwise(0)
        ).alias("after"),
    )
    return agg.select("meter_id", F.col("before").cast("long"), F.col("after").cast("long")).where(
        F.col("before") + F.col("after") > 0
    )


def late_arrivals(valid: DataFrame, limit_seconds: int = 3600) -> DataFrame:
    """Per reading day: rows, rows later than ``limit_seconds``, worst delay."""
    delay_us = F.expr("timestampdiff(MICROSECOND, record_datetime + INTERVAL 15 MINUTES, ingested_at)")
    delay = F.floor(delay_us / 1_000_000).cast("long")
    rows = valid.select(F.to_date("record_datetime").alias("day"), delay.alias("_d"))
    return rows.groupBy("day").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("_d") > limit_seconds).alias("late_rows"),
        F.max("_d").alias("max_delay_seconds"),
    )


def approx_distinct_meters_by_day(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ count of reporting meters per plant and day."""
    return valid.groupBy("plant_code", F.to_date("record_datetime").alias("day")).agg(
        F.approx_count_distinct("meter_id", rsd).alias("meters")
    )

