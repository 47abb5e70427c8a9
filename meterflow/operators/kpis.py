"""Usage, CO2 and power-factor KPIs over cleaned readings.

Rounded KPIs add measures up as decimals, so the value that is rounded (half
to even) is the exact sum or mean, independent of summation order.  All KPIs
are hash aggregates with map-side partial aggregation; group keys with a
third of all rows cost no more than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.numeric import exact_decimal, nan_to_null, round_half_even, safe_ratio


def _mean2(c: str):
    return round_half_even(F.avg(exact_decimal(c)), 2)


def kpi_by_load_type(cleaned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean, sum and count of non-null usage per load type (2 dp, half even)."""
    return (
        cleaned.where(F.col("load_type").isNotNull())
        .groupBy(*by, "load_type")
        .agg(
            _mean2("usage_kwh").alias("mean"),
            round_half_even(F.coalesce(F.sum(exact_decimal("usage_kwh")), F.lit(0)), 2).alias("sum"),
            F.count("usage_kwh").alias("count"),
        )
        .orderBy(*by, "load_type")
    )


def kpi_by_day_of_week(cleaned: DataFrame) -> DataFrame:
    """Total usage and CO2 per exporter-written day name (3 dp), alphabetical."""
    return (
        cleaned.where(F.col("day_of_week").isNotNull())
        .groupBy("day_of_week")
        .agg(
            round_half_even(F.coalesce(F.sum(exact_decimal("usage_kwh")), F.lit(0)), 3).alias("usage_kwh"),
            round_half_even(F.coalesce(F.sum(exact_decimal("co2_tco2")), F.lit(0)), 3).alias("co2_tco2"),
        )
        .orderBy("day_of_week")
    )


def kpi_weekday_vs_weekend(cleaned: DataFrame) -> DataFrame:
    """Mean usage per week status (2 dp, half even)."""
    return (
        cleaned.where(F.col("week_status").isNotNull())
        .groupBy("week_status")
        .agg(_mean2("usage_kwh").alias("usage_kwh"))
        .orderBy("week_status")
    )


def kpi_by_shift(cleaned: DataFrame) -> DataFrame:
    """Mean usage and mean lagging power factor per work shift (2 dp)."""
    return (
        cleaned.where(F.col("shift").isNotNull())
        .groupBy("shift")
        .agg(
            _mean2("usage_kwh").alias("usage_kwh"),
            _mean2("lagging_current_power_factor").alias("lagging_current_power_factor"),
        )
        .orderBy("shift")
    )


def kpi_by_plant_load_type(cleaned: DataFrame, plants: DataFrame) -> DataFrame:
    """Usage per (plant, load type) with the plant's display name."""
    agg = (
        cleaned.where(F.col("load_type").isNotNull())
        .groupBy("plant_code", "load_type")
        .agg(
            F.avg("usage_kwh").alias("mean_usage"),
            F.coalesce(F.sum("usage_kwh"), F.lit(0.0)).alias("total_usage"),
            F.count("*").alias("readings"),
        )
    )
    names = plants.select("plant_code", "plant_name")
    return agg.join(names, "plant_code", "left").select(
        "plant_code", "plant_name", "load_type", "mean_usage", "total_usage", "readings"
    )


def shift_power_factor_by_plant(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("plant_code", "shift").agg(
        F.avg("lagging_current_power_factor").alias("avg_lagging_pf"),
        F.avg("leading_current_power_factor").alias("avg_leading_pf"),
        F.avg("usage_kwh").alias("avg_usage_kwh"),
        F.count("*").alias("readings"),
    )


def weekday_weekend_ratio_by_meter(cleaned: DataFrame) -> DataFrame:
    ws = F.col("week_status")
    agg = cleaned.groupBy("meter_id").agg(
        F.avg(F.when(ws == "Weekday", F.col("usage_kwh"))).alias("weekday_mean"),
        F.avg(F.when(ws == "Weekend", F.col("usage_kwh"))).alias("weekend_mean"),
    )
    return agg.withColumn("ratio", safe_ratio("weekend_mean", "weekday_mean"))


def _month(ts: str = "record_datetime"):
    return F.trunc(F.to_date(F.col(ts)), "month")


def monthly_usage_co2_by_plant(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("plant_code", _month().alias("month")).agg(
        F.coalesce(F.sum("usage_kwh"), F.lit(0.0)).alias("total_usage_kwh"),
        F.coalesce(F.sum("co2_tco2"), F.lit(0.0)).alias("total_co2"),
        F.count_distinct("meter_id").alias("meters"),
    )


def co2_intensity_by_plant_month(cleaned: DataFrame, plants: DataFrame) -> DataFrame:
    """Tonnes of CO2 per MWh used, per plant and month."""
    agg = cleaned.groupBy("plant_code", _month().alias("month")).agg(
        F.coalesce(F.sum("usage_kwh"), F.lit(0.0)).alias("usage_kwh"),
        F.coalesce(F.sum("co2_tco2"), F.lit(0.0)).alias("co2_t"),
    )
    regions = plants.select("plant_code", "region_name")
    return agg.join(regions, "plant_code", "left").select(
        "plant_code",
        "region_name",
        "month",
        "usage_kwh",
        "co2_t",
        (safe_ratio("co2_t", "usage_kwh") * 1000).alias("t_co2_per_mwh"),
    )


def plant_usage_rank_by_month(cleaned: DataFrame) -> DataFrame:
    """Rank plants by monthly usage; equal totals share a rank.

    The window runs over the small (month, plant) aggregate, not the readings.
    """
    agg = cleaned.groupBy(_month().alias("month"), "plant_code").agg(
        F.coalesce(F.sum("usage_kwh"), F.lit(0.0)).alias("total_usage_kwh")
    )
    w = Window.partitionBy("month").orderBy(F.col("total_usage_kwh").desc())
    return agg.withColumn("rank", F.rank().over(w).cast("int"))


def hourly_load_profile(cleaned: DataFrame) -> DataFrame:
    agg = (
        cleaned.where(F.col("load_type").isNotNull())
        .groupBy("hour_of_day", "load_type")
        .agg(F.count("*").alias("readings"), F.avg("usage_kwh").alias("mean_usage"))
    )
    hour_total = F.sum("readings").over(Window.partitionBy("hour_of_day"))
    return agg.select("hour_of_day", "load_type", "readings", (F.col("readings") / hour_total).alias("share"), "mean_usage")


def top_usage_per_group(cleaned: DataFrame, group: str, k: int = 5, within: str = "meter_id") -> DataFrame:
    """The k highest-usage rows of each group, ranked 1..k.

    Ranked first within (group, ``within``) so that a hot group is split over
    many window partitions; the final ranking sees at most k rows per
    sub-group.  Order: usage desc, then time, meter and arrival ascending.
    """
    order = [
        F.col("usage_kwh").desc(),
        F.col("record_datetime").asc(),
        F.col("meter_id").asc(),
        F.col("ingested_at").asc(),
    ]
    rows = cleaned.where(F.col("usage_kwh").isNotNull()).select(
        group, *(c for c in ["meter_id", "record_datetime", "usage_kwh", "ingested_at"] if c != group)
    )
    pre = rows.withColumn("_r", F.row_number().over(Window.partitionBy(group, within).orderBy(*order))).where(
        F.col("_r") <= k
    )
    ranked = pre.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") <= k).select(group, "rank", "meter_id", "record_datetime", "usage_kwh")


def low_power_factor_hours(kept: DataFrame, threshold: float = 90.0) -> DataFrame:
    """Per plant and month: meter-hours with a measured lagging power factor below ``threshold``.

    ``kept`` holds readings before gaps are filled.  Each meter interval counts
    a quarter hour, once, with its latest delivered power factor; intervals
    without one are counted in neither part.  ``share`` is the low part.
    """
    pf = nan_to_null(F.col("lagging_current_power_factor"))
    intervals = (
        kept.where(pf.isNotNull())
        .groupBy("plant_code", "meter_id", "record_datetime")
        .agg(F.max(F.struct("ingested_at", pf.alias("pf"))).alias("latest"))
    )
    agg = intervals.groupBy("plant_code", _month().alias("month")).agg(
        F.count_if(F.col("latest.pf") < threshold).alias("low_readings"), F.count("*").alias("readings")
    )
    return agg.select(
        "plant_code",
        "month",
        (F.col("low_readings") * 0.25).alias("low_pf_hours"),
        "readings",
        (F.col("low_readings") / F.col("readings")).alias("share"),
    )


# The KPI tables for BI tools, each with its key column.
KPI_TABLES = {
    "kpi_by_load_type": (kpi_by_load_type, "load_type"),
    "kpi_by_day_of_week": (kpi_by_day_of_week, "day_of_week"),
    "kpi_weekday_vs_weekend": (kpi_weekday_vs_weekend, "week_status"),
    "kpi_by_shift": (kpi_by_shift, "shift"),
}
