"""Jobs over cleaned readings: KPIs, daily series, per-meter and per-plant views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import kpis, meters, trends
from meterflow.operators.quantiles import approx_quantiles
from meterflow.plans.context import ReadingsRun


def kpi_by_load_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_by_load_type(ReadingsRun(spark, data_dir).cleaned)


def kpi_by_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_by_day_of_week(ReadingsRun(spark, data_dir).cleaned)


def kpi_weekday_vs_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_weekday_vs_weekend(ReadingsRun(spark, data_dir).cleaned)


def kpi_by_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_by_shift(ReadingsRun(spark, data_dir).cleaned)


def kpi_by_load_type_per_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load-type KPI per meter, over readings cleaned with per-meter medians and caps."""
    return kpis.kpi_by_load_type(ReadingsRun(spark, data_dir).cleaned_by_meter, by=["meter_id"])


def kpi_by_plant_load_type(spark: SparkSession, data_dir: str) -> DataFrame:
    run = ReadingsRun(spark, data_dir)
    return kpis.kpi_by_plant_load_type(run.cleaned, run.table("plants"))


def shift_power_factor_by_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.shift_power_factor_by_plant(ReadingsRun(spark, data_dir).cleaned)


def weekday_weekend_ratio_by_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.weekday_weekend_ratio_by_meter(ReadingsRun(spark, data_dir).cleaned)


def monthly_usage_co2_by_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.monthly_usage_co2_by_plant(ReadingsRun(spark, data_dir).cleaned)


def co2_intensity_by_plant_month(spark: SparkSession, data_dir: str) -> DataFrame:
    run = ReadingsRun(spark, data_dir)
    return kpis.co2_intensity_by_plant_month(run.cleaned, run.table("plants"))


def plant_usage_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.plant_usage_rank_by_month(ReadingsRun(spark, data_dir).cleaned)


def hourly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.hourly_load_profile(ReadingsRun(spark, data_dir).cleaned)


def top_usage_intervals_per_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.top_usage_per_group(ReadingsRun(spark, data_dir).cleaned, "plant_code", k=5)


def daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.daily_usage(ReadingsRun(spark, data_dir).cleaned)


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.daily_trend(ReadingsRun(spark, data_dir).cleaned, days=60)


def daily_usage_by_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.daily_usage_by_meter(ReadingsRun(spark, data_dir).cleaned)


def rolling_24h_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.rolling_usage(ReadingsRun(spark, data_dir).cleaned, hours=24)


def daily_peak_interval_per_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.daily_peak_interval(ReadingsRun(spark, data_dir).cleaned)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.correlation_matrix(ReadingsRun(spark, data_dir).cleaned)


def approx_usage_quantiles_by_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quantiles of usage per plant (rank error at most 1e-4 * n)."""
    q = approx_quantiles(
        ReadingsRun(spark, data_dir).cleaned, ["usage_kwh"], [0.5, 0.9, 0.99], by=["plant_code"],
        names=["p50", "p90", "p99"],
    )
    return q.select("plant_code", "n", "p50", "p90", "p99")


def approx_distinct_meters_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return meters.approx_distinct_meters_by_day(ReadingsRun(spark, data_dir).valid)


def meter_interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return meters.interval_coverage(ReadingsRun(spark, data_dir).valid)


def meter_outage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return meters.outage_gaps(ReadingsRun(spark, data_dir).valid)


def load_type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return meters.load_type_transitions(ReadingsRun(spark, data_dir).cleaned)


def load_state_hours_by_meter_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return meters.load_state_hours(ReadingsRun(spark, data_dir).cleaned)


def unregistered_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    run = ReadingsRun(spark, data_dir)
    return meters.unregistered_meters(run.raw, run.table("meters"))


def registry_plant_code_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    run = ReadingsRun(spark, data_dir)
    return meters.registry_plant_code_mismatch(run.table("meters"), run.table("plants"))


def readings_outside_service(spark: SparkSession, data_dir: str) -> DataFrame:
    run = ReadingsRun(spark, data_dir)
    return meters.readings_outside_service(run.valid, run.table("meters"))


def late_arrival_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return meters.late_arrivals(ReadingsRun(spark, data_dir).valid, limit_seconds=3600)


def low_power_factor_hours_by_plant_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per plant and month with lagging power factor below 90, the usual basis of reactive-power penalties."""
    return kpis.low_power_factor_hours(ReadingsRun(spark, data_dir).kept, threshold=90.0)
