"""Jobs over each meter's history: completing it, judging it and forecasting from it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import levels
from meterflow.operators import merge as merge_ops
from meterflow.plans.context import ReadingsRun
from meterflow.plans.merge import first_delivery, merged_readings
from meterflow.sources import landed
from meterflow.sources.files import write_json, write_parquet

FORECAST_FROM = datetime(2023, 10, 1)


def consolidate_reading_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """One history of delivered readings, resends and, where both lack an interval, landed exports.

    Writes the history and the malformed export lines.
    """
    run = ReadingsRun(spark, data_dir)
    exports, malformed, _ = landed.parse_landed(run.table("landed_lines"))
    write_parquet(malformed, run.out("history", "quarantine"))
    write_parquet(merge_ops.with_exports(merged_readings(run), exports), run.out("history", "readings"))
    return spark.read.parquet(run.out("history", "readings"))


def estimate_missing_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's quarter hours without gaps, lost and faulty ones estimated."""
    return levels.estimate_missing(merged_readings(ReadingsRun(spark, data_dir)))


def usage_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intervals far from what the meter normally uses in that load state."""
    return levels.usage_anomalies(merged_readings(ReadingsRun(spark, data_dir)))


def monthly_peak_demand_by_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plant's highest simultaneous demand per month, the usual basis of demand charges."""
    return levels.monthly_peak_demand(first_delivery(ReadingsRun(spark, data_dir)))


def meter_level_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly against yearly median usage per meter, to find failing or re-wired meters."""
    return levels.level_drift(first_delivery(ReadingsRun(spark, data_dir)))


def resend_latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after an interval its accepted resend arrives, per plant."""
    run = ReadingsRun(spark, data_dir)
    return levels.resend_latency(merged_readings(run), run.table("meters"), run.table("plants"))


def cleaning_params_by_meter_vs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's own medians and caps next to the whole table's."""
    run = ReadingsRun(spark, data_dir)
    pairs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_med_{c}").alias("meter_median"),
            F.col(f"_cap_{c}").alias("meter_cap"),
            F.lit(run.params.medians[c]).cast("double").alias("table_median"),
            F.lit(run.params.caps[c]).cast("double").alias("table_cap"),
        )
        for c in run.cols.filled
    ]
    return run.params_by_meter.select("meter_id", F.explode(F.array(*pairs)).alias("p")).select("meter_id", "p.*")


def forecast_interval_usage(spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_FROM) -> DataFrame:
    """Forecast usage from ``cutoff`` on from the rows before it, next to the actual usage.

    Writes the model and the forecast's mean absolute error.
    """
    run = ReadingsRun(spark, data_dir)
    usage = levels.valid_usage(merged_readings(run)).select(*merge_ops.KEY, "usage_kwh")
    starts = F.lit(cutoff).cast("timestamp_ntz")
    model = run.out("forecast", "profile")
    write_parquet(levels.usage_profile(usage.where(F.col("record_datetime") < starts)), model)
    forecast = levels.forecast_usage(usage.where(F.col("record_datetime") >= starts), spark.read.parquet(model))
    write_parquet(forecast, run.out("forecast", "intervals"))
    forecast = spark.read.parquet(run.out("forecast", "intervals"))
    error = F.avg(F.abs(F.col("usage_kwh") - F.col("predicted_usage_kwh")))
    write_json(forecast.agg(error.alias("mean_absolute_error")), run.out("forecast", "error"))
    return forecast
