"""Batch merge of resent readings and its audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import merge as ops
from meterflow.plans.context import ReadingsRun
from meterflow.sources.files import write_parquet


def merged_readings(run: ReadingsRun) -> DataFrame:
    versions = ops.reading_versions(run.raw).unionByName(ops.resend_versions(run.table("reading_resends")))
    return ops.latest_versions(versions)


def merge_resent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert resends into the readings: each meter interval keeps its latest version.

    Writes the merged table (partitioned by day) and the rows rejected for an
    unparseable date; rerunning with the same inputs rewrites the same table.
    """
    run = ReadingsRun(spark, data_dir)
    resends = run.table("reading_resends")
    rejected = (
        ops.with_record_time(run.raw).where(F.col("record_datetime").isNull()).select("meter_id", "date", F.lit("reading").alias("source"))
        .unionByName(
            ops.with_record_time(resends).where(F.col("record_datetime").isNull()).select("meter_id", "date", F.lit("resend").alias("source"))
        )
    )
    write_parquet(rejected, run.out("merge", "rejected"))
    merged = merged_readings(run).withColumn("day", F.to_date("record_datetime"))
    path = run.out("merge", "merged_readings")
    write_parquet(merged, path, partition_by=["day"], cluster_by=["meter_id"])
    return spark.read.parquet(path).select(*ops.MERGED_COLUMNS)


def first_delivery(run: ReadingsRun) -> DataFrame:
    valid = ops.with_record_time(run.raw).where(F.col("record_datetime").isNotNull())
    return ops.first_arrivals(valid)


def correction_delta_by_meter_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy per meter before (first deliveries) and after the merge."""
    run = ReadingsRun(spark, data_dir)
    before = ops.usage_by_meter_day(first_delivery(run), "before")
    after = ops.usage_by_meter_day(merged_readings(run), "after")
    return before.join(after, ["meter_id", "day"], "full").select(
        "meter_id",
        "day",
        F.coalesce("before_usage", F.lit(0.0)).alias("before_usage"),
        F.coalesce("after_usage", F.lit(0.0)).alias("after_usage"),
        F.coalesce("resent_intervals", F.lit(0)).cast("long").alias("resent_intervals"),
    )
