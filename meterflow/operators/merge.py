"""Merging resent readings and first-arrival deduplication.

Both pick one row per meter interval with a single hash aggregate over a
struct whose field order encodes the rule (``max`` compares fields left to
right and treats null as smallest, which puts nulls last).  Groups hold the
copies of one interval only, so no group is ever large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.numeric import nan_to_null
from meterflow.functions.time import parse_timestamp
from meterflow.schema import MEASURES

KEY = ["meter_id", "record_datetime"]
MERGED_VALUES = ["load_type", *MEASURES]
MERGED_COLUMNS = [*KEY, *MERGED_VALUES, "source", "version_at"]
DEDUPED_COLUMNS = [
    *KEY,
    "plant_code",
    "load_type",
    *MEASURES,
    "ingested_at",
]


def epoch_micros(ts: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {ts})")


def _versions(df: DataFrame, source: str, version_col: str) -> DataFrame:
    return df.select(
        "meter_id",
        parse_timestamp("date").alias("record_datetime"),
        "load_type",
        *[nan_to_null(m).alias(m) for m in MEASURES],
        F.lit(source).alias("source"),
        F.col(version_col).alias("version_at"),
    )


def reading_versions(readings: DataFrame) -> DataFrame:
    """Delivered readings as merge candidates (NaN as null); bad dates kept with null time."""
    return _versions(readings, "reading", "ingested_at")


def resend_versions(resends: DataFrame) -> DataFrame:
    return _versions(resends, "resend", "sent_at")


def latest_versions(versions: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """One row per meter interval: a resend beats a reading, later beats earlier,
    then the greatest usage (nulls last), then the greatest remaining values."""
    order = F.struct(
        (F.col("source") == "resend").alias("_is_resend"),
        F.col("version_at").alias("_v"),
        *[F.col(c).alias(c) for c in ["usage_kwh", "load_type", *MEASURES[1:]]],
        F.col("source"),
    )
    best = versions.where(F.col("record_datetime").isNotNull()).groupBy(*key).agg(F.max(order).alias("w"))
    return best.select(
        *key,
        *[F.col(f"w.{c}").alias(c) for c in MERGED_VALUES],
        F.col("w.source").alias("source"),
        F.col("w._v").alias("version_at"),
    )


def latest_versions_by_day(versions: DataFrame) -> DataFrame:
    """``latest_versions`` with each interval's ``day``, laid out by day and meter as folders of days need them.

    The versions are moved there before one of each interval is chosen, so rows are shuffled only once.
    """
    timed = versions.where(F.col("record_datetime").isNotNull()).withColumn("day", F.to_date("record_datetime"))
    return latest_versions(timed.repartitionByRange("day", "meter_id"), [*KEY, "day"])


def with_exports(merged: DataFrame, exports: DataFrame) -> DataFrame:
    """Add the intervals that only landed export rows hold; the last file and line wins.

    An export never replaces or completes a merged row.
    """
    timed = with_record_time(exports).where(F.col("record_datetime").isNotNull())
    last = F.max(F.struct("file_name", "line_no", "load_type", *[nan_to_null(m).alias(m) for m in MEASURES]))
    only = timed.groupBy(*KEY).agg(last.alias("w")).join(merged, KEY, "left_anti")
    return merged.unionByName(
        only.select(
            *KEY,
            *[F.col(f"w.{c}").alias(c) for c in MERGED_VALUES],
            F.lit("export").alias("source"),
            F.lit(None).cast("timestamp_ntz").alias("version_at"),
        )
    )


def first_arrivals(readings_with_time: DataFrame) -> DataFrame:
    """Per meter interval, the earliest-arriving row (raw values kept).

    Ties at the same ``ingested_at`` go to the largest usage (nulls last),
    then to the greatest remaining values in column order.
    """
    rest = ["plant_code", "load_type", *MEASURES[1:]]
    order = F.struct(
        (-epoch_micros("ingested_at")).alias("_early"),
        F.col("usage_kwh"),
        *[F.col(c) for c in rest],
        F.col("ingested_at"),
    )
    best = readings_with_time.groupBy(*KEY).agg(F.max(order).alias("w"))
    return best.select(*KEY, *[F.col(f"w.{c}").alias(c) for c in DEDUPED_COLUMNS if c not in KEY])


def with_record_time(readings: DataFrame) -> DataFrame:
    return readings.withColumn("record_datetime", parse_timestamp("date"))


def usage_by_meter_day(rows: DataFrame, prefix: str) -> DataFrame:
    valid = F.when(F.col("usage_kwh").isNotNull() & (F.col("usage_kwh") >= 0) & ~F.isnan("usage_kwh"), F.col("usage_kwh"))
    return rows.groupBy("meter_id", F.to_date("record_datetime").alias("day")).agg(
        F.coalesce(F.sum(valid), F.lit(0.0)).alias(f"{prefix}_usage"),
        *(
            [F.count_if(F.col("source") == "resend").alias("resent_intervals")]
            if "source" in rows.columns
            else []
        ),
    )
