"""What is normal for a meter, and what follows from it: estimates, anomalies, drift, peaks and forecasts.

Medians are exact and taken within one meter, whose rows are bounded by its 96
intervals a day.  NaN and negative usage are never valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.numeric import nan_to_null, safe_ratio
from meterflow.functions.text import trimmed
from meterflow.functions.time import seconds_since_midnight, week_status
from meterflow.operators.merge import KEY

TIME = "record_datetime"


def median(c) -> Column:
    return F.percentile(c, 0.5)


def valid_usage(readings: DataFrame) -> DataFrame:
    """Rows whose usage is a number of at least 0."""
    return readings.withColumn("usage_kwh", nan_to_null("usage_kwh")).where(F.col("usage_kwh") >= 0)


def month_of(ts: str) -> Column:
    return F.trunc(F.to_date(ts), "month")


def quarter_hours(readings: DataFrame) -> DataFrame:
    """``meter_id, record_datetime``: every quarter hour from a meter's first row to its last."""
    spans = readings.groupBy("meter_id").agg(F.min(TIME).alias("first"), F.max(TIME).alias("last"))
    days = spans.select("*", F.explode(F.sequence(F.to_date("first"), F.to_date("last"))).alias("day"))
    slots = days.select("*", F.explode(F.sequence(F.lit(0), F.lit(95))).alias("slot"))
    at = F.expr("timestampadd(MINUTE, 15 * slot, CAST(day AS TIMESTAMP_NTZ))")
    return slots.withColumn(TIME, at).where(F.col(TIME).between(F.col("first"), F.col("last"))).select(*KEY)


def estimate_missing(merged: DataFrame) -> DataFrame:
    """A series without gaps per meter, with absent, null and negative usage estimated.

    An estimate is the median of the meter's valid usage in the same hour and
    day type, or else of all its valid usage; null if the meter has none.
    """
    on_quarter = merged.where((F.minute(TIME) % 15 == 0) & (F.second(TIME) == 0))
    series = quarter_hours(on_quarter).join(valid_usage(on_quarter).select(*KEY, "usage_kwh"), KEY, "left")
    alike = Window.partitionBy("meter_id", F.hour(TIME), week_status(TIME))
    estimate = F.coalesce("usage_kwh", median("usage_kwh").over(alike), median("usage_kwh").over(Window.partitionBy("meter_id")))
    return series.select(*KEY, estimate.alias("usage_kwh"), F.col("usage_kwh").isNull().alias("estimated"))


def usage_anomalies(merged: DataFrame, k: float = 6.0) -> DataFrame:
    """Intervals further than ``k`` median deviations from the meter's median in that load state and day type."""
    alike = Window.partitionBy("meter_id", "load_type", week_status(TIME))
    distance = F.abs(F.col("usage_kwh") - F.col("typical_usage"))
    return (
        valid_usage(merged.where(F.col("load_type").isNotNull()))
        .withColumn("typical_usage", median("usage_kwh").over(alike))
        .withColumn("spread", median(distance).over(alike))
        .where((F.col("spread") > 0) & (F.round(distance, 4) > F.round(k * F.col("spread"), 4)))
        .select(*KEY, "load_type", "usage_kwh", "typical_usage", "spread")
    )


def level_drift(deliveries: DataFrame) -> DataFrame:
    """Per meter and month, the median usage and its ratio to the meter's median of that year."""
    year = Window.partitionBy("meter_id", F.year(TIME))
    return (
        valid_usage(deliveries)
        .withColumn("year_median", median("usage_kwh").over(year))
        .groupBy("meter_id", month_of(TIME).alias("month"))
        .agg(F.count("*").alias("intervals"), median("usage_kwh").alias("month_median"), F.max("year_median").alias("year_median"))
        .withColumn("level_ratio", safe_ratio("month_median", "year_median"))
    )


def monthly_peak_demand(deliveries: DataFrame) -> DataFrame:
    """Per plant and month, the highest total of one quarter hour as average power, and its load factor."""
    totals = valid_usage(deliveries).groupBy("plant_code", TIME).agg(
        F.round(F.sum("usage_kwh"), 4).alias("total"), F.count("*").alias("meters")
    )
    highest_then_earliest = F.min(F.struct((-F.col("total")).alias("order"), TIME, "total", "meters"))
    peaks = totals.groupBy("plant_code", month_of(TIME).alias("month")).agg(
        highest_then_earliest.alias("peak"), F.avg("total").alias("mean_total")
    )
    # a mean of equal totals may exceed them by a rounding error
    load_factor = F.when(F.col("peak.total") > 0, F.least(F.lit(1.0), safe_ratio("mean_total", "peak.total")))
    return peaks.select(
        "plant_code", "month", (4 * F.col("peak.total")).alias("peak_kw"), F.col(f"peak.{TIME}").alias("peak_at"),
        "peak.meters", load_factor.alias("load_factor"),
    )


def resend_latency(merged: DataFrame, meters: DataFrame, plants: DataFrame) -> DataFrame:
    """Per plant, whole seconds from the end of an interval to its accepted resend.

    Meters without a registered plant share one row with a null plant.
    """
    seconds = F.floor(F.expr(f"timestampdiff(MICROSECOND, {TIME}, version_at)") / 1_000_000) - 15 * 60
    codes = meters.select("meter_id", F.upper(trimmed(F.col("plant_code"))).alias("plant_code"))
    registered = codes.join(plants.select("plant_code"), "plant_code", "left_semi")
    return (
        merged.where(F.col("source") == "resend")
        .select("meter_id", seconds.alias("latency"))
        .join(registered, "meter_id", "left")
        .groupBy("plant_code")
        .agg(
            F.count("*").alias("resends"), median("latency").alias("median_seconds"),
            F.percentile("latency", 0.99).alias("p99_seconds"), F.max("latency").alias("max_seconds"),
        )
    )


def overloads(deliveries: DataFrame, meters: DataFrame) -> DataFrame:
    """Readings whose apparent power is above the rating of their registered meter."""
    reactive = nan_to_null("lagging_current_reactive_power_kvarh")
    apparent = 4 * F.sqrt(F.col("usage_kwh") * F.col("usage_kwh") + reactive * reactive)
    ratings = meters.select("meter_id", nan_to_null(F.col("rated_kva").cast("double")).alias("rated_kva"))
    return (
        valid_usage(deliveries)
        .withColumn("apparent_kva", apparent)
        .join(ratings, "meter_id")
        .where(F.col("apparent_kva") > F.col("rated_kva"))
        .select(*KEY, "plant_code", "apparent_kva", "rated_kva", "ingested_at")
    )


SLOT = ["day_type", "nsm"]


def _with_slot(readings: DataFrame) -> DataFrame:
    """Add the day type and the minute of the day, on which usage depends most."""
    return readings.withColumn("day_type", week_status(TIME)).withColumn("nsm", seconds_since_midnight(TIME))


def usage_profile(history: DataFrame) -> DataFrame:
    """A forecast model: ``meter_id, day_type, nsm, level``, the median usage per meter and time slot.

    Rows with a null meter hold the approximate median of all meters in the slot.
    """
    slots = _with_slot(history)
    per_meter = slots.groupBy("meter_id", *SLOT).agg(median("usage_kwh").alias("level"))
    overall = slots.groupBy(*SLOT).agg(F.percentile_approx("usage_kwh", 0.5).alias("level"))
    return per_meter.unionByName(overall, allowMissingColumns=True)


def forecast_usage(intervals: DataFrame, profile: DataFrame) -> DataFrame:
    """Add ``predicted_usage_kwh``: the meter's level in the slot, else all meters', else their mean over all slots, else 0."""
    overall = profile.where(F.col("meter_id").isNull()).select(*SLOT, F.col("level").alias("slot_level"))
    mean_level = overall.agg(F.avg("slot_level")).first()[0] or 0.0
    # two day types with at most 1,440 minutes
    known = _with_slot(intervals).join(profile, ["meter_id", *SLOT], "left").join(F.broadcast(overall), SLOT, "left")
    return known.select(
        *intervals.columns, F.coalesce("level", "slot_level", F.lit(float(mean_level))).alias("predicted_usage_kwh")
    )
