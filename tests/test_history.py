"""Meter histories: hand-made rows with results worked out by hand, and jobs over whole tables."""

from __future__ import annotations

import tempfile
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from meterflow.operators import levels, meters, trends
from meterflow.operators.merge import with_exports
from meterflow.plans import history, ingest, merge
from meterflow.schema import MEASURES

MONDAY = datetime(2023, 5, 1)


def at(minutes: float, start: datetime = MONDAY) -> datetime:
    return start + timedelta(minutes=minutes)


def usage(spark, rows):
    return spark.createDataFrame(rows, "meter_id long, record_datetime timestamp_ntz, usage_kwh double")


def rows_of(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_missing_intervals_take_the_usual_level_of_their_hour(spark):
    merged = usage(spark, [
        (1, at(0), 2.0), (1, at(15), -1.0), (1, at(45), 4.0), (1, at(50), 99.0), (1, at(75), 9.0), (2, at(0), None),
    ])
    assert rows_of(levels.estimate_missing(merged), "meter_id", "record_datetime") == [
        (1, at(0), 2.0, False), (1, at(15), 3.0, True), (1, at(30), 3.0, True), (1, at(45), 4.0, False),
        (1, at(60), 9.0, True), (1, at(75), 9.0, False), (2, at(0), None, True),
    ]


def test_anomalies_stand_out_from_the_same_load_state(spark):
    values = [10.0, 11.0, 12.0, 13.0, 14.0, 60.0]
    merged = usage(spark, [(1, at(15 * i), v) for i, v in enumerate(values)] + [(2, at(15 * i), 5.0) for i in range(4)])
    merged = merged.withColumn("load_type", F.lit("Light_Load"))
    assert rows_of(levels.usage_anomalies(merged), "meter_id") == [(1, at(75), "Light_Load", 60.0, 12.5, 1.5)]


def test_level_drift_against_the_year(spark):
    june = datetime(2023, 6, 1)
    readings = usage(spark, [(1, at(0), 2.0), (1, at(15), 4.0), (1, june, 6.0), (1, at(15, june), float("nan")), (2, june, 0.0)])
    assert rows_of(levels.level_drift(readings), "meter_id", "month") == [
        (1, date(2023, 5, 1), 2, 3.0, 4.0, 0.75), (1, date(2023, 6, 1), 1, 6.0, 4.0, 1.5), (2, date(2023, 6, 1), 1, 0.0, 0.0, None),
    ]


def test_peak_demand_adds_meters_of_one_interval(spark):
    readings = usage(spark, [(1, at(0), 3.0), (2, at(0), 5.0), (1, at(15), 8.0), (1, at(30), 2.0)]).withColumn("plant_code", F.lit("P"))
    assert rows_of(levels.monthly_peak_demand(readings), "month") == [("P", date(2023, 5, 1), 32.0, at(0), 2, 0.75)]


def test_overloads_are_strictly_above_the_rating(spark):
    readings = spark.createDataFrame(
        [(1, at(0), "P", 3.0, 4.0, at(1)), (2, at(0), "P", 3.0, 4.0, at(1)), (3, at(0), "P", 30.0, 40.0, at(1)), (1, at(15), "P", 90.0, None, at(1))],
        "meter_id long, record_datetime timestamp_ntz, plant_code string, usage_kwh double,"
        " lagging_current_reactive_power_kvarh double, ingested_at timestamp_ntz",
    )
    registry = spark.createDataFrame([(1, 19.9), (2, 20.0)], "meter_id long, rated_kva double")
    assert rows_of(levels.overloads(readings, registry), "meter_id") == [(1, at(0), "P", 20.0, 19.9, at(1))]


def test_resend_latency_by_registered_plant(spark):
    merged = spark.createDataFrame(
        [(1, at(0), "resend", at(16)), (1, at(15), "resend", at(29)), (9, at(0), "resend", at(15)), (1, at(30), "reading", at(99))],
        "meter_id long, record_datetime timestamp_ntz, source string, version_at timestamp_ntz",
    )
    registry = spark.createDataFrame([(1, " p1\t")], "meter_id long, plant_code string")
    plants = spark.createDataFrame([("P1",)], "plant_code string")
    got = rows_of(levels.resend_latency(merged, registry, plants), F.col("plant_code").asc_nulls_first())
    assert got == [(None, 1, 0.0, 0.0, 0), ("P1", 2, 0.0, pytest.approx(58.8), 60)]


def test_exports_only_fill_intervals_that_no_feed_has(spark, sf_small):
    merged = merge.merge_resent_readings(spark, sf_small).limit(1).cache()
    known = merged.first()
    measures = dict.fromkeys(MEASURES, 1.0)
    rows = [
        dict(file_name=name, line_no=line, meter_id=known.meter_id, date=str(when), load_type=name, **measures)
        for name, line, when in [("a", 9, at(0)), ("b", 2, at(0)), ("b", 1, at(0)), ("c", 1, known.record_datetime)]
    ]
    got = with_exports(merged, spark.createDataFrame(rows)).collect()
    assert sorted((r.source, r.load_type) for r in got) == sorted([(known.source, known.load_type), ("export", "b")])


def test_registry_gaps_and_states_of_one_meter(spark):
    states = [(at(0), "A"), (at(15), "B"), (at(15), "B"), (at(60), "A")]
    readings = spark.createDataFrame([(1, t, s) for t, s in states], "meter_id long, record_datetime timestamp_ntz, load_type string")
    registry = spark.createDataFrame(
        [(1, at(10), at(60))], "meter_id long, commissioned_at timestamp_ntz, decommissioned_at timestamp_ntz"
    )
    assert rows_of(meters.readings_outside_service(readings, registry), "meter_id") == [(1, 1, 1)]
    assert rows_of(meters.outage_gaps(readings), "gap_start") == [(1, at(30), at(45), 2)]
    assert rows_of(meters.load_type_transitions(readings), "from_load_type") == [("A", "B", 1)]
    hours = meters.load_state_hours(readings).select("load_type", "hours")
    assert rows_of(hours, "load_type") == [("A", 0.5), ("B", 0.25)]


def test_rolling_day_and_daily_peak(spark):
    readings = usage(spark, [(1, at(0), 2.0), (1, at(15), 3.0), (1, at(30), 3.0), (1, at(24 * 60), 1.0)])
    assert rows_of(trends.rolling_usage(readings), "record_datetime") == [
        (1, at(0), 2.0, 1), (1, at(15), 5.0, 2), (1, at(30), 8.0, 3), (1, at(24 * 60), 7.0, 3),
    ]
    assert rows_of(trends.daily_peak_interval(readings), "day") == [
        (1, date(2023, 5, 1), 3.0, at(15), 3), (1, date(2023, 5, 2), 1.0, at(24 * 60), 1),
    ]


def test_forecast_beats_the_median_and_ignores_later_usage(spark, data_root):
    forecast = history.forecast_interval_usage(spark, f"{data_root}/sf0.01").cache()
    middle = forecast.agg(F.percentile("usage_kwh", 0.5)).first()[0]
    error = F.avg(F.abs(F.col("usage_kwh") - F.col("predicted_usage_kwh")))
    got, plain = forecast.agg(error, F.avg(F.abs(F.col("usage_kwh") - middle))).first()
    assert got <= 0.8 * plain
    assert forecast.where(F.col("predicted_usage_kwh").isNull() | (F.col("predicted_usage_kwh") < 0)).isEmpty()


def test_day_first_export_is_cleaned(spark):
    # made-up export lines
    lines = ["Date,Usage kWh,nsm", "31/05/2023 13:45,5.0,1", "01/06/2023 00:00,-2.0,2", "2023-06-01 00:00:00,1.0,3", "01/06/2023 07:30,,4", "x,y"]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = spark.createDataFrame([("landing/P/7/export_202305_1.csv", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no int, line string")
    table.write.parquet(f"{folder}/landed_lines.parquet")
    cleaned = ingest.clean_landed_csv(spark, folder, "dd/MM/yyyy HH:mm")
    got = rows_of(cleaned.select("line_no", "meter_id", "record_datetime", "usage_kwh", "shift"), "line_no")
    assert got == [(2, 7, datetime(2023, 5, 31, 13, 45), 5.0, "Morning"), (5, 7, datetime(2023, 6, 1, 7, 30), 5.0, "Morning")]
    assert ingest.clean_landed_csv(spark, folder).count() == 1


def test_load_type_transitions_cross_midnight_and_need_no_join(spark):
    night = lambda minutes, seconds=0: datetime(2024, 1, 1, 23, 30) + timedelta(minutes=minutes, seconds=seconds)
    states = [
        (1, night(0), "A"), (1, night(15), "B"), (1, night(20), "C"), (1, night(30), "A"), (1, night(30), "A"), (1, night(35), "A"),
        (1, night(45), "B"), (1, night(60), "B"), (1, night(60), "C"), (1, night(75), "A"), (1, night(90, 1), "A"), (1, night(105), None),
        (2, night(90), "B"), (None, night(0), "A"), (None, night(15), "A"), (3, None, "A"), (3, None, "A"),
    ]
    readings = spark.createDataFrame(states, "meter_id long, record_datetime timestamp_ntz, load_type string")
    found = meters.load_type_transitions(readings)
    assert sorted(map(tuple, found.collect())) == [("A", "B", 2), ("B", "A", 1), ("C", "A", 1)]
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
