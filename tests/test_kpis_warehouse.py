"""KPI rounding, daily gaps, correlations, row ids and warehouse ordering."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meterflow.functions.ordering import position_in_list
from meterflow.operators import kpis, trends
from meterflow.schema import DAY_NAMES, MEASURES


def _cleaned(spark, rows):
    return spark.createDataFrame(
        rows, "meter_id bigint, record_datetime timestamp_ntz, week_status string, usage_kwh double"
    )


def test_mean_rounds_half_even_from_exact_value(spark):
    from datetime import datetime

    t = datetime(2023, 1, 1)
    df = _cleaned(spark, [(1, t, "Weekday", 0.1), (1, t, "Weekday", 0.15)])
    # mean is exactly 0.125: half to even gives 0.12
    assert kpis.kpi_weekday_vs_weekend(df).first().usage_kwh == 0.12


def test_sql_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.1,), (0.15,)], "u double").select(F.col("u").cast("decimal(10,4)").alias("u"))
    assert df.agg(F.round(F.avg("u"), 2).cast("double")).first()[0] == 0.13


def test_null_load_type_group_left_out(spark):
    from datetime import datetime

    df = spark.createDataFrame(
        [("A", 1.0), (None, 2.0), ("A", None)], "load_type string, usage_kwh double"
    ).withColumn("record_datetime", F.lit(datetime(2023, 1, 1)).cast("timestamp_ntz"))
    rows = kpis.kpi_by_load_type(df).collect()
    assert [(r.load_type, r["mean"], r["sum"], r["count"]) for r in rows] == [("A", 1.0, 1.0, 1)]


def test_daily_usage_fills_gap_days(spark):
    from datetime import datetime

    df = _cleaned(spark, [(1, datetime(2023, 1, 1, 5), "Weekday", 2.0), (1, datetime(2023, 1, 3, 5), "Weekday", 3.0)])
    got = [(str(r.day), r.usage_kwh) for r in trends.daily_usage(df).orderBy("day").collect()]
    assert got == [("2023-01-01", 2.0), ("2023-01-02", 0.0), ("2023-01-03", 3.0)]
    assert [str(r.day) for r in trends.daily_trend(df, days=2).collect()] == ["2023-01-01", "2023-01-02"]


def test_correlation_constant_column_is_null(spark):
    rows = [(float(i), 2.0 * i + 1, 5.0, float(i % 3), float(-i), None if i == 0 else float(i)) for i in range(10)]
    df = spark.createDataFrame(rows, ", ".join(f"{m} double" for m in MEASURES))
    got = {(r.row_measure, r.col_measure): r.corr for r in trends.correlation_matrix(df).collect()}
    assert len(got) == 36
    assert got[(MEASURES[0], MEASURES[1])] == pytest.approx(1.0)
    assert got[(MEASURES[0], MEASURES[2])] is None and got[(MEASURES[2], MEASURES[2])] is None
    assert got[(MEASURES[0], MEASURES[4])] == pytest.approx(-1.0)
    assert all(got[(a, b)] == got[(b, a)] for a in MEASURES for b in MEASURES)


def test_order_by_day_list(spark):
    df = spark.createDataFrame([("Sunday",), ("Monday",), ("Funday",)], "d string")
    got = [r.d for r in df.orderBy(position_in_list("d", DAY_NAMES)).collect()]
    assert got == ["Funday", "Monday", "Sunday"]


def test_top_per_plant_splits_hot_plant(spark):
    from datetime import datetime

    rows = [("P", m, datetime(2023, 1, 1, h), float(h * 10 + m), datetime(2023, 1, 2)) for m in range(5) for h in range(4)]
    df = spark.createDataFrame(rows, "plant_code string, meter_id bigint, record_datetime timestamp_ntz, usage_kwh double, ingested_at timestamp_ntz")
    got = kpis.top_usage_per_group(df, "plant_code", k=5).orderBy("rank").collect()
    assert [r.usage_kwh for r in got] == [34.0, 33.0, 32.0, 31.0, 30.0]
