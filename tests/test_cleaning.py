"""Hand-made edge cases of parsing, filtering, filling, capping and features."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meterflow.functions.time import parse_timestamp, seconds_since_midnight, work_shift
from meterflow.operators.cleaning import clean_readings, normalize_name


def test_normalize_name():
    assert normalize_name(" Usage kWh ") == "Usage_kWh"
    assert normalize_name("a.b") == "a_b"
    assert normalize_name("CO2(tCO2)") == "CO2tCO2"


def test_parse_timestamp_rules(spark):
    texts = [
        ("2023-01-01 00:15:00", True),
        ("2023-01-01T00:15:00", True),
        ("2023-02-30 10:15:00", False),
        ("31/12/2023 23:45", False),
        ("not-a-date", False),
        ("", False),
        (None, False),
        ("2023-01-01", False),
        ("2023-01-01 24:00:00", False),
    ]
    df = spark.createDataFrame(texts, "d string, ok boolean")
    got = df.select("ok", parse_timestamp("d").isNotNull().alias("parsed")).collect()
    assert all(r.ok == r.parsed for r in got)


def test_parse_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2018-03-11 02:30:00",)], "d string")
        assert df.select(F.hour(parse_timestamp("d"))).first()[0] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_shift_and_nsm(spark):
    df = spark.createDataFrame([(h,) for h in [5, 6, 13, 14, 21, 22]], "h int")
    assert [r[0] for r in df.select(work_shift("h")).collect()] == [
        "Night", "Morning", "Morning", "Afternoon", "Afternoon", "Night"
    ]
    t = spark.createDataFrame([("2023-01-01 00:15:59",)], "d string")
    assert t.select(seconds_since_midnight(parse_timestamp("d"))).first()[0] == 900


def _raw(spark, usages, extra=None):
    rows = []
    for i, u in enumerate(usages):
        rows.append((i, f"2023-01-01 {i % 24:02d}:00:00", u, (extra[i] if extra else 1.0)))
    return spark.createDataFrame(rows, "meter_id bigint, date string, usage_kwh double, other double")


def test_glitch_filter_keeps_zero_null_and_nan(spark):
    cleaned, _ = clean_readings(_raw(spark, [-999.0, -0.01, 0.0, None, float("nan"), 5.0]), key_columns=["meter_id"])
    assert cleaned.count() == 4


def test_bad_timestamp_glitch_counts_as_bad_timestamp(spark):
    df = spark.createDataFrame([(1, "junk", -999.0), (2, "2023-01-01 00:00:00", 1.0)],
                               "meter_id bigint, date string, usage_kwh double")
    cleaned, params = clean_readings(df)
    assert cleaned.count() == 1 and params.rows == 1


def test_median_fill_then_cap(spark):
    cleaned, params = clean_readings(_raw(spark, [1.0, 2.0, 3.0, 10.0, None]))
    assert params.medians["usage_kwh"] == 2.5
    assert params.caps["usage_kwh"] == pytest.approx(9.72)
    values = sorted(r.usage_kwh for r in cleaned.collect())
    assert values == pytest.approx([1.0, 2.0, 2.5, 3.0, 9.72])


def test_all_null_column_stays_null(spark):
    cleaned, params = clean_readings(_raw(spark, [1.0, 2.0], extra=[None, None]))
    assert params.medians["other"] is None and params.caps["other"] is None
    assert [r.other for r in cleaned.collect()] == [None, None]


def test_integer_column_becomes_double(spark):
    df = spark.createDataFrame(
        [(1, "2023-01-01 00:00:00", 1.0, 1), (2, "2023-01-01 00:15:00", 2.0, None)],
        "meter_id bigint, date string, usage_kwh double, nsm int",
    )
    cleaned, params = clean_readings(df)
    assert dict(cleaned.dtypes)["nsm"] == "double"
    assert dict(cleaned.dtypes)["meter_id"] == "bigint"


def test_building_blocks(spark):
    from meterflow.functions.ordering import order_by_list
    from meterflow.operators.cleaning import cap_outliers, drop_glitches, impute_median

    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (-5.0,), (float("nan"),)], "x double")
    kept = drop_glitches(df, "x")
    assert kept.count() == 6
    filled = impute_median(kept, ["x"])
    assert sorted(r.x for r in filled.collect()) == [1.0, 2.0, 2.5, 2.5, 3.0, 10.0]
    capped = cap_outliers(filled, ["x"], 0.99)
    assert max(r.x for r in capped.collect()) < 10.0
    days = spark.createDataFrame([("Sunday",), ("Monday",)], "d string")
    assert [r.d for r in order_by_list(days, "d", ["Monday", "Sunday"]).collect()] == ["Monday", "Sunday"]


def test_custom_timestamp_format(spark):
    df = spark.createDataFrame([("31/12/2023 23:45",), ("31/02/2023 10:00",), ("junk",)], "d string")
    got = [r[0] for r in df.select(parse_timestamp("d", fmt="dd/MM/yyyy HH:mm")).collect()]
    assert str(got[0]) == "2023-12-31 23:45:00" and got[1] is None and got[2] is None


def test_cleaned_csv_reader(spark, sf_small, scratch):
    from meterflow.plans.context import ReadingsRun
    from meterflow.sources.files import read_cleaned_csv, write_csv

    cleaned = ReadingsRun(spark, sf_small).cleaned
    path = f"{scratch}/cleaned_csv_reader"
    write_csv(cleaned, path)
    back = read_cleaned_csv(spark, path)
    assert back.dtypes == cleaned.dtypes
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, cleaned.collect()))
