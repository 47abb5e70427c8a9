"""The synthetic readings generator and the raw CSV reader."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from meterflow.operators.cleaning import clean_readings
from meterflow.sources.files import read_raw_csv, write_csv
from meterflow.sources.synthetic import generate_readings


def test_generator_counts_and_cleaning(spark):
    raw = generate_readings(spark, periods=4000, missing=40, glitches=12, seed=7)
    assert raw.count() == 4000
    assert raw.where(F.col("Usage_kWh") == -999).count() == 12
    nulls = raw.where(F.col("Usage_kWh").isNull()).count()
    assert 28 <= nulls <= 40
    cleaned, params = clean_readings(raw, key_columns=())
    assert cleaned.count() == 4000 - 12
    assert params.nulls["Usage_kWh"] == nulls
    assert "CO2tCO2" in cleaned.columns


def test_generator_is_partitioning_independent(spark):
    a = generate_readings(spark, periods=500, missing=5, glitches=3, seed=3)
    b = generate_readings(spark, periods=500, missing=5, glitches=3, seed=3).repartition(7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_generator_means_by_load_type(spark):
    raw = generate_readings(spark, periods=20_000, missing=0, glitches=0, seed=1, weekend_factor=1.0)
    means = {r["Load_Type"]: r["m"] for r in raw.groupBy("Load_Type").agg(F.avg("Usage_kWh").alias("m")).collect()}
    assert abs(means["Light_Load"] - 8) < 0.5 and abs(means["Medium_Load"] - 25) < 0.5
    assert abs(means["Maximum_Load"] - 55) < 0.5


def test_raw_csv_round_trip_with_tokens(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/raw"
    # made-up rows for the test, with missing-value tokens
    df = spark.createDataFrame(
        [("2023-01-01 00:00:00", "1.5", "900", "x"), ("2023-01-01 00:15:00", "NA", "1800", "y"),
         ("2023-01-01 00:30:00", "2e1", "", "N/A")],
        "date string, usage string, nsm string, note string",
    )
    write_csv(df, path, single_file=True)
    back = read_raw_csv(spark, path)
    assert dict(back.dtypes) == {"date": "string", "usage": "double", "nsm": "bigint", "note": "string"}
    assert sorted((r.usage, r.nsm) for r in back.collect() if r.usage is not None) == [(1.5, 900), (20.0, None)]


def test_default_year_cleans_to_expected_rows(spark):
    raw = generate_readings(spark)
    cleaned, params = clean_readings(raw, key_columns=())
    assert raw.count() == 35_040
    assert cleaned.count() == 35_010
    assert params.nulls["Usage_kWh"] <= 150


def test_long_csv_is_cut_into_files_that_a_task_can_read(spark, scratch, monkeypatch):
    from meterflow.sources import files

    monkeypatch.setattr(files, "CSV_FILE_ROWS", 300)
    rows = spark.range(0, 1_000, 1, 1).selectExpr("id", "concat('a\n', id) AS text")
    files.write_csv(rows, f"{scratch}/long_csv")
    found = files.read_csv_typed(spark, f"{scratch}/long_csv", rows.schema)
    assert sorted(map(tuple, found.collect())) == [(i, f"a\n{i}") for i in range(1_000)]
    assert len(found.inputFiles()) == 4
    files.write_csv(rows, f"{scratch}/one_csv", single_file=True)
    assert len(spark.read.csv(f"{scratch}/one_csv").inputFiles()) == 1
