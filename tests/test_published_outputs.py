"""Runs that overlap, tables stored as folders, and values that exports must keep."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pyarrow.parquet as pq
from meterflow.functions.time import parse_timestamp
from meterflow.operators.cleaning import normalized_name_expr
from meterflow.operators.kpis import low_power_factor_hours
from meterflow.sources.files import read_csv_typed, write_csv


def test_csv_keeps_padding_quotes_breaks_and_empty_text(spark):
    rows = [(1, " Light_Load "), (2, ""), (3, None), (4, 'two\nlines, "quoted" \\')]
    table = spark.createDataFrame(rows, "id long, value string")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    write_csv(table, path)
    assert sorted(map(tuple, read_csv_typed(spark, path, table.schema).collect())) == rows


def test_white_space_and_line_ends(spark):
    frame = spark.createDataFrame([("\t a b\n", "2023-01-02 03:04:05\n", "2023-01-02T03:04:05")], "name string, bad string, good string")
    row = frame.select(normalized_name_expr("name").alias("n"), parse_timestamp("bad").alias("b"), parse_timestamp("good").alias("g")).first()
    assert tuple(row) == ("a_b", None, datetime(2023, 1, 2, 3, 4, 5))


def test_low_power_factor_counts_each_measured_interval_once(spark):
    at = lambda minute: datetime(2023, 5, 1, 0, minute)
    rows = [("P", 1, at(0), at(1), 80.0), ("P", 1, at(0), at(2), 95.0), ("P", 1, at(15), at(16), 80.0), ("P", 1, at(30), at(31), None)]
    kept = spark.createDataFrame(
        rows, "plant_code string, meter_id long, record_datetime timestamp_ntz, ingested_at timestamp_ntz, lagging_current_power_factor double"
    )
    row = low_power_factor_hours(kept).first()
    assert (row.low_pf_hours, row.readings, row.share) == (0.25, 2, 0.5)
