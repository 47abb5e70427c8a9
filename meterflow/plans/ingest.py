"""Jobs over landed CSV export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import cleaning, quality
from meterflow.schema import KEY_COLUMNS
from meterflow.session import run_dir
from meterflow.sources import landed
from meterflow.sources.files import write_csv, write_parquet, write_text
from meterflow.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_lines")


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header fields of every landed file with their cleaned names."""
    return landed.header_names(landed.distinct_lines(_lines(spark, data_dir)))


def find_date_and_usage_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file, the columns cleaning would treat as date and usage."""
    distinct = landed.distinct_lines(_lines(spark, data_dir))
    files = distinct.select("file_name").distinct()
    found = landed.date_and_usage_columns(landed.header_names(distinct))
    return files.join(found, "file_name", "left")


def ingest_landed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed files into typed raw readings; malformed lines are quarantined.

    Writes the raw readings table and the quarantine table; returns the rows.
    """
    rows, quarantine, _ = landed.parse_landed(_lines(spark, data_dir))
    base = run_dir(spark, data_dir) + "/landed"
    write_parquet(quarantine, base + "/quarantine")
    write_parquet(rows, base + "/raw_readings")
    return spark.read.parquet(base + "/raw_readings")


def _usable_files(distinct: DataFrame) -> DataFrame:
    """``file_name, usable``: whether cleaning finds a date and a usage column in the header."""
    return landed.date_and_usage_columns(landed.header_names(distinct)).select(
        "file_name", (F.col("date_column").isNotNull() & F.col("usage_column").isNotNull()).alias("usable")
    )


def clean_landed_csv(spark: SparkSession, data_dir: str, date_format: str | None = None) -> DataFrame:
    """From landed export files straight to cleaned readings, fitted on these files alone.

    ``date_format`` (such as ``dd/MM/yyyy HH:mm``) replaces the usual layout of
    dates.  Writes the malformed lines, the cleaned readings (Parquet and CSV)
    and the data quality report.
    """
    lines, base = _lines(spark, data_dir), run_dir(spark, data_dir)
    rows, malformed, _ = landed.parse_landed(lines)
    usable = _usable_files(landed.distinct_lines(lines)).where("usable")
    write_parquet(malformed, base + "/quarantine")
    write_parquet(rows.join(usable, "file_name", "left_semi"), base + "/raw_readings")
    raw = spark.read.parquet(base + "/raw_readings")

    cols = cleaning.CleaningColumns.of(raw, "date", "usage_kwh", [*KEY_COLUMNS, "line_no"])
    parsed = cleaning.parse_readings(raw, cols, date_format)
    kept = cleaning.kept_rows(parsed)
    params = cleaning.fit_cleaning(kept, cols.filled)
    write_parquet(cleaning.apply_cleaning(kept, params, cols.filled), base + "/cleaned_readings")
    cleaned = spark.read.parquet(base + "/cleaned_readings")
    write_csv(cleaned, base + "/cleaned_readings_csv")
    without_value = [c for c, m in params.medians.items() if m is None]
    report = quality.quality_report(parsed, cols.filled, without_value)
    write_text(quality.format_quality_report(report), base + "/data_quality_report")
    return cleaned


def landed_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    distinct = landed.distinct_lines(lines)
    _, _, counts = landed.parse_landed(lines)
    usable = _usable_files(distinct)
    files = distinct.select("file_name").distinct()
    return (
        files.join(counts, "file_name", "left")
        .join(usable, "file_name", "left")
        .join(landed.landed_copies(lines), "file_name", "left")
        .select(
            "file_name",
            F.col("header_fields").cast("int"),
            F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
            F.coalesce("good_rows", F.lit(0)).cast("long").alias("good_rows"),
            F.coalesce("quarantined", F.lit(0)).cast("long").alias("quarantined"),
            F.coalesce("usable", F.lit(False)).alias("usable"),
            "landed_copies",
        )
    )
