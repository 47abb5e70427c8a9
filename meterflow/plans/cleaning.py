"""Jobs of the cleaning stage: cleaned readings, quality reports and checks.

Each job takes ``(spark, data_dir)``, reads the tables under ``data_dir`` and
returns a DataFrame.  Jobs that persist results write them under the output
root (see ``meterflow.session.output_dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.operators import quality
from meterflow.operators.cleaning import CAP_QUANTILE, CleaningParams, fill_expr
from meterflow.operators.quantiles import approx_quantiles, exact_quantile_values
from meterflow.plans.context import ReadingsRun
from meterflow.sources.files import read_csv_typed, write_csv, write_parquet, write_text


def saved_cleaning_params(spark: SparkSession, run: ReadingsRun) -> CleaningParams:
    """Medians and caps saved by the cleaning run (fitted and saved when absent or stale)."""
    return run.params


def report_of(run: ReadingsRun) -> DataFrame:
    all_null = [c for c, m in run.params.medians.items() if m is None]
    return quality.quality_report(run.parsed, run.cols.filled, all_null)


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw readings and persist the cleaning run.

    Writes the cleaned table (Parquet), the cleaned CSV with a header, the
    data quality report as text and the fitted medians and caps; returns the
    cleaned table as written.
    """
    run = ReadingsRun(spark, data_dir)
    table = run.out("cleaned_readings")
    write_parquet(run.cleaned, table)
    cleaned = spark.read.parquet(table)
    write_csv(cleaned, run.out("cleaned_readings_csv"))
    write_text(quality.format_quality_report(report_of(run)), run.out("data_quality_report"))
    return cleaned


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row quality report of the cleaning run (also written as text)."""
    run = ReadingsRun(spark, data_dir)
    report = report_of(run)
    write_text(quality.format_quality_report(report), run.out("data_quality_report"))
    return report


def bad_timestamp_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows dropped for an unparseable date; also written to a quarantine table."""
    run = ReadingsRun(spark, data_dir)
    path = run.out("quarantine_bad_timestamps")
    write_parquet(run.parsed.where("_bad_ts").drop("_bad_ts", "_glitch"), path)
    return quality.bad_timestamp_rows(run.parsed)


def sensor_glitch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    run = ReadingsRun(spark, data_dir)
    return quality.sensor_glitch_rows(run.parsed, run.cols.usage)


def impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill value (exact median) and number of filled cells per column."""
    run = ReadingsRun(spark, data_dir)
    p = run.params
    return spark.createDataFrame(
        [(c, p.medians[c], p.nulls[c]) for c in run.cols.filled],
        "column_name string, median double, nulls_filled bigint",
    )


def outlier_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 0.99 cap per column and how many filled values lie above it."""
    run = ReadingsRun(spark, data_dir)
    p = run.params
    filled = run.kept.select(*[fill_expr(c, p.medians[c]).alias(c) for c in run.cols.filled])
    above = filled.agg(
        *[
            F.count_if(F.col(c) > F.lit(p.caps[c]).cast("double")).alias(c)
            for c in run.cols.filled
        ]
    ).first()
    return spark.createDataFrame(
        [(c, p.caps[c], int(above[c])) for c in run.cols.filled],
        "column_name string, cap double, rows_capped bigint",
    )


def approx_outlier_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opt-in sketch-based caps: rank error at most 1e-4 * n (stated bound 1e-3)."""
    run = ReadingsRun(spark, data_dir)
    cols = list(run.cols.filled)
    medians = exact_quantile_values(run.kept.select(*[F.col(c).cast("double") for c in cols]), cols, [0.5])
    filled = run.kept.select(*[fill_expr(c, medians[c][1][0]).alias(c) for c in cols])
    caps = approx_quantiles(filled, cols, [CAP_QUANTILE], names=["cap"])
    cap_of = dict.fromkeys(cols) | {r.column_name: r.cap for r in caps.collect()}
    above = filled.agg(
        *[F.count_if(F.col(c) > F.lit(cap_of[c]).cast("double")).alias(c) for c in cols]
    ).first()
    return spark.createDataFrame(
        [(c, cap_of[c], int(above[c])) for c in cols], "column_name string, cap double, rows_capped bigint"
    )


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = ReadingsRun(spark, data_dir)
    return quality.missing_counts(run.raw)


def validate_exporter_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    run = ReadingsRun(spark, data_dir)
    return quality.calendar_mismatches(run.parsed)


def validate_raw_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per value-domain rule; breaking rows go to a rejects table."""
    run = ReadingsRun(spark, data_dir)
    from meterflow.functions.time import parse_timestamp

    with_ts = run.raw.withColumn("record_datetime", parse_timestamp("date"))
    flagged = quality.with_rule_flags(with_ts)
    write_parquet(flagged.where(F.size("broken_rules") > 0), run.out("rejects_value_domains"))
    return quality.rule_violation_counts(with_ts)


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    run = ReadingsRun(spark, data_dir)
    return quality.duplicate_intervals(run.raw)


def clean_readings_by_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning with medians and caps fitted per meter; parameters are saved."""
    run = ReadingsRun(spark, data_dir)
    write_parquet(run.params_by_meter, run.out("cleaning_params_by_meter"))
    return run.cleaned_by_meter


def quality_report_by_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    run = ReadingsRun(spark, data_dir)
    return quality.quality_report_by(run.parsed, run.cols.filled, ["meter_id"])


def cleaned_schema(run: ReadingsRun) -> T.StructType:
    return run.cleaned.schema


def cleaned_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned CSV, then read it back typed by header name."""
    run = ReadingsRun(spark, data_dir)
    path = run.out("cleaned_readings_csv")
    write_csv(run.cleaned, path)
    return read_csv_typed(spark, path, run.cleaned.schema)
