"""File outputs: Parquet tables, CSV exports, text and JSON reports.

Outputs are folders written by Spark's writers; each job writes into paths
it names under the package's output root and replaces its own earlier
output there (``mode("overwrite")``), which is what a rerun of a job means.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Zone-less timestamps are written with microseconds so a CSV round trip is
# lossless; the reader parses the same layout (and the shorter one).
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Rows in a CSV file, at most.  A field may hold line breaks, so one task reads a whole file.
CSV_FILE_ROWS = 500_000
# What a field without quotes or text reads as before it becomes null; "" stays text.
NO_TEXT = "\u0001"
# Keep padding, and double a quote inside a value as other CSV tools do.
LOSSLESS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), cluster_by: Sequence[str] = ()
) -> None:
    """Write Parquet, optionally partitioned into folders by ``partition_by``.

    Partitioned output is first range-partitioned on the folder columns plus
    ``cluster_by``, so each task writes a contiguous span of folders (few
    files per folder) while a very large folder is still split over tasks.
    """
    if partition_by:
        df = df.repartitionByRange(*[F.col(c) for c in (*partition_by, *cluster_by)])
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """CSV with a header and no index; zone-less times in a fixed layout."""
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("maxRecordsPerFile", 0 if single_file else CSV_FILE_ROWS)
        .option("header", True)
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
        .options(**LOSSLESS, emptyValue='""')
        .csv(path)
    )


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV with a header, binding columns by header name.

    Every field is read as text and cast by name to the wanted type, so the
    column order of the file does not matter and the session time zone plays
    no part.  Empty unquoted fields are null.
    """
    text = spark.read.option("header", True).options(**LOSSLESS, multiLine=True, nullValue=NO_TEXT).csv(path)
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def cleaned_readings_schema() -> T.StructType:
    """Column names and types of cleaned readings."""
    from meterflow.schema import CLEANED_COLUMNS, FILLED

    types = {"meter_id": T.LongType(), "ingested_at": T.TimestampNTZType(), "record_datetime": T.TimestampNTZType(),
             "hour_of_day": T.IntegerType()}
    fields = []
    for c in CLEANED_COLUMNS:
        dt = types.get(c) or (T.DoubleType() if c in FILLED else T.StringType())
        fields.append(T.StructField(c, dt, True))
    return T.StructType(fields)


def read_cleaned_csv(spark: SparkSession, path: str) -> DataFrame:
    """Cleaned readings from their CSV, typed by header name."""
    return read_csv_typed(spark, path, cleaned_readings_schema())


def write_text(lines: DataFrame, path: str) -> None:
    """Write a one-column string frame as a single text file."""
    lines.coalesce(1).write.mode("overwrite").text(path)


def write_json(df: DataFrame, path: str) -> None:
    df.coalesce(1).write.mode("overwrite").json(path)


# Field values a raw export uses for "missing".
MISSING_TOKENS = ["", "NA", "N/A", "NaN", "nan", "NULL", "null", "None", "#N/A"]

_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_INTEGER = r"^\s*[+-]?[0-9]+\s*$"


def read_raw_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a raw CSV export by header name, inferring numeric columns.

    Every field is read as text; missing-value tokens become null; a column
    whose non-null values all look like integers becomes ``bigint``, one whose
    values all look like numbers becomes ``double``, anything else stays a
    string.  The type check is one aggregate over the file.

    ``multi_line`` allows line breaks inside quoted fields; each file is then
    read by one task.
    """
    text = spark.read.options(**LOSSLESS, header=True, multiLine=multi_line).csv(path)
    cleaned = text.select(
        *[F.when(~F.col(f"`{c}`").isin(*MISSING_TOKENS), F.col(f"`{c}`")).alias(c) for c in text.columns]
    )
    checks = cleaned.agg(
        *[
            F.count_if(F.col(f"`{c}`").isNotNull() & ~F.col(f"`{c}`").rlike(_NUMBER)).alias(f"n{i}")
            for i, c in enumerate(cleaned.columns)
        ],
        *[
            F.count_if(F.col(f"`{c}`").isNotNull() & ~F.col(f"`{c}`").rlike(_INTEGER)).alias(f"i{i}")
            for i, c in enumerate(cleaned.columns)
        ],
        *[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(cleaned.columns)],
    ).first()
    out = []
    for i, c in enumerate(cleaned.columns):
        col = F.col(f"`{c}`")
        if checks[f"c{i}"] > 0 and checks[f"i{i}"] == 0:
            out.append(F.trim(col).cast("bigint").alias(c))
        elif checks[f"c{i}"] > 0 and checks[f"n{i}"] == 0:
            out.append(F.trim(col).cast("double").alias(c))
        else:
            out.append(col.alias(c))
    return cleaned.select(*out)
