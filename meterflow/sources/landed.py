"""Landed CSV export files, parsed line by line with Spark expressions.

Export files arrive as ``landing/<plant>/<meter_id>/export_<yyyymm>_<n>.csv``
and are held one line per row (``file_name, line_no, line``).  Headers vary
by file (padding, spaces or dots for underscores, ``Date`` for ``date``,
other column orders, extra columns), so each file's header is resolved to
field positions first and joined back to its data lines.  Parsing is
per-line column expressions; nothing is gathered per file.

Missing-value tokens become null: the empty field, NA, nan, NULL and N/A.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.operators.cleaning import normalized_name_expr
from meterflow.schema import MEASURES, RAW_VALUE_COLUMNS

NULL_TOKENS = ["", "NA", "nan", "NULL", "N/A"]

# A comma outside double quotes (an even number of quotes follows it).
FIELD_SEPARATOR = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'

# Decimal or scientific notation, optionally padded.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

OUTPUT_TYPES = {"nsm": "int", **{m: "double" for m in MEASURES}}


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each (file_name, line_no) once, without a trailing carriage return."""
    return lines.dropDuplicates(["file_name", "line_no"]).select(
        "file_name", "line_no", F.regexp_replace("line", "\r$", "").alias("line")
    )


def landed_copies(lines: DataFrame) -> DataFrame:
    """How many times each file landed (copies of its most repeated line)."""
    per_line = lines.groupBy("file_name", "line_no").agg(F.count("*").alias("_c"))
    return per_line.groupBy("file_name").agg(F.max("_c").cast("int").alias("landed_copies"))


def split_fields(line: Column) -> Column:
    """Fields of a CSV line; a quoted field may hold commas and loses its quotes."""
    return F.transform(
        F.split(line, FIELD_SEPARATOR, -1),
        lambda x: F.when(
            x.rlike('^".*"$'), F.regexp_replace(F.substring(x, 2, F.length(x) - 2), '""', '"')
        ).otherwise(x),
    )


def header_names(distinct: DataFrame) -> DataFrame:
    """``file_name, position, raw_name, clean_name``: one row per header field."""
    headers = distinct.where(F.col("line_no") == 1)
    return headers.select(
        "file_name", F.posexplode(F.split("line", ",", -1)).alias("pos", "raw_name")
    ).select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        normalized_name_expr("raw_name").alias("clean_name"),
    )


def _match_key(c: Column) -> Column:
    return F.regexp_replace(F.lower(c), r"[ ._()]", "")


def date_and_usage_columns(names: DataFrame) -> DataFrame:
    """Per file: the first clean name containing 'date' and the first containing 'usage'."""
    lower = F.lower("clean_name")
    first_date = F.min(F.when(lower.contains("date"), F.struct("position", "clean_name")))
    first_usage = F.min(F.when(lower.contains("usage"), F.struct("position", "clean_name")))
    agg = names.groupBy("file_name").agg(first_date.alias("d"), first_usage.alias("u"))
    return agg.select(
        "file_name",
        F.col("d.clean_name").alias("date_column"),
        F.col("d.position").alias("date_position"),
        F.col("u.clean_name").alias("usage_column"),
        F.col("u.position").alias("usage_position"),
    )


def field_positions(distinct: DataFrame) -> DataFrame:
    """Per file: header field count and the position of each output column.

    The date is the first header whose lower-cased name contains 'date'; any
    other output column matches the first header equal to it once both are
    lower-cased and stripped of spaces, dots, underscores and parentheses.
    """
    headers = distinct.where(F.col("line_no") == 1).select(
        "file_name", F.posexplode(split_fields(F.col("line"))).alias("pos", "name")
    )
    key = _match_key(F.col("name"))
    aggs = [F.count("*").cast("int").alias("header_fields")]
    for out in RAW_VALUE_COLUMNS:
        if out == "date":
            cond = F.lower(normalized_name_expr("name")).contains("date")
        else:
            cond = key == F.lit(out.replace("_", ""))
        aggs.append(F.min(F.when(cond, F.col("pos") + 1)).alias(f"_p_{out}"))
    return headers.groupBy("file_name").agg(*aggs)


def _typed(value: Column, out: str) -> Column:
    v = F.when(~value.isin(*NULL_TOKENS), value)
    kind = OUTPUT_TYPES.get(out)
    if kind is None:
        return v
    number = F.when(v.rlike(NUMBER_PATTERN), F.trim(v).try_cast("double"))
    return number.try_cast("int") if kind == "int" else number


def parse_landed(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse landed lines into (rows, quarantine, per-file line counts).

    rows: ``file_name, line_no, meter_id`` and the eleven raw columns, typed;
    quarantine: data lines whose field count differs from the header's, with
    ``reason``; counts: ``file_name, header_fields, data_lines, good_rows,
    quarantined``.
    """
    distinct = distinct_lines(lines)
    positions = field_positions(distinct)
    data = (
        distinct.where((F.col("line_no") > 1) & (F.col("line") != ""))
        .join(positions, "file_name")
        .withColumn("_fields", split_fields(F.col("line")))
    )
    good = F.size("_fields") == F.col("header_fields")
    meter_id = F.split("file_name", "/").getItem(2).try_cast("bigint")
    rows = data.where(good).select(
        "file_name",
        "line_no",
        meter_id.alias("meter_id"),
        *[_typed(F.element_at("_fields", F.col(f"_p_{c}")), c).alias(c) for c in RAW_VALUE_COLUMNS],
    )
    quarantine = data.where(~good).select(
        "file_name",
        "line_no",
        "line",
        F.format_string("field count %d differs from header's %d", F.size("_fields"), F.col("header_fields")).alias(
            "reason"
        ),
    )
    counts = data.groupBy("file_name").agg(
        F.count("*").alias("data_lines"),
        F.count_if(good).alias("good_rows"),
        F.count_if(~good).alias("quarantined"),
    )
    counts = positions.select("file_name", "header_fields").join(counts, "file_name", "left").fillna(
        0, ["data_lines", "good_rows", "quarantined"]
    )
    return rows, quarantine, counts
