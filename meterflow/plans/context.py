"""Shared wiring of a job over one data folder.

A ``ReadingsRun`` reads ``meter_readings`` once per job and exposes the lazy
stages every job builds on: the parsed rows (with the filter flags), the kept
rows, the fitted cleaning parameters and the cleaned rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators.cleaning import (
    CAP_QUANTILE,
    CleaningColumns,
    CleaningParams,
    apply_cleaning,
    apply_cleaning_by,
    fit_cleaning,
    fit_cleaning_by,
    kept_rows,
    normalize_names,
    parse_readings,
)
from meterflow.session import dataset_tag, output_dir, publish, published, run_dir
from meterflow.sources.tables import input_fingerprint, read_table, table_path

# Version of the rules by which rows are parsed and kept; raise it when they change.
CLEANING_RULES = 2


class ReadingsRun:
    def __init__(self, spark: SparkSession, data_dir: str, table: str = "meter_readings"):
        self.spark = spark
        self.data_dir = data_dir
        self.table_name = table
        self.raw = normalize_names(read_table(spark, data_dir, table))
        self.cols = CleaningColumns.of(self.raw)
        self.run_dir = run_dir(spark, data_dir)

    def out(self, *parts: str) -> str:
        """Output path of this run alone; no other run writes there."""
        return "/".join([self.run_dir, *parts])

    def state(self, *parts: str) -> str:
        """Path that later runs over this data folder find again, for streams that go on."""
        return output_dir(self.spark, dataset_tag(self.data_dir), *parts)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def parsed(self) -> DataFrame:
        return parse_readings(self.raw, self.cols)

    @cached_property
    def kept(self) -> DataFrame:
        return kept_rows(self.parsed)

    @cached_property
    def valid(self) -> DataFrame:
        """Rows with a parsed time, glitches included (flags dropped)."""
        return self.parsed.where(~self.parsed["_bad_ts"]).drop("_bad_ts", "_glitch")

    @cached_property
    def input_key(self) -> str:
        """What cleaned readings depend on: the input files and the cleaning rules."""
        files = input_fingerprint(self.spark, table_path(self.data_dir, self.table_name))
        return f"{files}|{CLEANING_RULES}|{CAP_QUANTILE}|{','.join(self.cols.filled)}"

    @cached_property
    def params(self) -> CleaningParams:
        """Fitted medians and caps, reused while the input files and the cleaning rules are unchanged."""
        spark, key = self.spark, self.input_key
        saved = published(spark, "cleaning_params", key)
        if saved:
            return CleaningParams.from_frame(spark.read.parquet(saved))
        params = fit_cleaning(self.kept, self.cols.filled)
        path = self.out("cleaning_params")
        params.to_frame(spark).coalesce(1).write.parquet(path)
        publish(spark, "cleaning_params", key, path)
        return params

    @cached_property
    def cleaned(self) -> DataFrame:
        return apply_cleaning(self.kept, self.params, self.cols.filled)

    @cached_property
    def params_by_meter(self) -> DataFrame:
        return fit_cleaning_by(self.kept, self.cols.filled, ["meter_id"])

    @cached_property
    def cleaned_by_meter(self) -> DataFrame:
        return apply_cleaning_by(self.kept, self.params_by_meter, self.cols.filled, ["meter_id"])
