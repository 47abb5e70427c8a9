"""Input tables: one Parquet dataset per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (Parquet); filters and projections push into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint of a dataset's files (names, sizes, modification times).

    Lists the files through the ``binaryFile`` source without reading their
    contents and reduces the listing to three numbers in one aggregate, so
    the cost does not depend on the data volume.
    """
    from pyspark.sql import functions as F

    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length", "modificationTime")
    )
    row = files.agg(
        F.count("*").alias("n"),
        F.sum("length").alias("bytes"),
        F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("h"),
    ).first()
    return f"{row['n']}:{row['bytes']}:{row['h']}"
