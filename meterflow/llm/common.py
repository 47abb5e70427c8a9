"""What the operators share: written intermediate tables and batches for Arrow functions."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.session import checkpoint_dir

# Rows turned into Python objects at a time, so that a batch of long texts
# never lies in memory twice as a whole.
ROWS_AT_ONCE = 256

WORD_SEPARATORS = r"[\x20\x09-\x0D]+"


def written(df: DataFrame, name: str, **options: Any) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    What follows no longer depends on earlier stages when an executor is lost,
    and the planner knows the table's true size, so it broadcasts the table in
    a join only while that is below ``spark.sql.autoBroadcastJoinThreshold``.
    ``options`` go to the Parquet writer.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rowwise(function: Callable[..., tuple], fields: list[tuple[str, pa.DataType]]) -> Callable:
    """An Arrow function for ``mapInArrow``: the first column stays, the others go through ``function``.

    ``function`` gets the values of the other columns of one row and returns
    one value for each of ``fields``.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                values = [column.to_pylist() for column in part.columns[1:]]
                made = list(zip(*map(function, *values)))
                arrays = [pa.array(column, kind) for column, (_, kind) in zip(made, fields)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *arrays], [part.schema.field(0).name, *(name for name, _ in fields)]
                )

    return run


def texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and the text's UTF-8 bytes; a null text counts as empty.

    Only these two columns are read, so other columns may have any name.
    """
    return docs.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.col(text_column).cast("binary"), F.lit("").cast("binary")).alias("text"),
    )


def replace_columns(df: DataFrame, like: DataFrame, **new: Any) -> DataFrame:
    """The columns of ``like`` in their order and types, some of them computed anew."""
    return df.select([new.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in like.schema])
