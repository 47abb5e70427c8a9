"""Sorting by a fixed list of values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def position_in_list(c, values) -> Column:
    """1-based position of the value in ``values``; 0 for null or unlisted.

    Sorting ascending on this puts null and unlisted values first.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.array_position(F.array(*[F.lit(v) for v in values]), col), F.lit(0))


def order_by_list(df, c: str, values):
    """Sort ``df`` by the position of ``c`` in ``values`` (null and unlisted first)."""
    return df.orderBy(position_in_list(c, values))
