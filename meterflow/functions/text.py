"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trimmed(text: Column) -> Column:
    """Text without surrounding white space of any kind, tabs and line breaks included."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")
