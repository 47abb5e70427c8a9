"""Finding and replacing pieces of text with column expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches(text: Column, pattern: str | Column, group: int = 0) -> Column:
    """All leftmost matches that don't overlap, as array<struct<start, end, value>>.

    ``start`` and ``end`` count code points, end exclusive; ``value`` is the
    given group.  The pieces between the matches give the positions.  A column
    as pattern gives each text its own.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    value = whole if group == 0 else F.regexp_extract_all(text, pattern, F.lit(group))
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value"))
    nothing = F.struct(
        F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, end: int, value: string>>)").alias("spans")
    )

    def add(so_far: Column, step: Column) -> Column:
        start = so_far["at"] + F.length(step["gap"])
        end = start + F.length(step["whole"])
        span = F.struct(start.alias("start"), end.alias("end"), step["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(so_far["spans"], span).alias("spans"))

    # The last piece has no match after it.
    steps = F.slice(found, F.lit(1), F.size(whole))
    return F.when(F.rlike(text, pattern), F.aggregate(steps, nothing, add, lambda done: done["spans"])).otherwise(
        nothing["spans"]
    )


def replaced(text: Column, spans: Column, by: Callable[[Column], Column]) -> Column:
    """The text with each span exchanged for ``by(span)``; spans are sorted, overlaps join the earlier one."""
    begin = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(so_far: Column, span: Column) -> Column:
        gap = F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"])
        return F.when(
            span["start"] >= so_far["at"],
            F.struct(F.concat(so_far["done"], gap, by(span)).alias("done"), span["end"].alias("at")),
        ).otherwise(F.struct(so_far["done"].alias("done"), F.greatest(so_far["at"], span["end"]).alias("at")))

    rest = lambda done: F.concat(done["done"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, begin, step, rest)).otherwise(text)
