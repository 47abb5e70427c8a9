"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.common import written

SEED = 20


def _uniform(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) that the values of ``columns`` fix."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) * F.lit(2.0**-53)


def repetition_rates(
    docs: DataFrame, weights: Mapping[str, float] | None = None, flatten: float = 0.5, epochs: float = 1.0
) -> DataFrame:
    """(source, rate): how often, on average, a document of each source has to appear.

    A source's size is its characters, plus one for the end of each document.
    ``weights`` gives the wanted shares of the mixture, in any unit; a source
    that it doesn't name gets none.  Without it, shares follow the source's
    size to the power ``flatten``: 1 keeps the corpus as it is, 0 gives every
    source the same share.  The mixture has ``epochs`` times the corpus's size.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("size"))
    if weights is None:
        weight = F.pow(F.col("size"), F.lit(flatten))
    else:
        named = [F.when(F.col("source") == F.lit(name), F.lit(float(w))) for name, w in weights.items()]
        weight = F.coalesce(*named, F.lit(0.0))
    weighted = written(sizes.withColumn("weight", weight), "source-sizes")
    total = weighted.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    if not total["weight"]:
        return weighted.select("source", F.lit(0.0).alias("rate"))
    scale = epochs * total["size"] / total["weight"]
    return weighted.select("source", (F.col("weight") / F.col("size") * F.lit(scale)).alias("rate"))


def poisson_table(rates: DataFrame) -> DataFrame:
    """(source, chances): the cumulative Poisson distribution of each source's rate.

    ``chances[k]`` is the probability of at most k copies.  The list ends where
    less than 2**-53 is left.  Summed logarithms keep it exact for large rates.
    """
    most = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 24).cast("int")
    steps = rates.where("rate > 0").select("source", "rate", F.explode(F.sequence(F.lit(0), most)).alias("k"))
    so_far = Window.partitionBy("source").orderBy("k")
    log_factorial = F.sum(F.log(F.greatest(F.col("k"), F.lit(1)).cast("double"))).over(so_far)
    chance = F.exp(F.col("k") * F.log("rate") - F.col("rate") - log_factorial)
    summed = steps.withColumn("chance", chance).withColumn("chance", F.sum("chance").over(so_far))
    return summed.groupBy("source").agg(F.sort_array(F.collect_list("chance")).alias("chances"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    flatten: float = 0.5,
    epochs: float = 1.0,
    seed: int = SEED,
) -> DataFrame:
    """Repeat documents so that sources reach their target shares, in random order.

    Every document draws its number of copies from a Poisson distribution
    whose mean is its source's repetition rate, by inverting the distribution
    at a number hashed from ``seed``, doc_id and text.  The draw needs no
    coordination, and a rerun repeats it.  Shares are met on average; a single
    source's error falls with the square root of its documents.

    Returns the columns of ``docs`` and ``copy`` (int, from 1), which replaces
    an input column of that name.  Documents that draw 0 are left out: a rate
    below 1 thins a source.  A null source is a source of its own; a null text
    counts as empty.  Rows equal in doc_id and text draw the same number.
    """
    table = written(poisson_table(repetition_rates(docs, weights, flatten, epochs)), "poisson-tables")
    draw = _uniform(seed, F.col("row.doc_id"), F.col("row.text"))
    copies = F.size(F.filter("chances", lambda chance: chance <= F.col("draw")))
    drawn = (
        docs.select(F.struct("*").alias("row"))
        .withColumn("draw", draw)
        .join(table, F.col("row.source").eqNullSafe(table["source"]))
        .withColumn("copies", copies)
        .where("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    )
    place = F.xxhash64(F.lit(seed + 1), "row.doc_id", "row.text", "copy")
    shuffled = drawn.withColumn("place", place).repartition("place").sortWithinPartitions("place")
    kept = [F.col("row").getField(name).alias(name) for name in docs.columns if name.lower() != "copy"]
    return shuffled.select(*kept, "copy")
