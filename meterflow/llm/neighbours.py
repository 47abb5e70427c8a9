"""Nearest neighbours by cosine, with a vantage-point tree for each shard of the vectors."""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.common import written

# Distinct vectors in a shard's tree, and query vectors searched in it at a time.
SHARD_ROWS = 8_192
QUERY_ROWS = 8_192
LEAF_ROWS = 128
# Slack for rounding, so that exact search prunes no tie.
ROUNDING = 1e-9


class VantagePointTree:
    """Unit vectors split again and again by their distance to one of them.

    Distances are chords between unit vectors, which obey the triangle
    inequality and order as the cosine does.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self.root = self._split(np.arange(len(vectors)))

    def _split(self, members: np.ndarray) -> tuple:
        if len(members) <= LEAF_ROWS:
            return (members,)
        distances = chords(self.vectors[members], self.vectors[members[0]])
        order = np.argsort(distances, kind="stable")
        half = len(members) // 2
        sides = []
        for part in (order[:half], order[half:]):
            sides.append((float(distances[part[0]]), float(distances[part[-1]]), self._split(members[part])))
        return members[0], *sides

    def nearest(self, query: np.ndarray, count: int, relax: float = 1.0) -> list[tuple[float, int]]:
        """The ``count`` nearest members as (distance, position), ties to the smaller position.

        A side is left out if no member of it can be nearer than the worst
        one found, by the triangle inequality.  ``relax`` multiplies that lower
        bound: at 1 the search is exact, above it faster but approximate.
        """
        best: list[tuple[float, int]] = []
        waiting = [(0.0, 0, self.root)]
        pushed = 0
        while waiting:
            bound, _, node = heapq.heappop(waiting)
            if len(best) == count and bound * relax > best[-1][0] + ROUNDING:
                break
            if len(node) == 1:
                distances = chords(self.vectors[node[0]], query)
                if len(best) == count:
                    close = distances <= best[-1][0] + ROUNDING
                    found = zip(distances[close].tolist(), node[0][close].tolist())
                else:
                    found = zip(distances.tolist(), node[0].tolist())
                best = heapq.nsmallest(count, [*best, *found])
                continue
            distance = float(chords(self.vectors[node[0]][None], query)[0])
            for low, high, side in node[1:]:
                pushed += 1
                heapq.heappush(waiting, (max(bound, low - distance, distance - high), pushed, side))
        return best


def chords(vectors: np.ndarray, one: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - one) ** 2).sum(axis=1))


def _cosine(one: np.ndarray, other: np.ndarray) -> float:
    return float((one * other).sum() / math.sqrt((one * one).sum() * (other * other).sum()))


def _search(count: int, relax: float):
    """For ``applyInPandas``: the nearest vectors of one shard to each query of one block."""

    def run(shard: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or queries.empty:
            return pd.DataFrame({"asked": [], "found": [], "score": []})
        shard = shard.sort_values("first_id", ignore_index=True)
        vectors = np.stack(shard["vector"].to_numpy()).astype(np.float64)
        tree = VantagePointTree(vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True)))
        ids = shard["first_id"].to_numpy()
        rows = []
        for asked, query in zip(queries["first_id"], queries["vector"]):
            query = np.asarray(query, np.float64)
            unit = query / np.sqrt((query**2).sum())
            rows += [(asked, ids[at], _cosine(query, vectors[at])) for _, at in tree.nearest(unit, count, relax)]
        return pd.DataFrame(rows, columns=["asked", "found", "score"])

    return run


def _first(rows: DataFrame, count: int, group: str, *order) -> DataFrame:
    """The first ``count`` rows of each group, cut down before the shuffle too."""
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.where(F.col("rank") <= count)


def nearest_neighbours(
    vectors: DataFrame, is_query: str, count: int = 5, relax: float = 1.0, shard_rows: int = SHARD_ROWS, query_rows: int = QUERY_ROWS
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` nearest rows to each query row, nearest first.

    ``vectors`` has (vec_id, embedding); ``is_query`` is a SQL condition on
    vec_id.  All rows but the query's own are candidates.  ``score`` is the
    cosine in double precision; ties go to the smaller vec_id.  ``relax`` at 1
    makes the search exact, larger values faster but approximate.

    Equal vectors are indexed and searched once.  Distinct ones are dealt out
    to shards of about ``shard_rows``, queries to blocks of ``query_rows``; a
    task joins one shard with one block.  Vectors that are null, empty, zero,
    or hold a null or non-finite number take no part, nor do rows without a
    vec_id.  Vectors of different lengths are never compared.
    """
    number = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    valid = (
        vectors.select("vec_id", number.alias("vector"))
        .where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
        .withColumn("hash", F.xxhash64("vector"))
    )
    distinct = written(valid.groupBy("hash", "vector").agg(F.min("vec_id").alias("first_id")), "distinct-vectors")
    names = distinct.select("hash", "vector", "first_id")
    rows = written(valid.join(names, ["hash", "vector"]).select("vec_id", "first_id"), "vector-rows")
    asked = rows.where(is_query)
    queries = written(distinct.join(asked.select("first_id").distinct(), "first_id", "left_semi"), "query-vectors")
    shards = max(1, math.ceil(distinct.count() / shard_rows))
    blocks = max(1, math.ceil(queries.count() / query_rows))

    def dealt(side: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return side.select(
            "first_id",
            "vector",
            F.size("vector").alias("length"),
            F.pmod("hash", F.lit(parts)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other),
        )

    keys = ["length", "shard", "block"]
    kind = vectors.schema["vec_id"].dataType.simpleString()
    found = (
        dealt(distinct, "shard", shards, "block", blocks)
        .groupBy(*keys)
        .cogroup(dealt(queries, "block", blocks, "shard", shards).groupBy(*keys))
        .applyInPandas(_search(count + 1, relax), f"asked {kind}, found {kind}, score double")
    )
    # One more than asked for, as a query row is among its own neighbours.
    near = written(_first(found, count + 1, "asked", F.desc("score"), "found").drop("rank"), "near-vectors")
    copies = _first(
        rows.join(near.select(F.col("found").alias("first_id")).distinct(), "first_id", "left_semi"), count + 1, "first_id", "vec_id"
    ).select(F.col("first_id").alias("found"), "vec_id")
    candidates = _first(near.join(copies, "found"), count + 1, "asked", F.desc("score"), "vec_id").drop("rank")
    answers = (
        asked.select(F.col("vec_id").alias("query_id"), F.col("first_id").alias("asked"))
        .join(candidates.select("asked", "vec_id", "score"), "asked")
        .where("query_id <> vec_id")
    )
    return _first(answers, count, "query_id", F.desc("score"), "vec_id").select("query_id", "rank", "vec_id", "score")
