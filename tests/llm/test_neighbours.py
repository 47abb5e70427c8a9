"""Nearest neighbours against brute force, with copies, ties and unusable vectors."""

from __future__ import annotations

import numpy as np
import pytest

from meterflow.llm import neighbours
from meterflow.llm.components import connected_components


def test_exact_search_equals_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = [*draw.normal(size=(600, 8)).astype(np.float32), *[np.ones(8, np.float32)] * 40]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    unusable = [(700, None, 0), (750, [0.0] * 8, 0), (800, [float("nan")] * 8, 0), (801, [None] * 8, 0), (850, [], 0)]
    table = spark.createDataFrame(rows + unusable, "vec_id long, embedding array<float>, label int")
    found = neighbours.nearest_neighbours(table, "vec_id % 50 = 0", shard_rows=200, query_rows=5).collect()
    matrix = np.array(vectors, np.float64)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    for query in range(0, 640, 50):
        scores = np.round(matrix @ matrix[query], 12)
        want = [int(i) for i in np.lexsort((np.arange(640), -scores)) if i != query][:5]
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.vec_id for r in mine] == want
        assert [r.score for r in mine] == pytest.approx([scores[i] for i in want])
    assert {r.query_id for r in found} == set(range(0, 640, 50))
    assert neighbours.nearest_neighbours(table.limit(0), "vec_id % 50 = 0").count() == 0


def test_components_of_long_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(200, i) for i in range(201, 260)] + [(400, 400)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 200 for i in range(200, 260)} | {400: 400}
