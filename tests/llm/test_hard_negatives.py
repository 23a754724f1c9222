"""Hard negatives against a search through all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pennant.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank int"


def brute_force(rows, anchors, positives, negatives, least, most):
    points = {}
    for vec_id, vector, label, _ in rows:
        if None in (vec_id, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        point = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        points[vec_id] = min(points.get(vec_id, point), point)
    found = []
    for a in filter(anchors, points):
        score = {i: sum(x * y for x, y in zip(points[a][1], p[1])) for i, p in points.items() if i != a}
        best = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in best if points[i][0] == points[a][0]][:positives]:
            hard = [i for i in best if points[i][0] != points[a][0] and least * score[p] <= 100 * score[i] <= most * score[p]]
            found += [(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(hard[:negatives])]
    return found


@pytest.mark.parametrize("small", [True, False])
def test_negatives_equal_a_search_through_all_rows(spark, monkeypatch, small):
    if small:  # several tiles, deep trees and several blocks of anchors
        for name, value in (("TILE", 90), ("LEAF", 4), ("FANOUT", 2), ("BLOCK", 7)):
            monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(600, 6)) + 1
    vectors[100:250] = vectors[100]  # many equal vectors, so ties
    rows = [(i, v.tolist(), int(rng.integers(0, 4)) if i % 50 else 1, 0) for i, v in enumerate(vectors)]
    rows += [(700, None, 1, 0), (701, [1.0, None], 1, 0), (702, [float("nan")], 1, 0), (703, [float("inf")] * 6, 1, 0),
             (704, [1.0] * 6, None, 0), (None, [1.0] * 6, 1, 0), (705, [2.0, 1.0], 2, 0), (706, [], 2, 0), (5, [1.0] * 6, 3, 0),
             (900, [0.5] * 6, 77, 0)]  # the only one with its label
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect()
    expected = brute_force(rows, lambda i: i % 20 == 0, 5, 3, 50, 95)
    assert sorted(map(tuple, found)) == sorted(expected) and len(expected) > 100


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.hard_negatives(none, F.col("vec_id") % 50 == 0).count() == 0
    one = spark.createDataFrame([(50, [1.0], 1, 0)], SCHEMA)
    assert hard_negatives.hard_negatives(one, F.col("vec_id") % 50 == 0).count() == 0
