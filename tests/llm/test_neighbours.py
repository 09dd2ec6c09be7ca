"""The permutation index against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from taxilens.llm.permutation_index import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank string"


def search(spark, rows, k=20):
    df = spark.createDataFrame(rows, SCHEMA)
    found: dict[int, list] = {}
    for row in nearest_neighbours(df, F.col("vec_id") % 20 == 0, k).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    return found


def brute_force(vectors, query, k=20):
    scores = {i: float(np.dot(np.float64(v), np.float64(vectors[query]))) for i, v in vectors.items() if i != query}
    return sorted(scores, key=lambda i: (-scores[i], i))[:k]


def test_recall_on_random_vectors_of_all_lengths(spark):
    random = np.random.default_rng(8)
    x = random.normal(size=(3_000, 24)).astype(np.float32) * random.uniform(0.2, 2, (3_000, 1)).astype(np.float32)
    vectors = dict(enumerate(x))
    found = search(spark, [(i, v.tolist(), "x") for i, v in vectors.items()])
    assert len(found) == 150 and all(len(f) == 20 for f in found.values())
    hits = sum(len({i for i, _ in f} & set(brute_force(vectors, q))) for q, f in found.items())
    assert hits / (20 * len(found)) >= 0.9


def test_odd_vectors_take_no_part_and_ties_go_to_smaller_ids(spark):
    same = [1.0, 0.0]
    rows = [(i, same, None) for i in range(60)]
    rows += [(100, None, None), (120, [0.0, 0.0], None), (140, [1.0, None], None),
             (160, [float("nan"), 1.0], None), (180, [float("inf"), 1.0], None), (200, [1.0, 2.0, 3.0], None)]
    found = search(spark, rows, 5)
    assert sorted(found) == [0, 20, 40]
    assert [i for i, _ in found[0]] == [1, 2, 3, 4, 5]
    assert [i for i, _ in found[40]] == [0, 1, 2, 3, 4]
    assert search(spark, rows[:3], 5) == {0: [(1, 1.0), (2, 1.0)]}
    assert search(spark, []) == {}
