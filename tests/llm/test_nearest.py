"""Nearest vectors against brute force. All vectors are made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from tickflow.llm import nearest


def brute_force(rows, count):
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float32).astype(float)
    out = {}
    for at in np.flatnonzero(ids % 20 == 0):
        score = (vectors[at] * vectors).sum(axis=1)
        order = [i for i in np.lexsort((ids, -score)) if i != at][:count]
        out[int(ids[at])] = [(int(ids[i]), score[i]) for i in order]
    return out


def found(spark, rows, count=20, **more):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("part", F.lit("x"))
    out = {}
    for r in nearest.nearest_vectors(table, F.col("vec_id") % 20 == 0, count, **more).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_recall_of_clusters_and_lone_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CANDIDATES", 100)
    monkeypatch.setattr(nearest, "QUERIES", 10)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))
    vectors = centres[rng.integers(0, 40, 3000)] + rng.normal(size=(3000, 16)) * rng.choice([0.1, 1.0], (3000, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    wanted, got = brute_force(rows, 20), found(spark, rows)
    hits = [len({i for i, _ in got[q]} & {i for i, _ in w}) / 20 for q, w in wanted.items()]
    assert set(got) == set(wanted) and all(len(g) == 20 for g in got.values())
    assert np.mean(hits) >= 0.93
    exact = {q: dict(w) for q, w in wanted.items()}
    assert all(abs(s - exact[q][i]) < 1e-9 for q, g in got.items() for i, s in g if i in exact[q])


def test_equal_vectors_and_rows_that_take_no_part(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [1.0, 2.0, 0.5]) for i in range(60)] + [(i, rng.normal(size=3).tolist()) for i in range(60, 90)]
    odd = [(100, None), (120, [0.0, 0.0, 0.0]), (140, [1.0, None, 1.0]), (160, [float("nan"), 1.0, 1.0]),
           (180, [float("inf"), 1.0, 1.0]), (200, []), (220, [1.0, 2.0]), (None, [1.0, 1.0, 1.0]), rows[5]]
    got, wanted = found(spark, rows + odd, 5, probed_share=1.0), brute_force(rows, 5)
    assert {q: [i for i, _ in g] for q, g in got.items()} == {q: [i for i, _ in w] for q, w in wanted.items()}
    assert found(spark, [(0, [1.0]), (1, [2.0])]) == {0: [(1, 2.0)]}
    assert found(spark, [(0, [1.0])]) == {} and found(spark, []) == {}
