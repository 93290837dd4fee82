"""Graph search against brute force."""

import numpy as np
from pyspark.sql import functions as F

from millstream.llm import neighbours


def exact(ids, vectors, query, k):
    scores = vectors.astype(float) @ vectors[ids.index(query)].astype(float)
    order = sorted((-s, i) for s, i in zip(scores, ids, strict=True) if i != query)
    return [(i, -s) for s, i in order[:k]]


def test_recall_over_several_shards(spark):
    rng = np.random.default_rng(4)
    data = (rng.normal(size=(2000, 16)) * rng.uniform(0.5, 2, (2000, 1))).astype(np.float32)
    data[500:900] = data[0]  # many copies of one vector
    rows = [(i, v.tolist(), 0) for i, v in enumerate(data)]
    odd = [(5000, None, 0), (5001, [0.0] * 16, 0), (5002, [float("nan")] * 16, 0), (5003, [None] + [1.0] * 15, 0), (5004, [float("inf")] * 16, 0), (None, [1.0] * 16, 0)]
    docs = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, shard int")
    found = neighbours.nearest_neighbours(docs, docs.where("vec_id % 20 = 0"), 20, shard=700).collect()
    assert len(found) == 100 * 20
    by = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        by.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for query, got in by.items():
        best = exact(list(range(2000)), data, query, 20)
        hits += len({i for i, _ in got} & {i for i, _ in best})
    assert hits / len(found) > 0.95
    assert all(got == sorted(got, key=lambda x: (-x[1], x[0])) for got in by.values())


def test_few_and_no_rows(spark):
    docs = spark.createDataFrame([(20, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 3.0])], "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(docs, docs.where("vec_id = 20")).collect()
    assert [tuple(r) for r in found] == [(20, 1, 1, 1.0), (20, 2, 2, 0.5)]
    assert neighbours.nearest_neighbours(docs.where(F.lit(False)), docs.where(F.lit(False))).count() == 0
