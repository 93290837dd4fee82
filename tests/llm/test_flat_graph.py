"""Classes of near copies against a comparison of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from millstream.llm import flat_graph


def plain(ids, labels, vectors, cosine=0.93):
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    linked = (unit @ unit.T >= cosine) & (labels[:, None] == labels)
    component = ids.copy()
    while True:
        least = np.where(linked, component, ids.max()).min(axis=1)
        if (least == component).all():
            return {i: (n - 1, c, i == c) for i, n, c in zip(ids.tolist(), linked.sum(axis=1).tolist(), component.tolist(), strict=True)}
        component = least


def clumps(rng, n, clump):
    """Vectors of which many are near copies: a large tight clump, a chain, equal ones, and clumps that nearly touch."""
    data = rng.normal(size=(n, 24))
    data[:clump] = data[0] + rng.normal(size=(clump, 24)) * 0.12
    data[clump : clump + 60] = data[n - 1]
    turn = np.arange(40) * 0.3
    data[clump + 60 : clump + 100] = np.cos(turn)[:, None] * np.eye(24)[0] + np.sin(turn)[:, None] * np.eye(24)[1]
    for k in range(30):
        at = clump + 100 + 12 * k
        data[at : at + 12] = data[at] + rng.normal(size=(12, 24)) * 0.2
    return data.astype(np.float32)


@pytest.mark.parametrize("shard", [8192, 300])
def test_equals_all_pairs(spark, shard):
    rng = np.random.default_rng(7)
    data, labels = clumps(rng, 1500, 500), np.where(np.arange(1500) % 10, 1, 2)
    ids = rng.permutation(1500) + 1
    rows = [(int(i), int(k), v.tolist(), 0, 0) for i, k, v in zip(ids, labels, data, strict=True)]
    odd = [(5000, 1, None), (5001, 1, [0.0] * 24), (5002, 1, [float("nan")] * 24), (5003, 1, [None] + [1.0] * 23), (5004, 1, [float("inf")] * 24), (5005, None, data[0].tolist())]
    table = spark.createDataFrame(rows + [(*r, 0, 0) for r in odd], "vec_id long, label int, embedding array<float>, key int, shard int")
    found = flat_graph.near_copies(table, shard=shard).collect()
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found}
    assert len(found) == len(got) == 1506
    assert all(got.pop(i) == (0, i, True) for i, _, _ in odd)
    exact = plain(ids, labels, data)
    if shard == 8192:
        assert got == exact
    # Small shards cut the chain in several places, where a few links may be missed.
    assert all(got[i][0] <= exact[i][0] for i in exact)
    assert sum(got[i][0] for i in got) >= 0.999 * sum(exact[i][0] for i in exact)


def test_few_repeated_and_no_rows(spark):
    table = spark.createDataFrame([(3, "a", [1.0, 0.0]), (3, "a", [1.0, 0.0]), (2, "a", [9.0, 0.1]), (1, "b", [1.0, 0.0]), (None, "a", [1.0, 0.0])], "vec_id long, label string, embedding array<double>")
    found = flat_graph.near_copies(table)
    assert sorted(tuple(r)[:4] for r in found.where("vec_id is not null").collect()) == [(1, 0, 1, True), (2, 1, 2, True), (3, 1, 2, False), (3, 1, 2, False)]
    assert tuple(found.where("vec_id is null").first())[:4] == (None, 0, None, True)
    assert flat_graph.near_copies(table.where(F.lit(False))).count() == 0


def test_embedding_copies(spark, data_root):
    path = f"{data_root}/sf0.01"
    table = spark.read.parquet(f"{path}/embeddings.parquet").toPandas()
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in flat_graph.embedding_copies(spark, path).collect()}
    assert found == plain(table.vec_id.to_numpy(), table.label.to_numpy(), np.stack(table.embedding.to_numpy()))
