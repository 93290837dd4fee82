"""Nearest neighbours by inner product, through directed graphs pruned for diverse edges.

Vectors are dealt to shards of bounded size, each with a graph of its own.  A
new vector searches the graph greedily, and what the search meets are its
candidate neighbours; going from the nearest on, an edge is kept unless a kept
neighbour is much nearer to the candidate than the vector itself is.  A query
searches every shard with a beam, and the best of all shards are its answer.

Largest inner product becomes smallest distance by one more dimension, which
gives all vectors of a shard the same length.  Equal vectors are one node with
all their ids, so that copies can't cut the rest off.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millstream.sources.tables import read_table

SHARD = 8192
DEGREE = 32
BEAM = 96
SLACK = 1.2
QUERY_BLOCK = 4096
OPENED = 4  # nodes that a search opens at once


class Graph(NamedTuple):
    points: np.ndarray  # node -> vector with its extra dimension, float32
    edges: np.ndarray  # node -> neighbours, -1 where there are fewer
    start: int


def lengthen(vectors: np.ndarray) -> np.ndarray:
    """Vectors of equal length, in one more dimension."""
    norms = (vectors.astype(float) ** 2).sum(axis=1)
    return np.concatenate([vectors, np.sqrt(norms.max(initial=0) - norms)[:, None]], axis=1).astype(np.float32)


def beam_search(graph: Graph, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """(nodes, inner products) of the `beam` best nodes found for each query, best first; -1 where there are fewer."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n, len(graph.points)), np.int16)
    nodes, done = np.full((n, beam), -1), np.ones((n, beam), bool)
    scores = np.full((n, beam), -np.inf, np.float32)
    nodes[:, 0], done[:, 0], seen[:, graph.start] = graph.start, False, 1
    scores[:, 0] = queries @ graph.points[graph.start]
    active = np.arange(n)
    while len(active):
        row = active[:, None]
        step = np.argsort(done[active], axis=1, kind="stable")[:, :OPENED]  # the best nodes not yet opened
        fresh = ~done[row, step]
        done[row, step] = True
        near = np.where(fresh[:, :, None], graph.edges[nodes[row, step]], -1).reshape(len(active), -1)
        which, column = np.nonzero((near >= 0) & (seen[row, near] == 0))
        place = active[which], near[which, column]
        seen[place] = column + 1
        once = seen[place] == column + 1  # a node that several others lead to counts once
        which, column = which[once], column[once]
        new = np.zeros(near.shape, bool)
        new[which, column] = True
        found = np.full(near.shape, -np.inf, np.float32)
        found[which, column] = np.einsum("ij,ij->i", graph.points[near[which, column]], queries[active[which]])
        all_scores = np.concatenate([scores[active], found], axis=1)
        order = np.argsort(-all_scores, axis=1, kind="stable")[:, :beam]
        pick = rows[: len(active)]
        scores[active] = all_scores[pick, order]
        nodes[active] = np.concatenate([nodes[active], np.where(new, near, -1)], axis=1)[pick, order]
        done[active] = np.concatenate([done[active], ~new], axis=1)[pick, order]
        active = active[~done[active].all(axis=1)]
    return nodes, scores


def prune(points: np.ndarray, own: np.ndarray, candidates: np.ndarray, degree: int, slack: float) -> np.ndarray:
    """Up to `degree` diverse neighbours of each node out of its candidates (-1: none)."""
    alive = (candidates >= 0) & (candidates != own[:, None])
    vectors = points[candidates]
    length = (points[0] ** 2).sum()
    to_own = np.where(alive, 2 * (length - np.einsum("ikd,id->ik", vectors, points[own])), np.inf)
    order = np.argsort(to_own, axis=1, kind="stable")
    candidates, to_own, alive = (np.take_along_axis(x, order, axis=1) for x in (candidates, to_own, alive))
    vectors = np.take_along_axis(vectors, order[:, :, None], axis=1)
    between = 2 * (length - vectors @ vectors.transpose(0, 2, 1))
    kept, rows = np.full((len(own), degree), -1), np.arange(len(own))
    for k in range(degree):
        best = np.argmax(alive, axis=1)
        some = alive[rows, best]
        kept[some, k] = candidates[rows, best][some]
        alive &= slack**2 * between[rows, best] > to_own
        alive[rows, best] = False
    return kept


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM, slack: float = SLACK) -> Graph:
    """A graph over distinct vectors, grown in batches that double, each searching what is there."""
    points = lengthen(vectors)
    middle = int(np.argmax(points @ points.mean(axis=0)))
    order = np.random.Generator(np.random.PCG64(3)).permutation(len(points))
    order = np.concatenate([[middle], order[order != middle]])
    edges = np.full((len(points), degree), -1)
    graph, at = Graph(points, edges, middle), 1
    while at < len(order):
        batch = order[at : at + min(at, 512)]
        at += len(batch)
        found, _ = beam_search(graph, points[batch], beam)
        edges[batch] = prune(points, batch, found, degree, slack)
        # Every edge is offered back; a node with too many prunes them anew.
        source, column = np.nonzero(edges[batch] >= 0)
        target = edges[batch[source], column]
        touched, place = np.unique(target, return_inverse=True)
        old_row, old_column = np.nonzero(edges[touched] >= 0)
        row = np.concatenate([old_row, place])
        node = np.concatenate([edges[touched[old_row], old_column], batch[source]])
        near = np.einsum("ij,ij->i", points[node], points[touched[row]])
        by_row = np.lexsort((-near, row))
        row, node = row[by_row], node[by_row]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        held = np.full((len(touched), 2 * degree), -1)
        fits = rank < held.shape[1]
        held[row[fits], rank[fits]] = node[fits]
        edges[touched] = prune(points, touched, held, degree, slack)
    return graph


def usable(vector: str):
    """Neither null nor zero, and all components finite."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def index_vectors(rows: DataFrame, shard: int = SHARD) -> DataFrame:
    """(shard, graph columns) with a row for each shard, from (id, vector); every row is indexed."""
    shards = rows.count() // shard + 1

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        distinct, first = np.unique(np.stack(group["vector"].to_numpy()), axis=0, return_inverse=True)
        graph = build_graph(distinct)
        order = np.argsort(first, kind="stable")
        ends = np.searchsorted(first[order], np.arange(len(distinct) + 1))
        columns = [group["shard"].iloc[0], distinct.astype(np.float32), graph.points, graph.edges.astype(np.int32), graph.start, group["id"].to_numpy(np.int64)[order], ends.astype(np.int64)]
        return pd.DataFrame([[x.tobytes() if isinstance(x, np.ndarray) else x for x in columns]], columns=["shard", "vectors", "points", "edges", "start", "ids", "ends"])

    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    return dealt.groupBy("shard").applyInPandas(build, "shard int, vectors binary, points binary, edges binary, start int, ids binary, ends binary")


def search_index(index: DataFrame, queries: DataFrame, k: int, beam: int = BEAM) -> DataFrame:
    """(query_id, rank, vec_id, score): the `k` nearest rows found for each query (id, vector), without the query's own."""
    blocks = queries.count() // QUERY_BLOCK + 1
    packed = queries.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
    shards = [r.shard for r in index.select("shard").collect()]
    asked = packed.withColumn("shard", F.explode(F.array(*map(F.lit, shards)) if shards else F.array().cast("array<int>")))

    def search(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                asked = row["queries"].values
                own = asked.field("id").to_numpy()
                vectors = asked.field("vector").flatten().to_numpy().reshape(len(own), -1)
                read = lambda name, kind, row=row: np.frombuffer(row[name].as_py(), kind)
                ends, ids = read("ends", np.int64), read("ids", np.int64)
                data = read("vectors", np.float32).reshape(len(ends) - 1, -1)
                graph = Graph(read("points", np.float32).reshape(len(data), -1), read("edges", np.int32).reshape(len(data), -1), row["start"].as_py())
                for at in range(0, len(own), 512):
                    part = vectors[at : at + 512]
                    nodes, _ = beam_search(graph, np.concatenate([part, np.zeros((len(part), 1))], axis=1).astype(np.float32), beam)
                    who, column = np.nonzero(nodes >= 0)
                    node = nodes[who, column]
                    score = np.einsum("ij,ij->i", data[node].astype(float), part[who].astype(float))
                    # A node stands for all rows with its vector; k + 1 of them are enough, in order of id.
                    n = np.minimum(ends[node + 1] - ends[node], k + 1)
                    each = np.repeat(np.arange(len(node)), n)
                    vec = ids[ends[node[each]] + np.arange(len(each)) - np.repeat(np.cumsum(n) - n, n)]
                    who, score = who[each], score[each]
                    other = vec != own[at + who]
                    who, score, vec = who[other], score[other], vec[other]
                    order = np.lexsort((vec, -score, who))
                    best = order[np.arange(len(order)) - np.searchsorted(who[order], who[order]) < k]
                    yield pa.RecordBatch.from_arrays([pa.array(own[at + who[best]]), pa.array(vec[best]), pa.array(score[best])], names=["query_id", "vec_id", "score"])

    found = asked.join(index, "shard").mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", shard: int = SHARD) -> DataFrame:
    """The `k` rows of `vectors` with the largest inner product found for each of `queries`; ties go to the smaller id.

    Scores are exact, in double precision.  Vectors that are null, zero or
    hold a null or non-finite component take no part, nor do rows without an
    id; all others must have the same number of components and ids of their
    own.  Other columns are not read.
    """
    rows = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("vector")).where(F.col("id").isNotNull() & usable("vector"))
    return search_index(index_vectors(rows(vectors), shard).checkpoint(), rows(queries), k)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
