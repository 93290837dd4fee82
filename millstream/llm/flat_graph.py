"""Near copies among embeddings of one label, by range search on a flat, robustly pruned graph.

1. Vectors are dealt to clusters of bounded size.  Clumps so tight that all
   their members must be linked become one node with a radius.
2. Nodes are dealt to cluster shards that overlap.  Each shard builds a pruned
   graph, and a node's adjacency lists from all its shards are united.
3. Every node searches greedily from the medoid of its home shard and from
   itself, then widens the search over all neighbours within range.  Edges that
   lead to another shard are followed in the next pass, until none are left.
4. Pairs of clumps that are neither surely linked nor surely apart are compared
   member by member.  An audit against an exhaustive comparison measures the
   share of links found, and repeats the search with a wider beam if it is low.

Links are counted where they are found and never listed pair by pair, so a
large clump costs as many rows as it has members.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm.components import connected
from millstream.llm.neighbours import Graph, beam_search, build_graph, usable
from millstream.llm.text import mix
from millstream.sources.tables import read_table

COSINE = 0.93
SHARD = 8192
CENTRES = 64  # of a cluster that is split
DEGREE = 16
BEAMS = [24, 96, 384]
CLUMP = 8  # members that make a node of their own worth while
AUDITED = 1024
RECALL = 0.98
BLOCK = 512


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Unit vectors in double precision."""
    column = column.combine_chunks()
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def angle(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def lists(values: np.ndarray, rows: np.ndarray, n: int) -> pa.Array:
    """A list for each of n rows, from values and the rows that they belong to (sorted)."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)), pa.int32()), pa.array(values, pa.int64()))


def deal(points: DataFrame, size: int, overlap: bool) -> DataFrame:
    """`points` (key, vector, ...) with (shard, home), about `size` rows to a shard; points differ in shard from the start if they differ in `label`.

    Shards that are too large are split around sampled centres, again and
    again.  With `overlap`, a point also goes to the shard of its second centre.
    """
    dealt = points.withColumn("shard", F.col("label")).withColumn("home", F.lit(True))
    done = []
    while True:
        sizes = dealt.groupBy("shard").agg(F.count("*").alias("n"))
        if sizes.where(F.col("n") > size).isEmpty():
            return reduce(DataFrame.unionByName, [*done, dealt])
        sized = dealt.join(sizes, "shard").withColumn("parts", F.ceil(F.col("n") / size).cast("int"))
        done.append(sized.where(F.col("n") <= size).drop("n", "parts"))
        large = sized.where(F.col("n") > size).withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
        sampled = large.where("home").where(F.pmod(F.xxhash64("key", F.lit(1)), F.col("n")) < F.least(F.lit(CENTRES), 8 * F.col("parts")))
        centres = sampled.select(F.col("shard").alias("cluster"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("place"), F.col("vector").alias("middle"))

        def split(rows: pa.Table, middles: pa.Table) -> pa.Table:
            keys = rows["key"].to_numpy().view(np.uint64)
            home = rows["home"].to_numpy(zero_copy_only=False)
            n = max(1, len(middles))
            # Equal vectors are spread over equally near centres.
            noise = (mix(keys[:, None] * np.uint64(31) + np.arange(n, dtype=np.uint64)) >> np.uint64(40)) * 1e-12
            near = noise + (matrix(rows["vector"]) @ matrix(middles["middle"]).T if len(middles) else 0)
            order = np.argsort(-near, axis=1)
            again = np.flatnonzero(home) if overlap and n > 1 else np.zeros(0, np.int64)
            take = np.concatenate([np.arange(len(keys)), again])
            centre = np.concatenate([order[:, 0], order[again, min(1, n - 1)]])
            shard = mix(rows["shard"].to_numpy().view(np.uint64)[take] * np.uint64(31) + centre.astype(np.uint64) + np.uint64(1)).view(np.int64)
            out = rows.take(pa.array(take)).drop_columns(["n", "parts", "part"])
            out = out.set_column(out.schema.get_field_index("shard"), "shard", pa.array(shard))
            return out.set_column(out.schema.get_field_index("home"), "home", pa.array(np.concatenate([home, np.zeros(len(again), bool)])))

        dealt = large.groupBy("shard", "part").cogroup(centres.groupBy("cluster", "place")).applyInArrow(split, dealt.schema).checkpoint()


def condense(clusters: DataFrame, widest: float) -> DataFrame:
    """(key, node, label, vector, radius, size) per vector; the last three only for the vector that names its node.

    Members of a node lie within half of `widest` of its centre, so that all of them are linked.
    """
    half = widest / 2 - 1e-9

    def gather(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        keys, vectors = table["key"].to_numpy(), matrix(table["vector"])
        node, centre, radius, size = keys.copy(), vectors.copy(), np.zeros(len(keys)), np.ones(len(keys), np.int64)
        free = np.argsort(mix(keys.view(np.uint64)), kind="stable")
        found = True
        while found and len(free) >= CLUMP:
            found, near = False, vectors[free] @ vectors[free[:CENTRES]].T
            leader = np.where(near.max(axis=1) >= np.cos(half), near.argmax(axis=1), -1)
            left = np.ones(len(free), bool)
            for k in np.flatnonzero(np.bincount(leader[leader >= 0], minlength=1) >= CLUMP):
                place = np.flatnonzero(leader == k)
                members = free[place]
                middle = vectors[members].mean(axis=0)
                middle /= np.linalg.norm(middle)
                away = angle(vectors[members] @ middle)
                place, members, away = place[away <= half], members[away <= half], away[away <= half]
                if len(members) >= CLUMP:
                    first = members.min()
                    node[members], centre[first], radius[first], size[first] = keys[first], middle, away.max() + 1e-9, len(members)
                    left[place], found = False, True
            free = free[left]
        names = node == keys
        column = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(names) * vectors.shape[1]]), pa.int32()), pa.array(centre[names].ravel()), mask=pa.array(~names))
        return pa.table([table["key"], pa.array(node), table["label"], column, pa.array(radius), pa.array(size)], names=["key", "node", "label", "vector", "radius", "size"])

    return clusters.groupBy("shard").applyInArrow(gather, "key long, node long, label long, vector array<double>, radius double, size long")


def flat_graph(nodes: DataFrame, size: int, widest: float) -> DataFrame:
    """(home, node, vector, radius, size, to, to_home): adjacency lists of all shards, gathered where the node is at home.

    The vector stands only in the list from the home shard.  Edges to another
    shard are kept where they may lead to something within range of a neighbour.
    """
    placed = deal(nodes, size, True).checkpoint()
    homes = placed.where("home").select("key", F.col("shard").alias("at_home"))

    def build(table: pa.Table) -> pa.Table:
        vectors, keys, homes = matrix(table["vector"]), table["key"].to_numpy(), table["at_home"].to_numpy()
        edges = build_graph(vectors, DEGREE, 2 * DEGREE).edges
        source, column = np.nonzero(edges >= 0)
        target = edges[source, column]
        radius = table["radius"].to_numpy()
        short = np.einsum("ij,ij->i", vectors[source], vectors[target]) >= np.cos(np.minimum(np.pi, 2 * widest + radius[source] + radius[target]))
        kept = short | (homes[source] == homes[target])
        source, target = source[kept], target[kept]
        # Edges lead both ways, so that whatever finds a neighbour is found by it.
        source, target = np.unique(np.stack([np.append(source, target), np.append(target, source)]), axis=1)
        own = pa.array(table["home"].to_numpy(zero_copy_only=False))
        vector = pc.if_else(own, table["vector"].combine_chunks(), None)
        return pa.table([table["at_home"], table["key"], vector, table["radius"], table["size"], lists(keys[target], source, len(keys)), lists(homes[target], source, len(keys))], names=["home", "node", "vector", "radius", "size", "to", "to_home"])

    return placed.join(homes, "key").groupBy("shard").applyInArrow(build, "home long, node long, vector array<double>, radius double, size long, to array<long>, to_home array<long>")


def merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unite the groups of a and b; every place points to the smallest of its group, before and after."""
    while (roots[a] != roots[b]).any():
        x, y = roots[a], roots[b]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def neighbour_rows(sources: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each node stands in the sorted `sources`: (place in `nodes`, place in `sources`), once for each of its rows."""
    first, last = np.searchsorted(sources, nodes), np.searchsorted(sources, nodes, side="right")
    n = last - first
    each = np.repeat(np.arange(len(nodes)), n)
    return each, first[each] + np.arange(len(each)) - np.repeat(np.cumsum(n) - n, n)


def search_shards(flat: DataFrame, asked: DataFrame, cosine: float, beam: int) -> DataFrame:
    """(query, n, links, checks, onward, entries) for every query (shard, query, sought vector, reach of its clump, starts).

    n counts the vectors in the shard that are surely linked with the query's,
    links names nodes of its component, checks names clumps that must be
    compared member by member, onward names other shards to ask, and entries
    the nodes to start from there.
    """
    widest = float(np.arccos(cosine))

    def search(graph: pa.Table, queries: pa.Table) -> pa.Table:
        own = graph.filter(graph["vector"].is_valid()).sort_by("node")
        nodes, points, radius, sizes = own["node"].to_numpy(), matrix(own["vector"]), own["radius"].to_numpy(), own["size"].to_numpy()
        here = own["home"][0].as_py()
        lengths = pc.list_value_length(graph["to"]).to_numpy()
        source = np.repeat(np.searchsorted(nodes, graph["node"].to_numpy()), lengths)
        to, to_home = (graph[c].combine_chunks().flatten().to_numpy() for c in ("to", "to_home"))
        inner = to_home == here
        pairs = np.unique(np.stack([source[inner], np.searchsorted(nodes, to[inner])], axis=1), axis=0)
        place = np.arange(len(pairs)) - np.searchsorted(pairs[:, 0], pairs[:, 0])
        few = place < 2 * DEGREE  # enough to find the way; the range search takes all
        edges = np.full((len(nodes), 2 * DEGREE), -1)
        edges[pairs[few, 0], place[few]] = pairs[few, 1]
        outer = np.unique(np.stack([source[~inner], to_home[~inner], to[~inner]], axis=1), axis=0)
        whole = Graph(points.astype(np.float32), edges, int(np.argmax(points @ points.mean(axis=0))))

        names, vectors, reach = queries["query"].to_numpy(), matrix(queries["sought"]), queries["reach"].to_numpy()
        itself = np.minimum(np.searchsorted(nodes, names), len(nodes) - 1)
        at_home = nodes[itself] == names
        starts = queries["starts"].combine_chunks()
        entry_of, entries = np.repeat(np.arange(len(names)), starts.value_lengths().to_numpy()), np.searchsorted(nodes, starts.flatten().to_numpy())
        roots, counts, found = np.arange(len(nodes)), np.zeros(len(names), np.int64), {"links": [], "checks": [], "onward": [], "entries": []}
        for at in range(0, len(names), BLOCK):
            asked, seen = vectors[at : at + BLOCK], np.zeros((min(BLOCK, len(names) - at), len(nodes)), bool)
            start, _ = beam_search(whole, asked.astype(np.float32), beam)
            who, column = np.nonzero(start >= 0)
            node = start[who, column]
            entered = (entry_of >= at) & (entry_of < at + BLOCK)
            who, node = np.concatenate([who, entry_of[entered] - at]), np.concatenate([node, entries[entered]])
            linked = []
            while len(who):
                seen[who, node] = True
                near = np.einsum("ij,ij->i", points[node], asked[who])
                # Vectors that stand for themselves are decided by their cosine, clumps by what their radii leave open.
                clumps = radius[node] + reach[at + who]
                within = np.where(clumps > 0, angle(near) - clumps <= widest, near >= cosine)
                sure = within & ((clumps == 0) | (angle(near) + clumps <= widest))
                linked.append((who[within], node[within], sure[within]))
                # Neighbours of what is within range come next, each once.
                fresh = np.zeros_like(seen)
                each, edge = neighbour_rows(pairs[:, 0], node[within])
                fresh[who[within][each], pairs[edge, 1]] = True
                who, node = np.nonzero(fresh & ~seen)
            who, node, sure = (np.concatenate(x) for x in zip(*linked, strict=True))
            pair = np.unique(np.stack([who, node, sure], axis=1), axis=0)
            who, node, sure = pair[:, 0], pair[:, 1], pair[:, 2].astype(bool)
            other = nodes[node] != names[at + who]
            counts[at : at + BLOCK] += np.bincount(who[sure & other], sizes[node[sure & other]], len(asked)).astype(np.int64)
            local = sure & at_home[at + who]
            merge(roots, itself[at + who[local]], node[local])
            visitor = sure & ~local
            found["links"].append((at + who[visitor], nodes[node[visitor]]))
            open_ = ~sure & other
            found["checks"].append((at + who[open_], nodes[node[open_]]))
            each, edge = neighbour_rows(outer[:, 0], node)
            onward = np.unique(np.stack([at + who[each], outer[edge, 1], outer[edge, 2]], axis=1), axis=0)
            found["onward"].append((onward[:, 0], onward[:, 1]))
            found["entries"].append((onward[:, 0], onward[:, 2]))
        found["links"].append((np.flatnonzero(at_home), nodes[roots[itself[at_home]]]))
        columns = []
        for parts in found.values():
            row, value = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.argsort(row, kind="stable")
            columns.append(lists(value[order], row[order], len(names)))
        return pa.table([queries["query"], pa.array(counts), *columns], names=["query", "n", *found])

    def answer(graph: pa.Table, queries: pa.Table) -> pa.Table:
        if len(queries):
            return search(graph, queries)
        return pa.schema([("query", pa.int64()), ("n", pa.int64()), *((c, pa.list_(pa.int64())) for c in ("links", "checks", "onward", "entries"))]).empty_table()

    return flat.groupBy("home").cogroup(asked.groupBy("shard")).applyInArrow(answer, "query long, n long, links array<long>, checks array<long>, onward array<long>, entries array<long>")


def compare_clumps(checks: DataFrame, members: DataFrame, cosine: float) -> DataFrame:
    """(key, n, a, b): how many members of clump b are linked with each member of clump a, where there are any."""

    def compare(table: pa.Table) -> pa.Table:
        left, right = (table.filter(pc.equal(table["first"], first)) for first in (True, False))
        n = (matrix(left["vector"]) @ matrix(right["vector"]).T >= cosine).sum(axis=1)
        return left.select(["key", "a", "b"]).append_column("n", pa.array(n)).filter(pa.array(n > 0))

    side = lambda name: checks.join(members.withColumnRenamed("node", name), name).select("a", "b", "key", "vector", F.lit(name == "a").alias("first"))
    return side("a").unionByName(side("b")).groupBy("a", "b").applyInArrow(compare, "key long, a long, b long, n long")


def audit(points: DataFrame, counted: DataFrame, cosine: float) -> float:
    """The share of their links that up to AUDITED vectors were given, by comparing them with all vectors."""
    chosen = points.orderBy(F.xxhash64("key", F.lit(5)), "key").limit(AUDITED).join(counted.select("key", "n_links"), "key").toArrow()
    if not len(chosen):
        return 1.0
    asked, labels = matrix(chosen["vector"]), chosen["label"].to_numpy()

    def scan(batches):
        exact = np.zeros(len(asked), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = pa.table(batch.slice(at, 4096))
                exact += ((asked @ matrix(part["vector"]).T >= cosine) & (labels[:, None] == part["label"].to_numpy())).sum(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(exact))), pa.array(exact)], names=["place", "n"])

    exact = points.select("label", "vector").mapInArrow(scan, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).orderBy("place").toArrow()["n"].to_numpy()
    links = exact.sum() - len(exact)  # each vector meets itself
    return float(chosen["n_links"].to_numpy().sum() / links) if links else 1.0


def count_links(points: DataFrame, members: DataFrame, flat: DataFrame, cosine: float, beam: int) -> tuple[DataFrame, DataFrame]:
    """(key, n_links) per vector, and links (a, b) that connect all nodes of a component."""
    at_home = flat.where(F.col("vector").isNotNull()).select(*[F.col(c).alias(name) for c, name in (("home", "shard"), ("node", "query"), ("vector", "sought"), ("radius", "reach"))])
    asked, visited, answers = at_home.withColumn("starts", F.array("query")), at_home.select("query", "shard"), []
    while True:
        answers.append(search_shards(flat, asked, cosine, beam).checkpoint())
        led = answers[-1].select("query", F.explode(F.arrays_zip("onward", "entries")).alias("to")).groupBy("query", F.col("to.onward").alias("shard"))
        onward = led.agg(F.collect_set("to.entries").alias("starts")).join(visited, ["query", "shard"], "left_anti").checkpoint()
        if onward.isEmpty():
            break
        visited = visited.unionByName(onward.drop("starts"))
        asked = onward.join(at_home.drop("shard"), "query")
    found = reduce(DataFrame.unionByName, answers)
    checks = found.select(F.col("query").alias("a"), F.explode("checks").alias("b"))
    compared = compare_clumps(checks, members.select("key", "node").join(points.select("key", "vector"), "key"), cosine).checkpoint()
    links = found.select(F.col("query").alias("a"), F.explode("links").alias("b")).unionByName(compared.select("a", "b").distinct())
    sure = found.groupBy(F.col("query").alias("node")).agg(F.sum("n").alias("sure"))
    own = members.where("key = node").select("node", "size")
    more = compared.groupBy("key").agg(F.sum("n").alias("more"))
    counts = members.select("key", "node").join(own, "node").join(sure, "node").join(more, "key", "left")
    return counts.select("key", "node", (F.col("size") - 1 + F.col("sure") + F.coalesce("more", F.lit(0))).alias("n_links")).checkpoint(), links


def near_copies(vectors: DataFrame, cosine: float = COSINE, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", shard: int = SHARD) -> DataFrame:
    """(id, n_links, component_id, kept, recall) per row.

    Vectors of equal label are linked if their cosine is at least `cosine`,
    in double precision.  component_id is the smallest id that links lead to,
    kept tells the row that has it, recall is the audited share of links found.
    Rows without an id or a label, and vectors that are null, zero or hold a
    null or non-finite component, are linked with nothing.  Repeated rows are
    one vector and each returned.  All usable vectors must have the same number
    of components; other columns are not read.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("of"), F.col(vector_col).alias("vector"))
    rows = rows.withColumn("key", F.when(F.col("id").isNotNull() & F.col("of").isNotNull() & usable("vector"), F.xxhash64("id", "of", "vector")))
    points = rows.where(F.col("key").isNotNull()).select("key", F.xxhash64("of").alias("label"), "vector", "id").dropDuplicates(["key"]).checkpoint()
    widest = float(np.arccos(cosine))
    members = condense(deal(points.drop("id"), shard, False), widest).checkpoint()
    flat = flat_graph(members.where("key = node").drop("node"), shard, widest).checkpoint()
    for beam in BEAMS:
        counts, links = count_links(points, members, flat, cosine, beam)
        recall = audit(points, counts, cosine)
        if recall >= RECALL:
            break
    named = counts.join(connected(links).withColumnRenamed("component", "group"), "node", "left").join(points.select("key", "id"), "key")
    named = named.select("key", "id", "n_links", F.coalesce("group", "node").alias("group"))
    smallest = named.groupBy("group").agg(F.min("id").alias("component"))
    found = named.join(smallest, "group").select("key", "n_links", "component")
    component = F.coalesce("component", "id")
    return rows.join(found, "key", "left").select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"), F.lit(recall).alias("recall"))


def embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near copies among the embeddings of each label."""
    return near_copies(read_table(spark, data_dir, "embeddings"))
