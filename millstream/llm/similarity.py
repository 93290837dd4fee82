"""Similarity join of documents on their word shingles, by signature trees.

Equal shingle sets are one node from the start, so copies cost one row each.
Sets that may be similar meet by their minima under many hash functions: two
sets at the similarity share at least one of BANDS keys but for one pair in
10 ** 8.  What keys connect is a cluster, and each cluster is joined exactly by
a signature tree over its sets.

A cluster may hold a large part of all documents.  It is then dealt out to
tasks of a bounded number of shingles, all of which also get the same few sets
of the cluster, so that the groups found in different tasks grow together.
What remains outside the cluster's largest group meets every task once more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm.components import connected
from millstream.llm.signatures import link_groups
from millstream.llm.text import SPACED, mix, run_hashes, split_words, text_slices
from millstream.sources.tables import read_table

SHINGLE = 5
PERCENT = 75
BANDS, ROWS = 54, 4
TASK_SHINGLES = 1 << 21
PIVOTS = 64
MULTIPLIERS = np.random.Generator(np.random.PCG64(8)).integers(1, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after the other, and where each text's begin and end."""
    words = split_words(texts, SPACED)
    n = np.diff(words.bounds)
    runs = run_hashes(words.hashes, size)
    counts = np.maximum(0, n - size + 1)
    doc = np.repeat(np.arange(len(n)), counts)
    hashes = runs[words.bounds[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)] if len(doc) else np.zeros(0, np.uint64)
    short = np.flatnonzero((n > 0) & (n < size))  # fewer words: the whole sequence is one shingle
    whole = [mix(run_hashes(words.hashes[words.bounds[i] : words.bounds[i + 1]], int(n[i])) + np.uint64(n[i])) for i in short]
    doc, hashes = np.concatenate([doc, short]), np.concatenate([hashes, *whole]).astype(np.uint64)
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(doc[new], np.arange(len(n) + 1))


def set_names(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set; 0 for the empty one."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(0x5BD1E995)), dtype=np.uint64)])
    sizes = np.diff(bounds).astype(np.uint64)
    return np.where(sizes > 0, mix(total[bounds[1:]] - total[bounds[:-1]] + sizes), np.uint64(0)).view(np.int64)


def band_keys(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Set -> band -> key, each from ROWS minima."""
    keys = np.empty((len(starts), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(starts), band, np.uint64)
        for k in range(ROWS):
            key = mix(key * np.uint64(31) + np.minimum.reduceat(hashes * MULTIPLIERS[band * ROWS + k], starts))
        keys[:, band] = key
    return keys.view(np.int64)


def sketch(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, n, node, keys) per row; sets without shingles have node 0 and no keys."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches):
        for part, texts in text_slices(batches):
            hashes, bounds = shingle_sets(texts)
            full = np.diff(bounds) > 0
            keys = band_keys(hashes, bounds[:-1][full]) if full.any() else np.zeros((0, BANDS), np.int64)
            ends = np.concatenate([[0], np.cumsum(full) * BANDS])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.diff(bounds)), pa.array(set_names(hashes, bounds)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.ravel()))],
                names=["id", "n", "node", "keys"],
            )

    return docs.select(id_col, text_col).mapInArrow(scan, f"id {id_type}, n long, node long, keys array<long>")


def sets_of(docs: DataFrame, nodes: DataFrame, text_col: str) -> DataFrame:
    """(node, shingles) for the named sets, each once.

    A bitmap of fixed size tells the tasks which sets to send on.
    """
    cells = nodes.select(F.pmod("node", F.lit(1 << 24)).alias("cell"))
    parts = cells.groupBy(F.bitmap_bucket_number("cell").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")).collect()
    bits = np.zeros((1 << 21) + 4096, np.uint8)
    for r in parts:
        bits[r.part * 4096 : r.part * 4096 + 4096] = np.frombuffer(bytes(r.bits), np.uint8)
    wanted = docs.sparkSession.sparkContext.broadcast(bits)

    def scan(batches):
        for _, texts in text_slices(batches):
            hashes, bounds = shingle_sets(texts)
            names = set_names(hashes, bounds)
            # Spark's numbering: cell v > 0 lies in bucket 1 + (v - 1) // 32768 at bit (v - 1) % 32768, cell 0 in bucket 0.
            cell = names & ((1 << 24) - 1)
            bucket, bit = np.where(cell > 0, 1 + (cell - 1) // 32768, 0), np.where(cell > 0, (cell - 1) % 32768, 0)
            seen = (wanted.value[bucket * 4096 + bit // 8] >> (bit % 8).astype(np.uint8)) & 1
            _, first = np.unique(names, return_index=True)
            rows = [i for i in first if seen[i] and names[i]]
            yield pa.RecordBatch.from_arrays([pa.array(names[rows], pa.int64()), pa.array([hashes[bounds[i] : bounds[i + 1]].tobytes() for i in rows], pa.binary())], names=["node", "shingles"])

    return docs.select(text_col).mapInArrow(scan, "node long, shingles binary").dropDuplicates(["node"]).join(nodes, "node")


def join_tasks(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between groups that hold similar sets, found task by task; members: (cluster, task, node, label, shingles)."""

    def join(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        labels = table["label"].to_numpy()
        joined = link_groups(sets, labels, percent)
        links = np.unique(np.stack([labels, joined], axis=1)[labels != joined], axis=0)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return members.groupBy("cluster", "task").applyInArrow(join, "a long, b long")


def similar_documents(docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) per row.

    Rows are linked if their sets of five-word shingles have a Jaccard
    similarity of at least `percent` per cent, which must be 75 or more;
    component_id is the smallest id that links lead to.  A text of fewer words
    is one shingle.  Null texts and those without words are linked with
    nothing.  Repeated rows are linked with each other and each returned;
    other columns are not read.
    """
    rows = sketch(docs, id_col, text_col).checkpoint()
    nodes = rows.where("node <> 0").groupBy("node").agg(F.min("id").alias("least"), F.first("keys").alias("keys"), F.first("n").alias("n"))
    keyed = nodes.select("node", F.explode("keys").alias("key"))
    # Every set of a key is tied to the key's smallest, which costs one row per set.
    least = keyed.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("top")).where("b < top").select("key", "b")
    clusters = connected(keyed.join(least, "key").select(F.col("node").alias("a"), "b").distinct())
    sets = sets_of(docs, clusters, text_col).withColumnRenamed("component", "cluster").checkpoint()

    sizes = sets.groupBy("cluster").agg(F.count("*").alias("members"), F.ceil(F.sum(F.octet_length("shingles")) / (8 * TASK_SHINGLES)).cast("int").alias("tasks"))
    dealt = sets.join(sizes, "cluster").withColumn("own", F.pmod(F.xxhash64("node"), F.col("tasks")).cast("int"))
    pivot = F.pmod(F.xxhash64("node", F.lit(1)), F.col("members")) < PIVOTS
    places = F.when((F.col("tasks") > 1) & pivot, F.sequence(F.lit(0), F.col("tasks") - 1)).otherwise(F.array("own"))
    first = dealt.select("cluster", F.explode(places).alias("task"), "node", F.col("node").alias("label"), "shingles")
    links = join_tasks(first, percent).checkpoint()
    groups = connected(links)

    large = dealt.where("tasks > 1")
    if not large.isEmpty():
        labelled = large.join(groups, "node", "left").select("cluster", "tasks", "own", "node", "shingles", F.coalesce("component", "node").alias("label"))
        main = labelled.groupBy("cluster", "label").agg(F.count("*").alias("n")).groupBy("cluster").agg(F.max_by("label", F.struct("n", "label")).alias("main"))
        labelled = labelled.join(main, "cluster")
        rest = labelled.where("label <> main")
        chunks = rest.groupBy("cluster").agg(F.ceil(F.sum(F.octet_length("shingles")) / (8 * TASK_SHINGLES)).cast("int").alias("chunks"))
        # Each part of the rest meets each part of the cluster.
        left = labelled.join(chunks, "cluster").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).withColumn("task", F.col("part") * F.col("tasks") + F.col("own"))
        right = rest.join(chunks, "cluster").withColumn("place", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1))).withColumn("task", F.pmod(F.xxhash64("node", F.lit(2)), F.col("chunks")) * F.col("tasks") + F.col("place"))
        columns = ["cluster", F.col("task").cast("int").alias("task"), "node", "label", "shingles"]
        again = join_tasks(left.select(*columns).unionByName(right.where("place <> own").select(*columns)), percent)
        groups = connected(links.unionByName(again))

    named = nodes.select("node", "least").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(smallest, "component").select("node", "component_id")
    return rows.join(named, "node", "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of shingles of each document, and the class of near copies that it belongs to."""
    return similar_documents(read_table(spark, data_dir, "documents"))
