"""Ranked search over an index partitioned by term: query bundles carry their scores from owner to owner.

The postings of a slice of documents are dealt to a few term owners, rare terms
to the first and the most frequent to the last.  A bundle of items visits the
owners in turn.  At each, a cogroup brings the scores gathered so far together
with the owner's postings, adds the owner's contributions, and drops documents
that the terms still to come can't lift into the best of their slice.  All
contributions are integers, so their order doesn't matter.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millstream.llm.text import ALNUM, LARGE_SLICE, pack, split_words, text_slices
from millstream.sources.tables import read_table

TOP = 20
BUNDLE = 512  # items that travel together
SLICE_DOCS = 4096
# A term's owner is the number of these that its share of the documents exceeds.
OWNER_SHARES = [1 / 64, 1 / 8]
FILTER_BITS = 24
HIGHEST = 1_000_000  # no term adds more than its weight times this
SCORES = "slice long, items binary, ends binary, docs binary, scores binary"


def item_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item, id, term, times): the distinct terms of each different item."""
    kind = items.schema[id_col].dataType.simpleString()

    def scan(batches):
        for part, texts in text_slices(batches):
            words = split_words(texts, ALNUM)
            pairs = np.stack([np.repeat(np.arange(len(texts)), np.diff(words.bounds)), words.hashes.view(np.int64)], axis=1)
            pairs, times = np.unique(pairs, axis=0, return_counts=True)
            row = pa.array(pairs[:, 0])
            yield pa.RecordBatch.from_arrays([part.column(0).take(row), part.column(1).take(row), pa.array(pairs[:, 1]), pa.array(times)], names=["item", "id", "term", "times"])

    different = items.select(F.xxhash64(id_col, text_col).alias("item"), F.col(id_col).alias("id"), text_col).dropDuplicates(["item"])
    return different.mapInArrow(scan, f"item long, id {kind}, term long, times long")


def term_filter(terms: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which every one of the terms has its bit."""
    cell = F.col("term").bitwiseAND((1 << FILTER_BITS) - 1)
    rows = terms.groupBy(F.shiftright(cell, 15).alias("part")).agg(F.bitmap_construct_agg(cell.bitwiseAND(32767)).alias("bits")).collect()
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for r in rows:
        bits[r.part * 4096 : r.part * 4096 + 4096] = np.frombuffer(bytes(r.bits), np.uint8)
    return np.unpackbits(bits, bitorder="little").astype(bool)


def index_postings(docs: DataFrame, wanted: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """A row for each slice of documents: their ids and lengths, and the postings of the wanted terms by term."""
    kind = docs.schema[id_col].dataType.simpleString()
    allowed = docs.sparkSession.sparkContext.broadcast(wanted)

    def scan(batches):
        number = TaskContext.get().partitionId() << 32
        pieces = (b.slice(at, SLICE_DOCS) for b in batches for at in range(0, b.num_rows, SLICE_DOCS))
        for part, texts in text_slices(pieces, LARGE_SLICE):
            words = split_words(texts, ALNUM)
            lengths, terms = np.diff(words.bounds), words.hashes.view(np.int64)
            doc = np.repeat(np.arange(len(lengths)), lengths)
            kept = allowed.value[terms & (len(allowed.value) - 1)]
            doc, terms = doc[kept], terms[kept]
            order = np.lexsort((doc, terms))
            doc, terms = doc[order], terms[order]
            new = np.ones(len(doc), bool)
            new[1:] = (doc[1:] != doc[:-1]) | (terms[1:] != terms[:-1])
            first = np.flatnonzero(new)
            times, doc, terms = np.diff(np.append(first, len(doc))), doc[first], terms[first]
            distinct, starts = np.unique(terms, return_index=True)
            ids = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column(0))
            packed = [lengths.astype(np.int32), distinct, np.append(starts, len(doc)), doc.astype(np.int32), times.astype(np.int32)]
            numbers = [number, int((lengths > 0).sum()), int(lengths.sum())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([n]) for n in numbers] + [ids] + [pa.array([pack(x)], pa.binary()) for x in packed],
                names=["slice", "n_docs", "n_terms", "ids", "lengths", "terms", "starts", "docs", "times"],
            )
            number += 1

    schema = f"slice long, n_docs long, n_terms long, ids array<{kind}>, lengths binary, terms binary, starts binary, docs binary, times binary"
    return docs.select(id_col, text_col).mapInArrow(scan, schema)


def document_frequencies(index: DataFrame) -> DataFrame:
    """(term, df) over all slices."""

    def count(batches):
        for batch in batches:
            for terms, starts in zip(batch.column(0), batch.column(1), strict=True):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(terms.as_py(), np.int64)), pa.array(np.diff(np.frombuffer(starts.as_py(), np.int64)))], names=["term", "df"])

    return index.select("terms", "starts").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))


def owned_postings(index: DataFrame, owner: int, frequent: tuple[np.ndarray, np.ndarray], n_docs: int, n_terms: int) -> DataFrame:
    """(slice, ids, terms, starts, docs, gains) of one term owner; a gain is what a term adds to a document per unit of its weight."""
    known = index.sparkSession.sparkContext.broadcast(frequent)

    def select(batches):
        terms_known, owners = known.value
        for batch in batches:
            for i in range(batch.num_rows):
                read = lambda name, kind, i=i, batch=batch: np.frombuffer(batch.column(name)[i].as_py(), kind)
                terms, starts = read("terms", np.int64), read("starts", np.int64)
                at = np.minimum(np.searchsorted(terms_known, terms), len(terms_known) - 1)
                own = np.where(terms_known[at] == terms, owners[at], 0) == owner
                sizes = np.diff(starts)
                mine = np.repeat(own, sizes)
                docs, times = read("docs", np.int32)[mine], read("times", np.int32)[mine].astype(np.int64)
                length = 75 + 25 * read("lengths", np.int32).astype(np.int64) * n_docs // max(1, n_terms)
                gains = HIGHEST * 1000 * times // (1000 * times + 12 * length[docs])
                packed = [terms[own], np.concatenate([[0], np.cumsum(sizes[own])]), docs, gains.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([batch.column("slice").slice(i, 1), batch.column("ids").slice(i, 1)] + [pa.array([pack(x)], pa.binary()) for x in packed], names=["slice", "ids", "terms", "starts", "docs", "gains"])

    ids = index.schema["ids"].dataType.simpleString()
    return index.select("slice", "ids", "lengths", "terms", "starts", "docs", "times").mapInArrow(select, f"slice long, ids {ids}, terms binary, starts binary, docs binary, gains binary")


def best_of_slice(ids: pa.Array, docs: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best documents, ties to the smaller id, missing ids last."""
    if len(docs) > k:
        docs_kept = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        docs_kept = np.arange(len(docs))
    table = pa.table({"score": scores[docs_kept], "id": ids.take(pa.array(docs[docs_kept]))})
    return docs_kept[pc.sort_indices(table, [("score", "descending"), ("id", "ascending")]).to_numpy()[:k]]


def visit_owner(scores: DataFrame, postings: DataFrame, query: dict[int, np.ndarray], owner: int, k: int) -> DataFrame:
    """The bundle's scores (slice, items, ends, docs, scores) after this owner's terms.

    `query` has a row (term, weight, owner) for each term of each item.  A
    document stays unless k others of its slice are ahead of it by more than
    the item's remaining terms can add.
    """
    asked = postings.sparkSession.sparkContext.broadcast(query)

    def visit(carried: pa.Table, owned: pa.Table) -> pa.Table:
        read = lambda table, name, kind: np.frombuffer(table[name][0].as_py(), kind)
        terms, starts, docs, gains = (read(owned, c, t) for c, t in (("terms", np.int64), ("starts", np.int64), ("docs", np.int32), ("gains", np.int32)))
        before = {}
        if carried.num_rows:
            ends, old_docs, old_scores = read(carried, "ends", np.int64), read(carried, "docs", np.int32), read(carried, "scores", np.int64)
            before = {item: (old_docs[a:b], old_scores[a:b]) for item, a, b in zip(read(carried, "items", np.int64).tolist(), ends[:-1], ends[1:], strict=True)}
        total, out = np.zeros(len(owned["ids"][0]), np.int64), []
        for item, rows in asked.value.items():
            total[:] = 0
            if item in before:
                total[before[item][0]] = before[item][1]
            mine = rows[rows[:, 2] == owner]
            _, places, which = np.intersect1d(terms, mine[:, 0], assume_unique=True, return_indices=True)
            for a, b, weight in zip(starts[places].tolist(), starts[places + 1].tolist(), mine[which, 1].tolist(), strict=True):
                total[docs[a:b]] += weight * gains[a:b].astype(np.int64)
            met = np.flatnonzero(total)
            if len(met) > k:
                to_come = int(rows[rows[:, 2] > owner, 1].sum()) * HIGHEST
                met = met[total[met] + to_come >= np.partition(total[met], -k)[-k]]
            if len(met):
                out.append((item, met.astype(np.int32), total[met]))
        columns = [np.array([i for i, _, _ in out], np.int64), np.cumsum([0] + [len(d) for _, d, _ in out]), np.concatenate([np.zeros(0, np.int32)] + [d for _, d, _ in out]), np.concatenate([np.zeros(0, np.int64)] + [s for _, _, s in out])]
        return pa.table([owned["slice"], *(pa.array([pack(c)], pa.binary()) for c in columns)], names=["slice", "items", "ends", "docs", "scores"])

    return scores.groupBy("slice").cogroup(postings.groupBy("slice")).applyInArrow(visit, SCORES)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = TOP, bundle: int = BUNDLE, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item, rank, id, score): the k documents that match each item best, ties to the smaller id.

    Terms are runs of ASCII letters, digits and all other characters beyond
    ASCII, without case in A-Z; they are told apart by 64-bit hashes.  A null
    text has no terms, and documents without a term of the item aren't
    returned, nor are items without any.  Equal rows of `items` are one item;
    different texts under one id are ranked each on its own.  Repeated
    documents are documents of their own; one without an id comes last among
    equals.  Other columns are not read.
    """
    spark = docs.sparkSession
    terms = item_terms(items, item_col, item_text_col).checkpoint()
    index = index_postings(docs, term_filter(terms), id_col, text_col).checkpoint()
    n_docs, n_terms = (x or 0 for x in index.agg(F.sum("n_docs"), F.sum("n_terms")).first())
    frequencies = document_frequencies(index).checkpoint()
    # No more terms can be frequent than an average document has, times the inverse of the share.
    often = np.array([tuple(r) for r in frequencies.where(F.col("df") > OWNER_SHARES[0] * n_docs).collect()] or [(0, 0)], np.int64)
    often = often[np.argsort(often[:, 0])]
    frequent = often[:, 0], sum((often[:, 1] > share * n_docs).astype(int) for share in OWNER_SHARES)

    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2.0 * F.col("df") + 1)))
    owner = sum((F.col("df") > share * n_docs).cast("int") for share in OWNER_SHARES)
    bundles = terms.select("item").distinct().count() // bundle + 1
    queries = terms.join(frequencies, "term").select(F.pmod(F.xxhash64("item"), F.lit(bundles)).alias("bundle"), "item", "term", (weight * F.col("times")).alias("weight"), owner.alias("owner")).checkpoint()

    found = []
    for number in range(bundles):
        query: dict[int, list] = {}
        for r in queries.where(F.col("bundle") == number).collect():  # as many items as a bundle has
            query.setdefault(r["item"], []).append((r.term, r.weight, r.owner))
        packed = {item: np.array(sorted(rows), np.int64) for item, rows in query.items()}
        scores = spark.createDataFrame([], SCORES)
        for stage in range(len(OWNER_SHARES) + 1):
            scores = visit_owner(scores, owned_postings(index, stage, frequent, n_docs, n_terms), packed, stage, k)
        found.append(select_best(scores, index, k).checkpoint())
    best = reduce(DataFrame.unionByName, found)
    names = terms.select("item", "id").distinct()
    return best.join(names, "item").select(F.col("id").alias(item_col), "rank", F.col("doc").alias(id_col), "score")


def select_best(scores: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """(item, rank, doc, score): the k best documents of each item over all slices."""
    kind = index.schema["ids"].dataType.elementType.simpleString()

    def name(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                items, ends, docs, totals = (np.frombuffer(batch.column(c)[i].as_py(), t) for c, t in (("items", np.int64), ("ends", np.int64), ("docs", np.int32), ("scores", np.int64)))
                ids = batch.column("ids")[i].values
                places = [a + best_of_slice(ids, docs[a:b], totals[a:b], k) for a, b in zip(ends[:-1], ends[1:], strict=True)]
                at = np.concatenate([np.zeros(0, np.int64), *places])
                item = np.repeat(items, [len(p) for p in places])
                yield pa.RecordBatch.from_arrays([pa.array(item), ids.take(pa.array(docs[at])), pa.array(totals[at])], names=["item", "doc", "score"])

    named = scores.join(index.select("slice", "ids"), "slice").select("ids", "items", "ends", "docs", "scores").mapInArrow(name, f"item long, doc {kind}, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    return named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item", "rank", "doc", "score")


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
