"""Benchmark decontamination on a positional inverted index of the documents.

Every slice of documents is one shard of the index: for each term the sorted
positions at which it occurs.  A phrase is looked up from its rarest term in
the shard: that term's list, shifted by the term's offset, proposes starts, and
the lists of the other terms are intersected with it one by one.  Proximity
matches take each position of the rarest term and ask the other lists for a
posting within reach.  Shards never meet, so no document is shuffled and the
work grows with the text.

Benchmark items are held in memory block by block; a block has a bounded
number of words, and further blocks take further passes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm.text import ALNUM, LARGE_SLICE, Words, split_words, text_slices
from millstream.session import checkpoint_dir
from millstream.sources.tables import read_table

WINDOW = 13
REACH = 2 * WINDOW  # words around the rarest one of a window, so that a reordered passage may hold as many words again
BLOCK_BYTES = 32 << 20
CANDIDATES = 1 << 20  # starts examined at once

SPANS = "array<struct<item_id:string,kind:string,start:int,end:int>>"
SPAN_TYPE = pa.struct([("item_id", pa.string()), ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


class Phrases(NamedTuple):
    """Windows of some items; terms are places in `vocabulary`."""

    vocabulary: np.ndarray  # sorted word hashes
    terms: np.ndarray  # one row per window, -1 beyond its end
    item: np.ndarray  # the window's item, a place in `names`
    names: list[str]


class Shard(NamedTuple):
    """Postings of the vocabulary's terms in some documents laid end to end."""

    postings: np.ndarray  # positions, by term and then by position
    first: np.ndarray  # term t has postings[first[t]:first[t + 1]]
    term_at: np.ndarray  # the term at each position, -1 if it isn't in the vocabulary
    bounds: np.ndarray  # document d has the positions bounds[d] to bounds[d + 1]


def phrases_of(names: list[str], texts: list[str], window: int = WINDOW) -> Phrases:
    """All runs of `window` words of each text; a shorter text is one run, one without words none."""
    words = split_words(pa.array(texts, pa.string()), ALNUM)
    vocabulary, terms = np.unique(words.hashes, return_inverse=True)
    sizes = np.diff(words.bounds)
    runs = np.where(sizes > 0, np.maximum(1, sizes - window + 1), 0)
    item = np.repeat(np.arange(len(sizes)), runs)
    start = words.bounds[item] + np.arange(len(item)) - np.repeat(np.cumsum(runs) - runs, runs)
    at = start[:, None] + np.arange(window)
    inside = at < words.bounds[item + 1][:, None]
    rows = np.where(inside, terms[np.minimum(at, max(0, len(terms) - 1))], -1) if len(terms) else np.zeros((0, window), int)
    return Phrases(vocabulary, rows.astype(np.int32), item, names)


def index_shard(words: Words, vocabulary: np.ndarray) -> Shard:
    """The positional postings of one slice of documents."""
    if not len(vocabulary):
        return Shard(np.zeros(0, int), np.zeros(1, int), np.full(len(words.hashes), -1, np.int32), words.bounds)
    # A table over the hashes' upper bits spares most foreign words the search.
    seen = np.zeros(1 << 20, bool)
    seen[vocabulary >> np.uint64(44)] = True
    maybe = np.flatnonzero(seen[words.hashes >> np.uint64(44)])
    place = np.minimum(np.searchsorted(vocabulary, words.hashes[maybe]), len(vocabulary) - 1)
    same = vocabulary[place] == words.hashes[maybe]
    at, terms = maybe[same], place[same].astype(np.int32)
    term_at = np.full(len(words.hashes), -1, np.int32)
    term_at[at] = terms
    first = np.concatenate([[0], np.cumsum(np.bincount(terms, minlength=len(vocabulary)))])
    return Shard(at[np.argsort(terms, kind="stable")], first, term_at, words.bounds)


def _lists(shard: Shard, terms: np.ndarray):
    """Postings of several terms, one after the other, in bounded pieces: (which of `terms`, position)."""
    sizes = shard.first[terms + 1] - shard.first[terms]
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // CANDIDATES)) + 1
    for part in np.split(np.arange(len(terms)), cuts):
        n = sizes[part]
        which = np.repeat(part, n)
        inner = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
        yield which, shard.postings[shard.first[terms[which]] + inner]


def exact_matches(shard: Shard, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(window, start, end) of every occurrence of every window within one document."""
    terms = phrases.terms
    if not len(terms):
        return (np.zeros(0, int),) * 3
    counts = np.diff(shard.first)
    often = np.where(terms >= 0, counts[terms], np.iinfo(np.int64).max)
    order = np.argsort(often, axis=1, kind="stable")
    lengths = (terms >= 0).sum(axis=1)
    able = np.flatnonzero(often.min(axis=1) > 0)
    found = [(np.zeros(0, int),) * 2]
    for which, position in _lists(shard, terms[able, order[able, 0]]):
        window = able[which]
        start = position - order[window, 0]
        fits = start >= 0
        window, start, position = window[fits], start[fits], position[fits]
        doc = np.searchsorted(shard.bounds, position, side="right") - 1
        fits = (start >= shard.bounds[doc]) & (start + lengths[window] <= shard.bounds[doc + 1])
        window, start = window[fits], start[fits]
        for k in range(1, terms.shape[1]):  # the next rarest term's list, shifted by its offset
            offset = order[window, k]
            term = terms[window, offset]
            there = shard.term_at[np.minimum(start + offset, len(shard.term_at) - 1)]
            keep = (term < 0) | (there == term)
            window, start = window[keep], start[keep]
        found.append((window, start))
    window, start = (np.concatenate(x) for x in zip(*found, strict=True))
    return window, start, start + lengths[window]


def near_matches(shard: Shard, phrases: Phrases, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(window, start, end) around each posting of a window's rarest term that has all its other terms within `reach` words."""
    terms, n = phrases.terms, len(shard.term_at) + 1
    if not len(terms) or n == 1:
        return (np.zeros(0, int),) * 3
    counts = np.diff(shard.first)
    keys = np.repeat(np.arange(len(counts)), counts) * n + shard.postings
    often = np.where(terms >= 0, counts[terms], np.iinfo(np.int64).max)
    order = np.argsort(often, axis=1, kind="stable")
    able = np.flatnonzero(often.min(axis=1) > 0)
    found = [(np.zeros(0, int),) * 3]
    for which, position in _lists(shard, terms[able, order[able, 0]]):
        window = able[which]
        doc = np.searchsorted(shard.bounds, position, side="right") - 1
        low, high = np.maximum(shard.bounds[doc], position - reach), np.minimum(shard.bounds[doc + 1] - 1, position + reach)
        start, end = position.copy(), position.copy()
        for k in range(terms.shape[1]):
            term = terms[window, order[window, k]]  # the rarest first, which leaves the fewest
            at = np.searchsorted(keys, term * n + position)
            after = keys[np.minimum(at, len(keys) - 1)] - term * n
            before = keys[np.maximum(at - 1, 0)] - term * n
            is_after, is_before = (after >= position) & (after <= high), (before < position) & (before >= low)
            nearest = np.where(is_after & (~is_before | (after - position <= position - before)), after, before)
            keep = (term < 0) | is_after | is_before
            start = np.where(term < 0, start, np.minimum(start, nearest))[keep]
            end = np.where(term < 0, end, np.maximum(end, nearest))[keep]
            window, position, low, high = window[keep], position[keep], low[keep], high[keep]
        found.append((window, start, end + 1))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _merged(doc, item, start, end):
    """Overlapping or touching spans of one item in one document as one span each, ordered."""
    order = np.lexsort((end, start, item, doc))
    doc, item, start, end = doc[order], item[order], start[order], end[order]
    group = np.cumsum(np.concatenate([[0], (np.diff(doc) != 0) | (np.diff(item) != 0)])[: len(doc)])
    top = np.int64(end.max() + 1) if len(end) else 1
    reached = np.maximum.accumulate(group * top + end) - group * top
    opens = np.concatenate([[True], (np.diff(group) != 0) | (start[1:] > reached[:-1])])[: len(doc)]
    last = np.concatenate([opens[1:], [True]])[: len(doc)]
    return doc[opens], item[opens], start[opens], reached[last]


def search_slice(words: Words, phrases: Phrases, reach: int = 0) -> pa.Array:
    """Spans of each document: exact ones, and with `reach` also those of proximity."""
    shard = index_shard(words, phrases.vocabulary)
    parts = []
    for kind, (window, start, end) in (("phrase", exact_matches(shard, phrases)), ("near", near_matches(shard, phrases, reach) if reach else (np.zeros(0, int),) * 3)):
        doc = np.searchsorted(words.bounds, start, side="right") - 1
        doc, item, start, end = _merged(doc, phrases.item[window], start, end)
        parts.append((doc, item, np.full(len(doc), kind), start - words.bounds[doc], end - words.bounds[doc]))
    doc, item, kind, start, end = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(doc, kind="stable")
    spans = pa.StructArray.from_arrays(
        [pa.array([phrases.names[i] for i in item[order]], pa.string()), pa.array(kind[order].tolist(), pa.string()), pa.array(start[order], pa.int32()), pa.array(end[order], pa.int32())],
        fields=list(SPAN_TYPE),
    )
    ends = np.searchsorted(doc[order], np.arange(len(words.bounds)))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, reach: int = 0, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(id, n_words, n_hit, spans) per row of `docs`.

    A span (item_id, kind, start, end) covers the document's words from start
    to before end.  Kind `phrase`: every word is in an occurrence of `window`
    consecutive words of that item (of the whole item, if it is shorter).
    Kind `near`, only with `reach`: all words of one such window lie within
    `reach` words of its rarest one, in any order.  n_hit counts words in
    phrases.  Words are runs of ASCII digits, ASCII letters in either case and
    non-ASCII characters, compared by a 64-bit hash.

    Null and empty texts have no words and no spans, and an item without words
    occurs nowhere.  Items that share an id are reported under it together; a
    null id reads as the empty text.  Repeated documents give repeated rows,
    and other columns are not read.
    """
    spark = docs.sparkSession
    items = items.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("name"), F.coalesce(item_text_col, F.lit("")).alias("words"))
    size = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = size // block_bytes + 1
    id_type = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.lit(0).alias("n_words"), F.array().cast(SPANS).alias("spans"), F.col(text_col).cast("string").alias("body"))
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == k).collect()
        phrases = spark.sparkContext.broadcast(phrases_of([r.name for r in rows], [r.words for r in rows], window))
        more = k + 1 < blocks

        def search(batches, phrases=phrases, more=more):
            for part, texts in text_slices(batches, LARGE_SLICE):
                words = split_words(texts, ALNUM)
                spans = search_slice(words, phrases.value, reach)
                body = texts if more else pa.nulls(len(texts), pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(words.bounds), pa.int32()), part.column(2), spans, body], names=["id", "n_words", "spans", "new", "body"])

        found = found.mapInArrow(search, f"id {id_type}, n_words int, spans {SPANS}, new {SPANS}, body string").select("id", "n_words", F.concat("spans", "new").alias("spans"), "body")
        if more and checkpoint_dir(spark):
            found = found.checkpoint()
    return found.select(F.col("id").alias(id_col), F.col("n_words").cast("long").alias("n_words"), covered_words("spans").alias("n_hit"), "spans")


def covered_words(spans: str):
    """Words that lie in at least one span of kind `phrase`."""
    ordered = F.array_sort(F.transform(F.filter(spans, lambda s: s["kind"] == "phrase"), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("to"))
    step = lambda a, s: F.struct((a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], a["to"]))).alias("n"), F.greatest(a["to"], s["end"]).alias("to"))
    return F.aggregate(ordered, start, step, lambda a: a["n"].cast("long"))


def contaminated(n_hit="n_hit", n_words="n_words"):
    """At least one word in twenty comes from benchmark items."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, which items, and whether that spoils it for training.

    `near` has the places that hold the words of an item's window close
    together in any order, exact occurrences included; `n_near` counts their
    items.  All other columns tell of exact phrases alone.
    """
    found = find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), reach=REACH)
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    found = found.withColumns({"near": of_kind("near"), "spans": of_kind("phrase")})
    names = F.array_sort(F.array_distinct(F.col("spans.item_id")))
    n_near = F.size(F.array_distinct(F.col("near.item_id"))).cast("long")
    return found.select("doc_id", "n_words", "n_hit", F.size(names).cast("long").alias("n_items"), F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), contaminated().alias("contaminated"), "spans", n_near.alias("n_near"), "near")
