"""Personal data in texts, and the words that give it away.

Addresses and numbers are protected entities that their form shows.  What
stands in one sentence with an entity can reveal it as well: if nearly every
occurrence of a word lies near one entity, whoever reads the word knows the
entity.  The corpus tells: with p = P(entity near | word), -log2(p) bits of
doubt remain.  Words that leave little doubt are generalised, and those that
leave hardly any are removed.  A sentence counts once for each different pair
of sentences around it, so that copies of one passage prove nothing, while a
signature under different letters does.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm.text import ALNUM, Words, mix, split_words, text_bytes, text_slices
from millstream.session import checkpoint_dir
from millstream.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LONGEST = 200  # words; a longer sentence, such as a table, is taken in pieces
SURROUNDINGS = 3
GENERALISE_BITS = 1.0
REMOVE_BITS = 0.25
BLOCK_TERMS = 1 << 22

# The part of an address from its @ on; what precedes is read backwards, so that long words cost nothing.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

SPANS = "array<struct<start:int,end:int,kind:string>>"
SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [2 * v - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def entities(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of e-mail and IP addresses, card and phone numbers, leftmost first within a kind."""
    found, last = [], 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            found.append((start, m.end(), "email"))
            last = m.end()
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in CARD.finditer(text):
        if 12 <= m.end() - m.start() <= 40:
            digits = re.sub("[ -]", "", m[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((*m.span(), "card"))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((*m.span(), "phone"))
    return found


class Sentences(NamedTuple):
    """The sentences of some texts, one after the other."""

    words: Words
    of: np.ndarray  # the sentence of each word
    bounds: np.ndarray  # sentence s has the words bounds[s] to bounds[s + 1]
    marks: np.ndarray  # a hash of each sentence and the ones beside it in its text


def split_sentences(texts: pa.Array) -> Sentences:
    """Sentences end at a full stop, question or exclamation mark before white space, and after LONGEST words."""
    words = split_words(texts, ALNUM)
    data, _ = text_bytes(texts)
    n = len(words.hashes)
    if not n:
        return Sentences(words, np.zeros(0, int), np.zeros(1, int), np.zeros(0, np.uint64))
    stops = np.flatnonzero(np.isin(data[:-1], list(b".!?")) & np.isin(data[1:], list(b" \t\n\r")))
    opens = np.zeros(n + 1, bool)
    opens[np.searchsorted(words.starts, stops)] = True
    opens[words.bounds] = True
    first = np.flatnonzero(opens[:n])
    inner = np.arange(n) - np.repeat(first, np.diff(np.append(first, n)))
    opens = inner % LONGEST == 0
    first = np.flatnonzero(opens)
    of = np.cumsum(opens) - 1
    place = (np.arange(n) - first[of]).astype(np.uint64)
    own = np.add.reduceat(mix(words.hashes + place), first)
    text = np.searchsorted(words.bounds, first, side="right")
    same = text[1:] == text[:-1]
    before, after = np.zeros(len(own), np.uint64), np.zeros(len(own), np.uint64)
    before[1:], after[:-1] = own[:-1] * same, own[1:] * same
    return Sentences(words, of, np.append(first, n), mix(mix(mix(before) + own) + after))


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each start to before its end, and which range each is from."""
    sizes = np.maximum(ends - starts, 0)
    which = np.repeat(np.arange(len(sizes)), sizes)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[which]


def _tally(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each different combination of the keys is first, and how often it occurs."""
    order = np.lexsort(keys)
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    starts = np.flatnonzero(new)
    return order[starts], np.diff(np.append(starts, len(order)))


def _span_lists(rows: list[list[tuple]]) -> pa.Array:
    return pa.array([[dict(start=a, end=b, kind=k) for a, b, k in row] for row in rows], pa.list_(SPAN_TYPE))


def near_words(docs: DataFrame, text_col: str) -> DataFrame:
    """(entity, term, mark, n): how often each word stands in each different sentence with each entity."""

    def scan(batches):
        for _, texts in text_slices(batches):
            found = [(i, *span, text[span[0] : span[1]].lower()) for i, text in enumerate(texts.to_pylist()) for span in entities(text)]
            if not found:
                continue
            doc, start, end = (np.array([f[k] for f in found]) for k in range(3))
            data, begins = text_bytes(texts)
            at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # the byte of each character
            base = np.searchsorted(at, begins[doc])
            s = split_sentences(texts)
            first, last = np.searchsorted(s.words.ends, at[base + start], side="right"), np.searchsorted(s.words.starts, at[base + end])
            low, high = s.bounds[s.of[first]], s.bounds[s.of[last - 1] + 1]
            which, word = (np.concatenate(x) for x in zip(_ranges(low, first), _ranges(last, high), strict=True))
            one, n = _tally(which, s.words.hashes[word])
            which, word = which[one], word[one]
            values = pa.array([f[-1] for f in found], pa.string()).take(pa.array(which))
            yield pa.RecordBatch.from_arrays([values, pa.array(s.words.hashes[word].view(np.int64)), pa.array(s.marks[s.of[first]][which].view(np.int64)), pa.array(n, pa.int64())], names=["entity", "term", "mark", "n"])

    rows = docs.select(text_col).mapInArrow(scan, "entity string, term long, mark long, n long")
    return rows.groupBy(F.xxhash64("entity").alias("entity"), "term", "mark").agg(F.max("n").alias("n"))


def count_terms(docs: DataFrame, terms: DataFrame, text_col: str, by_sentence: bool) -> DataFrame:
    """(term, total): how often each of the terms occurs in different sentences.

    Without `by_sentence`, each slice of texts is counted for itself and the
    largest count given: no more than the whole, and cheap for common words.
    """
    totals = terms.select("term", F.lit(0).cast("long").alias("mark"), F.lit(0).cast("long").alias("total")).where(F.lit(False))
    for block in term_blocks(terms.select("term", F.lit(False).alias("remove"))):

        def count(batches, block=block):
            for _, texts in text_slices(batches):
                s = split_sentences(texts)
                at, place = _places(s.words.hashes.view(np.int64), block.value[0])
                mark = s.marks[s.of[at]]
                # A sentence that the slice repeats counts once.
                _, once = np.unique(s.marks, return_index=True)
                kept = np.isin(s.of[at], once)
                one, n = _tally(place[kept], mark[kept]) if by_sentence else _tally(place[kept])
                marks = mark[kept][one].view(np.int64) if by_sentence else np.zeros(len(one), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(block.value[0][place[kept][one]]), pa.array(marks), pa.array(n, pa.int64())], names=["term", "mark", "total"])

        totals = totals.unionByName(docs.select(text_col).mapInArrow(count, "term long, mark long, total long"))
    return totals.groupBy("term", "mark").agg(F.max("total").alias("total")).groupBy("term").agg(F.sum("total").alias("total"))


def term_blocks(terms: DataFrame) -> list:
    """The rows (term, remove) as sorted arrays, each of about BLOCK_TERMS at most, shared with the executors."""
    spark, n = terms.sparkSession, terms.count()
    blocks = -(-n // BLOCK_TERMS)
    parts = [terms.where(F.pmod("term", F.lit(blocks)) == k).toPandas().sort_values("term") for k in range(blocks)]
    return [spark.sparkContext.broadcast((p["term"].to_numpy(np.int64), p["remove"].to_numpy(bool))) for p in parts]


def _places(hashes: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words are among the sorted terms, and where there."""
    place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    at = np.flatnonzero(terms[place] == hashes)
    return at, place[at]


def add_terms(spans: list[list[tuple]], texts: pa.Array, hidden: np.ndarray, remove: np.ndarray) -> None:
    """Add the texts' words that are among the sorted terms to their spans, unless a span covers them already."""
    words = split_words(texts, ALNUM)
    at, place = _places(words.hashes.view(np.int64), hidden)
    doc = np.searchsorted(words.bounds, at, side="right") - 1
    data, begins = text_bytes(texts)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # characters before each byte
    covered = np.zeros(chars[-1] + 1, int)
    for row, begin in zip(spans, chars[begins].tolist(), strict=False):
        for start, end, _ in row:
            covered[begin + start + 1 : begin + end + 1] = 1
    covered = np.cumsum(covered)
    first, last = chars[words.starts[at]], chars[words.ends[at]]
    free = covered[first] == covered[last]
    begin = chars[begins[doc]]
    for d, start, end, gone in zip(*(x[free].tolist() for x in (doc, first - begin, last - begin, remove[place])), strict=True):
        spans[d].append((start, end, "removed" if gone else "term"))


def revealing_terms(docs: DataFrame, text_col: str = "text", surroundings: int = SURROUNDINGS, generalise_bits: float = GENERALISE_BITS, remove_bits: float = REMOVE_BITS) -> DataFrame:
    """(term, remove): hashes of the words after which at most `generalise_bits` of doubt about some entity remain.

    Every document counts.  `remove` marks those that leave at most `remove_bits`.
    """
    pairs = near_words(docs, text_col).groupBy("entity", "term").agg(F.count("*").alias("met"), F.sum("n").alias("n"))
    near = pairs.where(F.col("met") >= surroundings).groupBy("term").agg(F.max("n").alias("n"))
    doubt = -F.log2(F.least(F.lit(1.0), F.col("n") / F.col("total")))
    # Most words are too common already in one slice; only the others are counted in all sentences.
    for by_sentence in (False, True):
        if checkpoint_dir(docs.sparkSession):
            near = near.checkpoint()
        near = near.select("term", "n").join(count_terms(docs, near, text_col, by_sentence), "term").where(doubt <= generalise_bits)
    return near.select("term", (doubt <= remove_bits).alias("remove"))


def find_private(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans, clean) per row: what is private in the whole text, and the text without it.

    Spans (start, end, kind) count characters.  Kinds: email, ip, card, phone;
    `term` and `removed` for words that reveal one of these.  In `clean`, a
    span's kind in brackets replaces it, and nothing a removed word; spans
    that overlap are replaced together, by the first one's kind.  Null and
    empty texts have no spans, and null stays null.  Repeated rows give
    repeated results; other columns are not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, spans {SPANS}, body string"

    found = docs.select(F.col(id_col).alias("id"), F.lit(None).cast(SPANS).alias("spans"), F.col(text_col).cast("string").alias("body"))
    for block in term_blocks(terms) or [None]:

        def mark(batches, block=block):
            for part, texts in text_slices(batches):
                # The first pass finds the entities; further ones add the terms of their block.
                spans = [entities(t) for t in texts.to_pylist()] if part.column(1).null_count else [[(s["start"], s["end"], s["kind"]) for s in row] for row in part.column(1).to_pylist()]
                if block:
                    add_terms(spans, texts, *block.value)
                yield pa.RecordBatch.from_arrays([part.column(0), _span_lists(spans), part.column(2)], names=["id", "spans", "body"])

        found = found.mapInArrow(mark, schema)
    return found.select(F.col("id").alias(id_col), ordered("spans").alias("spans"), cleaned("body", "spans").alias("clean"))


def ordered(spans: str):
    """By start, then in the order of the kinds."""
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    rank_last = lambda s: F.when(rank(s) == 0, len(KINDS) + 1).otherwise(rank(s))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank_last(s).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))


def cleaned(body: str, spans: str):
    """The text with each span replaced."""
    begin = F.struct(F.lit("").alias("text"), F.lit(0).alias("to"))

    def step(done, s):
        between = F.substring(F.col(body), done["to"] + 1, F.greatest(s["start"] - done["to"], F.lit(0)))
        name = F.when((s["start"] < done["to"]) | (s["kind"] == "removed"), "").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
        return F.struct(F.concat(done["text"], between, name).alias("text"), F.greatest(done["to"], s["end"]).alias("to"))

    rest = lambda done: F.concat(done["text"], F.substring(F.col(body), done["to"] + 1, F.length(body)))
    return F.when(F.size(spans) == 0, F.col(body)).otherwise(F.aggregate(ordered(spans), begin, step, rest))


def document_privacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is private in each document: counts by kind, every span, and a digest of the addresses and numbers."""
    docs = read_table(spark, data_dir, "documents")
    found = find_private(docs, revealing_terms(docs))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
