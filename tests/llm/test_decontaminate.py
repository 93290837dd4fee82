"""Benchmark overlap against a plain search for every window in every document."""

import random
import re

from pyspark.sql import functions as F

from millstream.llm.decontaminate import benchmark_overlap, find_items

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, window=13):
    doc, hit, names = words(text), set(), set()
    for name, body in items:
        item = words(body)
        n = min(window, len(item))
        runs = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(doc) - n + 1):
            if n and tuple(doc[i : i + n]) in runs:
                hit.update(range(i, i + n))
                names.add(name or "")
    return len(doc), len(hit), sorted(names)


def odd_rows():
    rng = random.Random(5)
    vocabulary = ["a", "b", "c", "é", "Été", "x1"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [("10", text(40)), ("9", text(13)), ("9", text(5)), ("7", "a b"), ("6", ""), ("5", None), ("4", "..."), (None, "b, C é a"), ("3", text(14))]
    docs = [(i, text(rng.randrange(80))) for i in range(60)]
    docs += [(60, None), (61, ""), (62, "!!"), (63, items[0][1]), (63, items[0][1]), (64, items[0][1].upper() + "\n" + items[1][1]), (None, items[3][1]), (65, "z " * 50_000 + items[0][1])]
    return docs, items


def test_every_window_is_found(spark):
    docs, items = odd_rows()
    table = spark.createDataFrame([(*d, 1, "q") for d in docs], "doc_id long, text string, n_words int, spans string")
    for size in (1 << 25, 60):  # one block of items, and several
        found = find_items(table, spark.createDataFrame(items, "item_id string, text string"), block_bytes=size)
        got = sorted(((r.doc_id or -1, r.n_words, r.n_hit, sorted({s.item_id for s in r.spans})) for r in found.collect()))
        assert got == sorted((i or -1, *brute(t, items)) for i, t in docs)


def test_terms_close_together_are_a_near_match(spark):
    docs = spark.createDataFrame([(1, "blue x x red x green"), (2, "red x x x x x x x green blue"), (3, "red green")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "red green blue")], "item_id string, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_items(docs, items, reach=5).collect()}
    assert found == {1: [("near", 0, 6)], 2: [], 3: []}


def test_reordered_passages_are_reported(spark, scratch):
    words = [f"word{i}" for i in range(20)]
    spread = " and ".join(words)
    texts = [" ".join(words), " ".join(words[::-1]), spread, " ".join(words[:8])]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("i", texts[0])], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r.doc_id: r for r in benchmark_overlap(spark, scratch).collect()}
    assert [(found[i].n_hit, found[i].n_items, found[i].contaminated, len(found[i].spans)) for i in range(4)] == [(20, 1, True, 1)] + [(0, 0, False, 0)] * 3
    assert [found[i].n_near for i in range(4)] == [1, 1, 1, 0]
    assert [tuple(s) for s in found[1].near] == [("i", "near", 0, 20)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id string, text string")
    assert [(r.n_words, r.n_hit) for r in find_items(docs, items).collect()] == [(2, 0)]
    assert find_items(docs.where(F.lit(False)), items).count() == 0
