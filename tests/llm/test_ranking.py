"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from millstream.llm import ranking


def terms(text):
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = Counter()
    for item, text in set(items):
        scores = []
        for doc, c in counts:
            m = 75 + 25 * c.total() * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if score:
                scores.append((-score, doc is None, doc or 0, doc))
        out.update((item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:k], 1))
    return out


@pytest.mark.parametrize("slice_docs, bundle", [(4096, 512), (40, 5)])
def test_equals_scoring_all_documents(spark, monkeypatch, slice_docs, bundle):
    monkeypatch.setattr(ranking, "SLICE_DOCS", slice_docs)
    rng = random.Random(11)
    word = lambda: f"W{min(int(rng.paretovariate(0.5)), 900)}"
    docs = [(i, " ".join(word() for _ in range(rng.randrange(60)))) for i in range(500)]
    docs += [(900 + i, docs[3][1]) for i in range(40)]  # ties
    docs += [(700, None), (701, ""), (702, "--- !"), (703, "w1 " * 40_000), (704, "日本 w2 Ünï"), (None, docs[3][1]), (5, docs[5][1])]
    items = [(f"i{i}", " ".join(word() for _ in range(rng.randrange(1, 30)))) for i in range(20)]
    items += [("null", None), ("none", "never-seen"), ("jp", "日本"), ("i3", items[3][1]), ("same", docs[3][1]), (None, "w1 w1 w2")]
    rows = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, slice int, item_id string").repartition(4)
    asked = spark.createDataFrame(items, "item_id string, text string")
    found = ranking.rank_documents(rows, asked, 7, bundle)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == plain(docs, items, 7)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert ranking.rank_documents(docs.where(F.lit(False)), items).count() == 0
    assert ranking.rank_documents(docs, items.where(F.lit(False))).count() == 0


def test_benchmark_sources(spark, data_root):
    found = ranking.benchmark_sources(spark, f"{data_root}/sf0.001")
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet").select(c, "text").collect()] for t, c in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert Counter(map(tuple, found.collect())) == plain(docs, items, 20)
