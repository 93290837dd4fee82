"""Toxicity on made-up texts, and accuracy on documents whose labels were held out."""

import random
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from millstream.llm import toxicity
from millstream.llm.text import LETTERS, split_words, text_slices
from millstream.llm.toxicity import DISCOUNT, document_toxicity, learn_toxicity, score_toxicity, word_ratios


def test_small_and_odd_texts(spark):
    # Made up for the test: "grub" marks the toxic texts.
    calm = "the cat sat on the mat and then the dog came by with a ball"
    rows = [(i, f"{calm} word{i}" + (" you grub" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(docs, docs)
    texts = [calm, calm + " GRUB! " + calm, None, "", "...", calm * 50 + " grub you grub " + calm * 50]
    found = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()}
    assert found[1] > 0.5 and found[5] > 0.5
    assert max(found[0], found[2], found[3], found[4]) < 0.5
    nothing = learn_toxicity(docs, docs.where("toxic = 0"))
    assert all(r.score < 0.5 for r in score_toxicity(docs, nothing).collect())
    assert learn_toxicity(docs.where(F.lit(False)), docs).words.size == 0


def test_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").dropna()
    languages = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").join(languages, "doc_id")
    share = {(r.toxic, r.en): r.share for r in rows.groupBy("toxic", (F.col("lang") == "en").alias("en")).agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("share")).collect()}
    assert share[0, True] > 0.98 and share[0, False] > 0.98
    assert share[1, True] > 0.85  # the other languages have about a dozen examples of each toxic word here


def plain_probability(texts, both, before, word):
    """Kneser-Ney probability of `word` after `before` in a class, by loops over its texts; `both` holds the pairs of both classes."""
    pairs = Counter(p for t in texts for p in set(zip(["", *t], t, strict=False)))
    alone = Counter(w for t in texts for w in set(t))
    shared = Counter(w for _, w in both)
    freed = sum(min(DISCOUNT, n) for n in alone.values())
    p = (max(alone[word] - DISCOUNT, 0) + freed * shared[word] / len(both)) / sum(alone.values())
    after = {w: n for (b, w), n in pairs.items() if b == before}
    if after:
        p = (max(after.get(word, 0) - DISCOUNT, 0) + sum(min(DISCOUNT, n) for n in after.values()) * p) / sum(after.values())
    return p


def test_probabilities_equal_plain_loops(spark):
    rng = random.Random(5)
    texts = [[rng.choice("abcdefgh"[: 5 + i % 2 * 3]) for _ in range(12)] for i in range(120)]
    classes = [[t for i, t in enumerate(texts) if i % 2 == y] for y in (0, 1)]
    rows = [(i, " ".join(t), i % 2, "x") for i, t in enumerate(texts)]
    # A repeated wording counts once; null, empty and unlabelled texts say nothing.
    rows += [(200 + i, " ".join(texts[1]), 1, "x") for i in range(30)] + [(300, None, 1, "x"), (301, "", 0, "x"), (302, "zz zz", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, label string")
    model = learn_toxicity(docs, docs)
    both = {p for t in texts for p in zip(["", *t], t, strict=False)}
    vocabulary = sorted({w for _, w in both})
    for before in ["", *vocabulary]:
        p = [[plain_probability(c, both, before, w) for w in vocabulary] for c in classes]
        assert all(abs(sum(x) - 1) < 1e-9 for x in p)
        words = split_words(pa.array([f"{before} {w}" for w in vocabulary]), LETTERS)
        found = word_ratios(words, model)[words.bounds[1:] - 1]
        assert np.allclose(found, np.log(p[1]) - np.log(p[0]))


def test_a_task_sends_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "text_slices", partial(text_slices, size=50))  # a few texts each
    docs = spark.createDataFrame([(i, f"one two three word{'abcdefghij'[i % 10]} {'x' * (i + 1)}") for i in range(100)], "doc_id long, text string").coalesce(1)
    known = spark.sparkContext.broadcast((np.arange(100), np.arange(100) % 2))

    def sent():
        rows = toxicity.pairs_by_part(docs, known, "doc_id", "text").collect()
        counts = Counter()
        for r in rows:
            keys = zip(*(np.frombuffer(x, t).tolist() for x, t in ((r.before, np.uint64), (r.word, np.uint64), (r["class"], np.uint8))), strict=True)
            for key, n in zip(keys, np.frombuffer(r.n, np.uint32).tolist(), strict=True):
                counts[key] += n
        return counts, sum(len(r["class"]) for r in rows)

    counts, n = sent()
    assert n == len(counts)
    monkeypatch.setattr(toxicity, "HELD", 60)
    again, more = sent()
    assert again == counts and more > n
