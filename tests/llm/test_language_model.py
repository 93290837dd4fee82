"""Scores are probabilities, counts are exact, and held-out text gets likelier than by word frequencies."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from millstream.llm import language_model
from millstream.llm.language_model import document_scores, learn, score_texts, seat


def test_tokens_of_frequent_words_are_dealt_out(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"a b a x{i} b") for i in range(50)], "doc_id long, text string").repartition(5)
    model = learn(docs)
    whole = sorted(score_texts(docs, model).collect())
    monkeypatch.setattr(language_model, "TASK_TOKENS", 20)
    assert [r.score for r in sorted(score_texts(docs, model).collect())] == pytest.approx([r.score for r in whole])


def test_counts_and_base_scores(spark):
    texts = ["a b a b c", "a b", "c c c a", None, "", "A  b\na"] * 3
    docs = spark.createDataFrame([(i % 7, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    model = learn(docs)
    # P(text + word) over all words and an unknown one: what remains after the text's own words.
    after = ["a b " + w for w in ("a", "b", "c", "unknown")] + ["a b", ""]
    found = {r.doc_id: r for r in score_texts(spark.createDataFrame(list(enumerate(after)), "doc_id long, text string"), model).collect()}
    assert found[5].n_tokens == 1 and found[3].n_tokens == 4 and found[3].n_known == 3
    words = [w for t in texts for w in [*re.findall("[^\x20\x09-\x0d]+", (t or "").lower()), None]]
    c, n = Counter(words), len(words)
    base = lambda text: sum(math.log10((c[w] + 0.5) / (n + 0.5 * (len(c) + 1))) for w in [*text.split(), None])
    assert all(found[i].base_score == pytest.approx(base(t)) for i, t in enumerate(after))
    assert score_texts(docs, model).count() == len(texts)
    single = ["", "a", "b", "c", "unknown"]
    ends = {r.doc_id: 10**r.score for r in score_texts(spark.createDataFrame(list(enumerate(single)), "doc_id long, text string"), model).collect()}
    assert all(0 < p < 1 for p in ends.values()) and sum(ends.values()) < 1
    nothing = learn(docs.where(F.lit(False)))
    assert [r.n_known for r in score_texts(docs.limit(1), nothing).collect()] == [0]


def text_scores(spark, model, texts):
    found = score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    return [10**r.score for r in sorted(found)]


def test_all_words_and_the_end_share_one(spark):
    model = learn(spark.createDataFrame([(i, t) for i, t in enumerate(["a b a b c", "a b", "c c c a", "", "b"] * 5)], "doc_id long, text string"))
    words = ["a", "b", "c", "unknown"]
    empty, *scores = text_scores(spark, model, ["", *words, *[f"{v} {w}" for v in words for w in words]])
    single, double = np.array(scores[:4]), np.array(scores[4:]).reshape(4, 4)
    # With first(v) * next(v, w) * end(w) = double and first(w) * end(w) = single, each word's
    # continuations share one exactly where first(v) = single(v) + sum of double / single(w) * first(w).
    first = np.linalg.solve(np.eye(4) - double / single, single)
    assert first.sum() + empty == pytest.approx(1)


def plain_sampler(texts, sweeps, burn_in):
    """Next-word probabilities by seating one customer after the other, with all tables kept."""
    rng, m = random.Random(1), language_model
    sentences = [["", *t.split(), ""] for t in texts]
    words = sorted({w for s in sentences for w in s[1:]})
    base = 1 / (len(words) + 1)
    rooms, parent = defaultdict(lambda: defaultdict(list)), defaultdict(list)
    everyone = [(u, w) for s in sentences for u, w in zip(s, s[1:])]

    def chance(room, w, discount, strength, above):
        customers, tables = sum(map(sum, room.values())), sum(map(len, room.values()))
        return (sum(room[w]) - discount * len(room[w]) + (strength + discount * tables) * above) / (strength + customers)

    def in_parent(w):
        return chance(parent, w, m.PARENT_DISCOUNT, m.PARENT_STRENGTH, base)

    def sit(room, w, discount, strength, above):
        tables = sum(map(len, room.values()))
        options = [n - discount for n in room[w]] + [(strength + discount * tables) * above]
        at = rng.choices(range(len(options)), options)[0]
        if at == len(room[w]):
            room[w].append(0)
        room[w][at] += 1
        return room[w][at] == 1

    def leave(room, w):
        at = rng.choices(range(len(room[w])), room[w])[0]
        room[w][at] -= 1
        return room[w][at] == 0 and room[w].pop(at) == 0

    total = Counter()
    for k in range(sweeps):
        for u, w in everyone:
            if k and leave(rooms[u], w):
                leave(parent, w)
            if sit(rooms[u], w, m.DISCOUNT, m.STRENGTH, in_parent(w)):
                sit(parent, w, m.PARENT_DISCOUNT, m.PARENT_STRENGTH, base)
        if k >= burn_in:
            total.update({(u, w): chance(rooms[u], w, m.DISCOUNT, m.STRENGTH, in_parent(w)) for u in ["", *words] for w in words})
    return {pair: p / (sweeps - burn_in) for pair, p in total.items()}


def test_equals_a_plain_sampler(spark, monkeypatch):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcdefgh", [9, 7, 5, 3, 2, 1, 1, 1], k=rng.randrange(9))) for _ in range(60)]
    monkeypatch.setattr(language_model, "SWEEPS", 24)
    monkeypatch.setattr(language_model, "AVERAGED", 20)
    model = learn(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    p = plain_sampler(texts, 400, 50)
    asked = ["", "a", "b a", "h g", "c c c", "f a e d"]
    exp = [math.prod(p[u, w] for u, w in zip(["", *t.split()], [*t.split(), ""])) for t in asked]
    assert np.log10(text_scores(spark, model, asked)) == pytest.approx(np.log10(exp), abs=0.05)


def test_seating_follows_the_restaurant():
    rng = np.random.default_rng(0)
    tables = seat(np.full(20_000, 3), np.full(20_000, 0.5), 0.5, rng)
    # Three customers: weights of the partitions into 1, 2 and 3 tables.
    weights = np.array([0.5 * 1.5, 3 * 0.5 * 0.5, 0.5**2])
    assert np.bincount(tables, minlength=4)[1:] / 20_000 == pytest.approx(weights / weights.sum(), abs=0.03)


def test_held_out_documents(spark, data_root):
    total = document_scores(spark, f"{data_root}/sf0.01").where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > total[1]
