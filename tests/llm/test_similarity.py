"""Classes of similar documents against a comparison of all pairs, also when a cluster is dealt out to many tasks."""

import random
import re

import pytest
from pyspark.sql import functions as F

from millstream.llm import similarity


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(5, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()


def brute(rows):
    sets, label = [shingles(t) for _, t in rows], [i for i, _ in rows]
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and label[i] != label[j] and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return sorted((i, len(s), c) for (i, _), s, c in zip(rows, sets, label, strict=True))


def near_copies():
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(4))
    bases, rows = [[word() for _ in range(rng.choice([3, 6, 30, 120, 200]))] for _ in range(12)], []
    for i in range(260):
        words = list(bases[min(rng.randrange(20), 11)])
        for _ in range(rng.randrange(1 + len(words) // 20)):
            words[rng.randrange(len(words))] = word()
        rows.append((1000 - i, rng.choice([" ", "\n", "  "]).join(words)))
    return rows + [(1, None), (2, ""), (3, " \t"), (4, "A b"), (5, "a B"), (6, "b a"), (7, "a b c d e"), (8, "a b c d e a b c d e a b c d e"), (9, rows[0][1]), (10, "x " * 40_000)]


@pytest.mark.parametrize("task_shingles", [1 << 21, 700])
def test_classes_equal_all_pairs(spark, monkeypatch, task_shingles):
    monkeypatch.setattr(similarity, "TASK_SHINGLES", task_shingles)
    monkeypatch.setattr(similarity, "PIVOTS", 2)
    rows = near_copies()
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, node int")
    assert sorted(tuple(r) for r in similarity.similar_documents(docs).collect()) == brute(rows)


def test_repeated_and_missing_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, None)], "doc_id long, text string")
    assert sorted(tuple(r) for r in similarity.similar_documents(docs).collect()) == [(1, 1, 1), (1, 1, 1), (2, 0, 2)]
    assert similarity.similar_documents(docs.where(F.lit(False))).count() == 0
