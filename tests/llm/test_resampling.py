"""Importance resampling against a plain version that goes word by word."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from millstream.llm import resampling


def runs(text, longest):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain(docs, target, longest, buckets, least, percent):
    bucket = lambda run: zlib.crc32(run.encode()) % buckets
    count = lambda rows: Counter(bucket(r) for _, text in rows for r in runs(text, longest)[1])
    s, t = count(docs), count(target)
    all_s, all_t = s.total() + buckets, t.total() + buckets
    out = []
    for i, text in docs:
        words, found = runs(text, longest)
        weight = sum(math.floor(1000 * math.log((t[bucket(r)] + 1) * all_s / ((s[bucket(r)] + 1) * all_t))) for r in found)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(found), len(words), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r in out if r[2] >= least), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[5] = rank
    return Counter(map(tuple, out))


ODD = [None, "", " \n\t", "!?", "Ünï ß 日本 x1", "A a A a a", "x " * 30_000, "one" * 9_000]


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_plain_version(spark, longest):
    words = [f"w{i * i % 97}" for i in range(400)]
    docs = [(i, " ".join(words[i : i + i % 40])) for i in range(200)] + [(1000 + i, t) for i, t in enumerate(ODD)]
    docs += [(7, docs[7][1]), (None, "a lone text " * 9)]
    target = [(str(i), " ".join(words[i : i + 30])) for i in range(0, 90, 7)] + [("n", None)]
    rows = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, id string, rank int").repartition(5)
    found = resampling.resample(rows, spark.createDataFrame(target, "item_id string, text string"), 30, 5, longest, 500)
    assert Counter(map(tuple, found.collect())) == plain(docs, target, longest, 500, 5, 30)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = docs.where(F.lit(False))
    assert resampling.resample(none, docs).count() == 0
    assert [r.n_features for r in resampling.resample(docs, none).collect()] == [3]


def test_documents_drawn_like_the_benchmark(spark, data_root):
    found = resampling.benchmark_like_documents(spark, f"{data_root}/sf0.001")
    docs, target = ([tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet").select(c, "text").collect()] for t, c in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert Counter(map(tuple, found.collect())) == plain(docs, target, 1, 10_000, 20, 10)
