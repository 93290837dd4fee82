"""Drawing documents that resemble a target collection, by importance resampling on hashed word runs.

Runs of words are counted in a fixed number of buckets over all documents and
over the target.  A bucket's gain is the log of how much likelier the target is
to fill it; a document's weight is the sum of its gains.  Weights with Gumbel
noise, drawn from the document's id, and ordered from the top are a sample
without replacement in proportion to the importance weights.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm.text import sums_by_text, text_slices
from millstream.sources.tables import read_table

BUCKETS = 10_000
LONGEST = 1  # words in a run
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def crc_buckets(values: pa.Array, buckets: int) -> np.ndarray:
    return np.fromiter((zlib.crc32(v) % buckets for v in values.cast(pa.binary()).to_pylist()), np.int32, len(values))


def run_buckets(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of each run of 1 to `longest` words in order of its text, where each text's begin and end, and words per text.

    Each distinct run is hashed once: a run is a pair of a shorter run and the
    word after it, both numbered by a dictionary.
    """
    split = pc.split_pattern_regex(pc.ascii_lower(texts), BETWEEN_WORDS)
    words, text = pc.list_flatten(split), pc.list_parent_indices(split).to_numpy()
    full = pc.greater(pc.binary_length(words), 0)
    coded, text = words.filter(full).dictionary_encode(), text[full.to_numpy(zero_copy_only=False)]
    vocabulary, word = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    runs, run = vocabulary, word
    found, owners = [crc_buckets(runs, buckets)[run] if len(run) else run], [text]
    for n in range(2, longest + 1):
        inside = text[n - 1 :] == text[: max(0, len(text) - n + 1)]
        # A run that leaves its text goes on as -1, so that places stay aligned.
        pair = np.where(inside & (run[: len(inside)] >= 0), run[: len(inside)] * len(vocabulary) + word[n - 1 :], -1)
        pairs = pa.array(pair[pair >= 0]).dictionary_encode()
        distinct = pairs.dictionary.to_numpy()
        runs = pc.binary_join_element_wise(runs.take(pa.array(distinct // len(vocabulary))), vocabulary.take(pa.array(distinct % len(vocabulary))), " ") if len(distinct) else runs.slice(0, 0)
        run = np.full(len(pair), -1)
        run[pair >= 0] = pairs.indices.to_numpy()
        found.append(crc_buckets(runs, buckets)[run[run >= 0]] if len(runs) else np.zeros(0, np.int32))
        owners.append(text[: len(run)][run >= 0])
    owner, n_words = np.concatenate(owners), np.bincount(text, minlength=len(texts))
    order = np.argsort(owner, kind="stable")
    return np.concatenate(found).astype(np.int64)[order], np.searchsorted(owner[order], np.arange(len(texts) + 1)), n_words


def bucket_counts(docs: DataFrame, text_col: str = "text", longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""

    def scan(batches):
        counts = np.zeros(buckets, np.int64)
        for _, texts in text_slices(batches):
            counts += np.bincount(run_buckets(texts, longest, buckets)[0], minlength=buckets)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for r in docs.select(text_col).mapInArrow(scan, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r.bucket] = r.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of the target's smoothed share of each bucket over that of the source, rounded down."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def gumbel_noise(name: Column, seed: int) -> Column:
    """-1000 ln(-ln u), with u from the first 32 bits of the hash of the seed and the row's name."""
    bits = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(name.cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    return -1000 * F.log(-F.log((bits + 0.5) / float(1 << 32)))


def global_rank(rows: DataFrame, *order: Column) -> DataFrame:
    """`rows` with `rank` from 1 in this order, without one task that sees all of them."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("place", 33)
    sizes = sorted(tuple(r) for r in sorted_rows.groupBy(part.alias("part")).count().collect())  # a row for each partition
    before = np.cumsum([0] + [n for _, n in sizes]).tolist()
    starts = rows.sparkSession.createDataFrame([(p, b) for (p, _), b in zip(sizes, before)], "part long, before long")
    ranked = sorted_rows.withColumn("part", part).join(F.broadcast(starts), "part")
    return ranked.withColumn("rank", F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1).drop("part", "before", "place")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    longest: int = LONGEST,
    buckets: int = BUCKETS,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, n_features, n_words, weight, score, rank) for every row of `docs`; rank is null for those not drawn.

    Drawn are `percent` per cent of the rows with at least `least_words` words,
    the highest scores first, ties to the smaller id.  Null and empty texts have
    no features, weight 0 and are never drawn (unless least_words is 0).  A
    missing id is hashed as the empty text and comes after all others in a tie;
    repeated rows are rows of their own.  An empty target gives all runs the
    gain of an unseen one.  Other columns are not read.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, text_col, longest, buckets))

    def weigh(batches):
        for part, texts in text_slices(batches):
            found, bounds, n_words = run_buckets(texts, longest, buckets)
            columns = [part.column(0), pa.array(np.diff(bounds)), pa.array(n_words), pa.array(sums_by_text(gains.take(found), bounds))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_features", "n_words", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    weighed = docs.select(id_col, text_col).mapInArrow(weigh, f"id {kind}, n_features long, n_words long, weight long")
    scored = weighed.withColumn("score", F.col("weight") + F.floor(gumbel_noise(F.col("id"), seed))).withColumn("able", F.col("n_words") >= least_words).checkpoint()
    drawn = percent * scored.where("able").count() // 100
    ranked = global_rank(scored, F.desc("able"), F.desc("score"), F.asc_nulls_last("id"))
    rank = F.when(F.col("able") & (F.col("rank") <= drawn), F.col("rank"))
    return ranked.select(F.col("id").alias(id_col), "n_features", "n_words", "weight", "score", rank.alias("rank"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts word by word."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
