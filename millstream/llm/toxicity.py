"""Toxicity by two Kneser-Ney models, one of toxic texts and one of ordinary texts.

Each model gives the probability of a word after the one before it.  Pairs and
words are counted by text.  From each pair's count a discount is taken, and what
that frees goes to the class's estimate of the word alone.  This one is
discounted in turn and backs off to a distribution that both classes share: how
many different words come before a word.  An expression that is rare in both
classes thus has nearly the same probability in both and says nothing.

The difference of the log-likelihoods is divided by the length, both of the
whole text and of its worst word alone, so that an insult doesn't fade in a long
text.  A logistic regression turns the two into a probability.  It is fitted on
texts that the models which measure them haven't seen.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm.text import LETTERS, Words, mix, pack, split_words, text_slices
from millstream.sources.tables import read_table

MAX_LABELLED = 200_000
DISCOUNT = 4  # what a few texts share by chance or by copying is no evidence
FOLDS = 4
PARTS = 128
HELD = 2_000_000  # counts that a task adds up before it sends them
ALONE, NEXT = 1, 2  # stand in place of a preceding word


class Ratios(NamedTuple):
    """Sorted hashes, and the log of the toxic over the ordinary probability for each."""

    keys: np.ndarray
    logs: np.ndarray

    def of(self, keys: np.ndarray, other: float = 0.0) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), other)
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, self.logs[place], other)


class Toxicity(NamedTuple):
    pairs: Ratios  # of a word after another, where the pair is frequent enough
    contexts: Ratios  # of backing off after a word; 0 for all others
    words: np.ndarray  # sorted hashes of the words that are frequent enough
    word_logs: np.ndarray
    rest: float  # the same for all other words
    weights: np.ndarray  # of the worst word, of the whole text, and the constant


NOTHING = Toxicity(Ratios(np.zeros(0, np.uint64), np.zeros(0)), Ratios(np.zeros(0, np.uint64), np.zeros(0)), np.zeros(0, np.uint64), np.zeros(0), 0.0, np.array([0.0, 0.0, -10.0]))


def labelled_ids(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ids and labels of one text of each wording: all labelled ones, or `most` of them in order of a hash."""
    rows = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("wording"))
    rows = texts.join(rows.groupBy("id").agg(F.max("label").alias("label")), "id")
    once = rows.groupBy("wording").agg(F.min(F.struct("id", "label")).alias("first")).groupBy("first.id").agg(F.max("first.label").alias("label"))
    found = once.orderBy(F.xxhash64("id"), "id").limit(most).toPandas().sort_values("id")
    return found["id"].to_numpy(np.int64), found["label"].to_numpy(int)


def _labels(ids: pa.Array, known: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The label of each id, -1 without one."""
    if not len(known[0]):
        return np.full(len(ids), -1)
    own = np.array([-1 if i is None else i for i in ids.to_pylist()], np.int64)
    place = np.minimum(np.searchsorted(known[0], own), len(known[0]) - 1)
    return np.where((known[0][place] == own) & np.array(ids.is_valid()), known[1][place], -1)


def _folds(ids: pa.Array) -> np.ndarray:
    return (mix(ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)) % np.uint64(FOLDS)).astype(int)


def preceding(words: Words) -> np.ndarray:
    """The hash of the word before each word, 0 for the first of a text."""
    before = np.zeros(len(words.hashes), np.uint64)
    before[1:] = words.hashes[:-1]
    starts = words.bounds[:-1]
    before[starts[starts < len(before)]] = 0
    return before


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(31) + word)


def totals(keys: list[np.ndarray], *values: np.ndarray) -> tuple[list[np.ndarray], ...]:
    """The different combinations of keys, sorted by the last key first, and the sums of the values for each."""
    order = np.lexsort(keys)
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    starts = np.flatnonzero(new)
    return [k[order][starts] for k in keys], [np.add.reduceat(v[order], starts, dtype=np.int64) for v in values]


def add_up(counts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Several (keys..., n) -> one, each combination of keys once."""
    *keys, n = (np.concatenate(x) for x in zip(*counts, strict=True))
    keys, (n,) = totals(keys, n)
    return (*keys, n)


def pairs_by_part(docs: DataFrame, known, id_col: str, text_col: str) -> DataFrame:
    """Packed (before, word, class, n) for each part of the words: in how many labelled texts of a task each pair stands.

    A task adds up the counts of its texts and sends each pair once, or again
    only after HELD others.
    """

    def by_part(g, before, word, n):
        part_of = (word % np.uint64(PARTS)).astype(int)
        for k in np.unique(part_of):
            here = part_of == k
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), *(pa.array([pack(x[here])]) for x in (before, word, g, n.astype(np.uint32)))], names=["part", "before", "word", "class", "n"])

    def count(batches):
        held = []
        for part, texts in text_slices(batches):
            label = _labels(part.column(0), known.value)
            group = (2 * _folds(part.column(0)) + label)[label >= 0]
            words = split_words(texts.filter(pa.array(label >= 0)), LETTERS)
            if not len(words.hashes):
                continue
            doc = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
            (doc, before, word), _ = totals([doc, preceding(words), words.hashes])
            (own, single), _ = totals([doc, word])
            fixed = lambda like, value: np.full(len(like), value, np.uint64)
            before, word = np.concatenate([before, fixed(single, ALONE), fixed(before, NEXT)]), np.concatenate([word, single, before])
            found, (n,) = totals([group[np.concatenate([doc, own, doc])].astype(np.uint8), before, word], np.ones(len(word), int))
            held.append((*found, n))
            if sum(len(x[-1]) for x in held) > HELD:
                held = [add_up(held)]
                if len(held[0][-1]) > HELD // 2:
                    yield from by_part(*held.pop())
        if held:
            yield from by_part(*add_up(held))

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(count, "part int, before binary, word binary, class binary, n binary")


def count_pairs(docs: DataFrame, known, id_col: str, text_col: str) -> DataFrame:
    """Packed (before, word, counts): in how many labelled texts each frequent pair stands, by fold and class.

    With ALONE before it, a word is counted by itself, and the number of
    different words before it in each model follows; with NEXT, the words after
    it are counted.  `sums` has what a part of the words adds up to in each model.
    Only labelled texts are counted, so their number bounds a group's size.
    """

    def merge(rows: pa.Table) -> pa.Table:
        before, word, g, n = (np.frombuffer(b"".join(rows.column(c).to_pylist()), t) for c, t in (("before", np.uint64), ("word", np.uint64), ("class", np.uint8), ("n", np.uint32)))
        (before, word), n = totals([before, word], *[n * (g == k) for k in range(2 * FOLDS)])
        n = np.column_stack(n)
        model = by_model(n)
        alone, pair = before == ALONE, (before != ALONE) & (before != NEXT)
        place = np.searchsorted(word[alone], word[pair])
        different = np.column_stack([np.bincount(place, model[pair, k].any(axis=1), alone.sum()) for k in range(FOLDS + 1)]).astype(np.int64)
        single = model[alone]
        sums = np.concatenate([different.sum(axis=0), single.sum(axis=0).ravel(), np.minimum(single, DISCOUNT).sum(axis=0).ravel()])
        counts = np.zeros((len(n), 3 * FOLDS + 1), np.int64)
        counts[:, : 2 * FOLDS] = n
        counts[alone, 2 * FOLDS :] = different
        kept = np.flatnonzero(model[:, FOLDS].max(axis=1) > DISCOUNT)
        packed = (before[kept], word[kept], counts[kept].astype(np.int32), sums)
        return pa.table([pa.array([pack(x)]) for x in packed], names=["before", "word", "counts", "sums"])

    return pairs_by_part(docs, known, id_col, text_col).groupBy("part").applyInArrow(merge, "before binary, word binary, counts binary, sums binary")


def by_model(n: np.ndarray) -> np.ndarray:
    """Counts by fold and class -> counts by model and class; model k leaves fold k out, the last one none."""
    n = n.reshape(len(n), FOLDS, 2)
    everything = n.sum(axis=1, keepdims=True, dtype=n.dtype)
    return np.concatenate([everything - n, everything], axis=1)


def class_models(counts: DataFrame) -> dict[int, Toxicity]:
    """Models by the fold that they leave out, and one of all texts under FOLDS; those without texts of both classes are missing."""
    rows = counts.toPandas()
    if not len(rows):
        return {}
    read = lambda column, kind: np.frombuffer(b"".join(rows.pop(column)), kind)
    before, word, size = read("before", np.uint64), read("word", np.uint64), FOLDS + 1
    n, sums = read("counts", np.int32).reshape(len(word), 2 * FOLDS + size), read("sums", np.int64).reshape(-1, 5 * size).sum(axis=0)
    different, (everything, taken) = sums[:size], sums[size:].reshape(2, size, 2)
    alone = np.flatnonzero(before == ALONE)
    alone = alone[np.argsort(word[alone])]
    after = np.flatnonzero(before == NEXT)
    after = after[np.argsort(word[after])]
    pair = np.flatnonzero((before != ALONE) & (before != NEXT))
    words, contexts = word[alone], word[after]
    n_single, n_after, n_pair = (by_model(n[x, : 2 * FOLDS]) for x in (alone, after, pair))
    of_word, of_context = np.searchsorted(words, word[pair]), np.searchsorted(contexts, before[pair])
    models = {}
    for k in range(size):
        if not everything[k].all():
            continue
        p = (np.maximum(n_single[:, k] - DISCOUNT, 0) + taken[k] * (n[alone, 2 * FOLDS + k] / different[k])[:, None]) / everything[k]
        above, total = np.maximum(n_pair[:, k] - DISCOUNT, 0), n_after[:, k]
        used = np.column_stack([np.bincount(of_context, above[:, c], len(contexts)) for c in (0, 1)])
        left = np.where(total > 0, 1 - used / np.maximum(total, 1), 1.0)
        known = (p > 0).all(axis=1)  # a word that only the fold left out has is not known
        both = above / np.maximum(total[of_context], 1) + left[of_context] * p[of_word]
        log = lambda x: np.log(x[:, 1]) - np.log(x[:, 0])
        seen = known[of_word] & (above > 0).any(axis=1)
        keys = pair_keys(before[pair], word[pair])[seen]
        order = np.argsort(keys)
        rest = float(log(taken[k : k + 1] / everything[k : k + 1])[0])
        models[k] = Toxicity(Ratios(keys[order], log(both[seen])[order]), Ratios(contexts, log(left)), words[known], log(p[known]), rest, NOTHING.weights)
    return models


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_labelled: int = MAX_LABELLED) -> Toxicity:
    """Both models and the curve, from texts with a label (1: toxic, 0: ordinary) in `labels`.

    At most `max_labelled` labelled texts are used, which bounds the model;
    with fewer, all are.  Texts of the same wording count once.  Without texts
    of both classes nothing is toxic.
    """
    known = docs.sparkSession.sparkContext.broadcast(labelled_ids(docs, labels, id_col, text_col, label_col, max_labelled))
    models = class_models(count_pairs(docs, known, id_col, text_col))
    if FOLDS not in models:
        return NOTHING
    return models[FOLDS]._replace(weights=fit_weights(docs, models, known, id_col, text_col))


def word_ratios(words: Words, model: Toxicity) -> np.ndarray:
    """Log of the toxic over the ordinary probability of each word after the one before it."""
    before = preceding(words)
    alone = Ratios(model.words, model.word_logs).of(words.hashes, model.rest) + model.contexts.of(before)
    pair = model.pairs.of(pair_keys(before, words.hashes), np.nan)
    return np.where(np.isnan(pair), alone, pair)


def log_ratios(texts: pa.Array, model: Toxicity) -> np.ndarray:
    """Text -> (log ratio of its most toxic word, mean log ratio of all its words, 1); no words count as zero."""
    words = split_words(texts, LETTERS)
    ratio = word_ratios(words, model)
    sizes = np.diff(words.bounds)
    result = np.zeros((len(sizes), 3))
    result[:, 2] = 1
    if len(ratio):
        starts = words.bounds[:-1][sizes > 0]
        result[sizes > 0, 0] = np.maximum.reduceat(ratio, starts)
        result[sizes > 0, 1] = np.add.reduceat(ratio, starts) / sizes[sizes > 0]
    return result


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def fit_weights(docs: DataFrame, models: dict[int, Toxicity], known, id_col: str, text_col: str) -> np.ndarray:
    """Logistic regression by Newton's method on the labelled texts, each measured by the model that leaves its fold out."""
    shared = docs.sparkSession.sparkContext.broadcast({k: m for k, m in models.items() if k < FOLDS})

    def measure(batches):
        for part, texts in text_slices(batches):
            label, fold = _labels(part.column(0), known.value), _folds(part.column(0))
            for k, model in shared.value.items():
                own = (label >= 0) & (fold == k)
                x = log_ratios(texts.filter(pa.array(own)), model)
                yield pa.RecordBatch.from_arrays([pa.array(x[:, 0]), pa.array(x[:, 1]), pa.array(label[own], pa.int32())], names=["worst", "mean", "label"])

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(measure, "worst double, mean double, label int").toPandas()
    shared.destroy()  # each executor has a copy of these models on its disk
    x, y = np.column_stack([rows["worst"], rows["mean"], np.ones(len(rows))]), rows["label"].to_numpy(float)
    weights, ridge = np.zeros(3), np.diag([0.1, 0.1, 1e-6])
    for _ in range(30):
        p = probability(x, weights)
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ weights)
    return weights


def score_toxicity(docs: DataFrame, model: Toxicity, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) per row: the probability that the whole text is toxic.

    Null and empty texts are scored as texts that hold no evidence.  Repeated
    rows give repeated results; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema[id_col].dataType.simpleString()

    def score(batches):
        for part, texts in text_slices(batches):
            p = probability(log_ratios(texts, shared.value), shared.value.weights)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(p)], names=["id", "score"])

    return docs.select(id_col, text_col).mapInArrow(score, f"id {id_type}, score double").withColumnRenamed("id", id_col)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; a fifth of the labels, told by a checksum of the id, is held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = learn_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
