"""Hierarchical Pitman-Yor language model of words, seated by Gibbs sampling.

Every context has a restaurant whose customers are the words that follow it.  A
customer sits at a table with its word or opens one, and each new table sends a
customer to the restaurant of all words, the parent that all contexts share.
A word's probability mixes its customers in the context, less a discount for
each table, with its probability in the parent.

A context is the word before, hashed to one of CONTEXTS restaurants, so that
what all tasks must know about contexts has a fixed size.  Words are dealt to
buckets: a bucket holds all restaurants' tables of its words.  Sweeps over the
buckets need nothing from each other but the number of tables in each
restaurant, which is added up between sweeps.  A sweep reseats all customers of
a word in a restaurant together, given the tables that all others took in the
sweep before.  Probabilities are averaged over the last sweeps.

Texts are scored where the tables are: each bucket gets the tokens of its
words, packed, and returns one sum for each text.  Buckets with very frequent
words are copied to several tasks, among which their tokens are dealt.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm.text import LARGE_SLICE, SPACED, split_words, text_slices
from millstream.sources.tables import read_table

CONTEXTS = 1 << 16
BUCKET_BYTES = 32 << 20
TASK_TOKENS = 8 << 20
SWEEPS, AVERAGED = 3, 2
DRAWS = 4
DISCOUNT, STRENGTH = 0.75, 1.0
PARENT_DISCOUNT, PARENT_STRENGTH = 0.6, 10.0
END = np.uint64(0x1CE4E5B9BF58476D)
PACKED = "bucket int, words binary, sizes binary, contexts binary, counts binary"


class Sweep(NamedTuple):
    """What all buckets must know of the seating after a sweep."""

    tables: np.ndarray  # context -> tables
    parent_customers: int
    parent_tables: int


class Totals(NamedTuple):
    customers: np.ndarray  # context -> customers
    tokens: int
    words: int


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, the context of each, and where texts begin and end."""
    words = split_words(texts, SPACED)
    hashes = np.insert(words.hashes, words.bounds[1:], END)
    bounds = words.bounds + np.arange(len(words.bounds))
    before = np.concatenate([np.zeros(1, np.uint64), hashes[:-1]])
    before[bounds[:-1]] = 0
    return hashes, (before & np.uint64(CONTEXTS - 1)).astype(np.uint16), bounds


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination begins in sorted columns."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _by_bucket(words: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of sorted tokens, how many tokens each has, and each word's bucket."""
    starts = _runs(words)
    return words[starts], np.diff(np.append(starts, len(words))), ((words[starts] >> np.uint64(40)) % np.uint64(buckets)).astype(np.int32)


def count_pairs(docs: DataFrame, text_col: str, buckets: int) -> DataFrame:
    """Packed counts of (word, context), a row for each bucket."""

    def count(batches):
        for _, texts in text_slices(batches, LARGE_SLICE):
            hashes, contexts, _ = tokens(texts)
            order = np.lexsort((contexts, hashes))
            hashes, contexts = hashes[order], contexts[order]
            starts = _runs(hashes, contexts)
            counts = np.diff(np.append(starts, len(hashes)))
            yield _pack(hashes[starts], contexts[starts], counts, buckets)

    def merge(table: pa.Table) -> pa.Table:
        words, contexts, counts = _unpack(table, np.int32)
        order = np.lexsort((contexts, words))
        words, contexts, counts = words[order], contexts[order], counts[order]
        starts = _runs(words, contexts)
        return pa.Table.from_batches([_pack(words[starts], contexts[starts], np.add.reduceat(counts, starts), buckets)])

    return docs.select(text_col).mapInArrow(count, PACKED).groupBy("bucket").applyInArrow(merge, PACKED)


def _pack(words, contexts, counts, buckets) -> pa.RecordBatch:
    distinct, sizes, bucket = _by_bucket(words, buckets)
    own = np.repeat(bucket, sizes)
    rows = np.unique(bucket)
    cut = lambda values, at, kind: pa.array([values[at == b].astype(kind).tobytes() for b in rows], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), cut(distinct, bucket, np.uint64), cut(sizes, bucket, np.int32), cut(contexts, own, np.uint16), cut(counts, own, np.int32)], names=["bucket", "words", "sizes", "contexts", "counts"])


def _unpack(table: pa.Table, kind) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, context, value) of every entry in packed rows."""
    read = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
    return np.repeat(read("words", np.uint64), read("sizes", np.int32)), read("contexts", np.uint16), read("counts", kind).astype(np.int64)


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that the customers of each word take in a restaurant; `opening` is the weight of a new table.

    Customers come one by one at first and then in groups of an eighth of
    those seated, so that the work grows with the log of their number.  One of
    DRAWS seatings is kept, in proportion to how far the seating's own
    probability falls short of its probability in the model.
    """
    tables = np.minimum(customers, 1)
    some = np.flatnonzero(customers > 1)
    some = some[np.argsort(-customers[some], kind="stable")]
    n, weight = np.tile(customers[some], (DRAWS, 1)), opening[some]
    t, log_weight = np.ones(n.shape), np.zeros(n.shape)
    seated, left = 1, len(some)
    while left:
        group = np.minimum(max(1, seated // 8), n[:, :left] - seated)
        total = weight[:left] + seated - discount * t[:, :left]
        log_weight[:, :left] += group * np.log(total)
        chance = np.clip((weight[:left]) / total, 0, 1)
        t[:, :left] += rng.binomial(group, chance) if seated >= 16 else rng.random(group.shape) < chance
        seated += max(1, seated // 8)
        left = int(np.searchsorted(-n[0], -seated, side="left"))
    if len(some):
        picked = np.argmax(log_weight + rng.gumbel(size=n.shape), axis=0)
        tables[some] = t[picked, np.arange(len(some))]
    return tables


class Seating(NamedTuple):
    """Tables of one bucket's words."""

    tables: np.ndarray  # of each word in each context
    own: np.ndarray  # of each word in the parent
    starts: np.ndarray  # where each word's contexts start
    place: np.ndarray  # the word of each entry


def sweep(seated: Seating, contexts: np.ndarray, counts: np.ndarray, totals: Totals, before: Sweep, rng: np.random.Generator) -> Seating:
    """Seat the customers of every word and context anew, given where all others sat after the sweep before."""
    tables, own, starts, place = seated
    base = 1 / (totals.words + 1)
    # The parent without the customers that these tables sent to it.
    others = np.add.reduceat(tables, starts)[place] - tables
    own_left = np.minimum(own[place], others)
    new_word = (PARENT_STRENGTH + PARENT_DISCOUNT * (before.parent_tables - own[place] + own_left)) * base
    parent = (others - PARENT_DISCOUNT * own_left + new_word) / (PARENT_STRENGTH + before.parent_customers - tables)
    tables = seat(counts, (STRENGTH + DISCOUNT * (before.tables[contexts] - tables)) * parent, DISCOUNT, rng)
    own = seat(np.add.reduceat(tables, starts), (PARENT_STRENGTH + PARENT_DISCOUNT * (before.parent_tables - own)) * base, PARENT_DISCOUNT, rng)
    return Seating(tables, own, starts, place)


def chain(bucket: int, words: np.ndarray, contexts: np.ndarray, counts: np.ndarray, totals: Totals, sweeps: list[Sweep]) -> list[Seating]:
    """A bucket's seating after each sweep, from the totals that each one began with.

    It starts with one table for each word and context.  Seeds and totals fix
    every sweep, so a task goes through its bucket's earlier sweeps again
    instead of reading tables that another task would have to store.
    """
    starts = _runs(words)
    met = np.diff(np.append(starts, len(words)))
    seated = Seating(np.ones(len(words), np.int64), np.ones(len(starts), np.int64), starts, np.repeat(np.arange(len(starts)), met))
    found = []
    for k, before in enumerate(sweeps):
        seated = sweep(seated, contexts, counts, totals, before, np.random.Generator(np.random.PCG64([bucket, k])))
        found.append(seated)
    return found


class Model(NamedTuple):
    counts: DataFrame
    buckets: int
    totals: Totals
    sweeps: list[Sweep]


def learn(docs: DataFrame, text_col: str = "text") -> Model:
    """Count all texts (null: empty) and seat their words."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 8
    counts = count_pairs(docs, text_col, buckets).checkpoint()
    zero = Sweep(np.zeros(CONTEXTS), 0, 0)

    def summed(pick, schema="context int, n long, m long") -> np.ndarray:
        """Sums over all buckets of figures by context; those of the parent stand at CONTEXTS."""

        def each(batches):
            for batch in batches:
                for i in range(batch.num_rows):
                    table = pa.Table.from_batches([batch.slice(i, 1)])
                    n, m, last = pick(batch.column(0)[i].as_py(), *_unpack(table, np.int32))
                    at = np.flatnonzero(n)
                    yield pa.RecordBatch.from_arrays([pa.array(np.append(at, CONTEXTS), pa.int32()), pa.array(np.append(n[at], last[0]).astype(np.int64)), pa.array(np.append(m[at], last[1]).astype(np.int64))], names=["context", "n", "m"])

        rows = counts.mapInArrow(each, schema).groupBy("context").agg(F.sum("n").alias("n"), F.sum("m").alias("m")).toPandas()
        result = np.zeros((2, CONTEXTS + 1), np.int64)
        result[:, rows["context"]] = rows[["n", "m"]].to_numpy().T
        return result

    def count(bucket, words, contexts, counts):
        by_context = lambda x: np.bincount(contexts, x, CONTEXTS)
        return by_context(counts), by_context(np.ones(len(counts))), (len(_runs(words)), len(words))

    customers, met = summed(count)
    totals = Totals(customers[:-1], int(customers[:-1].sum()), int(customers[-1]))
    sweeps = [zero._replace(tables=met[:-1], parent_customers=int(met[-1]), parent_tables=totals.words)]
    for _ in range(SWEEPS):

        def reseat(bucket, words, contexts, counts, done=tuple(sweeps)):
            tables, own, _, _ = chain(bucket, words, contexts, counts, totals, done)[-1]
            return np.bincount(contexts, tables, CONTEXTS), np.zeros(CONTEXTS), (tables.sum(), own.sum())

        tables, other = summed(reseat)
        sweeps.append(Sweep(tables[:-1], int(tables[-1]), int(other[-1])))
    return Model(counts, buckets, totals, sweeps)


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, base_score, score) per row; scores are log10 probabilities of the whole text with its end.

    base_score comes from the words' frequencies alone, with half an
    occurrence added to each.  All unknown words share the probability of one
    more word.  Null reads as the empty text, which has only an end.  Repeated
    rows give repeated results; other columns are not read.
    """
    spark, buckets, totals = docs.sparkSession, model.buckets, model.totals
    known = spark.sparkContext.broadcast((totals, model.sweeps))
    id_type = docs.schema[id_col].dataType.simpleString()
    names = ["bucket", "words", "sizes", "contexts", "counts", "task", "texts", "ids"]

    def weigh(batches):
        for batch in batches:
            n = [int(np.frombuffer(x.as_py(), np.int32).sum(dtype=np.int64)) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x // TASK_TOKENS + 1 for x in n], pa.int32())], names=["bucket", "tasks"])

    # Training texts tell how many tokens to expect in each bucket.
    weights = model.counts.select("bucket", "counts").mapInArrow(weigh, "bucket int, tasks int").checkpoint()
    tasks = np.ones(buckets, np.int64)
    for r in weights.where("tasks > 1").collect():
        tasks[r.bucket] = r.tasks
    copies = model.counts.join(weights, "bucket").select(*model.counts.columns, F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"))

    def deal(batches):
        for part, texts in text_slices(batches, LARGE_SLICE):
            hashes, contexts, bounds = tokens(texts)
            text = np.repeat(np.arange(len(texts)), np.diff(bounds))
            order = np.argsort(hashes, kind="stable")
            hashes, text = hashes[order], text[order]
            # A bucket learns only of the texts that have one of its words, and numbers them anew.
            _, sizes, bucket = _by_bucket(hashes, buckets)
            met, number = np.unique(np.repeat(bucket, sizes).astype(np.int64) * len(texts) + text, return_inverse=True)
            rows_of, cuts = np.unique(met // len(texts), return_index=True)
            first = np.zeros(buckets, np.int64)
            first[rows_of] = cuts
            packed = _pack(hashes, contexts[order], number - first[np.repeat(bucket, sizes)], buckets)
            ends = pa.array(np.append(cuts, len(met)), pa.int32())
            rows, ids = (pa.ListArray.from_arrays(ends, part.column(i).take(pa.array(met % len(texts)))) for i in (0, 1))
            chance = (part.column(0)[0].as_py() * 0x9E3779B97F4A7C15 % (1 << 64)) >> 33
            task = pa.array(chance % tasks[packed.column(0).to_numpy()], pa.int32())
            yield pa.RecordBatch.from_arrays([*packed.columns, task, rows, ids], names=names)

    def score(asked: pa.Table, model_rows: pa.Table) -> pa.Table:
        totals, sweeps = known.value
        words, contexts, counts = _unpack(model_rows, np.int32)
        found = []
        base = 1 / (totals.words + 1)
        bucket = model_rows["bucket"][0].as_py() if len(words) else 0
        seatings = chain(bucket, words, contexts, counts, totals, sweeps[:-1])[-AVERAGED:] if len(words) else []
        keys = words[seatings[0][2]] if len(words) else words
        often = np.add.reduceat(counts, seatings[0][2]) if len(words) else counts
        place = seatings[0][3] * CONTEXTS + contexts if len(words) else counts
        for i in range(asked.num_rows):
            row = asked.slice(i, 1)
            word, context, text = _unpack(row, np.int32)
            at = np.minimum(np.searchsorted(keys, word), max(0, len(keys) - 1))
            there = keys[at] == word if len(keys) else np.zeros(len(word), bool)
            c = np.where(there, often[at], 0) if len(keys) else np.zeros(len(word))
            pair = np.minimum(np.searchsorted(place, at * CONTEXTS + context), max(0, len(place) - 1))
            met = there & (place[pair] == at * CONTEXTS + context) if len(place) else there
            p = np.zeros(len(word))
            for (tables, own, starts, _), after in zip(seatings, sweeps[-AVERAGED:], strict=False):
                sent = np.add.reduceat(tables, starts)
                parent = (np.where(there, (sent - PARENT_DISCOUNT * own)[at], 0) + (PARENT_STRENGTH + PARENT_DISCOUNT * after.parent_tables) * base) / (PARENT_STRENGTH + after.parent_customers)
                local = np.where(met, (counts - DISCOUNT * tables)[pair], 0)
                p += (local + (STRENGTH + DISCOUNT * after.tables[context]) * parent) / (STRENGTH + totals.customers[context]) / AVERAGED
            if not seatings:
                for after in sweeps[-AVERAGED:]:
                    parent = (PARENT_STRENGTH + PARENT_DISCOUNT * after.parent_tables) * base / (PARENT_STRENGTH + after.parent_customers)
                    p += (STRENGTH + DISCOUNT * after.tables[context]) * parent / (STRENGTH + totals.customers[context]) / AVERAGED
            size = len(row["texts"][0])
            plain = np.log10((c + 0.5) / (totals.tokens + 0.5 * (totals.words + 1)))
            sums = [np.bincount(text, x, size) for x in (np.ones(len(text)), c > 0, plain, np.log10(p))]
            lists = [row[name].chunk(0).flatten() for name in ("texts", "ids")]
            found.append(pa.table([*lists, pa.array(sums[0].astype(np.int64)), pa.array(sums[1].astype(np.int64)), pa.array(sums[2]), pa.array(sums[3])], names=["row", "id", "n_tokens", "n_known", "base_score", "score"]))
        return pa.concat_tables(found) if found else pa.table({n: pa.array([], t) for n, t in empty})

    kinds = [pa.int64(), docs.select(id_col).limit(0).toArrow().schema[0].type, pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    empty = list(zip(["row", "id", "n_tokens", "n_known", "base_score", "score"], kinds, strict=True))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), text_col)
    asked = rows.mapInArrow(deal, f"{PACKED}, task int, texts array<long>, ids array<{id_type}>")
    parts = asked.groupBy("bucket", "task").cogroup(copies.groupBy("bucket", "task")).applyInArrow(score, f"row long, id {id_type}, n_tokens long, n_known long, base_score double, score double")
    sums = [F.sum(name).alias(name) for name in ("n_tokens", "n_known", "base_score", "score")]
    return parts.groupBy("row", "id").agg(*sums).drop("row").withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is, to a model of all documents but the fifth that a checksum of the id holds out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    model = learn(docs.where(~held_out))
    found = score_texts(docs, model)
    perplexity = F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity")
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.totals.tokens).cast("long").alias("train_tokens"), "base_score", "score", perplexity)
