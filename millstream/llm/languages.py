"""Languages of a text, as a mixture whose proportions expectation-maximisation estimates.

A language is a distribution over runs of four bytes, learned from labelled
texts into a table of fixed size.  The words of a text are drawn from a
mixture of languages: expectation-maximisation weighs, for each word, how
likely each language makes it, and sets the proportions to the mean weights.
A text starts with its single best language; a further one is admitted only if
it raises the likelihood by more than a penalty that grows with the log of the
number of words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm.text import LETTERS, SPACE, text_bytes, text_slices
from millstream.sources.tables import read_table

CELLS = 1 << 16
ROUNDS = 8
PENALTY = 2.0  # times log(words), for each language beyond the first
UNKNOWN = "und"


class Languages(NamedTuple):
    names: list[str]
    log_p: np.ndarray  # cell -> language -> log probability, float32


def gram_cells(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cell of the four bytes from each letter or word end on; where words start; where texts start and end among the cells.

    Letters are lower-cased, everything else separates words.
    """
    data, ends = text_bytes(pc.binary_join_element_wise(pc.utf8_lower(texts), "   ", ""))
    data = LETTERS[data]
    keep = data != SPACE
    keep[1:] |= data[:-1] != SPACE
    for back in (1, 2, 3):  # grams at the end of a text don't reach into the next
        keep[ends[1:] - back] = True
    bounds = np.concatenate([[0], np.cumsum(keep)])[ends]
    data = data[keep]
    gram = np.zeros(len(data), np.uint32)
    for k in range(4):
        gram[: len(data) - k] |= data[k:].astype(np.uint32) << np.uint32(8 * k)
    letter = data != SPACE
    starts = letter.copy()
    starts[1:] &= ~letter[:-1]
    starts[bounds[:-1]] = letter[bounds[:-1]]
    return (gram * np.uint32(0x9E3779B1)) >> np.uint32(16), np.flatnonzero(starts), bounds


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", smoothing: float = 0.1) -> Languages:
    """Gram frequencies of each language over all labelled rows.

    Rows with a null text or language teach nothing.  Each task sums its own
    rows, so that at most CELLS rows per language leave it; the result has
    CELLS figures per language, whatever the size of the corpus.
    """

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for part, texts in text_slices(batches):
            coded = part.column(0).dictionary_encode()
            languages = coded.indices.to_numpy()
            cells, _, bounds = gram_cells(texts)
            by_row = np.repeat(languages, np.diff(bounds))
            for k, name in enumerate(coded.dictionary.to_pylist()):
                found = np.bincount(cells[by_row == k], minlength=CELLS)
                totals[name] = totals.get(name, 0) + found
        for name, total in totals.items():
            cell = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(cell), pa.string()), pa.array(cell, pa.int32()), pa.array(total[cell], pa.int64())], names=["lang", "cell", "n"])

    labelled = docs.select(F.col(lang_col).cast("string"), F.col(text_col)).dropna()
    rows = labelled.mapInArrow(count, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(rows["lang"].unique())
    counts = np.full((CELLS, len(names)), smoothing)
    counts[rows["cell"].to_numpy(int), np.searchsorted(names, rows["lang"].to_numpy(str)) if names else []] += rows["n"].to_numpy(float)
    return Languages(names, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def _mix(weights, docs, starts, sizes, allowed):
    """Proportions of the allowed languages in each text, and the log-likelihood under them."""
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        part = weights * share[docs]
        share = np.add.reduceat(part / part.sum(axis=1, keepdims=True), starts) / sizes[:, None]
        share = np.maximum(share, 1e-6) * allowed
        share /= share.sum(axis=1, keepdims=True)
    return share, np.add.reduceat(np.log((weights * share[docs]).sum(axis=1)), starts)


def proportions(texts: pa.Array, model: Languages) -> np.ndarray:
    """Text -> language -> share of its words; all zero for a text without words."""
    result = np.zeros((len(texts), len(model.names)))
    cells, starts, bounds = gram_cells(texts)
    if not len(starts) or not model.names:
        return result
    # Neighbouring grams share three of four bytes, so each adds about a quarter of its log-likelihood.
    logs = np.stack([np.add.reduceat(model.log_p[:, k][cells], starts) for k in range(len(model.names))], axis=1) / 4
    weights = np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True), -30)).astype(float)
    first = np.searchsorted(starts, bounds)
    rows = np.flatnonzero(np.diff(first))
    sizes = np.diff(first)[rows]
    begins = first[rows]
    docs = np.repeat(np.arange(len(rows)), sizes)

    single = np.add.reduceat(np.log(weights), begins)
    allowed = single == single.max(axis=1, keepdims=True)
    allowed &= np.cumsum(allowed, axis=1) == 1  # ties: the first in order of name
    best, reached = allowed.astype(float), single.max(axis=1)
    order = np.argsort(-_mix(weights, docs, begins, sizes, np.ones_like(best))[0], axis=1, kind="stable")
    open_rows = np.arange(len(rows))
    for k in range(len(model.names)):
        # Admit the next language by its share among all; go on with the texts that gained by it.
        more = allowed[open_rows]
        more[np.arange(len(open_rows)), order[open_rows, k]] = True
        new = more.sum(axis=1) > allowed[open_rows].sum(axis=1)
        trial = open_rows[new]
        if len(trial):
            inside = np.isin(docs, trial)
            local = np.repeat(np.arange(len(trial)), sizes[trial])
            share, value = _mix(weights[inside], local, np.cumsum(sizes[trial]) - sizes[trial], sizes[trial], more[new].astype(float))
            gained = value - reached[trial] > PENALTY * np.log(sizes[trial] + 1)
            won = trial[gained]
            best[won], reached[won], allowed[won] = share[gained], value[gained], more[new][gained]
            open_rows = np.union1d(open_rows[~new], won)
    result[rows] = best
    return result


def identify_languages(docs: DataFrame, model: Languages, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, languages) per row: the languages found in the whole text with their shares, largest first.

    Texts that are null or hold no letter have none.  Equal shares go by name.
    Repeated rows give repeated results; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema[id_col].dataType.simpleString()

    def identify(batches):
        names = np.array(shared.value.names, object)
        for part, texts in text_slices(batches):
            share = proportions(texts, shared.value) * part.column(1).to_numpy(zero_copy_only=False)[:, None]
            order = np.argsort(-share, axis=1, kind="stable")
            doc, rank = np.nonzero(np.take_along_axis(share, order, axis=1))
            place = order[doc, rank]
            found = pa.StructArray.from_arrays([pa.array(names[place], pa.string()), pa.array(share[doc, place], pa.float64())], names=["lang", "share"])
            ends = np.searchsorted(doc, np.arange(len(texts) + 1))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)], names=["id", "languages"])

    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_col), lettered, F.col(text_col))
    return rows.mapInArrow(identify, f"id {id_type}, languages array<struct<lang:string,share:double>>").withColumnRenamed("id", id_col)


def language_model(docs: DataFrame) -> Languages:
    """Learned from documents outside the quarter that is held out by a checksum of the id."""
    return learn_languages(docs.where(held_out() == F.lit(False)))


def held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of each document and its share of the words; `und` where no letter tells."""
    docs = read_table(spark, data_dir, "documents")
    main = F.try_element_at("languages", F.lit(1))
    return identify_languages(docs, language_model(docs)).select(
        "doc_id",
        held_out().alias("held_out"),
        F.coalesce(main["lang"], F.lit(UNKNOWN)).alias("lang_pred"),
        F.coalesce(main["share"], F.lit(0.0)).alias("score"),
        "languages",
    )
