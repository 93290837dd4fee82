"""SentencePiece encoding and decoding through a table of distinct chunks.

In models whose pieces never continue past a white-space marker, a text can be
segmented chunk by chunk: a chunk is a run of spaces with the characters up to
the next space.  Natural text repeats its chunks, so each slice of documents
lists its distinct chunks, segments and decodes each of them once, and joins
the ids back by position.  Documents are handled where they are read; nothing
is shuffled.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm.text import SPACE, text_bytes, text_slices
from millstream.sources.tables import read_table

MARKER = "▁"


def load_model(model_file: str):
    """The model, if none of its pieces continues past a marker."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    if any(MARKER in model.id_to_piece(i).lstrip(MARKER) for i in range(len(model))):
        raise ValueError("this model has pieces that cross white-space markers; chunks can't be segmented alone")
    return model


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Chunks of all texts, each without its first space, and where each text's chunks begin and end.

    The model puts one space before every text it gets, so that a chunk can be
    encoded as if it were a text.  A text is cut at every space that follows
    another character.
    """
    data, offsets = text_bytes(pc.replace_substring(texts, MARKER, " "))
    begins = offsets[:-1][np.diff(offsets) > 0]
    cut = data == SPACE
    cut[1:] &= data[:-1] != SPACE
    cut[begins] = False
    before = np.concatenate([[0], np.cumsum(cut)])
    starts = np.sort(np.concatenate([begins, np.flatnonzero(cut) + 1]))
    ends = np.append(starts - before[starts], len(data) - before[-1]).astype(np.int32)
    chunks = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(data[~cut]))
    return chunks, np.cumsum(np.concatenate([[0], np.diff(before[offsets]) + (np.diff(offsets) > 0)]))


def segment(model, chunks: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Ids and decoded text of each chunk."""
    # A lone space (an empty chunk here) is a piece of its own within a text, but no text at all alone.
    space = [model.piece_to_id(MARKER)]
    found = [ids or space for ids in model.encode(chunks.to_pylist(), num_threads=1)]
    ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
    ids = np.fromiter(chain.from_iterable(found), np.int32, ends[-1])
    # Decoding drops one leading space, which stands between the chunks of a text.
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)), pa.array(model.decode(found, num_threads=1), pa.string())


def encode_slice(model, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Ids and decoded text of each text."""
    chunks, bounds = split_chunks(texts)
    if not len(chunks):
        return pa.array([[]] * len(texts), pa.list_(pa.int32())), texts
    coded = chunks.dictionary_encode()
    ids, decoded = segment(model, coded.dictionary)
    by_chunk = ids.take(coded.indices)
    ends = by_chunk.offsets.take(pa.array(bounds))
    by_text = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), decoded.take(coded.indices))
    return pa.ListArray.from_arrays(ends, by_chunk.flatten()), pc.binary_join(by_text, " ")


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids, decoded) per row: the library's ids of the whole text, and those ids decoded.

    A null or empty text has no ids and decodes to the empty text.  Repeated
    rows give repeated results; other columns are not read.  `model_file` must
    be readable on every executor.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def encode(batches):
        model = load_model(model_file)
        for part, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([part.column(0), *encode_slice(model, texts)], names=[id_col, "ids", "decoded"])

    return docs.select(id_col, text_col).mapInArrow(encode, f"`{id_col}` {id_type}, ids array<int>, decoded string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts, and digests of the ids and of the decoded text, of every document.

    The model is piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(read_table(spark, data_dir, "documents"), model_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
