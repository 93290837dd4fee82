"""Chunk-wise encoding equals encoding whole texts with the library."""

import os
import random

import pytest
import sentencepiece

from millstream.llm.pieces import encode_texts

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="needs a tokenizer's model")


def test_ids_and_decoded_text_equal_the_library(spark):
    rng = random.Random(3)
    pieces = [" ", "  ", "▁", "\n", "\t", "the", "The", "é", "中文", "🙂", "\x00", "a", "123", ".", "</s>", "<0x41>", "　", "ﬁ", "é", "<s>"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(30))) for _ in range(400)]
    texts += ["", None, " ", "   ", " a", "a ", "a  b", "▁▁a", "word " * 30_000, "same", "same"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    got = {r.doc_id: (list(r.ids), r.decoded) for r in encode_texts(docs, MODEL).collect()}
    for i, text in enumerate(texts):
        ids = model.encode(text or "")
        assert got[i] == (ids, model.decode(ids)), repr(text)[:80]
