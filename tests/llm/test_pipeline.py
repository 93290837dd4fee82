"""The whole pipeline on documents made up for the test."""

import os

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer's model")
def test_each_decision_takes_effect(spark, scratch):
    sentence = lambda k: " ".join(f"word{k}x{i} the and" for i in range(30))
    rows = [(1, sentence(1), "en"), (2, sentence(1) + " more", "en"), (3, sentence(3), None), (4, "12 34 !!", "en"), (5, None, "en"), (6, sentence(6), "en"), (7, sentence(7) + " a.b@example.com", "en"), (3, sentence(3), None)]
    docs = [(i, t, lang, "s", len(t or "")) for i, t, lang in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(0, sentence(6))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    table = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, table, scratch)
        assert result.columns == table.columns
        result.write.parquet(f"{scratch}/{name}")
        table = spark.read.parquet(f"{scratch}/{name}")
        kept.append(sorted(r.doc_id for r in table.collect()))
    assert kept == [[1, 2, 3, 3, 6, 7], [1, 3, 6, 7], [1, 3, 7], [1, 3, 7]]
    assert {r.doc_id: r.text for r in table.collect()}[7].endswith(" [EMAIL]")
    assert all(r.ids for r in corpus_pipeline.STAGES[-1][1](spark, table, scratch).collect())


def test_odd_rows_keep_their_columns(spark, scratch):
    text = lambda k: " ".join(f"word{k}x{i} the and" for i in range(30))
    rows = [(1, text(1), "en", 5, "a"), (1, text(2), "en", 6, "b"), (None, text(3), "en", 7, "c"), (None, text(4) + " x@example.com", None, 8, "d"), (2, text(3) + " more", "en", 9, "e")]
    schema = "doc_id long, text string, lang string, id int, row string"
    table = spark.createDataFrame(rows, schema)
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, table, scratch).write.parquet(f"{scratch}/{name}")
        table = spark.read.parquet(f"{scratch}/{name}")
    assert sorted((r.id, r.row, r.doc_id, r.lang) for r in table.collect()) == [(5, "a", 1, "en"), (6, "b", 1, "en"), (8, "d", None, "en"), (9, "e", 2, "en")]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, table.limit(0), scratch).collect() == [], name
