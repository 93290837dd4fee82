"""Findings and the forest on texts made up for the test; no value below is a real credential."""

import hashlib

from pyspark.sql import functions as F

from millstream.llm.secrets import candidates, document_secrets, frequent_words, labelled_by_form, score_findings, train_forest


def digest(i):
    return hashlib.sha1(str(i).encode()).hexdigest()


def test_candidates_keep_their_surroundings(spark):
    rows = [(1, f'the token = "{digest(1)}" and {digest(2)}', "a"), (2, None, "a"), (3, "", "a"), (4, "x" * 200_000 + " 1234567890123456789 averyveryverylongword", None)]
    found = candidates(spark.createDataFrame(rows, "doc_id long, text string, value string"), path_col="value").collect()
    assert [(r.id, r.nth, r.value, r.before, r.after) for r in found] == [
        (1, 0, digest(1), 'the token = "', '" and '),
        (1, 1, digest(2), '" and ', ""),
        (4, 0, "x" * 200_000, "", " "),
        (4, 1, "1234567890123456789", " ", " "),
        (4, 2, "averyveryverylongword", " ", ""),
    ]


def test_keys_outside_quotes_are_found(spark):
    # Made up for the test: keys as settings files and headers give them, beside checksums, words and paths.
    forms = ["AWS_SECRET_ACCESS_KEY={}", "api_key: {}", "Authorization: Bearer {}", 'production_database_password = "{}"', '{{"token": "{}"}}']
    others = ["commit {} of today", "see src/library/window{}/door there", "an incomprehensibilities word {}"]
    rows = [(i, f"line {i}\n" + (forms[i // 2 % 5] if i % 2 else others[i // 2 % 3]).format(digest(i))) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    words, found = frequent_words(docs), candidates(docs)
    forest = train_forest(labelled_by_form(found.where("id < 400")), words)
    scores = {(r.id, r.value): r.score for r in score_findings(found.where("id >= 400"), forest, words).collect()}
    assert all(scores[i, digest(i)] > 0.5 for i in range(401, 600, 2))
    assert all(score < 0.5 for (i, value), score in scores.items() if value != digest(i) or i % 2 == 0)


def test_given_tables_have_false_findings(spark, data_root):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect() if r.doc_id is not None}
    found = document_secrets(spark, f"{data_root}/sf0.01").collect()
    secrets = [r for r in found if r.is_secret]
    assert 0 < len(secrets) < len(found)
    assert all("token = " in docs[r.doc_id].lower() for r in secrets if r.doc_id in docs)


def test_rare_secrets_are_learned(spark):
    # Made up for the test: four keys among many long words.
    rows = [(i, f'token = "{digest(i)}"' if i < 4 else f"some incomprehensibilities{'abcdefgh'[i % 8]} here") for i in range(3000)]
    found = candidates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert train_forest(labelled_by_form(found), [], max_labelled=40) is not None


def test_forest_removes_false_findings(spark):
    rows = [(i, f'token = "{digest(i)}" here' if i % 2 else f"see the file lib/house{i}garden/window{i} there", i % 2) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, real int")
    words = frequent_words(docs)
    labelled = candidates(docs).withColumn("real", F.col("id") % 2)
    forest = train_forest(labelled.where("id < 200"), words)
    held_out = score_findings(labelled.where("id >= 200"), forest, words).collect()
    assert len(held_out) == 100 and all((r.score > 0.5) == bool(r.real) for r in held_out)
    assert train_forest(labelled.where("real = 1"), words) is None
    assert {r.score for r in score_findings(labelled, None, words).collect()} == {1.0}
