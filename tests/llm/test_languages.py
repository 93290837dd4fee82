"""Language shares on small made-up texts, and accuracy on documents that weren't learned from."""

from pyspark.sql import functions as F

from millstream.llm.languages import document_languages, identify_languages, learn_languages

EN = "the house and the garden with that other thing over there"
DE = "das haus und der garten mit jenem anderen ding dort drüben"


def test_mixed_and_odd_texts(spark):
    docs = spark.createDataFrame([(1, EN, "en", 0), (2, DE, "de", 0), (3, EN, None, 0), (4, None, "xx", 0)], "doc_id long, text string, lang string, languages int")
    model = learn_languages(docs)
    assert model.names == ["de", "en"]
    texts = [EN.upper(), (EN + " " + DE + ". ") * 5, None, "", "12 + 3 … !", "a", DE, DE]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: {x.lang: x.share for x in r.languages} for r in identify_languages(rows, model).collect()}
    assert got[0] == {"en": 1.0} and got[6] == got[7] == {"de": 1.0}
    assert set(got[1]) == {"de", "en"} and all(0.4 < v < 0.6 for v in got[1].values())
    assert got[2] == got[3] == got[4] == {} and len(got[5]) == 1
    empty = learn_languages(docs.where(F.lit(False)))
    assert {len(r.languages) for r in identify_languages(rows, empty).collect()} == {0}


def test_held_out_accuracy(spark, data_root):
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang").dropna()
    found = document_languages(spark, f"{data_root}/sf0.01").where("held_out").join(truth, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
