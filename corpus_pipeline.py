"""From raw documents to tokens: language, near copies, benchmark text, personal data, pieces.

Each stage takes (spark, docs, data_dir) and returns the documents that it
keeps, with their columns; the last returns their tokens.  `run` writes every
stage's result to the shared checkpoint folder and reads it again for the next.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm import decontaminate, languages, pieces, privacy, similarity
from millstream.session import checkpoint_root
from millstream.sources.tables import read_table


def _packed(docs: DataFrame, *left_out: str) -> DataFrame:
    """(row, text): each document as one value beside its text, so that missing, repeated and odd columns can't mix rows up."""
    return docs.select(F.struct(*[docs[c].alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in left_out]).alias("row"), docs["text"])


def _unpacked(found: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The documents in `row` with their columns, some of them changed."""
    return found.select(*[changed.get(c, F.col(f"row.c{i}")).alias(c) for i, c in enumerate(columns)])


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which at least one language is found; a missing `lang` is filled in with the main one."""
    found = languages.identify_languages(_packed(docs), languages.language_model(docs), "row").where(F.size("languages") > 0)
    given = F.col(f"row.c{docs.columns.index('lang')}")
    return _unpacked(found, docs.columns, lang=F.coalesce(given, F.col("languages")[0]["lang"]))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near copies, once.

    Different texts that share an id, or have none, are documents of their own.
    """
    name = F.col(f"row.c{docs.columns.index('doc_id')}")
    key = F.struct(name.isNull().alias("unnamed"), name.alias("doc_id"), F.xxhash64("text").alias("mark"))
    rows = _packed(docs).select(key.alias("key"), "row", "text")
    classes = similarity.similar_documents(rows, id_col="key")
    return _unpacked(rows.drop("text").join(classes.where("key = component_id").select("key"), "key", "left_semi").dropDuplicates(["key"]), docs.columns)


def uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    found = decontaminate.find_items(_packed(docs), read_table(spark, data_dir, "benchmark"), id_col="row")
    return _unpacked(found.where(~decontaminate.contaminated()), docs.columns)


def sanitised(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data and the words that reveal it replaced."""
    found = privacy.find_private(_packed(docs, "text"), privacy.revealing_terms(docs), "row")
    return _unpacked(found, docs.columns, text=F.col("clean"), n_chars=F.length("clean").cast("long"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, ids) for every document; the model is piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    return pieces.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).select("doc_id", "ids")


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each),
    ("benchmark", uncontaminated),
    ("personal data", sanitised),
    ("pieces", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    docs, folder = read_table(spark, data_dir, "documents"), f"{checkpoint_root(spark)}/corpus-{uuid.uuid4()}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
