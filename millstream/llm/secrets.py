"""Secrets in texts: patterns propose findings, a random forest removes the false ones.

Tokens, keys and passwords look like checksums, identifiers and long words.
The forest tells them apart by how a candidate is built and where it stands:
its length, how often its characters change their kind, how much of it a
dictionary covers, the path of the text, and the words beside it.  It learns
from findings that somebody labelled.  All work is done by column expressions
and the forest of Spark's own library.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.sources.tables import read_table

CANDIDATE = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+=*"
BESIDE = 40  # characters on either side
DICTIONARY = 2000
MAX_LABELLED = 50_000
# The end of what comes before a value that is assigned, and what may stand between its name and the value.
ASSIGNS = "[:=]>?\\s*((?i:bearer|basic|token)\\s+)?[\"'`]?$"
BETWEEN = "^[\"'`]?\\s*[:=]*" + ASSIGNS.replace("[:=]", "", 1)
TELLING = "(secret|token|passw|pwd|key|auth|credential)\\w*[\"'`]?\\s*[:=]*" + ASSIGNS + "|\\bbearer\\s+$"
FEATURES = ["length", "digits", "capitals", "changes", "variety", "covered", "in_path", "test_path", "quoted", "assigned", "named"]


def frequent_words(docs: DataFrame, text_col: str = "text", size: int = DICTIONARY) -> list[str]:
    """The words of three letters or more that occur in most texts."""
    words = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower(text_col), F.lit("(?<![a-z])[a-z]{3,12}+(?![a-z0-9])"), 0))).alias("word"))
    return [r.word for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size).collect()]


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """(id, nth, value, before, after, path) for each run of 16 or more characters of keys, long words and paths included.

    `nth` counts the runs of a text from 0.  `before` and `after` end at the
    next run, but a run that names the value belongs to what is before it.
    Null and empty texts have none.
    """
    path = F.col(path_col) if path_col else F.lit("")
    found = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(path.cast("string"), F.lit("")).alias("path"),
        F.regexp_extract_all(text_col, F.lit(CANDIDATE), 0).alias("values"),
        F.transform(F.split(text_col, CANDIDATE, -1), lambda x: F.struct(F.left(x, F.lit(BESIDE)).alias("first"), F.right(x, F.lit(BESIDE)).alias("last"))).alias("between"),
    )
    names = F.concat(F.array(F.lit("")), F.transform("values", lambda x: F.right(x, F.lit(BESIDE))))
    runs = F.arrays_zip(F.col("values").alias("value"), names.alias("name"), F.col("between.last").alias("before"), F.slice("between.first", 2, F.size("values") + 1).alias("after"))
    rows = found.where(F.size("values") > 0).select("id", "path", F.posexplode(runs).alias("nth", "run")).select("id", "path", "nth", "run.*").where(F.col("value").isNotNull())
    named = F.concat("name", "before")
    before = F.when(F.col("before").rlike(BETWEEN) & named.rlike(ASSIGNS), F.right(named, F.lit(BESIDE))).otherwise(F.col("before"))
    return rows.select("id", "nth", "value", before.alias("before"), "after", "path")


def with_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """The candidates with the figures that the forest looks at."""
    size = F.length("value")
    share = lambda pattern: F.regexp_count("value", F.lit(pattern)) / size
    runs = F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), 0)
    known = F.array_intersect(runs, F.array(*map(F.lit, dictionary)) if dictionary else F.array().cast("array<string>"))
    flag = lambda test: F.coalesce(test, F.lit(False)).cast("double")
    figures: dict[str, Column] = {
        "length": size.cast("double"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "changes": share("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])"),
        "variety": F.size(F.array_distinct(F.split("value", ""))) / size,
        "covered": F.aggregate(known, F.lit(0), lambda n, word: n + F.length(word)) / size,
        "in_path": flag(F.col("before").rlike(r"[/\\.]$") | F.col("value").rlike("/.*/")),
        "test_path": flag(F.lower("path").rlike("test|example|sample|fixture|lock|vendor")),
        "quoted": flag(F.col("before").rlike("[\"'`]$") & F.col("after").rlike("^[\"'`]")),
        "assigned": flag(F.col("before").rlike("[:=]\\s*[\"'`]?$")),
        "named": flag(F.lower("before").rlike("(secret|token|passw|pwd|key|auth|credential|bearer)")),
    }
    return found.withColumns(figures)


def train_forest(findings: DataFrame, dictionary: list[str], label_col: str = "real", max_labelled: int = MAX_LABELLED) -> RandomForestClassificationModel | None:
    """A forest from labelled candidates (1: a secret, 0: a false finding); none without findings of both kinds.

    At most `max_labelled` findings are used, half of them of each kind, taken
    in order of a hash: secrets are rare and would be missing among the others.
    """
    some = lambda label: findings.where(F.col(label_col) == label).orderBy(F.xxhash64("value", "before"), "id", "nth").limit(max_labelled // 2)
    rows = some(0).unionByName(some(1))
    rows = with_features(rows, dictionary).select(*FEATURES, F.col(label_col).cast("double").alias("label")).checkpoint()
    if rows.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=24, maxDepth=6, seed=1, featuresCol="figures", labelCol="label")
    return forest.fit(VectorAssembler(inputCols=FEATURES, outputCol="figures").transform(rows))


def score_findings(found: DataFrame, forest: RandomForestClassificationModel | None, dictionary: list[str]) -> DataFrame:
    """The candidates with `score`, the share of the forest that holds them for secrets; without a forest, 1."""
    if forest is None:
        return found.withColumn("score", F.lit(1.0))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="figures").transform(with_features(found, dictionary))
    return forest.transform(rows).select(*found.columns, vector_to_array("probability")[1].alias("score"))


def labelled_by_form(found: DataFrame) -> DataFrame:
    """First labels where nobody has looked at findings.

    Values with letters and digits that are given to a telling name are
    secrets, in quotes or not.  Other values outside quotes are not, and
    neither are plain words, numbers and paths.  The rest has no label.
    """
    quoted = F.col("before").rlike("[\"'`]$") & F.col("after").rlike("^[\"'`]")
    mixed = F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]")
    named = F.lower("before").rlike(TELLING)
    return found.withColumn("real", F.when(named & mixed, 1).when(~named & ~(quoted & mixed), 0))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate in the documents with its score; the value itself is given as a fingerprint only."""
    docs = read_table(spark, data_dir, "documents")
    dictionary = frequent_words(docs)
    found = candidates(docs, path_col="source").checkpoint()
    scored = score_findings(found, train_forest(labelled_by_form(found), dictionary), dictionary)
    return scored.select(F.col("id").alias("doc_id"), "nth", F.sha2("value", 256).alias("fingerprint"), F.length("value").alias("length"), "score", (F.col("score") >= 0.5).alias("is_secret"))
