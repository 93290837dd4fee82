"""Personal data against plain regular expressions; revealing words in a small made-up corpus."""

import random
import re

from pyspark.sql import functions as F

from millstream.llm.privacy import entities, find_private, luhn, revealing_terms

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in text.split(".")), "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def test_entities_equal_plain_patterns():
    rng = random.Random(1)
    bits = ["@", ".", "a", "b-c", "1", "25", "+1", " ", "-", "(", ")", "4111111111111111", "x@y.z", "10.0.0.256", "1.2.3.4", "é", "\n", "000", "+1 (555) 555-0100"]
    for _ in range(20_000):
        text = "".join(rng.choice(bits) for _ in range(rng.randrange(14)))
        expected = [(*m.span(), kind) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if valid(kind, m[0])]
        assert entities(text) == expected, text


def test_long_runs_take_linear_time():
    assert entities("a" * 300_000 + "1" * 300_000 + "." * 300_000 + " @" * 99_999) == []


def test_words_beside_one_entity_are_hidden(spark):
    # Made up for the test: "falcon" always stands by one address, "desk" by many, "the" everywhere.
    rows = [(i, f"é word{i} falcon a.b@c.de desk{i} the", 0) for i in range(4)]
    rows += [(10 + i, f"the desk x{i}@c.de other{i}", 0) for i in range(5)] + [(20, "A falcon, the é é é é é", 0), (21, None, 0), (22, "", 0), (22, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    found = find_private(docs, revealing_terms(docs))
    got = {r.doc_id: r for r in found.collect()}
    assert found.count() == len(rows)
    assert got[0].clean == "é word0 [TERM] [EMAIL] desk0 the"
    assert got[20].clean == "A [TERM], the é é é é é" and [tuple(s) for s in got[20].spans] == [(2, 8, "term")]
    assert got[10].clean == "the desk [EMAIL] other0"
    assert got[21].clean is None and got[22].clean == "" and got[21].spans == []
    none = find_private(docs.where(F.lit(False)), revealing_terms(docs.where(F.lit(False))))
    assert none.count() == 0


def hidden(spark, texts, text):
    """The text without what the corpus `texts` reveals."""
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, text])], "doc_id long, text string")
    return find_private(docs, revealing_terms(docs)).where(F.col("doc_id") == len(texts)).first().clean


def test_decision_is_alike_at_every_size(spark):
    # Made up for the test: "falcon" always stands by one address, before one of ten words.
    for n in (20, 2000):
        texts = [f"text{i} falcon a.b@c.de {'abcdefghij'[i % 10]}{i % 10}" for i in range(n)]
        assert "falcon" not in hidden(spark, texts, "ask falcon")


def test_signatures_count_and_copies_do_not(spark):
    # Made up for the test: letters that end with the same name and address, and copies of one letter.
    assert "falcon" not in hidden(spark, [f"This is letter{i}. Yours falcon a.b@c.de" for i in range(9)], "ask falcon")
    assert "falcon" in hidden(spark, ["This is a letter. Yours falcon a.b@c.de"] * 9, "ask falcon")


def test_words_far_from_the_address_are_hidden(spark):
    # Made up for the test: the name is several words away from the address, also before a line break.
    texts = [f"Falcon runs the office{i}; please write to é a.b@c.de" for i in range(5)] + [f"Dear falcon,\nplease send all of number{i} to a.b@c.de" for i in range(5)]
    clean = hidden(spark, texts + [f"please write to desk{i}" for i in range(30)], "ask falcon to write")
    assert "falcon" not in clean and "write" in clean
