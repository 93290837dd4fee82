"""What grows with the rows is never collected for a broadcast, however small Spark guesses it to be."""

import pytest
from pyspark.sql import functions as F

from millstream import session
from millstream.operators import sequence
from millstream.operators.asof import asof_window_counts


@pytest.fixture
def plan(monkeypatch, capsys):
    """The plan of a frame with all its steps."""
    for module in (session, sequence):
        monkeypatch.setattr(module, "cut_lineage", lambda df: df)

    def shown(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return shown


@pytest.fixture
def rows(spark):
    return spark.range(20).select((F.col("id") % 2).alias("k"), F.col("id").alias("i"), F.timestamp_millis(F.col("id") * 1_800_000).alias("t"))


def test_summary_of_an_ordered_scan(rows, plan):
    text = plan(sequence.ordered_scan(rows, ["k"], ["i"], sequence.hour_bucket("t"), position="n"))
    assert "SortMergeJoin" in text and "Broadcast" not in text


def test_ends_of_intervals(rows, plan):
    text = plan(asof_window_counts(rows, "i", rows, "k", F.col("i") - 5, F.col("i"), "i", "i", F.col("i")))
    assert "SortMergeJoin" in text and "Broadcast" not in text
