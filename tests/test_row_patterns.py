"""Patterns given as data, against a matcher that walks each key and tries every way to match."""

import random
from datetime import datetime, timedelta

import pytest
from compare import assert_same_rows

from millstream.operators.row_patterns import Pattern, Step, in_groups, match_rows

HOUR = 3_600_000
SHOWN = {"a": "v like '%a%'", "b": "v like '%b%'", "c": "v like '%c%'", "n": "v is null or v not like '%c%'"}


def holds(kind, v):
    return v is None or "c" not in v if kind == "n" else v is not None and kind in v


def complete(rows, steps, at, k, limit, first):
    """The ways to match steps k.. from row `at` on, best first: rows of each step and the last row."""
    kind, more, later = steps[k]
    for start in range(at, len(rows)) if later else [at]:
        n = 0
        while start + n < len(rows) and holds(kind, rows[start + n][1]) and (more or n < 1):
            n += 1
        for taken in range(n, 0, -1):
            end = start + taken - 1
            if k + 1 < len(steps):
                for counts, last in complete(rows, steps, end + 1, k + 1, limit, first):
                    yield (taken, *counts), last
            elif limit is None or rows[end][0] - rows[first][0] < timedelta(milliseconds=limit):
                yield (taken,), end


def plain(keys, steps, limit):
    for key, rows in keys.items():
        at = 0
        while at < len(rows):
            best = next(complete(rows, steps, at, 0, limit, at), None)
            if best:
                yield (key, rows[at][2], rows[best[1]][2], best[0])
                at = best[1]
            at += 1


@pytest.mark.parametrize("limits", [[None] * 4, [5 * HOUR] * 4, [HOUR, None, None, 5 * HOUR], [None, HOUR, 2 * HOUR, HOUR]])
def test_equals_trying_every_way(spark, limits):
    rng, keys, i = random.Random(limits[0]), {}, 0
    for key in ["k1", "k2", None, "k3"]:
        at, rows = datetime(2026, 3, 2), []
        for _ in range(90 if key != "k3" else 1):
            at, i = at + timedelta(minutes=rng.choice([0, 5, 40, 170])), i + 1
            rows.append((at, rng.choice([None, "a", "a", "b", "b", "c", "ab", "bc", "ac", ""]), i))
        keys[key] = rows
    table = spark.createDataFrame([(k, *r) for k, rows in keys.items() for r in rows], "k string, t timestamp, v string, i long")
    shapes = {
        "cycle": [("a", 1, 0), ("b", 1, 0), ("c", 0, 0)],
        "relapse": [("a", 1, 0), ("b", 1, 0), ("c", 1, 0), ("a", 0, 1)],
        "collection": [("a", 0, 0), ("n", 0, 0), ("c", 0, 1)],
        "two later": [("b", 0, 0), ("a", 1, 1), ("c", 1, 1)],
    }
    patterns = [Pattern(name, [Step(SHOWN[kind], bool(more), bool(later)) for kind, more, later in steps], limit) for (name, steps), limit in zip(shapes.items(), limits)]
    found = match_rows(table, patterns, ["k"], "t", ["i"], 6 * HOUR).collect()
    exp = [(name, *m) for (name, steps), limit in zip(shapes.items(), limits) for m in plain(keys, steps, limit)]
    assert_same_rows([(r.pattern, r.k, r["first"][1], r["last"][1], r.step_rows) for r in found], exp)
    assert len(exp) > 20


def test_rows_are_dealt_out_once_for_all_patterns(spark, capsys):
    rows = spark.sql("select 'k' as k, timestamp '2026-03-02' as t, id as i, 'a' as v from range(9)")

    def exchanges(patterns):
        found = match_rows(rows, patterns, ["k"], "t", ["i"])
        capsys.readouterr()
        found.explain()
        return capsys.readouterr().out.count("Exchange hashpartitioning")

    one = Pattern("a", [Step(SHOWN["a"]), Step(SHOWN["b"], later=True)])
    others = [Pattern("b", [Step(SHOWN["b"])], 5 * HOUR), Pattern("c", [Step(SHOWN["c"], more=True)]), Pattern("d", [Step(SHOWN["a"])], HOUR)]
    assert exchanges([one, *others]) == exchanges([one])


def test_many_small_groups_share_a_table(spark):
    """A group costs its rows, not a table of its own."""
    rows = spark.range(3000).selectExpr("id % 1000 as key", "id as i", "array(id) as place").coalesce(1)

    def work(name, group):
        yield *name, [place[0] for _, place in group]

    made = in_groups(rows, ["key"], ["i"], work, "key long, places array<long>")
    assert {r.key: r.places for r in made.collect()} == {k: [k, k + 1000, k + 2000] for k in range(1000)}
    assert "FlatMapGroupsInPandas" not in made._jdf.queryExecution().toString()
