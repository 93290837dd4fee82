"""Row patterns given as data, matched without any task seeing a whole key.

A pattern is a list of steps, each with a condition.  From a given first row,
the match that counts depends only on the rows after it: each step starts as
early and takes as many rows as a complete match allows.  So rows are scanned
backwards, and every row learns the match that it would begin.

Keys are cut into blocks of time, the same for all patterns, so that rows are
dealt out once for all of them.  For patterns with a time limit, a block sees as
much of the next one as its matches can reach.  For the others, a first pass
turns each block into a map from what may follow it to what it offers the block
before; the small maps of a key are composed, and a second pass knows what
follows.  Which matches remain, as scanning resumes after each, is worked out
within blocks for every place where a match from an earlier block may end, and
then followed from block to block.
"""

from __future__ import annotations

import pickle
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice, product
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstream.functions.layouts import to_json_keep_nulls
from millstream.session import cut_lineage

DAY_MS = 86_400_000


class Step(NamedTuple):
    condition: str  # SQL over the row's columns; null fails
    more: bool = False  # takes one or more consecutive rows instead of one
    later: bool = False  # starts on the row after the previous step or any later one


class Pattern(NamedTuple):
    name: str
    steps: list[Step]
    within_ms: int | None = None  # the last row's time minus the first's stays below


def scan_back(flags: list, places: list, steps: list[Step], following: dict) -> tuple[list, dict]:
    """The match that begins at each row, and what the rows offer to those before them.

    A step's condition is its place in the flags of a row.  A match is
    (rows taken by each step, its last row's place).  `following`
    holds what comes after the rows: under ("at", k) the rest of a match whose
    step k begins right there, under ("from", k) one whose step k begins there
    or later.
    """
    offer, begins = dict(following), [None] * len(flags)
    for i in range(len(flags) - 1, -1, -1):
        at = {}
        for k, step in enumerate(steps):
            if not flags[i][step.condition]:
                continue
            rest = offer.get(("at", k)) if step.more else None
            if rest is None and k + 1 < len(steps):
                rest = offer.get(("from" if steps[k + 1].later else "at", k + 1))
            elif rest is None:
                rest = (0,) * len(steps), places[i]
            if rest is not None:
                at[k] = tuple(n + (j == k) for j, n in enumerate(rest[0])), rest[1]
        begins[i] = at.get(0)
        for k in range(len(steps)):
            offer["at", k] = at.get(k)
            offer["from", k] = at.get(k) or offer.get(("from", k))
    return begins, offer


def needed(steps: list[Step]) -> list[tuple[str, int]]:
    """What a block must know of the rows after it."""
    return [("from" if s.later else "at", k) for k, s in enumerate(steps) if k] + [("at", k) for k, s in enumerate(steps) if s.more and (s.later or not k)]


def in_groups(rows: DataFrame, keys: list[str], order: list[str], work: Callable[[tuple, list[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """What `work` makes of each group of rows; it gets the group's values of `keys`, then the rows' other columns, in order.

    Most groups are a few rows, for which a table of their own would take far
    longer than the work.  So sorted rows are read one after the other, and
    results of many groups leave together.
    """
    others = [c for c in rows.columns if c not in keys]
    names = [field.split()[0] for field in schema.split(", ")]

    def plain(column: pd.Series) -> list:
        return [tuple(v.tolist()) if isinstance(v, np.ndarray) else v for v in column.tolist()]

    def run(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = (row for t in tables for row in zip(zip(*(plain(t[c]) for c in keys)), zip(*(plain(t[c]) for c in others))))
        made = (new for name, group in groupby(read, itemgetter(0)) for new in work(name, [row for _, row in group]))
        while some := list(islice(made, 10_000)):
            yield pd.DataFrame(some, columns=names, dtype=object)

    return rows.repartition(*keys).sortWithinPartitions(*keys, *order).mapInPandas(run, schema)


def what_follows(rows: DataFrame, patterns: list[Pattern]) -> DataFrame:
    """(pattern, key, block, following): for each block, what the key's later blocks offer to each pattern without a time limit."""

    def summarise(name: tuple, group: list) -> Iterator[tuple]:
        places, flags = zip(*group, strict=True)
        for i, (_, steps, limit) in enumerate(patterns):
            if limit:
                continue
            slots, maps = needed(steps), {}
            for known in product([False, True], repeat=len(slots)):
                # A slot's own name stands for its unknown value.
                following = {slot: ((0,) * len(steps), slot) for slot, there in zip(slots, known, strict=True) if there}
                offer = scan_back(flags, places, steps, following)[1]
                maps[known] = {slot: offer.get(slot) for slot in slots}
            yield i, *name, pickle.dumps(maps)

    def compose(name: tuple, group: list) -> Iterator[tuple]:
        slots, following = needed(patterns[name[0]].steps), {}
        for block, maps in reversed(group):
            yield *name, block, pickle.dumps(following)
            offer = pickle.loads(maps)[tuple(following.get(slot) is not None for slot in slots)]
            filled = {}
            for slot, value in offer.items():
                if value is not None and value[1] in slots:
                    rest = following[value[1]]
                    value = tuple(a + b for a, b in zip(value[0], rest[0], strict=True)), rest[1]
                filled[slot] = value
            following = filled

    maps = in_groups(rows, ["key", "block"], ["place"], summarise, "pattern long, key string, block long, maps binary")
    return in_groups(maps, ["pattern", "key"], ["block"], compose, "pattern long, key string, block long, following binary")


def find_candidates(rows: DataFrame, patterns: list[Pattern], block_ms: int) -> DataFrame:
    """(pattern, key, block, first, last, last_block, step_rows) for every row that can begin a match.

    Where a match from an earlier block may end, the end's block has a row with
    this place as `first` and nothing after it.
    """
    reach = max(p.within_ms or 0 for p in patterns)
    block_of = lambda place: place[0] // 1000 // block_ms

    def within(places: list, flags: list, own: int, steps: list[Step], limit: int) -> Iterator[tuple]:
        """(row, match) for the first `own` rows; a stretch of rows as long as the limit sees the next such stretch."""
        start = 0
        while start < own:
            end, seen = (bisect_left(places, (places[start][0] + n * limit * 1000,)) for n in (1, 2))
            begins = scan_back(flags[start:seen], places[start:seen], steps, {})[0]
            for i, match in zip(range(start, min(end, own)), begins):
                if match and match[1][0] - places[i][0] >= limit * 1000:
                    # The match of choice takes too long; another may not.
                    last = bisect_left(places, (places[i][0] + limit * 1000,))
                    match = scan_back(flags[i:last], places[i:last], steps, {})[0][0]
                yield i, match
            start = end

    def find(name: tuple, group: list) -> Iterator[tuple]:
        known = {pattern: following for _, _, pattern, following in group if following is not None}
        group = [row for row in group if row[0] is not None]
        places, flags = [row[0] for row in group], [row[1] for row in group]
        own = bisect_left(places, ((name[1] + 1) * block_ms * 1000,))
        for pattern, (_, steps, limit) in enumerate(patterns):
            if limit:
                found = within(places, flags, own, steps, limit)
            else:
                found = enumerate(scan_back(flags[:own], places[:own], steps, pickle.loads(known[pattern]) if own else {})[0])
            ends = set()
            for i, match in found:
                if match:
                    yield pattern, *name, places[i], match[1], block_of(match[1]), match[0]
                    ends.add(match[1])
            for end in ends:
                if block_of(end) > name[1]:
                    yield pattern, name[0], block_of(end), end, None, None, None

    near = F.col("place")[0] - F.col("block") * block_ms * 1000 < reach * 1000
    blocks = F.when(near, F.array("block", F.col("block") - 1)).otherwise(F.array("block"))
    seen = rows.select("key", F.explode(blocks).alias("block"), "place", "flags", F.lit(None).cast("long").alias("pattern"), F.lit(None).cast("binary").alias("following"))
    if not all(p.within_ms for p in patterns):
        seen = seen.unionByName(what_follows(rows, patterns), allowMissingColumns=True)
    return in_groups(seen, ["key", "block"], ["place"], find, "pattern long, key string, block long, first array<long>, last array<long>, last_block long, step_rows array<long>")


def resume_after_matches(candidates: DataFrame) -> DataFrame:
    """The candidates that remain when scanning resumes after the last row of each match."""
    schema = "pattern long, key string, block long, entry array<long>, exit array<long>, exit_block long, first array<long>, last array<long>, step_rows array<long>"

    def follow(name: tuple, group: list) -> Iterator[tuple]:
        matches = [row for row in group if row[3] is not None]
        entries = {()} | {row[0] for row in group if row[3] is None}
        firsts = [m[0] for m in matches]
        for entry in entries:
            at, leaves = entry, (None, None)
            while leaves[0] is None and (i := bisect_right(firsts, at)) < len(matches):
                first, at, last_block, step_rows = matches[i]
                yield *name, entry, None, None, first, at, step_rows
                if last_block > name[-1]:
                    leaves = at, int(last_block)
            yield *name, entry, *leaves, None, None, None

    def walk(name: tuple, group: list) -> Iterator[tuple]:
        ways = {(block, entry): (place, after) for block, entry, place, after in group}
        blocks = sorted({b for b, _ in ways})
        here = blocks[0], ()
        while here:
            yield *name, *here
            place, block = ways[here]
            after = bisect_right(blocks, here[0])
            here = (int(block), place) if place is not None else (blocks[after], ()) if after < len(blocks) else None

    keys = ["pattern", "key"]
    followed = in_groups(candidates, [*keys, "block"], ["first"], follow, schema)
    passed = in_groups(followed.where("first is null").select(*keys, "block", "entry", "exit", "exit_block"), keys, [], walk, "pattern long, key string, block long, entry array<long>")
    return followed.where("first is not null").join(passed.hint("merge"), [*keys, "block", "entry"], "left_semi").select(*keys, "first", "last", "step_rows")


def match_rows(rows: DataFrame, patterns: list[Pattern], keys: list[str], time: str, order: list[str], block_ms: int = DAY_MS) -> DataFrame:
    """(pattern, keys, first, last, step_rows): every match of each pattern in the rows of a key.

    Rows go by `time`, then by `order`, whose columns must tell them apart;
    first and last are these values, as numbers (times in microseconds).
    Matches of one pattern don't overlap; the one with the earliest first row
    wins.  Null keys are values of their own; rows without a time take no part.
    """
    number = lambda c: F.unix_micros(c) if dict(rows.dtypes)[c].startswith("timestamp") else F.col(c).cast("long")
    holds = lambda condition: F.coalesce(F.expr(condition).cast("boolean"), F.lit(False))
    conditions = list(dict.fromkeys(step.condition for p in patterns for step in p.steps))
    numbered = [p._replace(steps=[step._replace(condition=conditions.index(step.condition)) for step in p.steps]) for p in patterns]
    # With what it sees of the next one, no block spans more than `block_ms` or twice the longest limit.
    reach = max(p.within_ms or 0 for p in patterns)
    width = max(reach, block_ms - reach)
    key, place = to_json_keep_nulls(F.struct(*keys)).alias("key"), F.array(number(time), *map(number, order)).alias("place")
    block, flags = F.floor(F.unix_millis(time) / width).alias("block"), F.array(*map(holds, conditions)).alias("flags")
    ready = cut_lineage(rows.where(F.col(time).isNotNull()).select(key, block, place, flags))
    found = resume_after_matches(find_candidates(ready, numbered, width))
    kind = ", ".join(f"{k} {t}" for k, t in rows.select(*keys).dtypes)
    name = F.array(*[F.lit(p.name) for p in patterns])[F.col("pattern")].alias("pattern")
    return found.withColumn("key", F.from_json("key", kind)).select(name, "key.*", "first", "last", "step_rows")
