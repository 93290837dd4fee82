"""Signature tree over sets: finds the groups that a Jaccard similarity links, without looking at most pairs.

A leaf is one set, with a bitmap of its tokens.  Each node above combines the
bitmaps of its children with OR and keeps the range of their sizes.  Two nodes
are compared at once: the bits that both have, and the sizes, bound the overlap
of any set below the one with any set below the other.  Pairs of nodes that
can't reach the similarity go, and so do those whose sets are all in one group
already.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BITS = 4096
FAN = 8
STEP = 1 << 13  # pairs of nodes looked at together


class Level(NamedTuple):
    bitmaps: np.ndarray  # node -> BITS / 64 words
    least: np.ndarray  # smallest and largest size below
    most: np.ndarray
    excess: np.ndarray  # tokens of a set beyond its bits, at most
    starts: np.ndarray  # first leaf below each node


def build_tree(sets: list[np.ndarray]) -> list[Level]:
    """Levels from the leaves up to the root."""
    sizes = np.array([len(s) for s in sets])
    bitmaps = np.zeros((len(sets), BITS // 64), np.uint64)
    row = np.repeat(np.arange(len(sets)), sizes)
    bit = np.concatenate(sets) % np.uint64(BITS)
    np.bitwise_or.at(bitmaps, (row, (bit >> np.uint64(6)).astype(int)), np.uint64(1) << (bit & np.uint64(63)))
    levels = [Level(bitmaps, sizes, sizes, sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=int), np.arange(len(sets)))]
    while len(levels[-1].least) > 1:
        low = levels[-1]
        cut = np.arange(0, len(low.least), FAN)
        levels.append(Level(np.bitwise_or.reduceat(low.bitmaps, cut), np.minimum.reduceat(low.least, cut), np.maximum.reduceat(low.most, cut), np.maximum.reduceat(low.excess, cut), low.starts[cut]))
    return levels


def possible(level: Level, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether some set below a and some set below b could have the similarity."""
    shared = np.bitwise_count(level.bitmaps[a] & level.bitmaps[b]).sum(axis=1, dtype=int)
    overlap = np.minimum(shared + np.minimum(level.excess[a], level.excess[b]), np.minimum(level.most[a], level.most[b]))
    # overlap / (a + b - overlap) >= percent / 100, and the smaller set is at least that share of the larger.
    enough = (100 + percent) * overlap >= percent * (level.least[a] + level.least[b])
    return enough & (100 * level.most[a] >= percent * level.least[b]) & (100 * level.most[b] >= percent * level.least[a])


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Exact test on two sorted sets."""
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def link_groups(sets: list[np.ndarray], groups: np.ndarray, percent: int) -> np.ndarray:
    """Groups after joining those between which at least one pair of sets is similar; each takes its smallest name."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets = [sets[i] for i in order]
    names = groups[order].copy()
    levels = build_tree(sets)
    stack = [(len(levels) - 1, np.zeros(1, int), np.zeros(1, int))]
    while stack:
        k, a, b = stack.pop()
        if len(a) > STEP:
            stack.append((k, a[STEP:], b[STEP:]))
            a, b = a[:STEP], b[:STEP]
        level = levels[k]
        low, high = np.minimum.reduceat(names, level.starts), np.maximum.reduceat(names, level.starts)
        differ = (low[a] != high[a]) | (low[b] != high[b]) | (low[a] != low[b])
        a, b = a[differ], b[differ]
        keep = possible(level, a, b, percent)
        a, b = a[keep], b[keep]
        if k:
            below = len(levels[k - 1].least)
            a = np.repeat(a * FAN, FAN * FAN) + np.tile(np.repeat(np.arange(FAN), FAN), len(a))
            b = np.repeat(b * FAN, FAN * FAN) + np.tile(np.arange(FAN), len(b) * FAN)
            real = (a <= b) & (a < below) & (b < below)
            if real.any():
                stack.append((k - 1, a[real], b[real]))
            continue
        for x, y in zip(a, b, strict=True):
            if names[x] != names[y] and similar(sets[x], sets[y], percent):
                old, new = max(names[x], names[y]), min(names[x], names[y])
                names[names == old] = new
    result = np.empty_like(names)
    result[order] = names
    return result
