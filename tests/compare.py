"""Order-free comparison of Spark results with expected rows."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(got, expected):
    g, e = as_bag(got), as_bag(expected)
    missing = list((e - g).elements())[:5]
    extra = list((g - e).elements())[:5]
    assert g == e, f"missing {missing} extra {extra} (got {sum(g.values())}, expected {sum(e.values())})"
