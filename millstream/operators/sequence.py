"""Ordered scans over the rows of each key, without putting a whole key in one task.

Many jobs here need "the row before", "the row after", "the last row so far that
was X" or a running total, over the rows of one machine (or symbol, or bus
partition) in a fixed total order.  The obvious plan, a window partitioned by
the key alone, sends every row of a key to one task; a hot machine that holds a
third of all rows would then serve a third of the data from a single core.

`ordered_scan` cuts each key's rows into buckets of a column that never
decreases along the order (for event-time order, the hour of the event time),
runs the window functions per (key, bucket), and then stitches the buckets
together through a small summary table with one row per (key, bucket): the
bucket's first and last row, its size, its last non-null fill values and its
partial sums.  A window over that summary table (a few hundred rows per key)
gives each bucket what came before or after it, and a join on (key, bucket)
hands that back to the rows.  The large side is shuffled once, by (key,
bucket), and the summary meets it there: it grows with the number of keys, so
it is never collected for a broadcast.

Keys are compared as one struct column, so a null key field is a value of its
own (two rows with a null machine id belong to the same key) in windows and in
the join alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millstream.session import cut_lineage

KEY = "_seq_key"
BUCKET = "_seq_bucket"


def hour_bucket(ts_col: str | Column, bucket_ms: int = 3_600_000) -> Column:
    """Bucket number of a timestamp: whole `bucket_ms` spans since the epoch."""
    c = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.floor(F.unix_millis(c) / F.lit(bucket_ms)).cast("long")


def number_bucket(num_col: str | Column, width: int) -> Column:
    """Bucket number of a non-decreasing number (offsets, ids, epoch ms)."""
    c = F.col(num_col) if isinstance(num_col, str) else num_col
    return F.floor(c / F.lit(width)).cast("long")


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    *,
    position: str | None = None,
    prev: dict[str, Sequence[str]] | None = None,
    next: dict[str, Sequence[str]] | None = None,
    fill_forward: dict[str, Column] | None = None,
    fill_forward_before: dict[str, Column] | None = None,
    fill_backward: dict[str, Column] | None = None,
    fill_backward_after: dict[str, Column] | None = None,
    running_sum: dict[str, Column] | None = None,
    running_max_before: dict[str, Column] | None = None,
    keep_partitioning: bool = False,
) -> DataFrame:
    """Add per-key ordered-scan columns to `df`.

    keys     -- columns naming a sequence (nulls are values of their own)
    order    -- columns giving a total order inside a key
    bucket   -- long Column that never decreases along `order` inside a key
    position -- name of a 1-based row number inside the key
    prev     -- {name: columns}: struct of those columns from the row before (null for the first row)
    next     -- {name: columns}: struct of those columns from the row after (null for the last row)
    fill_forward        -- {name: expr}: last non-null expr at or before the row
    fill_forward_before -- {name: expr}: last non-null expr strictly before the row
    fill_backward       -- {name: expr}: first non-null expr at or after the row
    fill_backward_after -- {name: expr}: first non-null expr strictly after the row
    running_sum         -- {name: expr}: sum of expr over this and all earlier rows, null until a non-null value
    running_max_before  -- {name: expr}: max of expr over the earlier rows, null for none
    keep_partitioning   -- keep the internal key and bucket columns, so that a further
                           scan of the result over the same keys and bucket reuses the
                           partitioning instead of shuffling the rows again
    """
    prev = prev or {}
    next = next or {}
    fill_forward = fill_forward or {}
    fill_forward_before = fill_forward_before or {}
    fill_backward = fill_backward or {}
    fill_backward_after = fill_backward_after or {}
    running_sum = running_sum or {}
    running_max_before = running_max_before or {}

    if KEY in df.columns and BUCKET in df.columns:
        base = df
    else:
        base = df.withColumn(KEY, F.struct(*_cols(keys))).withColumn(BUCKET, bucket)
    order_struct = F.struct(*_cols(order))

    # Expressions are materialised once as plain columns so the window and the
    # summary both read them.
    exprs: dict[str, Column] = {}
    for group in (fill_forward, fill_forward_before, fill_backward, fill_backward_after,
                  running_sum, running_max_before):
        for name, e in group.items():
            exprs[f"_v_{name}"] = e
    for name, e in exprs.items():
        base = base.withColumn(name, e)
    # The rows feed two branches below (per-bucket windows and the bucket
    # summary); materialise them once so chained scans keep a shallow plan.
    base = cut_lineage(base)

    w = Window.partitionBy(KEY, BUCKET).orderBy(*_cols(order))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    from_here = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    after = w.rowsBetween(1, Window.unboundedFollowing)

    # Per-bucket summary: computed with partial aggregation, one row per (key, bucket).
    aggs: list[Column] = []
    if position:
        aggs.append(F.count(F.lit(1)).alias("_s_n"))
    for name, cols in prev.items():
        aggs.append(F.max_by(F.struct(*_cols(cols)), order_struct).alias(f"_s_last_{name}"))
    for name, cols in next.items():
        aggs.append(F.min_by(F.struct(*_cols(cols)), order_struct).alias(f"_s_first_{name}"))
    for name in list(fill_forward) + list(fill_forward_before):
        v = F.col(f"_v_{name}")
        aggs.append(F.max_by(v, F.when(v.isNotNull(), order_struct)).alias(f"_s_ff_{name}"))
    for name in list(fill_backward) + list(fill_backward_after):
        v = F.col(f"_v_{name}")
        aggs.append(F.min_by(v, F.when(v.isNotNull(), order_struct)).alias(f"_s_bf_{name}"))
    for name in running_sum:
        aggs.append(F.sum(F.col(f"_v_{name}")).alias(f"_s_sum_{name}"))
    for name in running_max_before:
        aggs.append(F.max(F.col(f"_v_{name}")).alias(f"_s_max_{name}"))

    summary = base.groupBy(KEY, BUCKET).agg(*aggs)
    wk = Window.partitionBy(KEY).orderBy(BUCKET)
    wk_before = wk.rowsBetween(Window.unboundedPreceding, -1)
    wk_after = wk.rowsBetween(1, Window.unboundedFollowing)
    carry = [F.col(KEY), F.col(BUCKET)]
    if position:
        carry.append(F.coalesce(F.sum("_s_n").over(wk_before), F.lit(0)).alias("_c_off"))
    for name in prev:
        carry.append(F.lag(f"_s_last_{name}").over(wk).alias(f"_c_prev_{name}"))
    for name in next:
        carry.append(F.lead(f"_s_first_{name}").over(wk).alias(f"_c_next_{name}"))
    for name in list(fill_forward) + list(fill_forward_before):
        carry.append(F.last(f"_s_ff_{name}", ignorenulls=True).over(wk_before).alias(f"_c_ff_{name}"))
    for name in list(fill_backward) + list(fill_backward_after):
        carry.append(F.first(f"_s_bf_{name}", ignorenulls=True).over(wk_after).alias(f"_c_bf_{name}"))
    for name in running_sum:
        carry.append(F.sum(f"_s_sum_{name}").over(wk_before).alias(f"_c_sum_{name}"))
    for name in running_max_before:
        carry.append(F.max(f"_s_max_{name}").over(wk_before).alias(f"_c_max_{name}"))
    carry_df = summary.select(*carry)

    local = base
    if position:
        local = local.withColumn("_l_rn", F.row_number().over(w))
    for name, cols in prev.items():
        local = local.withColumn(f"_l_prev_{name}", F.lag(F.struct(*_cols(cols))).over(w))
    for name, cols in next.items():
        local = local.withColumn(f"_l_next_{name}", F.lead(F.struct(*_cols(cols))).over(w))
    for name in fill_forward:
        local = local.withColumn(f"_l_ff_{name}", F.last(f"_v_{name}", ignorenulls=True).over(upto))
    for name in fill_forward_before:
        local = local.withColumn(f"_l_ff_{name}", F.last(f"_v_{name}", ignorenulls=True).over(before))
    for name in fill_backward:
        local = local.withColumn(f"_l_bf_{name}", F.first(f"_v_{name}", ignorenulls=True).over(from_here))
    for name in fill_backward_after:
        local = local.withColumn(f"_l_bf_{name}", F.first(f"_v_{name}", ignorenulls=True).over(after))
    for name in running_sum:
        local = local.withColumn(f"_l_sum_{name}", F.sum(f"_v_{name}").over(upto))
    for name in running_max_before:
        local = local.withColumn(f"_l_max_{name}", F.max(f"_v_{name}").over(before))

    # The rows are already partitioned and sorted by (key, bucket).  Without the
    # hint, Spark may guess the summary's size from compressed files and
    # broadcast one that is many times larger.
    out = local.join(carry_df.hint("merge"), [KEY, BUCKET], "inner")
    if position:
        out = out.withColumn(position, F.col("_c_off") + F.col("_l_rn"))
    for name in prev:
        out = out.withColumn(name, F.coalesce(F.col(f"_l_prev_{name}"), F.col(f"_c_prev_{name}")))
    for name in next:
        out = out.withColumn(name, F.coalesce(F.col(f"_l_next_{name}"), F.col(f"_c_next_{name}")))
    for name in list(fill_forward) + list(fill_forward_before):
        out = out.withColumn(name, F.coalesce(F.col(f"_l_ff_{name}"), F.col(f"_c_ff_{name}")))
    for name in list(fill_backward) + list(fill_backward_after):
        out = out.withColumn(name, F.coalesce(F.col(f"_l_bf_{name}"), F.col(f"_c_bf_{name}")))
    for name in running_sum:
        a, b = F.col(f"_l_sum_{name}"), F.col(f"_c_sum_{name}")
        out = out.withColumn(
            name,
            F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
                F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
            ),
        )
    for name in running_max_before:
        out = out.withColumn(name, F.greatest(F.col(f"_l_max_{name}"), F.col(f"_c_max_{name}")))

    drop = [c for c in out.columns if c.startswith(("_l_", "_c_", "_v_"))]
    if not keep_partitioning:
        drop += [KEY, BUCKET]
    return out.drop(*drop)
