"""Pattern jobs against plain-Python sequential matchers, on the tables and on small built rows."""

from collections import Counter
from datetime import datetime, timedelta

import pytest
import sequential as Q
from compare import assert_same_rows
from pyspark.sql import types as T
from millstream.plans import ticks
from millstream.plans.telemetry import decoded

ROW = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("ip", T.StringType()), T.StructField("machine_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()), T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("run", T.StringType()), T.StructField("alarm", T.StringType()), T.StructField("cnt", T.IntegerType()),
])
T0 = datetime(2026, 3, 2)


def built_rows(spec, ip="10.0.0.1", mid="M-1", step=timedelta(minutes=1), start_id=1):
    """Rows from a compact spec: each item (run, alarm, cnt); equal times are allowed via step=0."""
    out = []
    for i, (run, alarm, cnt) in enumerate(spec):
        t = T0 + step * i
        out.append(dict(msg_id=start_id + i, ip=ip, machine_id=mid, event_time=t, arrival_ts=t, run=run, alarm=alarm, cnt=cnt))
    return out


A = ("STOP", "ALarM", 1)       # alarm row
AC = ("STaRT", "ALarM", 1)     # alarm row that is also a restart
B = ("****(reset)", "", 2)     # reset row
C = ("STaRT", "", 3)           # restart
X = ("STOP", "", 4)            # anything else
N = (None, None, None)         # nulls everywhere

# Made-up rows for the tests: chains of alarm+restart rows, resets, nulls, repeats.
SPECS = {
    "chain_of_shared_restarts": [A, B, AC, B, AC, B, AC, B, C, X],
    "long_alarm_run": [A, A, A, B, B, C, A, B, C],
    "no_restart": [A, B, B, X, A, B],
    "nulls": [A, N, B, C, A, B, N, C, A, B, C],
    "alarm_restart_alone": [AC, B, C, AC, AC, B, AC],
    "same_counts": [A, ("STOP", "ALarM", 3), ("X", "", 3), C, A, ("Y", "", 1), C, ("STOP", "ALarM", 4), ("Z", "", 4), AC],
}


def to_df(spark, rows):
    return spark.createDataFrame(rows, ROW)


def fmt(t):
    return t.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vshapes(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    tk = [r.asDict() for r in spark.read.parquet(f"{d}/price_ticks.parquet").collect()]

    def ts(ms):
        return datetime(1970, 1, 1) + timedelta(milliseconds=ms)

    matches = Q.vshapes(tk)
    got = [tuple(r) for r in ticks.vshape_job(spark, d).collect()]
    assert_same_rows(got, [(s, ts(a), ts(b), ts(c), t) for s, a, b, c, t in matches])
    per_day = Counter((s, ts(b).date()) for s, a, b, c, t in matches)
    daily = [tuple(r) for r in ticks.vshape_daily(spark, d).collect()]
    assert_same_rows(daily, [(s, day, n) for (s, day), n in per_day.items()])


def test_vshape_in_order_drops_behind_ticks(spark, data_root):
    d = f"{data_root}/odd"
    tk = sorted((r.asDict() for r in spark.read.parquet(f"{d}/price_ticks.parquet").collect()), key=lambda r: r["tick_id"])
    best, kept = {}, []
    for r in tk:
        if r["symbol"] in best and r["rowtime"] < best[r["symbol"]]:
            continue
        best[r["symbol"]] = max(best.get(r["symbol"], r["rowtime"]), r["rowtime"])
        kept.append(r)

    def ts(ms):
        return datetime(1970, 1, 1) + timedelta(milliseconds=ms)

    got = [tuple(r) for r in ticks.vshape_stream_in_order(spark, d).collect()]
    assert_same_rows(got, [(s, ts(a), ts(b), ts(c), t) for s, a, b, c, t in Q.vshapes(kept)])

