"""Decoding, state rules and segments against plain-Python readings of the same rules."""

import json
from collections import defaultdict

import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F

from millstream.plans import telemetry as TJ
from millstream.sources import telemetry as T
from millstream.streaming import jobs as SJ


def py_state(r, prior):
    an = r["an"] or []
    am = r["am"] or []
    alarm_no = an[0] if an else ""
    msg = am[0] if am else ""
    alarm_no = alarm_no or ""
    msg = msg or ""
    if not alarm_no.startswith("SV") and ("O0123" in (r["mp"], r["sp"])):
        return 9
    if r["alarm"] == "ALarM":
        low = msg.lower()
        if "dao ju shou ming dao" in low or "qing que ren huan da" in low or "TOOLLIFE DAO QI" in msg:
            return 7
        if "NEW TOOL" in msg:
            return 8
        return 3
    if r["aut"] != "MEMory":
        return 5
    if r["run"] == "****(reset)":
        return 3 if prior == 3 else 2
    if r["run"] == "STOP":
        return 2
    return 1


def py_states(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[(r["ip"], r["machine_id"])].append(r)
    out = {}
    for rs in groups.values():
        rs.sort(key=lambda r: (r["event_time"], r["arrival_ts"], r["msg_id"]))
        prior = 0
        for r in rs:
            prior = py_state(r, prior)
            out[r["msg_id"]] = prior
    return out, groups


@pytest.fixture(scope="module")
def odd_rows(spark, data_root):
    d = f"{data_root}/odd"
    return [r.asDict() for r in TJ.decoded(spark, d).collect()]


def test_machine_states(spark, data_root, odd_rows):
    d = f"{data_root}/odd"
    exp, _ = py_states(odd_rows)
    got = {r["msg_id"]: r["state"] for r in TJ.machine_state_job(spark, d).collect()}
    assert got == exp


def test_segments(spark, data_root, odd_rows):
    d = f"{data_root}/odd"
    states, groups = py_states(odd_rows)
    exp = []
    for (ip, mid), rs in groups.items():
        segs = []
        for r in rs:
            s = states[r["msg_id"]]
            if not segs or segs[-1][0] != s:
                segs.append([s, r["event_time"], 0, r["msg_id"]])
            segs[-1][2] += 1
        for i, (s, t, n, m) in enumerate(segs):
            end = segs[i + 1][1] if i + 1 < len(segs) else None
            exp.append((ip, mid, s, t, end, n, m))
    assert_same_rows([tuple(r) for r in TJ.state_segments(spark, d).collect()], exp)


def test_decode_rejects_partition_the_bus(spark, data_root):
    d = f"{data_root}/odd"
    bus = spark.read.parquet(f"{d}/bus_messages.parquet")
    parsed = T.parse_messages(bus)
    valid = parsed.where(F.col("reason").isNull()).select("value").distinct().count()
    assert TJ.decoded(spark, d).count() == valid
    assert parsed.count() == bus.count()
    reasons = {r[0] for r in TJ.bus_rejects(spark, d).select("reason").distinct().collect()}
    assert reasons <= {"not_json", "no_ip", "bad_time"}


def test_replays_keep_first_arrival(spark, data_root):
    d = f"{data_root}/odd"
    bus = spark.read.parquet(f"{d}/bus_messages.parquet")
    first = (
        T.valid_messages(bus).groupBy("value").agg(F.min(F.struct("arrival_ts", "msg_id")).alias("f"))
        .select(F.col("f.msg_id").alias("msg_id"))
    )
    got = TJ.decoded(spark, d).select("msg_id")
    assert sorted(r[0] for r in got.collect()) == sorted(r[0] for r in first.collect())


def test_encode_then_decode_gives_the_row(spark, data_root):
    d = f"{data_root}/odd"
    dec = TJ.decoded(spark, d)
    enc = TJ.telemetry_encode(spark, d)
    again = T.parse_messages(
        enc.select("msg_id", F.lit(0).alias("bus_partition"), F.lit(0).cast("long").alias("bus_offset"),
                   F.current_timestamp().alias("arrival_ts"), F.col("json").alias("value"))
    )
    cols = [c for c in T.DECODED_COLUMNS if c not in ("bus_partition", "bus_offset", "arrival_ts")]
    assert again.where(F.col("reason").isNotNull()).count() == 0
    assert again.select(*cols).exceptAll(dec.select(*cols)).count() == 0
    assert dec.select(*cols).exceptAll(again.select(*cols)).count() == 0
    sample = json.loads(enc.first()["json"])
    assert set(sample) == {"ip", "id", "topic", "time", "aut", "run", "alarm", "mp", "sp", "cnt", "an", "am", "door",
                           "tml", "tul"}


def test_stream_decode_equals_batch(spark, data_root, scratch):
    d = f"{data_root}/odd"
    streamed = SJ.decode_stream_result(spark, d, work_dir=scratch)
    batch = TJ.decoded(spark, d)
    assert streamed.exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed).count() == 0


def test_state_tag_split(spark, data_root, odd_rows):
    d = f"{data_root}/odd"
    exp = []
    for r in odd_rows:
        kind = "alarm" if r["alarm"] == "ALarM" else "reset" if r["run"] == "****(reset)" else "other"
        exp += [(kind, r["ip"], r["msg_id"]), ("total", r["ip"], r["msg_id"])]
    assert_same_rows([tuple(r) for r in TJ.state_tag_split(spark, d).collect()], exp)


def test_history_merge_in_shuffled_batches(spark, data_root, scratch):
    d = f"{data_root}/odd"
    bus = spark.read.parquet(f"{d}/bus_messages.parquet")
    table = f"{scratch}/history"
    # Later arrivals first, then the rest, then one batch again: the table must not change.
    parts = [bus.where(F.pmod(F.col("msg_id"), F.lit(3)) == k) for k in (2, 0, 1)]
    for i, p in enumerate(parts + parts[:1]):
        SJ.merge_history_batch(p, table, i)
    got = SJ.read_history(spark, table)
    exp = TJ.telemetry_history_merge(spark, d)
    assert got.exceptAll(exp).count() == 0
    assert exp.exceptAll(got).count() == 0
