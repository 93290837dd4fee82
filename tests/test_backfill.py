"""Logged readings added to the telemetry history, against a loop over the lines."""

import json
import re
from datetime import datetime, timedelta

from compare import assert_same_rows

from millstream.plans.backfill import backfill_history, telemetry_backfill_job
from millstream.plans.telemetry import decoded
from millstream.streaming.jobs import merge_history_batch, read_decoded


def event_time(time):
    if type(time) is int:
        return datetime(1970, 1, 1) + timedelta(milliseconds=time)
    if isinstance(time, str) and re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}", time):
        return datetime.fromisoformat(time)


def expected(spark, d):
    files = {f.file_id: f for f in spark.read.parquet(f"{d}/log_files.parquet").collect()}
    known = {(r.ip, r.machine_id, r.event_time) for r in decoded(spark, d).collect()}
    kept, rejected = {}, set()
    for r in sorted(spark.read.parquet(f"{d}/log_lines.parquet").collect()):
        file, start = files.get(r.file_id), (r.line or "").find('"topic"')
        try:
            text = "{" + r.line.removesuffix("\r")[start:]
            reading = json.loads(text)
            time = event_time(reading.get("time"))
        except (ValueError, AttributeError):
            time = None
        if file is None or start < 0 or time is None or not file.ip:
            rejected.add(r.line_uid)
        else:
            kept.setdefault((file.ip, file.machine_id, text), (r.line_uid, file.ip, file.machine_id, time, reading.get("run"), reading.get("cnt")))
    return [r for r in kept.values() if r[1:4] not in known], rejected


def test_gaps_are_filled_once(spark, data_root, scratch):
    d = f"{data_root}/odd"
    exp, rejected = expected(spark, d)
    assert exp and rejected
    columns = ["line_uid", "ip", "machine_id", "event_time", "run", "cnt"]
    assert_same_rows([tuple(r) for r in telemetry_backfill_job(spark, d).select(*columns).collect()], exp)
    bus, lines, files = (spark.read.parquet(f"{d}/{t}.parquet") for t in ("bus_messages", "log_lines", "log_files"))
    history, quarantine = f"{scratch}/history", f"{scratch}/rejected"
    merge_history_batch(bus, history, 0)
    before = read_decoded(spark, history).count()
    added = [backfill_history(lines, files, history, quarantine).count() for _ in range(2)]
    assert added == [len(exp), 0]
    assert read_decoded(spark, history).count() == before + len(exp)
    found = spark.read.parquet(quarantine)
    assert found.count() == len(rejected) and {r.line_uid for r in found.collect()} == rejected
    # The bus goes on after it as before.
    merge_history_batch(bus, history, 1)
    assert read_decoded(spark, history).count() == before + len(exp)
