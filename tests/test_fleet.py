"""Fleet reports against loops over each machine's rows."""

from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from compare import assert_same_rows

from millstream.plans import fleet
from millstream.plans.areas import area_current, area_history
from millstream.plans.telemetry import decoded, state_segments
from millstream.streaming.io import subfolders

EPOCH = datetime(1970, 1, 1)
MS = timedelta(milliseconds=1)


def test_master_table(spark, data_root, scratch):
    d = f"{data_root}/odd"
    read = lambda name: spark.read.parquet(f"{d}/{name}.parquet").collect()
    heard = [("bus", r.ip, r.machine_id, (r.event_time - EPOCH) // MS) for r in decoded(spark, d).collect()]
    heard += [("good", r.ip, None, r.log_time) for r in read("product_reports")] + [("log", r.ip, r.machine_id, None) for r in read("log_files")]
    heard += [("scan", r.ip, None, r.scan_time) for r in read("operator_scans")] + [("scrap", r.ip, None, r.scrap_time) for r in read("scrap_reports")]
    heard += [("version", r.ip, None, None) for r in read("machine_versions")]
    area = {r.ip: r.area for r in area_current(spark, d).collect()}
    exp = []
    for ip in {h[1] for h in heard if h[1]}:
        own = [h for h in heard if h[1] == ip]
        times = [h[3] for h in own if h[3] is not None]
        ids = {(h[2] or "").strip(" ").lower() for h in own} - {""}
        exp.append((ip, sorted({h[0] for h in own}), sorted(ids), area.get(ip), min(times, default=None), max(times, default=None)))
    for _ in range(2):
        assert_same_rows([tuple(r) for r in fleet.machine_master_job(spark, d, scratch).collect()], exp)
    assert subfolders(spark, scratch) == ["batch=0"]  # the second run wrote nothing
    records = fleet.machine_records(spark, d)
    first = exp[0]
    changed = spark.createDataFrame([(first[0], ["bus"], [], "new", None, None)], records.schema)
    assert_same_rows([tuple(r) for r in fleet.update_master(changed, scratch).collect()], [(first[0], ["bus"], [], "new", None, None), *exp[1:]])


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_alarm_peaks(spark, data_root, size):
    d = f"{data_root}/{size}"
    history = defaultdict(list)
    for h in area_history(spark, d).collect():
        history[h.ip].append(h)
    pieces = defaultdict(list)  # (area, day) -> (start, end, machine)
    for s in state_segments(spark, d).collect():
        if s.state not in (3, 7, 8) or s.seg_end is None:
            continue
        for h in history[s.ip]:
            start, end = max(s.seg_start, h.valid_from), min(s.seg_end, h.valid_to or s.seg_end)
            while start < end:
                midnight = datetime(start.year, start.month, start.day) + timedelta(days=1)
                pieces[h.area, start.date()].append((start, min(end, midnight), (s.ip, s.machine_id)))
                start = midnight
    exp = []
    for key, own in pieces.items():
        times = sorted({t for p in own for t in p[:2]})
        counts = [(len({m for a, b, m in own if a <= t < b}), t, u) for t, u in zip(times, times[1:], strict=False)]
        peak = max(c[0] for c in counts)
        top = [(t, u) for n, t, u in counts if n == peak]
        exp.append((*key, len({p[2] for p in own}), peak, top[0][0], sum((u - t) // MS for t, u in top)))
    assert exp
    assert_same_rows([tuple(r) for r in fleet.alarm_peak_job(spark, d).collect()], exp)
