"""Plain-Python sequential matchers: the obvious one-row-at-a-time reading of each pattern.

Tests compare the Spark jobs with these on small inputs.  They walk each
key's rows in order, exactly as the job descriptions are worded.
"""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

ALARM, RESET, START = "ALarM", "****(reset)", "STaRT"


def group_rows(rows, key, order):
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r)
    for k in groups:
        groups[k].sort(key=order)
    return groups


def is_a(r):
    return r["alarm"] == ALARM


def is_b(r):
    return r["run"] == RESET and r["alarm"] is not None and r["alarm"] != ALARM


def is_c(r):
    return r["run"] == START


def alarm_cycles(rows, within=timedelta(hours=12)):
    out = []
    for ip, rs in group_rows(rows, lambda r: r["ip"], lambda r: (r["event_time"], r["arrival_ts"], r["msg_id"])).items():
        i, n = 0, len(rs)
        while i < n:
            if not is_a(rs[i]):
                i += 1
                continue
            s = i
            e = s
            while e + 1 < n and is_a(rs[e + 1]):
                e += 1
            f = e
            while f + 1 < n and is_b(rs[f + 1]):
                f += 1
            if f == e or f + 1 >= n or not is_c(rs[f + 1]):
                i = e + 1
                continue
            c = f + 1
            starts = [k for k in range(s, e + 1) if rs[c]["event_time"] - rs[k]["event_time"] < within]
            if not starts:
                i = e + 1
                continue
            out.append((ip, rs[starts[0]]["event_time"], rs[e]["event_time"], rs[e + 1]["event_time"],
                        rs[f]["event_time"], rs[c]["event_time"], rs[c]["msg_id"]))
            i = c + 1
    return out


def machine_groups(rows):
    return group_rows(rows, lambda r: (r["ip"], r["machine_id"]), lambda r: (r["event_time"], r["arrival_ts"], r["msg_id"]))


def relaxed(rows):
    out = []
    for (ip, mid), rs in machine_groups(rows).items():
        r, n = 0, len(rs)
        while True:
            a = next((k for k in range(r, n) if is_a(rs[k])), None)
            if a is None:
                break
            i = next((k for k in range(a, n - 1) if is_a(rs[k]) and is_b(rs[k + 1])), None)
            if i is None:
                break
            c = next((k for k in range(i + 2, n) if is_c(rs[k])), None)
            if c is None:
                break
            out.append((ip, mid, rs[a]["event_time"], rs[i + 1]["event_time"], rs[c]["event_time"], rs[c]["msg_id"]))
            r = c + 1
    return out


def collection_times(rows):
    out = []
    for (ip, mid), rs in machine_groups(rows).items():
        r, n = 0, len(rs)
        while True:
            found = None
            for a in range(r, n - 1):
                if is_a(rs[a]) and not is_c(rs[a + 1]):
                    c = next((k for k in range(a + 2, n) if is_c(rs[k])), None)
                    if c is not None:
                        found = (a, c)
                        break
            if found is None:
                break
            a, c = found
            out.append((ip, mid, rs[a]["event_time"], rs[a + 1]["event_time"], rs[c]["event_time"], rs[c]["cnt"], rs[c]["msg_id"]))
            r = c + 1
    return out


def same_count(rows):
    out = []
    for (ip, mid), rs in machine_groups(rows).items():
        r, n = 0, len(rs)
        while True:
            found = None
            for j in range(r, n - 1):
                if rs[j + 1]["run"] != START or rs[j]["cnt"] is None:
                    continue
                p = next((k for k in range(r, j) if is_a(rs[k]) and rs[k]["cnt"] == rs[j]["cnt"]), None)
                if p is not None:
                    found = (p, j)
                    break
            if found is None:
                break
            p, j = found
            out.append((ip, mid, rs[p]["msg_id"], rs[p]["event_time"], rs[j]["cnt"], rs[j + 1]["msg_id"], rs[j + 1]["event_time"]))
            r = j + 2
    return out


def vshapes(ticks):
    out = []
    for sym, rs in group_rows(ticks, lambda r: r["symbol"], lambda r: (r["rowtime"], r["tick_id"])).items():
        n = len(rs)
        i = 0
        while i < n:
            if rs[i]["price"] is None:
                i += 1
                continue
            s = i
            while i + 1 < n and rs[i + 1]["price"] is not None and rs[i + 1]["price"] < rs[i]["price"]:
                i += 1
            e = i
            if e - s + 1 >= 3 and e + 1 < n and rs[e + 1]["price"] is not None and rs[e + 1]["price"] > rs[e - 1]["price"]:
                out.append((sym, rs[s]["rowtime"], rs[e]["rowtime"], rs[e + 1]["rowtime"], rs[e + 1]["tick_id"]))
            i = e + 1
    return out
