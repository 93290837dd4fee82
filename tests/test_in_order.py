"""Streams in event-time order give the batch jobs' rows, with late rows, several batches and restarts."""

import json

import pandas as pd
from compare import assert_same_rows
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from millstream.plans import telemetry
from millstream.streaming import in_order


def test_states_equal_batch_states(spark, data_root):
    d = f"{data_root}/odd"
    got, exp = in_order.machine_state_stream(spark, d), telemetry.machine_state_job(spark, d)
    assert_same_rows([tuple(r) for r in got.select(exp.columns).collect()], [tuple(r) for r in exp.collect()])


class Kept(dict):
    """Keyed state held in memory."""

    getValue, updateValue, containsKey, removeKey = dict.get, dict.__setitem__, dict.__contains__, dict.pop
    exists, get, update = (lambda self: "value" in self), (lambda self: self["value"]), (lambda self, value: self.__setitem__("value", value))


class Handle:
    def __init__(self):
        self.timers = []

    def getMapState(self, *schema):
        return Kept()

    getValueState, registerTimer = getMapState, lambda self, at: self.timers.append(at)


def test_slots_passed_by_then_are_one_call():
    hour, calls = 3_600_000, []

    def advance(carried, block):
        calls.append(block["at"].tolist())
        return (carried or 0) + len(block), block

    job = in_order.InOrder(["at"], ["at"], advance)
    handle = Handle()
    job.init(handle)
    rows = pd.DataFrame({"at": [20, 7, 1, 2, 31]})
    job.handleInputRows(None, iter([rows.assign(slot=rows["at"] // 6)]), None)
    assert handle.timers == [6 * hour]
    due = lambda at, now: list(job.handleExpiredTimer(None, TimerValues(0, now * hour), ExpiredTimerInfo(at)))
    due(handle.timers[0], 25)
    assert calls == [[1, 2, 7, 20]] and handle.timers[1:] == [36 * hour]
    due(handle.timers[1], 40)
    assert calls[1:] == [[31]] and due(42 * hour, 50) == []


def test_many_slots_wait_in_one_lot(monkeypatch):
    def run(batches, now):
        calls = []
        job = in_order.InOrder(["at"], ["at"], lambda carried, block: (0, calls.append(block["at"].tolist()) or block))
        job.init(Handle())
        for at in batches:
            rows = pd.DataFrame({"at": at})
            job.handleInputRows(None, iter([rows.assign(slot=rows["at"] // 6)]), None)
        lots = len(job.waiting)
        list(job.handleExpiredTimer(None, TimerValues(0, now * 3_600_000), ExpiredTimerInfo(0)))
        return lots, calls, job.waiting

    lots, calls, _ = run([range(300)], 300)
    assert lots == 1 and calls == [[*range(300)]]
    monkeypatch.setattr(in_order, "AT_ONCE", 10)
    lots, calls, waiting = run([range(0, 100, 2), range(99, 0, -2)], 60)
    assert lots > 2 and len(calls) > 2 and sum(calls, []) == [*range(60)] and waiting
