"""Working through a stream in event-time order, machine by machine.

Rows wait in keyed state, in slots of six hours, until the watermark has passed
their slot; an event-time timer then releases it.  What a job needs to know of
earlier rows is carried in the state too, so late rows, batches cut anywhere
and restarts give the same results, as long as no row is later than `lateness`.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable
from io import BytesIO
from operator import itemgetter
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from millstream.functions import state_rules as S
from millstream.functions.layouts import telemetry_record
from millstream.sources.tables import read_table
from millstream.streaming.jobs import HISTORY, start_decode
from millstream.streaming.replay import replay

SLOT_MS = 6 * 3_600_000
AT_ONCE = 20_000
LATENESS = "3 days"
MACHINE = ["ip", "machine_id"]
MACHINE_ORDER = ["event_time", "arrival_ts", "msg_id"]
# State on disk; both sides of a join share one store for each partition instead of having two each.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


class InOrder(StatefulProcessor):
    """Calls advance(carried, rows) with each machine's rows in order; it returns what to carry on, and the results.

    Most machines send a few rows in a slot, and every access to the state
    takes far longer than a row.  So rows wait in lots of whole slots, mostly
    one lot for a machine and batch, and a machine has one timer at a time.
    All slots that the watermark has passed by then are worked through
    together, about `AT_ONCE` rows in a call.
    """

    def __init__(self, columns: list[str], order: list[str], advance: Callable[[Any, pd.DataFrame], tuple[Any, pd.DataFrame]]):
        self.columns, self.order, self.advance = columns, order, advance

    def init(self, handle):
        self.handle = handle
        self.waiting = handle.getMapState("waiting", "slot long", "rows binary")
        self.carried = handle.getValueState("carried", "value binary")

    def wake_after(self, slot: int):
        self.handle.registerTimer((slot + 1) * SLOT_MS)

    def wait(self, rows: list[tuple]):
        """Keep rows, which begin with their slot, in lots of about `AT_ONCE`; a lot goes by its first slot."""
        rows.sort(key=itemgetter(0))
        start = 0
        for end in range(1, len(rows) + 1):
            if end == len(rows) or (end - start >= AT_ONCE and rows[end][0] > rows[end - 1][0]):
                lot = (rows[start][0],)
                earlier = self.waiting.getValue(lot)[0] if self.waiting.containsKey(lot) else b""
                self.waiting.updateValue(lot, (earlier + pickle.dumps(rows[start:end]),))
                start = end

    def handleInputRows(self, key, rows, timerValues):
        new = [row for part in rows for row in zip(part["slot"].tolist(), *(part[c].tolist() for c in self.columns), strict=True)]
        self.wait(new)
        self.wake_after(new[0][0])
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        passed = max(timerValues.getCurrentWatermarkInMs(), expiredTimerInfo.getExpiryTimeInMs()) // SLOT_MS
        lots = sorted(slot for (slot,) in self.waiting.keys())
        due, rows = [s for s in lots if s < passed], []
        if not due:
            return
        carried = pickle.loads(self.carried.get()[0]) if self.carried.exists() else None
        for lot, following in zip(due, [*due[1:], passed], strict=True):
            held = BytesIO(self.waiting.getValue((lot,))[0])
            while held.tell() < len(held.getbuffer()):
                rows += pickle.load(held)
            self.waiting.removeKey((lot,))
            if len(rows) >= AT_ONCE or following == passed:
                # Later lots hold no row from before their first slot.
                ready, rows = [r for r in rows if r[0] < following], [r for r in rows if r[0] >= following]
                block = pd.DataFrame(ready, columns=["slot", *self.columns]).sort_values(self.order, ignore_index=True)
                carried, found = self.advance(carried, block)
                yield found
        self.carried.update((pickle.dumps(carried),))
        self.wait(rows)
        if left := lots[len(due):] + [r[0] for r in rows[:1]]:
            self.wake_after(min(left))

    def close(self):
        pass


def in_event_order(rows: DataFrame, keys: list[str], order: list[str], advance, schema: str, lateness: str = LATENESS) -> DataFrame:
    """Results of `advance` over the rows of each key in `order`, which has the column event_time.

    `advance` sees event_time and arrival_ts in microseconds.  A machine whose clock is more
    than a day ahead can't push the watermark on further than that day.  Needs
    the RocksDB state store (see `start_table`).  All rows of a key pass
    through one task, but only a slot, or a few small ones, at a time.
    """
    clock = F.greatest(F.least("event_time", F.col("arrival_ts") + F.expr("INTERVAL 1 DAY")), F.lit("1970-01-01").cast("timestamp"))
    slotted = rows.withColumn("clock", clock).withColumn("slot", F.floor(F.unix_millis("clock") / SLOT_MS))
    slotted = slotted.withColumns({c: F.unix_micros(c) for c in ("event_time", "arrival_ts")})
    return slotted.withWatermark("clock", lateness).groupBy(*keys).transformWithStateInPandas(InOrder(rows.columns, order, advance), schema, "Append", "EventTime")


def start_table(results: DataFrame, table_dir: str, checkpoint: str, available_now: bool = False):
    """Append a stateful stream's results to a table, each exactly once."""
    conf = results.sparkSession.conf
    before = {name: conf.get(name) for name in STATE_CONF}
    for name, value in STATE_CONF.items():
        conf.set(name, value)
    writer = results.writeStream.format("parquet").option("path", table_dir).option("checkpointLocation", checkpoint)
    try:
        return (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        for name, value in before.items():
            conf.set(name, value)


def classify_stream(decoded: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Machine-state codes on a stream of decoded rows.

    All rules but one are column expressions.  A reset row's state depends on
    the state before it, which is carried per machine.
    """
    rows = decoded.withColumn("alarm_no", S.first_or_empty("an")).withColumn("alarm_msg", S.first_or_empty("am"))
    rows = rows.select(*MACHINE_ORDER, *MACHINE, "door", "alarm", "alarm_msg", S.state_without_prior().alias("own"))

    def advance(prior, block):
        own = block["own"].astype("float64")
        before = pd.concat([pd.Series([float(prior or 0)]), own], ignore_index=True).ffill().iloc[:-1]
        state = own.fillna(before.map(lambda s: S.ALARMED if s == S.ALARMED else S.STOPPED)).astype("int32")
        return int(state.iloc[-1]), block.assign(state=state)[["msg_id", "event_time", *MACHINE, "door", "alarm", "alarm_msg", "state"]]

    schema = "msg_id long, event_time long, ip string, machine_id string, door int, alarm string, alarm_msg string, state int"
    return in_event_order(rows, MACHINE, MACHINE_ORDER, advance, schema, lateness).withColumn("event_time", F.timestamp_micros("event_time"))


def same_count_step(carried, row):
    """An alarm row, a later row with its part counter, and a restart right after that.

    Carried are the first alarm row of each counter since the last match, and the row before this one.
    """
    alarms, last = carried or ({}, None)
    if last is not None:
        if row.restart and last.count in alarms:
            return None, (alarms[last.count], last, row)
        if last.alarming and last.count is not None:
            alarms.setdefault(last.count, last)
    return (alarms, row), None


def collection_step(carried, row):
    """An alarm row, a next row that isn't a restart, and the first restart after it; carried is what is there of these."""
    found = carried or ()
    if len(found) == 2:
        return (None, (*found, row)) if row.restart else (found, None)
    if found and not row.restart:
        return (*found, row), None
    return ((row,) if row.alarming else None), None


PATTERNS = {
    "same_count": (same_count_step, ("alarmStart", "other", "alarmEnd")),
    "collection_times": (collection_step, ("alarmStart", "alarmHandle", "alarmEnd")),
}


def match_documents_stream(decoded: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """(pattern, end_msg_id, msg_ids, doc): every match of PATTERNS as one JSON document of its telemetry rows."""
    true = lambda condition: F.coalesce(condition, F.lit(False))
    rows = decoded.select(
        *MACHINE_ORDER, *MACHINE, true(F.col("alarm") == S.ALARM).alias("alarming"), true(F.col("run") == S.START).alias("restart"),
        F.col("cnt").cast("string").alias("count"), telemetry_record().alias("record"),
    )

    def advance(carried, block):
        carried, found = carried or {}, []
        for row in block[["msg_id", "alarming", "restart", "count", "record"]].itertuples(index=False, name=None):
            row = Seen(*row)
            for pattern, (step, names) in PATTERNS.items():
                carried[pattern], match = step(carried.get(pattern), row)
                if match:
                    doc = ",".join(f'"{name}":[{r.record}]' for name, r in zip(names, match, strict=True))
                    found.append((pattern, row.msg_id, [r.msg_id for r in match], f"{{{doc}}}"))
        return carried, pd.DataFrame(found, columns=["pattern", "end_msg_id", "msg_ids", "doc"])

    return in_event_order(rows, MACHINE, MACHINE_ORDER, advance, "pattern string, end_msg_id long, msg_ids array<long>, doc string", lateness)


class Seen:
    """What a pattern needs to know of a row."""

    __slots__ = ("msg_id", "alarming", "restart", "count", "record")

    def __init__(self, msg_id, alarming, restart, count, record):
        self.msg_id, self.alarming, self.restart, self.count, self.record = msg_id, alarming, restart, count, record


def replay_in_order(spark: SparkSession, data_dir: str, job: Callable[[DataFrame], DataFrame], slices: int = 2, work_dir: str | None = None) -> DataFrame:
    """What `job`, a function of the stream of decoded rows, has written once the bus was replayed in arrival order.

    The decode and the job stop after each slice and resume from their
    checkpoints.  At the end a closing row, far ahead of all others, lets the
    watermark pass everything that still waits.
    """
    schema = spark.createDataFrame([], HISTORY).schema

    def run(work):
        read = lambda folder: spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{work}/{folder}")
        return start_table(job(read("decoded").unionByName(read("closing"))), f"{work}/results", f"{work}/results-checkpoint", True)

    def start(streams, work, checkpoint):
        start_decode(streams["bus"], f"{work}/decoded", f"{work}/rejects", checkpoint, True).awaitTermination()
        spark.createDataFrame([], schema).write.mode("append").parquet(f"{work}/closing")
        return run(work)

    work = replay(spark, {"bus": (read_table(spark, data_dir, "bus_messages"), F.unix_millis("arrival_ts"))}, start, slices, work_dir)
    ahead = F.lit("2200-01-01").cast("timestamp")
    closing = spark.range(1).select(ahead.alias("event_time"), ahead.alias("arrival_ts"))
    spark.createDataFrame([], schema).unionByName(closing, allowMissingColumns=True).write.mode("append").parquet(f"{work}/closing")
    run(work).awaitTermination()
    return spark.read.parquet(f"{work}/results")


def machine_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machine states as the live job writes them: the rows of the batch classification."""
    return replay_in_order(spark, data_dir, classify_stream)


def match_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match of the same-count and the collection-times alarm pattern, as a document of its rows."""
    return replay_in_order(spark, data_dir, match_documents_stream)
