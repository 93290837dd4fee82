"""Jobs over decoded machine telemetry: decoding, encoding, states, segments and profiles.

Per-machine sequences (previous state, segments, gaps) run as ordered scans
cut by (machine, hour) (see `operators.sequence`), so no job puts all rows of
a busy machine into one task.  Everything else is a hash aggregation with
partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.functions import state_rules as S
from millstream.functions.layouts import alarm_detail, telemetry_wire
from millstream.operators.sequence import hour_bucket, number_bucket, ordered_scan
from millstream.sources import telemetry as T
from millstream.sources.tables import read_table
from millstream.streaming.io import scratch_folder
from millstream.streaming.publish import FolderTopic, publish_in_order

MACHINE = ["ip", "machine_id"]
MACHINE_ORDER = ["event_time", "arrival_ts", "msg_id"]
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
OFFSET_BUCKET = 100_000


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded telemetry rows of the bus table."""
    return T.decode(read_table(spark, data_dir, "bus_messages"))


def telemetry_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed telemetry rows: valid messages, replays reduced to their first arrival."""
    return decoded(spark, data_dir)


def bus_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every undecodable bus message with the first reason it fails."""
    return T.rejects(read_table(spark, data_dir, "bus_messages"))


def telemetry_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded rows written back as wire-layout JSON."""
    return decoded(spark, data_dir).select("msg_id", telemetry_wire().alias("json"))


def stop_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of stopped machines, selected with SQL over a named view of the decoded rows."""
    decoded(spark, data_dir).select("msg_id", "ip", "machine_id", "event_time", "run", "alarm").createOrReplaceTempView(
        "telemetry"
    )
    return spark.sql(
        "SELECT msg_id, ip, machine_id, event_time, run, alarm FROM telemetry WHERE run = 'STOP'"
    )


def state_tag_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row tagged 'total' and one of 'alarm', 'reset' or 'other'."""
    d = decoded(spark, data_dir)
    kind = F.when(S.eq("alarm", S.ALARM), F.lit("alarm")).when(S.eq("run", S.RESET), F.lit("reset")).otherwise(
        F.lit("other")
    )
    return d.select(F.explode(F.array(kind, F.lit("total"))).alias("tag"), "ip", "msg_id")


def select_tag(tagged: DataFrame, tag: str) -> DataFrame:
    """Rows of one output of `state_tag_split`."""
    return tagged.where(F.col("tag") == tag)


def classify(rows: DataFrame) -> DataFrame:
    """Add alarm_no, alarm_msg and state to decoded rows (needs the machine order columns)."""
    r = rows.withColumn("alarm_no", S.first_or_empty("an")).withColumn("alarm_msg", S.first_or_empty("am"))
    r = r.withColumn("_own", S.state_without_prior())
    scanned = ordered_scan(
        r,
        keys=MACHINE,
        order=MACHINE_ORDER,
        bucket=hour_bucket("event_time"),
        fill_forward_before={"_last": F.col("_own")},
    )
    return scanned.withColumn("state", S.resolve_reset("_own", "_last")).drop("_own", "_last")


STATE_COLUMNS = ["msg_id", "event_time", "ip", "machine_id", "door", "alarm", "alarm_msg", "state"]


def machine_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified rows with the machine order columns kept."""
    return classify(decoded(spark, data_dir))


def machine_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One state code per decoded telemetry row."""
    return machine_states(spark, data_dir).select(*STATE_COLUMNS)


def state_publish(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Classified rows published as alarm-detail messages keyed by machine address, in the order of their times."""
    work_dir = work_dir or scratch_folder(spark, "states")
    rows = machine_states(spark, data_dir).select(*MACHINE_ORDER, "ip", alarm_detail().alias("value"))
    rows = ordered_scan(rows, keys=["ip"], order=MACHINE_ORDER, bucket=hour_bucket("event_time"), position="place")
    messages = rows.select("msg_id", F.col("ip").alias("key"), "value", "place")
    return publish_in_order(messages, FolderTopic(f"{work_dir}/topic"), f"{work_dir}/outbox", 0, ["key"], "place").drop("place")


def segment_starts(states: DataFrame) -> DataFrame:
    """First rows of each stretch of unchanged state per machine.

    Adds prev_state (state of the segment before, null for the first),
    seg_end (first time of the next segment, null for the last) and rows.
    Two ordered scans over the same (machine, hour) partitioning.
    """
    s1 = ordered_scan(
        states,
        keys=MACHINE,
        order=MACHINE_ORDER,
        bucket=hour_bucket("event_time"),
        position="_pos",
        prev={"_p": ["state"]},
        next={"_n": ["state"]},
        keep_partitioning=True,
    )
    s1 = s1.withColumn("_start", F.col("_p").isNull() | ~F.col("_p.state").eqNullSafe(F.col("state")))
    s2 = ordered_scan(
        s1,
        keys=MACHINE,
        order=MACHINE_ORDER,
        bucket=hour_bucket("event_time"),
        fill_backward_after={"_nxt": F.when(F.col("_start"), F.struct(F.col("_pos").alias("pos"), F.col("event_time").alias("t")))},
        fill_backward={"_end": F.when(F.col("_n").isNull(), F.col("_pos"))},
    )
    starts = s2.where(F.col("_start"))
    return starts.select(
        "ip", "machine_id", "state", "msg_id",
        F.col("_p.state").alias("prev_state"),
        F.col("event_time").alias("seg_start"),
        F.col("_nxt.t").alias("seg_end"),
        (F.coalesce(F.col("_nxt.pos"), F.col("_end") + 1) - F.col("_pos")).cast("long").alias("rows"),
    )


def state_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of unchanged state per machine with start, end and row count."""
    seg = segment_starts(machine_states(spark, data_dir))
    return seg.select("ip", "machine_id", "state", "seg_start", "seg_end", "rows", F.col("msg_id").alias("first_msg_id"))


def split_by_day(start: str, end: str) -> DataFrame | F.Column:
    """Explode expression: one struct(day, ms) per UTC day the interval [start, end) covers."""
    s_ms = F.unix_millis(F.col(start))
    e_ms = F.unix_millis(F.col(end))
    first_day = F.floor(s_ms / F.lit(DAY_MS)).cast("long")
    last_day = F.floor((e_ms - F.lit(1)) / F.lit(DAY_MS)).cast("long")
    days = F.sequence(first_day, last_day)
    return F.transform(
        days,
        lambda d: F.struct(
            F.date_from_unix_date(d.cast("int")).alias("day"),
            (F.least(e_ms, (d + 1) * F.lit(DAY_MS)) - F.greatest(s_ms, d * F.lit(DAY_MS))).alias("ms"),
        ),
    )


def daily_state_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time per machine, UTC day and state, closed segments split at midnight."""
    seg = segment_starts(machine_states(spark, data_dir)).where(
        F.col("seg_end").isNotNull() & (F.col("seg_end") > F.col("seg_start"))
    )
    parts = seg.select("ip", "machine_id", "state", F.explode(split_by_day("seg_start", "seg_end")).alias("_d"))
    return (
        parts.where(F.col("_d.ms") > 0)
        .groupBy("ip", "machine_id", F.col("_d.day").alias("day"), "state")
        .agg(F.sum("_d.ms").cast("long").alias("ms"))
    )


def latest_machine_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest classified row of each machine, with the start of the segment holding it.

    Both are max-by aggregations per machine, combined before the shuffle.
    """
    states = machine_states(spark, data_dir)
    order = F.struct(*MACHINE_ORDER)
    last = states.groupBy(*MACHINE).agg(
        F.max_by(F.struct("msg_id", "event_time", "state"), order).alias("_l")
    )
    seg = segment_starts(states)
    since = seg.groupBy(*MACHINE).agg(F.max_by(F.col("seg_start"), F.col("seg_start")).alias("since"))
    cond = last["ip"].eqNullSafe(since["ip"]) & last["machine_id"].eqNullSafe(since["machine_id"])
    j = last.join(since.withColumnRenamed("ip", "_sip").withColumnRenamed("machine_id", "_smid"),
                  last["ip"].eqNullSafe(F.col("_sip")) & last["machine_id"].eqNullSafe(F.col("_smid")), "left")
    del cond
    return j.select("ip", "machine_id", F.col("_l.msg_id").alias("msg_id"), F.col("_l.event_time").alias("event_time"),
                    F.col("_l.state").alias("state"), "since")


def state_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves from one state to another per machine address and UTC day."""
    seg = segment_starts(machine_states(spark, data_dir)).where(F.col("prev_state").isNotNull())
    return seg.groupBy(
        "ip", F.to_date("seg_start").alias("day"), F.col("prev_state").alias("from_state"), F.col("state").alias("to_state")
    ).agg(F.count(F.lit(1)).alias("transitions"))


def alarm_code_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarm rows per first alarm code and UTC day, with distinct machines."""
    d = decoded(spark, data_dir).where(S.eq("alarm", S.ALARM))
    return d.groupBy(F.to_date("event_time").alias("day"), S.first_or_empty("an").alias("alarm_no")).agg(
        F.count(F.lit(1)).alias("alarms"),
        F.count_distinct(F.struct("ip", "machine_id")).alias("machines"),
    )


def machine_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses that report under two or more machine ids."""
    d = decoded(spark, data_dir)
    g = d.groupBy("ip").agg(F.array_sort(F.collect_set("machine_id")).alias("ids"), F.count(F.lit(1)).alias("rows"))
    return g.where(F.size("ids") >= 2).select("ip", "ids", "rows")


def machines_reporting_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and an estimate of distinct machines per UTC hour.

    DataSketches HLL (2^14 buckets, about 0.8% standard error), exact while an
    hour has a few thousand machines or fewer.  A machine is its (ip, id) pair
    written as JSON, so a null id stays a value of its own.
    """
    d = decoded(spark, data_dir)
    machine = F.to_json(F.struct("ip", "machine_id"), {"ignoreNullFields": "false"})
    return d.groupBy(F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(machine, 14)).alias("machines"),
    )


def tool_life_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest tool life per machine and tool position."""
    d = decoded(spark, data_dir).where(F.size("tml") > 0)
    last = d.groupBy(*MACHINE).agg(
        F.max_by(F.struct("tml", "tul", "event_time", "msg_id"), F.struct(*MACHINE_ORDER)).alias("_l")
    )
    e = last.select(*MACHINE, F.posexplode("_l.tml").alias("_i", "max_life"), "_l.tul",
                    F.col("_l.event_time").alias("as_of"), F.col("_l.msg_id").alias("msg_id"))
    used = F.when(F.size("tul") > F.col("_i"), F.get(F.col("tul"), F.col("_i")))
    return e.select(
        *MACHINE, (F.col("_i") + 1).cast("int").alias("tool_no"), "max_life", used.alias("used_life"),
        (F.col("max_life") - used).alias("remaining"), "as_of", "msg_id",
    )


def bus_partition_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bus partition: messages, offset range, gaps and the offset to resume from."""
    b = read_table(spark, data_dir, "bus_messages")
    g = b.groupBy("bus_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("bus_offset").alias("first_offset"),
        F.max("bus_offset").alias("last_offset"),
        F.count_distinct("bus_offset").alias("_distinct"),
        F.max("arrival_ts").alias("last_arrival"),
    )
    return g.select(
        "bus_partition", "messages", "first_offset", "last_offset",
        (F.col("last_offset") + 1).alias("next_offset"),
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("_distinct")).alias("missing"),
        "last_arrival",
    )


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages behind their bus partition's 10-second watermark, in offset order."""
    v = T.valid_messages(read_table(spark, data_dir, "bus_messages"))
    scanned = ordered_scan(
        v.select("msg_id", "bus_partition", "bus_offset", "event_time"),
        keys=["bus_partition"],
        order=["bus_offset", "msg_id"],
        bucket=number_bucket("bus_offset", OFFSET_BUCKET),
        running_max_before={"_max": F.col("event_time")},
    )
    wm = F.col("_max") - F.expr("INTERVAL 10 SECONDS")
    late = scanned.withColumn("watermark", wm).where(F.col("event_time") < F.col("watermark"))
    return late.select(
        "msg_id", "bus_partition", "bus_offset", "event_time", "watermark",
        (F.unix_millis("watermark") - F.unix_millis("event_time")).alias("lateness_ms"),
    )


# Reference SQL (DuckDB) for late_message_audit over the view `valid_messages`
# (valid bus messages with replays kept).
LATE_MESSAGE_AUDIT_SQL = """
select msg_id, bus_partition, bus_offset, event_time, watermark,
       epoch_ms(watermark) - epoch_ms(event_time) lateness_ms
from (select *, max(event_time) over (partition by bus_partition order by bus_offset, msg_id
                                      rows between unbounded preceding and 1 preceding) - interval 10 second watermark
      from valid_messages)
where event_time < watermark
"""


def _strip(c: F.Column) -> F.Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def alarm_message_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty alarm messages carried by most alarm rows, ties by message."""
    d = decoded(spark, data_dir).where(S.eq("alarm", S.ALARM) & (F.size("am") > 0) & F.get(F.col("am"), 0).isNotNull())
    g = d.groupBy(_strip(F.get(F.col("am"), 0)).alias("message")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("ip").alias("machines")
    )
    top = g.orderBy(F.col("rows").desc(), F.col("message").asc()).limit(20)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("rows").desc(), F.col("message").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "message", "rows", "machines")


def silent_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of more than an hour between consecutive rows of a machine."""
    d = decoded(spark, data_dir).select(*MACHINE, "event_time", "msg_id")
    s = ordered_scan(
        d, keys=MACHINE, order=["event_time", "msg_id"], bucket=hour_bucket("event_time"),
        next={"_n": ["event_time"]},
    )
    gap = F.unix_millis("_n.event_time") - F.unix_millis("event_time")
    return s.where(gap > HOUR_MS).select(
        *MACHINE, F.col("event_time").alias("silent_from"), F.col("_n.event_time").alias("silent_to"), gap.alias("gap_ms")
    )


# Rule texts per field, for spelling checks.
RULE_TEXTS = {"run": [S.START, S.STOP, S.RESET], "alarm": [S.ALARM]}


def status_text_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of run and alarm, with the rule value each matches after trimming and lower-casing."""
    d = decoded(spark, data_dir)
    outs = []
    for field, texts in RULE_TEXTS.items():
        g = d.groupBy(F.col(field).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        norm = F.lower(_strip(F.col("value")))
        canon = F.lit(None).cast("string")
        for t in reversed(texts):
            canon = F.when(norm == F.lit(t.lower()), F.lit(t)).otherwise(canon)
        outs.append(g.select(F.lit(field).alias("field"), "value", "rows", canon.alias("canonical")))
    u = outs[0].unionByName(outs[1])
    return u.withColumn("exact", F.coalesce(F.col("value") == F.col("canonical"), F.lit(False)))


PROFILE_FIELDS = ["machine_id", "aut", "run", "alarm", "mp", "sp", "cnt", "door", "an", "am", "tml", "tul"]
_TEXT = {"machine_id", "aut", "run", "alarm", "mp", "sp"}
_LIST = {"an", "am", "tml", "tul"}


def telemetry_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and field: rows, nulls, empty values and negative numbers.

    One aggregation per day with conditional counts for every field, then the
    small result is unpivoted: the rows are read and shuffled once.
    """
    d = decoded(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in PROFILE_FIELDS:
        c = F.col(f)
        empty = (c == "") if f in _TEXT else (F.size(c) == 0) if f in _LIST else F.lit(False)
        neg = (c < 0) if f in ("cnt", "door") else F.lit(False)
        aggs += [
            F.count_if(c.isNull()).alias(f"{f}__n"),
            F.count_if(c.isNotNull() & empty).alias(f"{f}__e"),
            F.count_if(c.isNotNull() & neg).alias(f"{f}__g"),
        ]
    g = d.groupBy(F.to_date("event_time").alias("day")).agg(*aggs)
    per_field = F.explode(
        F.array(*[
            F.struct(F.lit(f).alias("field"), F.col(f"{f}__n").alias("nulls"), F.col(f"{f}__e").alias("empties"),
                     F.col(f"{f}__g").alias("negatives"))
            for f in PROFILE_FIELDS
        ])
    ).alias("_f")
    return g.select("day", "rows", per_field).select(
        "day", "_f.field", "rows", F.col("_f.nulls").cast("long").alias("nulls"),
        F.col("_f.empties").cast("long").alias("empties"), F.col("_f.negatives").cast("long").alias("negatives"),
    )


def hourly_machine_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address and UTC hour: messages, alarm rows, running rows, counter range and ids."""
    d = decoded(spark, data_dir)
    good_cnt = F.when(F.col("cnt") >= 0, F.col("cnt"))
    return d.groupBy("ip", F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(S.eq("alarm", S.ALARM)).alias("alarm_rows"),
        F.count_if(S.eq("run", S.START)).alias("running_rows"),
        F.min(good_cnt).alias("min_cnt"),
        F.max(good_cnt).alias("max_cnt"),
        F.count_distinct("machine_id").alias("machine_ids"),
    )


def telemetry_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contents of the day-partitioned telemetry history once every message is merged.

    `streaming.jobs.merge_history_batch` maintains the table incrementally; merged in
    any batches, it converges to exactly these rows.
    """
    d = decoded(spark, data_dir)
    return d.select("msg_id", F.to_date("event_time").alias("day"), "ip", "machine_id", "event_time", "run", "alarm", "cnt")


# Reference SQL (DuckDB) for the bus progress report, over the tables registered as views.
BUS_PARTITION_PROGRESS_SQL = """
select bus_partition, count(*) messages, min(bus_offset) first_offset, max(bus_offset) last_offset,
       max(bus_offset) + 1 next_offset, max(bus_offset) - min(bus_offset) + 1 - count(distinct bus_offset) missing,
       max(arrival_ts) last_arrival
from bus_messages group by bus_partition
"""


# Reference SQL (DuckDB) for the aggregates above.  They read the view
# `telemetry` (rows of telemetry_decode) and, for the state reports, the views
# `machine_states` (rows of machine_state_job with arrival_ts) and
# `state_segments` (rows of state_segments).
ALARM_CODE_DAILY_SQL = """
select cast(event_time as date) "day", case when len(an) > 0 then an[1] else '' end alarm_no, count(*) alarms,
       count(distinct (ip, machine_id)) machines
from telemetry where alarm = 'ALarM' group by all
"""
MACHINE_ID_CONFLICTS_SQL = """
select ip, list_sort(list(distinct machine_id) filter (where machine_id is not null)) ids, count(*) "rows"
from telemetry group by ip having count(distinct machine_id) >= 2
"""
HOURLY_MACHINE_ROLLUP_SQL = """
select ip, date_trunc('hour', event_time) "hour", count(*) messages, count(*) filter (where alarm = 'ALarM') alarm_rows,
       count(*) filter (where run = 'STaRT') running_rows, min(cnt) filter (where cnt >= 0) min_cnt,
       max(cnt) filter (where cnt >= 0) max_cnt, count(distinct machine_id) machine_ids
from telemetry group by all
"""
SILENT_MACHINES_SQL = """
select ip, machine_id, event_time silent_from, nxt silent_to, epoch_ms(nxt) - epoch_ms(event_time) gap_ms from (
  select *, lead(event_time) over (partition by ip, machine_id order by event_time, msg_id) nxt from telemetry)
where epoch_ms(nxt) - epoch_ms(event_time) > 3600000
"""
TOOL_LIFE_LATEST_SQL = """
with last as (select * from (select *, row_number() over (partition by ip, machine_id
                                                         order by event_time desc, arrival_ts desc, msg_id desc) rn
                             from telemetry where len(tml) > 0) where rn = 1)
select ip, machine_id, cast(i as int) tool_no, tml[i] max_life, case when len(tul) >= i then tul[i] end used_life,
       tml[i] - case when len(tul) >= i then tul[i] end remaining, event_time as_of, msg_id
from last, range(1, len(tml) + 1) t(i)
"""
ALARM_MESSAGE_TOP_SQL = r"""
with m as (select regexp_replace(am[1], '^\s+|\s+$', '', 'g') message, ip from telemetry
           where alarm = 'ALarM' and len(am) > 0 and am[1] is not null),
g as (select message, count(*) "rows", count(distinct ip) machines from m group by message)
select cast(row_number() over (order by "rows" desc, message) as int) "rank", message, "rows", machines
from g order by "rows" desc, message limit 20
"""
STATUS_TEXT_VARIANTS_SQL = r"""
with v as (select 'run' field, run value, count(*) "rows" from telemetry group by run
           union all select 'alarm', alarm, count(*) from telemetry group by alarm),
c as (select *, lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) norm from v)
select field, value, "rows",
       case when field = 'run' and norm = 'start' then 'STaRT' when field = 'run' and norm = 'stop' then 'STOP'
            when field = 'run' and norm = '****(reset)' then '****(reset)'
            when field = 'alarm' and norm = 'alarm' then 'ALarM' end canonical,
       coalesce(value = case when field = 'run' and norm = 'start' then 'STaRT' when field = 'run' and norm = 'stop' then 'STOP'
            when field = 'run' and norm = '****(reset)' then '****(reset)'
            when field = 'alarm' and norm = 'alarm' then 'ALarM' end, false) exact
from c
"""
TELEMETRY_FIELD_PROFILE_SQL = """
with t as (select cast(event_time as date) "day", * from telemetry),
f as (
  select "day", 'machine_id' field, machine_id is null n, machine_id = '' e, false g from t
  union all select "day", 'aut', aut is null, aut = '', false from t
  union all select "day", 'run', run is null, run = '', false from t
  union all select "day", 'alarm', alarm is null, alarm = '', false from t
  union all select "day", 'mp', mp is null, mp = '', false from t
  union all select "day", 'sp', sp is null, sp = '', false from t
  union all select "day", 'cnt', cnt is null, false, cnt < 0 from t
  union all select "day", 'door', door is null, false, door < 0 from t
  union all select "day", 'an', an is null, len(an) = 0, false from t
  union all select "day", 'am', am is null, len(am) = 0, false from t
  union all select "day", 'tml', tml is null, len(tml) = 0, false from t
  union all select "day", 'tul', tul is null, len(tul) = 0, false from t)
select "day", field, count(*) "rows", count(*) filter (where n) nulls, count(*) filter (where e) empties,
       count(*) filter (where g) negatives
from f group by all
"""
DAILY_STATE_TIME_SQL = """
with s as (select * from state_segments where seg_end is not null and seg_end > seg_start),
d as (select s.*, unnest(generate_series(cast(seg_start as date), cast(seg_end - interval 1 millisecond as date),
                                          interval 1 day)) dd from s)
select ip, machine_id, cast(dd as date) "day", state,
       cast(sum(epoch_ms(least(seg_end, dd + interval 1 day)) - epoch_ms(greatest(seg_start, dd))) as bigint) ms
from d group by all having sum(epoch_ms(least(seg_end, dd + interval 1 day)) - epoch_ms(greatest(seg_start, dd))) > 0
"""
STATE_TRANSITION_COUNTS_SQL = """
with s as (select *, lag(state) over (partition by ip, machine_id order by seg_start, first_msg_id) prev from state_segments)
select ip, cast(seg_start as date) "day", prev from_state, state to_state, count(*) transitions
from s where prev is not null group by all
"""
LATEST_MACHINE_STATE_SQL = """
with l as (select * from (select *, row_number() over (partition by ip, machine_id
                                                      order by event_time desc, arrival_ts desc, msg_id desc) rn
                          from machine_states) where rn = 1),
g as (select ip, machine_id, max(seg_start) since from state_segments group by all)
select l.ip, l.machine_id, l.msg_id, l.event_time, l.state, g.since
from l left join g on l.ip is not distinct from g.ip and l.machine_id is not distinct from g.machine_id
"""
