"""Streaming jobs: decode, watermarked window sums, watermarked alarm cycles, upserted dimension and state tables.

Each `start_*` function takes streaming DataFrames (from `io.table_stream` or
`io.bus_stream`) and output/checkpoint folders, and returns the started query.
The `*_stream_result` functions run a job over a table folder until all its
files are processed and return what the sink holds; the query registry uses
them to run the streaming versions end to end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millstream.operators.sequence import ordered_scan
from millstream.session import cut_lineage
from millstream.sources import telemetry as T
from millstream.sources.tables import read_table
from millstream.streaming.io import append_batch, finished, scratch_folder, subfolders, table_stream
from millstream.streaming.ledger import read_parts, write_part
from millstream.streaming.replay import closing_row, replay

THIRTY_SECONDS = "30 seconds"
FAR_AHEAD_MS = 7_258_118_400_000  # the year 2200


def start_decode(bus: DataFrame, decoded_dir: str, rejects_dir: str, checkpoint: str, available_now: bool = False):
    """Decode the bus into a day-partitioned telemetry table and a quarantine table, batch by batch.

    Valid messages are merged by value text (`merge_history_batch`), so a
    replayed copy, in the same batch or a later one, keeps the first arrival
    and never adds a row; rejects are written per batch id, so a retried batch
    replaces its own rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_history_batch(batch, decoded_dir, batch_id, rejects_dir)

    w = bus.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def output_window_sums(reports: DataFrame, lateness: str = "5 seconds") -> DataFrame:
    """30-second output sums per machine over a report stream with an event-time watermark.

    Reports behind the watermark are dropped; each window is emitted once,
    when the watermark passes its end (append mode).
    """
    r = reports.withColumn("event_ts", F.timestamp_millis("log_time"))
    g = (
        r.withWatermark("event_ts", lateness)
        .dropDuplicatesWithinWatermark(["report_no"])
        .groupBy("ip", F.window("event_ts", THIRTY_SECONDS).alias("w"))
        .agg(F.sum(F.col("cnt").cast("long")).alias("c_sum"))
    )
    return g.select("ip", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "c_sum")


def watermarked_output_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None, slices: int = 4) -> DataFrame:
    """The watermarked 30-second output sums, with the reports replayed in arrival order; returns the emitted rows.

    A report that comes in a later slice than one five seconds ahead of it is
    late and dropped.  A closing row lets the last windows be written.
    """
    reports = read_table(spark, data_dir, "product_reports")

    def start(streams, work, checkpoint):
        sums = output_window_sums(streams["reports"]).writeStream.format("parquet").option("path", f"{work}/sums")
        return sums.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()

    closing = {"reports": closing_row(reports, log_time=F.lit(FAR_AHEAD_MS), report_no=F.lit(-1))}
    return spark.read.parquet(replay(spark, {"reports": (reports, F.unix_millis("arrival_ts"))}, start, slices, work_dir, closing) + "/sums")


def accepted_in_arrival_order(rows: DataFrame, lateness_ms: int) -> DataFrame:
    """Rows not behind the stream's watermark: the largest earlier event time (arrival order) minus the lateness.

    This is the batch reading of an event-time watermark over the whole stream:
    one ordered scan with no key, cut by arrival hour, so no task sees all rows.
    """
    scanned = ordered_scan(
        rows.withColumn("_all", F.lit(0)), keys=["_all"], order=["arrival_ts", "msg_id"],
        bucket=F.floor(F.unix_millis("arrival_ts") / F.lit(3_600_000)).cast("long"),
        running_max_before={"_max_seen": F.unix_millis("event_time")},
    )
    keep = F.col("_max_seen").isNull() | (F.unix_millis("event_time") >= F.col("_max_seen") - F.lit(lateness_ms))
    return scanned.where(keep).drop("_all", "_max_seen")


def alarm_cycle_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarm cycles over the rows a stream with a 10-second watermark accepts.

    Rows are taken in arrival order; a row whose event time is more than 10
    seconds behind the largest event time seen before it is ignored, as the
    live stream would; the cycles are then matched on what remains.
    """
    from millstream.plans.alarms import cycles_of
    from millstream.plans.telemetry import decoded

    return cycles_of(accepted_in_arrival_order(decoded(spark, data_dir), 10_000))


def start_upsert(stream: DataFrame, table_dir: str, checkpoint: str, keys: list[str], order: list[str],
                 available_now: bool = False):
    """Keep one row per key, the greatest by `order`, in a table upserted by each micro-batch.

    The batch is reduced per key first; then it is merged with the current
    table into a new version folder, and a replayed batch gives the same table
    (the greatest row per key does not change).  A late, older row never
    replaces a newer one.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        import os

        versions = finished(spark, table_dir, "version=")
        cur = versions[-1] if versions else None
        if cur is not None and cur >= batch_id + 1:
            return  # this batch is already merged
        best = F.max_by(F.struct(*batch.columns), F.struct(*order))
        incoming = batch.groupBy(*keys).agg(best.alias("_r")).select("_r.*")
        if cur is not None:
            incoming = incoming.unionByName(spark.read.parquet(os.path.join(table_dir, f"version={cur}")))
        merged = incoming.groupBy(*keys).agg(best.alias("_r")).select("_r.*")
        merged.write.mode("overwrite").parquet(os.path.join(table_dir, f"version={batch_id + 1}"))

    w = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def read_upserted(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest version of a table kept by `start_upsert`."""
    versions = finished(spark, table_dir, "version=")
    return spark.read.parquet(f"{table_dir.rstrip('/')}/version={versions[-1]}")


def decode_stream_result(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the streaming decode over the bus table until done; return the decoded table."""
    out = scratch_folder(spark, "decode", work_dir)
    q = start_decode(table_stream(spark, data_dir, "bus_messages", 1), out + "/decoded", out + "/rejects",
                     out + "/checkpoint", available_now=True)
    q.awaitTermination()
    return read_decoded(spark, out + "/decoded")


HISTORY_COLUMNS = ["msg_id", "day", "ip", "machine_id", "event_time", "run", "alarm", "cnt"]


HISTORY = (
    "msg_id long, bus_partition int, bus_offset long, arrival_ts timestamp, ip string, machine_id string, event_time timestamp, "
    "aut string, run string, alarm string, mp string, sp string, cnt int, door int, an array<string>, am array<string>, "
    "tml array<int>, tul array<int>, text_hash long, text_mark long, corrects boolean, day date"
)


def merge_history_batch(bus_batch: DataFrame, table_dir: str, batch_id: int, rejects_dir: str | None = None) -> None:
    """Append to the telemetry history what one batch of raw bus messages adds to it, and its rejects to `rejects_dir`.

    Nothing that was written is written again.  Copies of a message share their
    text and so their event time and day: only two hashes of the texts already
    kept on the batch's days are read, and a copy of one of them adds nothing,
    however late it comes.  A copy that arrived earlier than the one kept is
    appended as its correction.  A batch that is retried, after a crash at any
    point, replaces its own rows alone.
    """
    spark = bus_batch.sparkSession
    text, arrival = ["text_hash", "text_mark"], ["arrival_ts", "msg_id"]
    # Each text is parsed once.  From then on its hashes stand for it, and the
    # decoded rows are dealt out once, for the copies in the batch and the kept ones alike.
    parsed = T.parse_messages(bus_batch).withColumns({text[0]: F.xxhash64("value"), text[1]: F.xxhash64("value", F.lit(1)), "day": F.to_date("event_time")})
    parsed = parsed.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))).persist()
    valid = parsed.where(F.col("reason").isNull())
    days = [r[0] for r in valid.select("day").distinct().collect()]
    copies = Window.partitionBy(*text).orderBy(*arrival)
    incoming = valid.select(*T.DECODED_COLUMNS, *text, "day").withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")
    kept = read_parts(spark, table_dir, HISTORY).where(F.col("day").isin(days) & (F.col("batch") != batch_id))
    first = kept.groupBy(*text).agg(F.min(F.struct(*arrival)).alias("_first"))
    added = incoming.join(first.hint("merge"), text, "left").withColumn("corrects", F.col("_first").isNotNull())
    added = added.where(~F.col("corrects") | (F.struct(*arrival) < F.col("_first"))).drop("_first")
    write_part(added, table_dir, batch_id, ("day",))
    if rejects_dir:
        append_batch(parsed.where(F.col("reason").isNotNull()).select(*T.REJECT_COLUMNS), rejects_dir, batch_id)
    parsed.unpersist()


def read_decoded(spark: SparkSession, table_dir: str) -> DataFrame:
    """The merged history as decoded telemetry rows; of corrected ones, the copy that arrived first.

    Copies of a message share their day, so only days with a correction are
    searched for the copies that it replaces; all others are read as they are.
    """
    rows = read_parts(spark, table_dir, HISTORY)
    text, arrival = ["text_hash", "text_mark"], F.struct("arrival_ts", "msg_id")
    corrections = rows.where("corrects")
    on_days = F.col("day").isin([r[0] for r in corrections.select("day").distinct().collect()])
    first = corrections.groupBy(*text).agg(F.min(arrival).alias("_first"))
    corrected = rows.where(on_days).join(first, text, "left").where(F.col("_first").isNull() | (arrival == F.col("_first")))
    return rows.where(~on_days).select(*T.DECODED_COLUMNS).unionByName(corrected.select(*T.DECODED_COLUMNS))


def read_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """The merged history with its published columns."""
    return read_decoded(spark, table_dir).withColumn("day", F.to_date("event_time")).select(*HISTORY_COLUMNS)


def row_differences(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """(key, left, right): rows that differ, or stand on one side only (the other is null), or twice on one.

    Hashes of the rows, 128 bits each, are compared first; whole rows are
    gathered for the keys that differ alone.
    """
    text = F.to_json(F.struct(*left.columns), {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    hashed = lambda df, times: df.select(key, text.alias("text")).select(key, F.xxhash64("text").alias("a"), F.xxhash64("text", F.lit(1)).alias("b"), F.lit(times).alias("times"))
    counts = hashed(left, 1).unionByName(hashed(right, -1)).groupBy(key, "a", "b").agg(F.sum("times").alias("times"))
    keys = cut_lineage(counts.where("times <> 0").select(key).distinct())
    side = lambda df, name: df.join(keys, key, "left_semi").groupBy(key).agg(F.sort_array(F.collect_list(F.struct(*left.columns))).alias(name))
    both = side(left, "left").join(side(right, "right"), key, "full")
    return both.where(F.lit(False)) if keys.isEmpty() else both


def telemetry_stream_equivalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The telemetry rows that the streaming decode writes when the bus is replayed in arrival order, with restarts.

    They are compared with the batch decode; every difference is written to
    the table `differences` beside them, and if there is one the job fails.
    """
    bus = read_table(spark, data_dir, "bus_messages")
    start = lambda s, work, checkpoint: start_decode(s["bus"], f"{work}/decoded", f"{work}/rejects", checkpoint, available_now=True)
    work = replay(spark, {"bus": (bus, F.unix_millis("arrival_ts"))}, start)
    streamed = read_decoded(spark, f"{work}/decoded")
    row_differences(streamed, T.decode(bus), "msg_id").write.parquet(f"{work}/differences")
    found = spark.read.parquet(f"{work}/differences").count()
    if found:
        raise ValueError(f"{found} telemetry rows differ between stream and batch, see {work}/differences")
    return streamed


def start_history_merge(bus: DataFrame, table_dir: str, checkpoint: str, available_now: bool = False):
    """Keep the telemetry history merged from a bus stream; progress resumes from the checkpoint."""
    w = bus.writeStream.foreachBatch(lambda b, i: merge_history_batch(b, table_dir, i)).option(
        "checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def start_pattern_stream(
    bus: DataFrame,
    work_dir: str,
    checkpoint: str,
    match,
    keys: list[str],
    match_id: str,
    match_time: str,
    lateness_ms: int,
    order: Sequence[str] = ("event_time", "arrival_ts", "msg_id"),
    available_now: bool = False,
):
    """Row-pattern matches on a live bus, each appended exactly once.

    `match` is a function of decoded rows (e.g. `plans.alarms.cycles_of`)
    whose pattern skips past the last row of each match, so the rows after a
    match are matched as if nothing came before them.  `match_id` holds the
    msg_id of a match's last row, `match_time` its time; `order` is the row
    order the pattern uses.

    Per micro-batch:
      1. the event-time watermark is the largest event time merged so far
         minus `lateness_ms`; valid rows behind it are ignored, the rest are
         merged into the telemetry history (replays keep their first arrival);
      2. for each machine the batch touched, only the rows after the last row
         of its last written match are matched again (its whole history while
         it has none).  A written match ends behind a watermark, so no row
         accepted later comes before its end: those rows hold every match
         still to come, and none that was written;
      3. matches whose `match_time` is behind the new watermark are final and
         are written into `matches/batch=<id>`, the order position of each
         one's last row into `resume/batch=<id>`;
      4. machines with matches that are not final yet are noted in
         `pending/batch=<id>` and matched again in the next batch, whether or
         not they send anything more.
    The newest event time is read from the newest day of the history alone.
    The one that a batch starts from is kept in `newest/batch=<id>` before the
    batch is merged, so that a retried batch accepts the same rows; it rewrites
    only its own folders.  Progress and the history survive restarts through
    the checkpoint and the tables.
    """
    import os

    history = os.path.join(work_dir, "history")
    out = os.path.join(work_dir, "matches")
    resume = os.path.join(work_dir, "resume")
    pending = os.path.join(work_dir, "pending")
    newest = os.path.join(work_dir, "newest")
    lateness = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(lateness_ms / 1000.0))
    position = F.struct(*order)

    def newest_event_time(spark: SparkSession):
        days = subfolders(spark, history, "day=")
        if not days:
            return None
        newest = F.lit(days[-1].split("=", 1)[1]).cast("date")
        return spark.read.parquet(history).where(F.col("day") == newest).agg(F.max("event_time")).first()[0]

    def same_keys(left: DataFrame, right: DataFrame, right_names: Sequence[str] = keys) -> list:
        return [left[k].eqNullSafe(right[r]) for k, r in zip(keys, right_names)]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id not in finished(spark, newest, "batch="):
            append_batch(spark.createDataFrame([(newest_event_time(spark),)], "event_time timestamp"), newest, batch_id)
        before = spark.read.parquet(os.path.join(newest, f"batch={batch_id}")).first()[0]
        valid = T.valid_messages(batch)
        if before is not None:
            late = valid.where(F.col("event_time") < F.lit(before) - lateness).select("msg_id")
            batch = batch.join(late, "msg_id", "left_anti")
        batch = cut_lineage(batch)
        merge_history_batch(batch, history, batch_id)
        latest = newest_event_time(spark)
        if latest is None:
            return
        rows = read_decoded(spark, history)
        touched = T.valid_messages(batch).select(*keys)
        waiting = [b for b in finished(spark, pending, "batch=") if b < batch_id]
        if waiting:
            touched = touched.unionByName(spark.read.parquet(os.path.join(pending, f"batch={waiting[-1]}")))
        touched = touched.distinct()
        mine = rows.join(touched, same_keys(rows, touched), "left_semi")
        earlier = [os.path.join(resume, p) for p in subfolders(spark, resume, "batch=") if p != f"batch={batch_id}"]
        if earlier:
            ends = spark.read.parquet(*earlier)
            ends = ends.join(touched, same_keys(ends, touched), "left_semi")
            names = [f"_resume_key{i}" for i in range(len(keys))]
            last = ends.groupBy(*keys).agg(F.max("_end").alias("_resume"))
            last = last.select(*[F.col(k).alias(n) for k, n in zip(keys, names)], "_resume")
            mine = mine.join(last, same_keys(mine, last, names), "left")
            mine = mine.where(F.col("_resume").isNull() | (position > F.col("_resume"))).select(*T.DECODED_COLUMNS)
        found = cut_lineage(match(mine))
        is_final = F.col(match_time) < F.lit(latest) - lateness
        append_batch(found.where(is_final), out, batch_id)
        append_batch(found.where(~is_final).select(*keys).distinct(), pending, batch_id)
        written = spark.read.parquet(os.path.join(out, f"batch={batch_id}")).select(*keys, match_id)
        ends_now = written.join(mine.select(F.col("msg_id").alias(match_id), position.alias("_end")), match_id)
        append_batch(ends_now.select(*keys, "_end"), resume, batch_id)

    w = bus.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def read_matches(spark: SparkSession, work_dir: str) -> DataFrame:
    """Everything a pattern stream has appended."""
    from millstream.streaming.io import read_batches

    return read_batches(spark, f"{work_dir.rstrip('/')}/matches")


def dedup_reports_stream(reports: DataFrame, resend_horizon: str = "1 hour") -> DataFrame:
    """Production reports with resends dropped; state is kept only `resend_horizon` of arrival time."""
    return reports.withWatermark("arrival_ts", resend_horizon).dropDuplicatesWithinWatermark(["report_no"])


def index_documents(docs: DataFrame, index_dir: str, id_col: str, run_id: int) -> None:
    """Write documents into an index folder keyed by `id_col`; a document with a known id replaces the old one.

    Each run writes a new version holding the old documents whose ids it does
    not carry plus its own, so rerunning a run leaves the index as it was.
    """
    import os

    spark = docs.sparkSession
    versions = finished(spark, index_dir, "version=")
    new = docs
    if versions and versions[-1] > run_id:
        return
    older = [v for v in versions if v <= run_id]
    base = [v for v in older if v < run_id]
    if base:
        current = spark.read.json(os.path.join(index_dir, f"version={base[-1]}"), schema=docs.schema)
        new = current.join(docs.select(id_col), id_col, "left_anti").unionByName(docs)
    new.write.mode("overwrite").json(os.path.join(index_dir, f"version={run_id}"))
