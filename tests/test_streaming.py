"""Streaming jobs give the batch answers once their input is fully processed."""

import json
import os
from datetime import datetime

import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F

from millstream.plans import areas, reports
from millstream.sources.versions import usable_versions
from millstream.streaming import io, jobs


def batch_function(start):
    """The function that a job started on a stream would call with each micro-batch."""
    caught = []

    class Stream:
        @property
        def writeStream(self):
            return self

        def foreachBatch(self, fn):
            caught.append(fn)
            return self

        def option(self, *a):
            return self

        def start(self):
            return self

    start(Stream())
    return caught[0]


def test_area_upsert_equals_current_area(spark, data_root, scratch):
    d = f"{data_root}/odd"
    versions = usable_versions(io.table_stream(spark, d, "machine_versions")).select("ip", "version_id", "area", "update_ts", "update_ms")
    q = jobs.start_upsert(versions, f"{scratch}/areas", f"{scratch}/ckpt", keys=["ip"], order=["update_ms", "version_id"],
                          available_now=True)
    q.awaitTermination()
    got = jobs.read_upserted(spark, f"{scratch}/areas").select("ip", "version_id", "area", "update_ts")
    exp = areas.area_current(spark, d)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in exp.select(*got.columns).collect()])


def test_upsert_replayed_batch_changes_nothing(spark, data_root, scratch):
    d = f"{data_root}/odd"
    versions = usable_versions(spark.read.parquet(f"{d}/machine_versions.parquet")).select("ip", "version_id", "area", "update_ms")
    table = f"{scratch}/t"
    from millstream.streaming.io import subfolders

    assert subfolders(spark, table) == []
    # Drive the batch function directly: batch 0, then batch 0 again.
    stream_fn = batch_function(lambda stream: jobs.start_upsert(stream, table, "unused", keys=["ip"], order=["update_ms", "version_id"]))
    stream_fn(versions, 0)
    first = sorted(tuple(r) for r in jobs.read_upserted(spark, table).collect())
    stream_fn(versions, 0)
    assert sorted(tuple(r) for r in jobs.read_upserted(spark, table).collect()) == first


def test_watermarked_sums_match_batch(spark, data_root, scratch):
    d = f"{data_root}/sf0.01"
    batch = reports.output_tumble_sum(spark, d)
    # All reports in one batch: nothing is late, and every window is written, the last ones too.
    streamed = jobs.watermarked_output_stream(spark, d, scratch, slices=1).select("ip", "window_end", "c_sum")
    assert_same_rows([tuple(r) for r in streamed.collect()], [tuple(r) for r in batch.collect()])


def test_document_index_replaces_by_id(spark, data_root, scratch):
    d = f"{data_root}/sf0.01"
    docs = areas.area_output_documents(spark, d).withColumn("doc_id", F.sha2(F.concat_ws("|", "ip", "area", "hour_group"), 256))
    jobs.index_documents(docs, f"{scratch}/index", "doc_id", 0)
    jobs.index_documents(docs, f"{scratch}/index", "doc_id", 1)
    jobs.index_documents(docs, f"{scratch}/index", "doc_id", 1)
    stored = spark.read.json(f"{scratch}/index/version=1", schema=docs.schema)
    assert stored.count() == docs.count() == stored.select("doc_id").distinct().count()


def test_upsert_ignores_the_leftover_of_a_killed_write(spark, scratch):
    table = f"{scratch}/t"
    merge = batch_function(lambda stream: jobs.start_upsert(stream, table, "unused", keys=["k"], order=["t"]))
    rows = lambda *r: spark.createDataFrame(r, "k string, t int")
    merge(rows(("a", 1), ("b", 1)), 0)
    os.makedirs(f"{table}/version=2/_temporary")
    assert sorted(map(tuple, jobs.read_upserted(spark, table).collect())) == [("a", 1), ("b", 1)]
    merge(rows(("a", 2)), 1)
    assert sorted(map(tuple, jobs.read_upserted(spark, table).collect())) == [("a", 2), ("b", 1)]


def test_matches_of_silent_machines_and_retried_batches(spark, scratch):
    # Messages made up for the test; each row that says END is a match of its own.
    def bus(*rows):
        value = lambda ip, second, run: json.dumps({"ip": ip, "id": "m", "time": f"2026-03-02 00:00:{second:02}.000", "run": run})
        arrival = datetime(2026, 3, 2, 1)
        return spark.createDataFrame([(i, 0, i, arrival, None, value(*r)) for i, *r in rows],
                                     "msg_id long, bus_partition int, bus_offset long, arrival_ts timestamp, msg_key string, value string")

    def ends(rows):
        return rows.where("run = 'END'").select("ip", F.col("msg_id").alias("end_id"), F.col("event_time").alias("end_time"))

    step = batch_function(lambda stream: jobs.start_pattern_stream(stream, scratch, "unused", ends, ["ip"], "end_id", "end_time", 10_000))
    written = lambda: sorted(r.end_id for r in jobs.read_matches(spark, scratch).collect())
    step(bus((1, "a", 10, "RUN"), (2, "a", 20, "END")), 0)
    assert written() == []
    second = bus((3, "b", 25, "END"), (4, "b", 50, "RUN"), (5, "a", 5, "END"))  # 5 is late
    for _ in range(2):
        step(second, 1)
        assert written() == [2, 3]
    step(bus((6, "c", 59, "RUN")), 2)
    assert written() == [2, 3]
