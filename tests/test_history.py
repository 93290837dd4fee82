"""The append-only telemetry history: copies, crashes and late corrections."""

import json

import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F

from millstream.sources import telemetry as T
from millstream.streaming import jobs


def messages(spark, *rows):
    # Messages made up for the test: (msg_id, arrival second, event second, ip).
    value = lambda second, ip: json.dumps({"ip": ip, "id": "m", "time": f"2026-03-0{1 + second % 2} 00:00:{second:02}.000"})
    made = [(i, 0, i, arrival, None, value(second, ip)) for i, arrival, second, ip in rows]
    return spark.createDataFrame(made, "msg_id long, bus_partition int, bus_offset long, at long, msg_key string, value string").withColumn("arrival_ts", F.timestamp_seconds("at")).drop("at")


def test_copies_and_a_crash_between_folders(spark, scratch, monkeypatch):
    table = f"{scratch}/history"
    kept = lambda: sorted(r.msg_id for r in jobs.read_decoded(spark, table).collect())
    first = messages(spark, (1, 10, 1, "a"), (2, 11, 2, "a"), (3, 12, 1, "a"))
    jobs.merge_history_batch(first, table, 0)
    assert kept() == [1, 2]
    second = messages(spark, (4, 20, 2, "a"), (5, 21, 3, "b"), (6, 5, 1, "a"), (7, 22, 2, "c"))

    def dies_after_one_day(rows, table_dir, batch_id, by):
        write(rows.where("day = '2026-03-01'"), table_dir, batch_id, by)
        raise OSError

    write = jobs.write_part
    monkeypatch.setattr(jobs, "write_part", dies_after_one_day)
    with pytest.raises(OSError):
        jobs.merge_history_batch(second, table, 1)
    assert {1, 2} <= set(kept())  # nothing of the earlier batch is lost
    monkeypatch.setattr(jobs, "write_part", write)
    jobs.merge_history_batch(second, table, 1)
    # 4 is a copy of 2; 6 arrived before its copy 1, which it replaces.
    assert kept() == [2, 5, 6, 7]
    jobs.merge_history_batch(first, table, 2)
    assert kept() == [2, 5, 6, 7]


def test_only_days_with_corrections_are_searched(spark, scratch, capsys):
    table = f"{scratch}/history"

    def kept():
        rows = jobs.read_decoded(spark, table)
        capsys.readouterr()
        rows.explain()
        return sorted(r.msg_id for r in rows.collect()), "Join" in capsys.readouterr().out

    jobs.merge_history_batch(messages(spark, (1, 10, 1, "a"), (2, 11, 2, "a"), (3, 12, 3, "a")), table, 0)
    assert kept() == ([1, 2, 3], False)
    # 4 and 5 arrived before their copy 1, on a day that has the message 3 too.
    jobs.merge_history_batch(messages(spark, (4, 9, 1, "a")), table, 1)
    jobs.merge_history_batch(messages(spark, (5, 8, 1, "a")), table, 2)
    assert kept() == ([2, 3, 5], True)


def test_streamed_decode_equals_batch(spark, data_root):
    d = f"{data_root}/odd"
    got, exp = jobs.telemetry_stream_equivalence(spark, d), T.decode(spark.read.parquet(f"{d}/bus_messages.parquet"))
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in exp.collect()])


def test_differences_are_found(spark):
    rows = lambda *r: spark.createDataFrame(r, "k int, v array<int>")
    found = jobs.row_differences(rows((1, [1]), (2, None), (3, [3]), (5, [5]), (5, [5])), rows((1, [1]), (2, []), (4, [4]), (5, [5])), "k")
    assert sorted(r.k for r in found.collect()) == [2, 3, 4, 5]


def test_each_message_is_parsed_once(spark, scratch, monkeypatch):
    times = []
    parse = jobs.T.parse_messages
    monkeypatch.setattr(jobs.T, "parse_messages", lambda bus: times.append(1) or parse(bus))
    text = '{"ip": "m", "time": "2026-03-02 00:00:00.000"}'
    bus = spark.createDataFrame([(1, 0, 0, 5, text), (2, 0, 1, 4, text), (3, 0, 2, 6, "cut off {"), (4, 0, 3, 7, None)], "msg_id long, bus_partition int, bus_offset long, at long, value string")
    bus.selectExpr("* except (at)", "timestamp_seconds(at) as arrival_ts").write.parquet(f"{scratch}/bus")
    stream = spark.readStream.schema(spark.read.parquet(f"{scratch}/bus").schema).parquet(f"{scratch}/bus")
    jobs.start_decode(stream, f"{scratch}/decoded", f"{scratch}/rejects", f"{scratch}/checkpoint", True).awaitTermination()
    assert len(times) == 1
    assert [r.msg_id for r in jobs.read_decoded(spark, f"{scratch}/decoded").collect()] == [2]
    assert sorted((r.msg_id, r.value) for r in spark.read.parquet(f"{scratch}/rejects").collect()) == [(3, "cut off {"), (4, None)]


def test_equal_rows_are_compared_by_hash(spark, capsys):
    rows = spark.createDataFrame([(1, [None, 1], "a"), (2, [2], None), (3, [3], "c"), (3, [3], "c"), (4, [4], "d")], "k long, v array<int>, s string")
    other = spark.createDataFrame([(1, [1], "a"), (2, [2], None), (3, [3], "c"), (5, [5], "e")], rows.schema)
    found = {r.k: (r.left and len(r.left), r.right and len(r.right)) for r in jobs.row_differences(rows, other, "k").collect()}
    assert found == {1: (1, 1), 3: (2, 1), 4: (1, None), 5: (None, 1)}
    capsys.readouterr()
    same = jobs.row_differences(rows, rows, "k")
    same.explain()
    assert same.count() == 0 and "Exchange" not in capsys.readouterr().out
