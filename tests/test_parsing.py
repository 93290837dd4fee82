"""Texts made up for the test: what follows a JSON object, and carriage returns at the end of log lines."""

from millstream.sources.logfiles import clean_line
from millstream.sources.telemetry import decode, parse_messages

GOOD = '{"ip":"10.0.0.1","id":"H","time":"2026-03-02 00:00:00.000","more":{"a":[{}]}}'


def test_only_one_object_with_nothing_after_it_is_valid(spark):
    bad = [GOOD + GOOD, GOOD + "}", GOOD + " junk}", GOOD + "," + GOOD, GOOD + "] junk}", GOOD + ',"x":{}', GOOD + "}] junk}", "[" + GOOD + "]"]
    rows = [(i, 0, i, None, text) for i, text in enumerate([GOOD, f"\n {GOOD} \n", *bad])]
    bus = spark.createDataFrame(rows, "msg_id long, bus_partition int, bus_offset long, arrival_ts timestamp, value string")
    reasons = [r.reason for r in parse_messages(bus).orderBy("msg_id").collect()]
    assert reasons == [None, None] + ["not_json"] * len(bad)


def test_one_carriage_return_is_removed(spark):
    lines = spark.createDataFrame([("a\r\r",), ("a\r",), ("a\r\n",), ("a",)], "line string")
    assert [r[0] for r in lines.select(clean_line()).collect()] == ["a\r", "a", "a\r\n", "a"]


def test_decoding_starts_no_job_until_it_is_asked_for(spark, data_root):
    bus = spark.read.parquet(f"{data_root}/sf0.001/bus_messages.parquet")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("decode", "building only")
    plan = decode(bus)._jdf.queryExecution().executedPlan().toString()
    assert not tracker.getJobIdsForGroup("decode")
    spark.sparkContext.setJobGroup("other", "")
    assert plan.count("Exchange hashpartitioning") == 1
