"""Log files read as text, and messages sent in order and once, also after a stop."""

import os
import random

import pytest

from millstream.functions.layouts import alarm_detail
from millstream.plans.logs import publish_lines
from millstream.plans.telemetry import machine_states, state_publish
from millstream.sources.logfiles import exported_lines, numbered_lines
from millstream.streaming.io import exists
from millstream.streaming.publish import FolderTopic, publish_in_order


class Failing(FolderTopic):
    """Takes the first messages of one wave and then stops."""

    def __init__(self, path, wave):
        super().__init__(path)
        self.wave = wave

    def send(self, messages):
        self.wave -= 1
        if self.wave < 0:
            super().send(messages.where("message_id like '%\"series\":1%'"))
            raise RuntimeError("stopped")
        super().send(messages)


def places(messages):
    """Per series, the places in the order in which they stand in a partition."""
    found = {}
    for r in messages:
        found.setdefault(r.key, []).append(int(r.value))
    return found


@pytest.fixture
def small_pieces(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "997")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_lines_keep_their_numbers_when_several_tasks_read_a_file(spark, scratch, small_pieces):
    rng = random.Random(3)
    texts = {"a b.txt": [f"{i} " + "x" * rng.choice([0, 5, 300, 2500]) for i in range(400)], "deep/b.txt": ["", "one\r", "", "ü"], "empty.txt": []}
    os.makedirs(f"{scratch}/deep")
    for name, lines in texts.items():
        with open(f"{scratch}/{name}", "w", newline="") as f:
            f.write("\n".join(lines))
    assert spark.read.text(f"{scratch}/a b.txt").rdd.getNumPartitions() > 5
    rows = numbered_lines(spark, scratch).collect()
    for name, lines in texts.items():
        found = sorted((r.line_no, r.line) for r in rows if r.path.replace("%20", " ").endswith(name))
        assert found == list(enumerate(lines, 1))
    files = spark.createDataFrame([(7, f"{scratch}/deep/b.txt")], "file_id long, path string")
    listed = [r for r in exported_lines(spark, files, scratch).collect() if r.file_id is not None]
    assert sorted((r.line_no, r.line) for r in listed) == list(enumerate(texts["deep/b.txt"], 1))
    assert len({r.line_uid for r in listed}) == 4


@pytest.mark.parametrize("stop", [None, 0, 1, 2])
def test_messages_are_in_order_and_sent_once(spark, scratch, stop):
    rows = [(s, p, str(s), str(p)) for s in (1, 2, 3) for p in range(1, 26 if s == 1 else 8)]
    random.Random(1).shuffle(rows)
    messages = spark.createDataFrame(rows, "series int, place int, key string, value string")
    topic = FolderTopic(f"{scratch}/topic")
    send = lambda t: publish_in_order(messages, t, f"{scratch}/outbox", 4, ["series"], "place", wave=10)
    if stop is not None:
        with pytest.raises(RuntimeError):
            send(Failing(topic.path, stop))
    for _ in range(2):  # the second time sends nothing
        assert sorted(tuple(r) for r in send(topic).collect()) == sorted(rows)
        assert sorted((int(r.key), int(r.value)) for r in topic.read(spark).collect()) == sorted(r[:2] for r in rows)


def test_a_wave_starts_after_the_one_before(spark, scratch):
    sent = []

    class Listening(FolderTopic):
        def send(self, messages):
            sent.append(places(messages.collect()))

    rows = [(1, p, "k", str(p)) for p in range(30, 0, -1)]
    messages = spark.createDataFrame(rows, "series int, place int, key string, value string").repartition(5)
    publish_in_order(messages, Listening(scratch), f"{scratch}/outbox", 0, ["series"], "place", wave=12)
    assert [w["k"] for w in sent] == [list(range(1, 13)), list(range(13, 25)), list(range(25, 31))]


def test_rejected_lines_are_set_aside(spark, scratch):
    # Log lines made up for the test.
    lines = spark.createDataFrame([(1, 5, 1, 'x {"topic":"a"'), (2, 5, 2, ""), (3, None, 1, '"topic"'), (4, 6, 1, '"topic"')], "line_uid long, file_id long, line_no int, line string")
    files = spark.createDataFrame([(5, "10.0.0.1", None)], "file_id long, ip string, machine_id string")
    topic = FolderTopic(f"{scratch}/topic")
    for _ in range(2):
        sent = publish_lines(lines, files, topic, f"{scratch}/outbox", f"{scratch}/rejected").collect()
        assert [r.value for r in sent] == [r.value for r in topic.read(spark).collect()] == ['{"ip":"10.0.0.1","id":"null","topic":"a"}']
        assert {(r.line_uid, r.reason) for r in spark.read.parquet(f"{scratch}/rejected").collect()} == {(2, "no_topic"), (3, "no_file"), (4, "no_file")}
    assert publish_lines(lines.limit(0), files, topic, f"{scratch}/none", f"{scratch}/rejected", 1).count() == 0
    assert exists(spark, f"{scratch}/none")


def test_states_are_published_by_time(spark, data_root, scratch):
    d = f"{data_root}/odd"
    states = machine_states(spark, d).select("ip", "event_time", "arrival_ts", "msg_id", alarm_detail().alias("value")).collect()
    for _ in range(2):
        assert sorted(tuple(r) for r in state_publish(spark, d, scratch).collect()) == sorted((r.msg_id, r.ip, r.value) for r in states)
    sent = {}
    for r in FolderTopic(f"{scratch}/topic").read(spark).collect():
        sent.setdefault(r.key, []).append(r.value)
    ordered = {}
    for r in sorted(states, key=lambda r: tuple(r)[1:4]):
        ordered.setdefault(r.ip, []).append(r.value)
    assert sent == ordered
