"""Messages sent to a topic in the order of their series, and not again when a batch is repeated.

A series is what must stay in order, such as the lines of one file.  A batch is
first written to an outbox, with each message's place in its series, and then
sent in waves: places up to a million, then the next million, and so on.  Within
a wave each series goes through one task in order, so that no task gets more of
a long series than a wave, and a later wave starts when the one before has been
acknowledged.

Finished waves are noted.  After a stop, the batch goes on with the first wave
that isn't, less the messages that the topic already holds.  A topic that lets a
failed task's messages stand can still show one twice while a wave runs;
`message_id` tells readers so.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.streaming.io import exists, finished, subfolders

WAVE = 1_000_000
MESSAGE = "message_id string, key string, value string"


class Topic(Protocol):
    def send(self, messages: DataFrame) -> None:
        """Send (message_id, key, value) rows, each partition in its order."""

    def held(self, spark: SparkSession) -> DataFrame:
        """The message_id of every message that may belong to a wave that was stopped."""


class FolderTopic:
    """A topic kept as files, for replays and for sites without a bus."""

    def __init__(self, path: str):
        self.path = path

    def send(self, messages: DataFrame) -> None:
        messages.write.mode("append").parquet(self.path)

    def held(self, spark: SparkSession) -> DataFrame:
        return self.read(spark).select("message_id")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE).parquet(self.path) if exists(spark, self.path) else spark.createDataFrame([], MESSAGE)


class BusTopic:
    """A topic of the message bus; `since_ms` bounds how far back a stopped wave is looked for."""

    def __init__(self, servers: str, topic: str, since_ms: int = 0):
        self.options = {"kafka.bootstrap.servers": servers, "includeHeaders": "true"}
        self.topic, self.since_ms = topic, since_ms

    def send(self, messages: DataFrame) -> None:
        header = F.struct(F.lit("message_id").alias("key"), F.col("message_id").cast("binary").alias("value"))
        rows = messages.select("key", "value", F.array(header).alias("headers"))
        # One request at a time keeps the order when a request is repeated.
        rows.write.format("kafka").options(**self.options, **{"kafka.acks": "all", "kafka.max.in.flight.requests.per.connection": "1"}).option("topic", self.topic).save()

    def held(self, spark: SparkSession) -> DataFrame:
        rows = spark.read.format("kafka").options(**self.options, subscribe=self.topic, startingTimestamp=str(self.since_ms)).load()
        named = F.filter("headers", lambda h: h["key"] == "message_id")
        return rows.select(F.get(named, F.lit(0))["value"].cast("string").alias("message_id")).dropna()


def publish_in_order(messages: DataFrame, topic: Topic, outbox_dir: str, batch_id: int, series: Sequence[str], place: str, wave: int = WAVE) -> DataFrame:
    """Send the `value` of each row under its `key`, series by series in order of `place`; returns the batch as it was sent.

    `place` counts up within a series, from 1 on and with few gaps.  A batch
    that was written to the outbox before is sent as it stands there, whatever
    `messages` says now; one that was sent already is not sent again.
    """
    spark = messages.sparkSession
    batch, sent = f"{outbox_dir}/batch={batch_id}", f"{outbox_dir}/sent={batch_id}"
    resumed = batch_id in finished(spark, outbox_dir, "batch=")
    if not resumed:
        name = F.to_json(F.struct(F.lit(batch_id).alias("batch"), *series, place))
        rows = messages.withColumn("message_id", name).withColumn("wave", F.floor((F.col(place) - 1) / wave).cast("long"))
        rows.write.mode("overwrite").partitionBy("wave").parquet(batch)
    done = set(finished(spark, sent, "wave="))
    for number in sorted(int(n.removeprefix("wave=")) for n in subfolders(spark, batch, "wave=")):
        if number in done:
            continue
        rows = spark.read.parquet(f"{batch}/wave={number}")
        if resumed:
            rows = rows.join(topic.held(spark), "message_id", "left_anti")
            resumed = False  # later waves were never begun
        topic.send(rows.repartition(*series).sortWithinPartitions(*series, place).select("message_id", "key", "value"))
        spark.range(1).write.mode("overwrite").parquet(f"{sent}/wave={number}")
    return spark.read.schema(messages.schema).parquet(batch).select(*messages.columns)
