"""Decoding raw bus messages into typed telemetry rows.

A bus message carries one JSON object per machine event.  Decoding parses the
text once into a variant value and reads every field from it, so the type of
each field is known: `ip` must be non-empty text, `time` either wire-format
text or an integer of epoch milliseconds.  Everything else is rejected with a
reason instead of failing the job.  Replayed copies (identical value text) are
reduced to the copy that arrived first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millstream.functions.timefmt import parse_wire_time

DECODED_COLUMNS = [
    "msg_id", "bus_partition", "bus_offset", "arrival_ts", "ip", "machine_id", "event_time",
    "aut", "run", "alarm", "mp", "sp", "cnt", "door", "an", "am", "tml", "tul",
]
REJECT_COLUMNS = ["msg_id", "bus_partition", "bus_offset", "value", "reason"]

_TEXT_FIELDS = ["aut", "run", "alarm", "mp", "sp"]
_INT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _get(v: Column, field: str, typ: str) -> Column:
    return F.try_variant_get(v, f"$.{field}", typ)


def _kind(v: Column, field: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant"))


def is_one_object(text: Column) -> Column:
    """Whether a text is one JSON object with nothing after it.

    Spark's parser ignores what follows the first value.  Where a brace closes
    before the end, the text must therefore also parse as the only element of a
    list and as the value of a field.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = listed.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    whole = alone & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return text.rlike(r"^\s*\{[\s\S]*\}\s*$") & (~text.rlike(r"\}[\s\S]*\}") | whole)


def reading_time(v: Column) -> Column:
    """Event time of a parsed reading: wire-format text or an integer of epoch milliseconds, else null."""
    kind = _kind(v, "time")
    return F.when(kind.isin(*_INT_TYPES), F.timestamp_millis(_get(v, "time", "bigint"))).when(
        kind == "STRING", parse_wire_time(_get(v, "time", "string"))
    )


def reading_fields(v: Column) -> list[Column]:
    """What a parsed reading says about the machine, in the order of the decoded columns."""
    types = {**dict.fromkeys(_TEXT_FIELDS, "string"), "cnt": "int", "door": "int", "an": "array<string>", "am": "array<string>",
             "tml": "array<int>", "tul": "array<int>"}
    return [_get(v, name, kind).alias(name) for name, kind in types.items()]


def parse_messages(bus: DataFrame) -> DataFrame:
    """Every bus message with its decoded fields and `reason` (null when valid)."""
    v = F.col("_v")
    # The text is parsed once per message, inside a one-row generator: checks on
    # the parsed fields then cannot be pushed below it (a pushed-down filter
    # would repeat the parse for every field it reads).
    as_object = F.when(is_one_object(F.col("value")), F.try_parse_json(F.col("value")))
    parsed = bus.select("*", F.inline(F.array(F.struct(as_object.alias("_v")))))
    ip_kind = _kind(v, "ip")
    event_time = reading_time(v)
    ip = _get(v, "ip", "string")
    reason = (
        F.when(v.isNull(), F.lit("not_json"))
        .when(ip_kind.isNull() | (ip_kind != "STRING") | (ip == ""), F.lit("no_ip"))
        .when(event_time.isNull(), F.lit("bad_time"))
    )
    fields = [
        ip.alias("ip"),
        _get(v, "id", "string").alias("machine_id"),
        event_time.alias("event_time"),
        *reading_fields(v),
    ]
    return parsed.select(
        "msg_id", "bus_partition", "bus_offset", "arrival_ts", "value", reason.alias("reason"), *fields
    )


def rejects(bus: DataFrame) -> DataFrame:
    """Messages that cannot be decoded, every copy, with the first reason that applies."""
    return parse_messages(bus).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def valid_messages(bus: DataFrame) -> DataFrame:
    """Decodable messages, replayed copies included."""
    return parse_messages(bus).where(F.col("reason").isNull())


def drop_replays(bus: DataFrame) -> DataFrame:
    """Keep one message per value text: the earliest arrival, then the smallest msg_id.

    Runs on the raw bus columns, before any parsing, so the one shuffle it needs
    moves only the narrow raw rows and each distinct text is parsed once.  The
    window is partitioned by a 64-bit hash of the text and the text itself, so
    the sort compares hashes first and rarely touches the long text.  Replays
    are a few copies of one text, so no partition of this window is large.
    """
    w = Window.partitionBy(F.xxhash64("value"), F.col("value")).orderBy("arrival_ts", "msg_id")
    return bus.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def decode(bus: DataFrame) -> DataFrame:
    """Typed telemetry rows: valid messages, one per distinct value text."""
    raw = bus.select("msg_id", "bus_partition", "bus_offset", "arrival_ts", "value").where(
        F.col("value").isNotNull()
    )
    return valid_messages(drop_replays(raw)).select(*DECODED_COLUMNS)
