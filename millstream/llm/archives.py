"""WARC archives of pages, made seekable.

An archive written as one gzip stream can only be read from its start.  The
normaliser inflates such a stream once, writes each record as a gzip member of
its own, and notes beside the archive where each member begins.  Any record can
then be read alone.

Archives go to a folder that all executors share.  A task names its files
anew at each attempt and returns the names as rows, so that what a lost or
repeated attempt left behind is never read.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.session import checkpoint_root
from millstream.sources.tables import read_table

SHARED_BYTES = 100  # shorter payloads are stored again and again
ARCHIVE_BYTES = 256 << 20
CHUNK = 1 << 20
GZIP = 31
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    head: dict[str, str]
    http: dict[str, str]
    payload: bytes


def record_bytes(page_id, url: str | None, payload: bytes, digest: str, refers_to=None) -> bytes:
    """A response with its payload, or a revisit that names the response holding the same payload."""
    name = lambda key: f"<urn:page:{'' if key is None else key}>"
    again = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if again else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if again else 'response'}",
        f"WARC-Record-ID: {name(page_id)}",
        f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {re.sub(r'[^!-~]', lambda m: quote(m[0], errors='replace'), url or 'about:blank')}",
        f"WARC-Payload-Digest: sha256:{digest}",
        *([f"WARC-Refers-To: {name(refers_to)}", f"WARC-Profile: {PROFILE}"] if again else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(data: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in data.decode().split("\r\n")[1:])


def inflate(source) -> Iterator[bytes]:
    """The content of a gzip file of one or many members, piece by piece; a file that was cut off is an error."""
    inflater, inside = zlib.decompressobj(GZIP), False
    while data := source.read(CHUNK):
        while data:
            yield inflater.decompress(data)
            data, inside = inflater.unused_data, not inflater.eof
            if inflater.eof:
                inflater = zlib.decompressobj(GZIP)
    if inside:
        raise ValueError("the archive ends within a member")


def split_records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Each record of an inflated archive, whole; only one is held at a time."""
    held, need = bytearray(), 0
    for piece in pieces:
        held += piece
        while True:
            if not need:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                need = end + 8 + int(_fields(bytes(held[:end]))["Content-Length"])
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = 0
    if held:
        raise ValueError("the archive ends within a record")


def parse_record(data: bytes) -> Record:
    head, _, rest = data.partition(b"\r\n\r\n")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    return Record(_fields(head), _fields(http), payload)


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """One row (archive) per file written: gzip streams of many records each; pages: (id, url, html, digest, refers_to)."""

    def write(batches):
        files, base = fs.FileSystem.from_uri(folder)
        out, size, names = None, 0, []
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    names.append(f"{base}/{uuid.uuid4()}.warc.gz")
                    out, packer, size = files.open_output_stream(names[-1], compression=None), zlib.compressobj(6, zlib.DEFLATED, GZIP), 0
                data = record_bytes(row["id"], row["url"], (row["html"] or "").encode(), row["digest"], row["refers_to"])
                out.write(packer.compress(data))
                size += len(data)
                if size >= archive_bytes:
                    out.write(packer.flush())
                    out.close()
                    out = None
        if out is not None:
            out.write(packer.flush())
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], names=["archive"])

    return pages.mapInArrow(write, "archive string")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """(archive, index) per input archive: a copy with one gzip member per record, and lines `offset length id` beside it."""

    def normalise(batches):
        files, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            made = []
            for name in batch.column(0).to_pylist():
                target = f"{base}/{uuid.uuid4()}.members.warc.gz"
                with files.open_input_stream(name, compression=None) as source, files.open_output_stream(target, compression=None) as out, files.open_output_stream(f"{target}.index") as index:
                    at = 0
                    for record in split_records(inflate(source)):
                        packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
                        member = packer.compress(record) + packer.flush()
                        key = _fields(record[: record.find(b"\r\n\r\n")])["WARC-Record-ID"]
                        out.write(member)
                        index.write(f"{at} {len(member)} {key}\n".encode())
                        at += len(member)
                made.append(target)
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.string()), pa.array([f"{m}.index" for m in made], pa.string())], names=["archive", "index"])

    return archives.mapInArrow(normalise, "archive string, index string")


def read_records(archives: DataFrame, folder: str, id_type: str = "bigint") -> DataFrame:
    """(id, record_type, refers_to, payload_bytes, payload_digest, payload) per record, each read by its place in the index."""

    def read(batches):
        files, _ = fs.FileSystem.from_uri(folder)
        key = lambda text: (text or "")[len("<urn:page:") : -1] or None
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_input_stream(row["index"]) as index:
                    places = [line.split(b" ", 2) for line in index.read().splitlines()]
                with files.open_input_file(row["archive"]) as archive:
                    rows, size = [], 0
                    for offset, length, _ in places:
                        r = parse_record(zlib.decompress(archive.read_at(int(length), int(offset)), GZIP))
                        kind = r.head["WARC-Type"]
                        rows.append((key(r.head["WARC-Record-ID"]), kind, key(r.head.get("WARC-Refers-To")), int(r.http["Content-Length"]), r.head["WARC-Payload-Digest"].removeprefix("sha256:"), r.payload if kind == "response" else None))
                        size += len(r.payload)
                        if size > 4 * CHUNK:
                            yield _records(rows)
                            rows, size = [], 0
                    yield _records(rows)

    found = archives.mapInArrow(read, "id string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary")
    return found.withColumns({"id": F.col("id").cast(id_type), "refers_to": F.col("refers_to").cast(id_type)})


def _records(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    names = ["id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kinds[i]) for i in range(6)], names=names)


def archive_pages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", text_col: str = "html") -> DataFrame:
    """(archive, index) for seekable archives of all rows, in a new folder below `folder`.

    Of equal payloads of at least SHARED_BYTES bytes, the one with the
    smallest id is stored and the others refer to it.  Null texts are empty
    payloads.  Rows that repeat the smallest id are all stored.  A null id is
    never referred to, nor refers, unless all its copies' ids are null.
    """
    home = f"{folder.rstrip('/')}/archives-{uuid.uuid4()}"
    files, base = fs.FileSystem.from_uri(home)
    files.create_dir(base)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(text_col, F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    first = rows.where(F.octet_length("html") >= SHARED_BYTES).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    told = rows.join(first, "digest", "left").select("id", "url", "html", "digest", F.when(F.col("id") != F.col("first"), F.col("first")).alias("refers_to"))
    written = write_archives(told, home).checkpoint()
    return normalise_archives(written, home).checkpoint()


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its archive gives it back: size and digest of the payload, and which record holds it."""
    pages = read_table(spark, data_dir, "pages")
    folder = checkpoint_root(spark)
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    found = read_records(archive_pages(pages, folder), folder)
    digest = F.when(F.col("record_type") == "response", F.sha2("payload", 256)).otherwise(F.col("payload_digest"))
    return found.select(F.col("id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")
