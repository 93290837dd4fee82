"""Pages written to archives, normalised and read back."""

import gzip
import hashlib
import io
import zlib

import pytest
from pyspark.sql import functions as F

from millstream.llm.archives import archive_pages, inflate, parse_record, read_records, record_bytes, split_records


def test_streams_and_members_hold_the_same_records():
    records = [record_bytes(i, "http://a/é b\r\nX: 1", b"\r\n\r\n" * i, "00") for i in range(5)] + [record_bytes(9, None, b"x" * 3_000_000, "00", refers_to=1)]
    for data in (gzip.compress(b"".join(records)), b"".join(map(gzip.compress, records))):
        found = list(split_records(inflate(io.BytesIO(data))))
        assert found == records
    assert parse_record(records[3]).payload == b"\r\n\r\n" * 3
    assert parse_record(records[5]).http["Content-Length"] == "3000000"


def test_archives_that_were_cut_off():
    # Cut between two records, where only the compressed stream tells that more is missing.
    records, packer = [record_bytes(i, "http://a", b"text", "00") for i in range(4)], zlib.compressobj(6, zlib.DEFLATED, 31)
    data = b"".join(packer.compress(r) for r in records[:2]) + packer.flush(zlib.Z_FULL_FLUSH)
    with pytest.raises(ValueError, match="within a member"):
        list(split_records(inflate(io.BytesIO(data))))
    data += b"".join(map(packer.compress, records[2:])) + packer.flush()
    assert list(split_records(inflate(io.BytesIO(data)))) == records


def test_pages_come_back(spark, scratch):
    same = "é" * 60
    rows = [(3, "http://x", same), (1, "http://y", same), (2, None, same), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u", ""), (8, "u", "z" * 2_000_000), (8, "u", "z" * 2_000_000), (None, "u", "n" * 100)]
    pages = spark.createDataFrame([(*r, "q") for r in rows], "page_id long, url string, html string, digest string").repartition(3)
    folder = f"file://{scratch}"
    found = read_records(archive_pages(pages, folder), folder).collect()
    refers = {3: 1, 2: 1}
    expected = sorted((i or 0, refers.get(i) or 0, len((t or "").encode()), hashlib.sha256((t or "").encode()).hexdigest()) for i, _, t in rows)
    assert sorted((r.id or 0, r.refers_to or 0, r.payload_bytes, r.payload_digest) for r in found) == expected
    assert all((r.payload is None) == (r.record_type == "revisit") for r in found)
    assert all(hashlib.sha256(r.payload).hexdigest() == r.payload_digest for r in found if r.payload is not None)
    assert read_records(archive_pages(pages.where(F.lit(False)), folder), folder).count() == 0
