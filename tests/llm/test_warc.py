"""WARC archives: exact round trips, damaged archives, revisits."""

import base64
import gzip
import hashlib
import io

import pytest

from rivulet.llm.warc import archive_pages, archived_pages, encode_record, read_records, read_warc
from rivulet.session import scratch_path

DATE = "2024-01-01T00:00:00Z"


def sha1(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


class Trickle(io.BytesIO):
    """A stream that returns few bytes at a time."""

    def read(self, size=-1):
        return super().read(min(size, 7) if size > 0 else 7)


@pytest.mark.parametrize("stream", [io.BytesIO, Trickle])
def test_round_trip(stream):
    payloads = [b"", b"\r\n\r\n", "<p>É</p>".encode(), b"x" * 3_000_000, gzip.compress(b"inside")]
    data = b"".join(encode_record(f"urn:{i}", "http://a b\r\n", p, None, DATE) for i, p in enumerate(payloads))
    data += encode_record("urn:9", None, payloads[2], "urn:2", DATE)
    *responses, revisit = read_records(stream(data))
    assert [r["payload"] for r in responses] == payloads
    assert [r["payload_digest"] for r in responses] == [sha1(p) for p in payloads]
    assert {r["uri"] for r in responses} == {"http://a%20b%0D%0A"}
    assert (revisit["record_type"], revisit["refers_to"], revisit["payload"]) == ("revisit", "urn:2", None)
    assert (revisit["payload_bytes"], revisit["payload_digest"]) == (len(payloads[2]), sha1(payloads[2]))
    assert all(r["problem"] is None for r in [*responses, revisit])
    # Each record can be read on its own, from its position.
    assert next(read_records(io.BytesIO(data[responses[2]["position"] :])))["record_id"] == "urn:2"


def test_damaged_archives():
    good = encode_record("urn:1", None, b"abcd", None, DATE)
    # Deliberately damaged for the test.
    changed = gzip.compress(gzip.decompress(good).replace(b"abcd", b"abXd"))
    short = gzip.compress(gzip.decompress(good).replace(b"abcd", b"ab"))
    assert [r["problem"] for r in read_records(io.BytesIO(changed + good))] == ["wrong block and payload digest", None]
    for bad in (good[:-9], b"not gzip at all", short):
        first, last = read_records(io.BytesIO(good + bad))
        assert first["problem"] is None
        assert last["problem"].startswith("unreadable")
    assert list(read_records(io.BytesIO(b""))) == []


def test_odd_pages(spark):
    rows = [(1, "u", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "other"), (6, "u", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    read = lambda df, least: {
        r["record_id"][9:]: (r["record_type"], r["refers_to"], r["payload_bytes"], r["payload"] and bytes(r["payload"]))
        for r in read_warc(archive_pages(df, scratch_path(spark, "warc"), least)).collect()
    }
    got = read(pages, 0)
    assert got == {
        "1": ("revisit", "urn:page:6", 4, None),
        "2": ("revisit", "urn:page:6", 4, None),
        "3": ("revisit", "urn:page:4", 0, None),
        "4": ("response", None, 0, b""),
        "5": ("response", None, 5, b"other"),
        "6": ("response", None, 4, b"same"),
    }
    assert {kind for kind, *_ in read(pages, 5).values()} == {"response"}
    assert read(pages.limit(0), 0) == {}


def test_pages(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    html = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{root}/pages.parquet").collect()}
    last = {h: max(i for i, x in html.items() if x == h) for h in set(html.values())}
    got = {r["page_id"]: tuple(r)[1:] for r in archived_pages(spark, root).collect()}
    want = {
        i: (len(h), sha1(h), *(("response", None) if last[h] == i else ("revisit", last[h])), None) for i, h in html.items()
    }
    assert got == want
