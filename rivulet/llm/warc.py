"""Write web pages as WARC archives, and read archives record by record.

Each record is one gzip member, so a reader can start at any record and a damaged
one is found by its position.  A page whose payload another page also has is written
once, as a response; the others become revisit records, which carry the digest and the
HTTP header but no payload.

The reader goes through an archive once, from front to back.  It decompresses a
piece at a time, takes from the record's header how many bytes belong to it, and checks
them against the record's digests.  Archives are spread over tasks; no task holds more than a record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import scratch_path, spread, stored
from rivulet.sources.tables import read_table

PIECE = 1 << 20
END = b"\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = (
    "archive string, position long, record_type string, record_id string, uri string, "
    "payload_bytes long, payload_digest string, refers_to string, payload binary, problem string"
)


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def encode_record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record as a gzip member; a revisit if ``refers_to`` names another record."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri) if uri else None,
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "WARC-Profile": SAME_PAYLOAD if refers_to else None,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items() if value)]
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress("\r\n".join(lines).encode() + END + block + END) + packer.flush()


class Members:
    """The content of successive gzip members of a stream, decompressed as it is asked for."""

    def __init__(self, stream: BinaryIO) -> None:
        self.stream = stream
        self.raw = b""
        self.position = 0

    def start(self) -> bool:
        """Go to the next member; false at the end of the stream."""
        self.raw = self.raw or self.stream.read(PIECE)
        self.unpacker = zlib.decompressobj(wbits=31)
        self.plain = b""
        return bool(self.raw)

    def more(self) -> bytes:
        """The next piece of this member; empty at its end."""
        while not self.unpacker.eof:
            self.raw = self.raw or self.stream.read(PIECE)
            if not self.raw:
                raise ValueError("the archive ends inside a record")
            given = len(self.raw)
            piece = self.unpacker.decompress(self.raw, PIECE)
            self.raw = self.unpacker.unused_data if self.unpacker.eof else self.unpacker.unconsumed_tail
            self.position += given - len(self.raw)
            if piece:
                return piece
        return b""

    def until(self, mark: bytes) -> bytes:
        while mark not in self.plain:
            piece = self.more()
            if not piece:
                raise ValueError("a record has no end of header")
            self.plain += piece
        head, _, self.plain = self.plain.partition(mark)
        return head

    def take(self, size: int) -> bytes:
        parts, held = [self.plain], len(self.plain)
        while held < size:
            piece = self.more()
            if not piece:
                raise ValueError("a record is shorter than its content length")
            parts.append(piece)
            held += len(piece)
        data = b"".join(parts)
        self.plain = data[size:]
        return data[:size]


def fields_of(head: bytes) -> dict[str, str]:
    lines = re.sub(rb"\r\n[ \t]+", b" ", head).decode("utf-8", "replace").split("\r\n")
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """All records of an archive in order.

    A record whose digests do not match is returned with a ``problem``.  What cannot
    be read at all ends the archive with a last row that says why.
    """
    members = Members(stream)
    while True:
        position = members.position
        try:
            if not members.start():
                return
            head = fields_of(members.until(END))
            block = members.take(int(head["content-length"]))
            if members.take(len(END)) != END or members.plain or members.more():
                raise ValueError("a record does not end where its content length says")
        except (ValueError, KeyError, zlib.error) as error:
            yield {"position": position, "problem": f"unreadable: {error}"}
            return
        kind, payload, size = head.get("warc-type"), block, len(block)
        if head.get("content-type", "").startswith("application/http"):
            http, _, payload = block.partition(END)
            size = len(payload) if kind != "revisit" else int(fields_of(http).get("content-length", 0))
        said = {name: head.get(f"warc-{name}-digest", "").removeprefix("sha1:") for name in ("payload", "block")}
        checks = [("block", block)] if kind == "revisit" else [("block", block), ("payload", payload)]
        wrong = [name for name, data in checks if said[name] and said[name] != digest(data)]
        yield {
            "position": position,
            "record_type": kind,
            "record_id": head.get("warc-record-id", "").strip("<>"),
            "uri": head.get("warc-target-uri"),
            "payload_bytes": size,
            "payload_digest": said["payload"] or (None if kind == "revisit" else digest(payload)),
            "refers_to": head.get("warc-refers-to", "").strip("<>") or None,
            "payload": None if kind == "revisit" else payload,
            "problem": f"wrong {' and '.join(wrong)} digest" if wrong else None,
        }


def write_warc(records: DataFrame, folder: str) -> DataFrame:
    """Write one archive for each partition into ``folder`` and return their names as ``archive``.

    ``records`` has ``record_id`` and ``uri`` (strings), ``payload`` (binary, null: empty) and
    ``refers_to`` (a record id for revisits, else null).  ``folder`` is on storage
    that all executors share.  A task that is run again writes a new file, and
    only the files of tasks that count are returned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if len(b)), None)
        if first is None:
            return
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name, date = f"{uuid.uuid4().hex}.warc.gz", datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in chain([first], batches):
                columns = (batch.column(c) for c in ("record_id", "uri", "payload", "refers_to"))
                for record_id, uri, payload, refers_to in zip(*columns, strict=True):
                    out.write(encode_record(record_id.as_py(), uri.as_py(), payload.as_py() or b"", refers_to.as_py(), date))
        yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"]})

    return stored(records.mapInArrow(run, "archive string"), "warc-archives")


def read_warc(archives: DataFrame, payload: bool = True) -> DataFrame:
    """The records of all files named in column ``archive``, one row each, with the columns of ``RECORD``.

    ``payload_bytes`` and ``payload_digest`` describe the whole payload, for
    revisits as their headers state it.  Without ``payload`` the payloads are checked
    but not returned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [(c, {"long": pa.int64(), "binary": pa.binary()}.get(kind, pa.string())) for c, kind in (f.split() for f in RECORD.split(", "))]
        )
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                store, path = fs.FileSystem.from_uri(archive)
                with store.open_input_stream(path, compression=None) as stream:
                    rows, size = [], 0
                    for record in read_records(stream):
                        size += len(record.get("payload") or b"") if payload else 500
                        rows.append(record | {"archive": archive} | ({} if payload else {"payload": None}))
                        if size > PIECE * 8:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    found = spread(archives.select("archive"), "archive").mapInArrow(run, RECORD)
    return found if payload else found.drop("payload")


def archive_pages(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives, equal payloads once.

    Of pages with equal html of at least ``least_bytes`` bytes, the one with the largest id is
    the response that the others refer to.  Null html counts as empty.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    prints = pages.select("page_id", F.sha1(html).alias("print"), F.length(html).alias("size")).where(F.col("size") >= least_bytes)
    shared = prints.groupBy("print").agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1")
    revisits = prints.join(shared, "print").where("page_id <> response").select("page_id", "response")
    name = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    return write_warc(
        pages.join(revisits, "page_id", "left").select(
            name("page_id").alias("record_id"), F.col("url").alias("uri"), html.alias("payload"), name("response").alias("refers_to")
        ),
        folder,
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all web pages, read the archives back, and list what they hold for each page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    records = read_warc(archive_pages(pages, scratch_path(spark, "warc")), payload=False)
    page = lambda c: F.substring_index(c, ":", -1).cast("long")
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "problem"
    )
