"""Web archives (WARC 1.1): write pages as records and read them back.

Every record is a gzip member of its own, so an archive can be read from any
record on. A page whose payload was already archived becomes a ``revisit``
record, which carries headers but no payload.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanalytics.llm import storage

READ_BYTES = 1 << 20
PAGE_NAME = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVE_FILES = "path string, n_records bigint"
RECORDS = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, "
           "record_type string, refers_to bigint, payload binary")


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32, as archives label payloads."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _headers(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def _name(page_id: int | None) -> str:
    return f"<{PAGE_NAME}{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One archive record, uncompressed."""
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8",
                                        "Content-Length": len(payload)})
    block = http if refers_to is not None else http + payload
    return _headers("WARC/1.1", {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "WARC-Refers-To": None if refers_to is None else _name(refers_to),
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }) + block + b"\r\n\r\n"


def _members(stream) -> Iterator[bytes]:
    """Each gzip member's content, decompressed as the file is read."""
    waiting = stream.read(READ_BYTES)
    while waiting:
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if not waiting:
                raise ValueError("archive ends within a record")
            parts.append(member.decompress(waiting))
            waiting = member.unused_data if member.eof else stream.read(READ_BYTES)
        yield b"".join(parts)
        waiting = waiting or stream.read(READ_BYTES)


def _parse_headers(data: bytes, start: int) -> tuple[dict[str, str], int]:
    end = data.index(b"\r\n\r\n", start)
    lines = data[start:end].decode().split("\r\n")[1:]
    return {k.lower(): v.strip() for k, v in (line.split(":", 1) for line in lines)}, end + 4


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix(f"<{PAGE_NAME}").removesuffix(">")
    return int(number) if number else None


def read_records(stream) -> Iterator[tuple]:
    """Rows of ``RECORDS`` from one archive; a record cut short or altered raises ``ValueError``."""
    for data in _members(stream):
        if not data.startswith(b"WARC/"):
            raise ValueError("not an archive record")
        warc, at = _parse_headers(data, 0)
        length = int(warc["content-length"])
        block = data[at:at + length]
        if len(block) != length or data[at + length:] != b"\r\n\r\n":
            raise ValueError(f"record {warc['warc-record-id']} does not have its stated length")
        if warc["warc-block-digest"] != f"sha1:{digest(block)}":
            raise ValueError(f"record {warc['warc-record-id']} does not match its digest")
        http, body = _parse_headers(block, 0)
        payload = None if warc["warc-type"] == "revisit" else block[body:]
        stated = warc["warc-payload-digest"].removeprefix("sha1:")
        if payload is not None and digest(payload) != stated:
            raise ValueError(f"payload of {warc['warc-record-id']} does not match its digest")
        yield (_page(warc["warc-record-id"]), warc.get("warc-target-uri"), int(http["content-length"]),
               stated, warc["warc-type"], _page(warc.get("warc-refers-to")), payload)


def with_first_copy(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Pages with ``refers_to``: the largest page id of equal payloads, null on that page itself.

    Payloads under ``min_bytes`` never refer. Rows without a page id and repeated
    rows of the referred page are stored in full.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", "html", F.sha1(payload).alias("payload_key"))
    groups = (keyed.where(F.octet_length(F.coalesce("html", F.lit(""))) >= min_bytes)
              .groupBy("payload_key").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies"))
              .where("copies > 1"))
    revisits = (keyed.select("page_id", "payload_key").join(groups, "payload_key")
                .where("page_id <> refers_to").select("page_id", "payload_key", "refers_to").distinct())
    return keyed.join(revisits, ["page_id", "payload_key"], "left").select("page_id", "url", "html", "refers_to")


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, max_file_bytes: int = 1 << 30,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive pages (page_id, url, html); returns the committed list of files (path, n_records).

    A null html is an empty payload and a null url leaves its header out. ``date``
    is stated as the time of every record, as the pages carry none.
    """

    def write(batches):
        files, stream, written = [], None, 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if stream is None or written >= max_file_bytes:
                    if stream is not None:
                        stream.close()
                    uri, stream = storage.create_file(folder, ".warc.gz")
                    files.append([uri, 0])
                    written = 0
                packer = zlib.compressobj(wbits=31)
                data = record(page_id, url, (html or "").encode(), refers_to, date)
                data = packer.compress(data) + packer.flush()
                stream.write(data)
                written += len(data)
                files[-1][1] += 1
        if stream is not None:
            stream.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in files]), pa.array([f[1] for f in files], pa.int64())],
                ["path", "n_records"])

    return storage.stored(with_first_copy(pages, min_bytes).mapInArrow(write, ARCHIVE_FILES), "archive-list")


def read_archives(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read archives record by record, checking lengths and digests; revisits have a null payload."""

    def read(batches):
        names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

        def rows_to_batch(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for path in batch.column(0).to_pylist():
                with storage.open_file(path) as file:
                    rows, held = [], 0
                    for row in read_records(file):
                        rows.append(row if with_payload else (*row[:6], None))
                        held += len(rows[-1][6] or b"") + 200
                        if held >= 8 << 20:
                            yield rows_to_batch(rows)
                            rows, held = [], 0
                    if rows:
                        yield rows_to_batch(rows)

    return storage.one_task_per_file(files.select("path")).mapInArrow(read, RECORDS)
