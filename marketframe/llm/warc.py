"""Writes pages to WARC archives, rewrites them for random access, reads back.

Crawlers often compress an archive as one gzip stream, which can only be read
from its start. The normaliser inflates such a file once, as a stream, and
rewrites every record as a gzip member of its own; a sidecar index (CDXJ)
gives each record's place. On the way, records that repeat another record's
payload become short revisit records.

Each task writes its own files to a shared folder, under names no other
attempt uses; a stored manifest lists the files of the attempts that counted.
Only one record is in memory at a time.

A null html counts as an empty payload; a null url leaves out the header.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Payloads shorter than this are stored again instead of being referred to.
MIN_REVISIT = 1000
#: A task starts a new archive when this many bytes have gone into one.
ARCHIVE_BYTES = 256 << 20
CRLF = b"\r\n"
GZIP = zlib.MAX_WBITS | 16
LEVEL = 4
RECORDS = "archive string, page_id long, payload_bytes long, payload_digest string, offset long, length long"


def _open(path: str, write: bool = False):
    """A stream to ``path`` in whatever store its scheme names."""
    store, inner = fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")
    if not write:
        return store.open_input_stream(inner, compression=None)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    return store.open_output_stream(inner, compression=None)


def _header(**fields) -> bytes:
    lines = ["WARC/1.1", *(f"{k.replace('_', '-')}: {v}" for k, v in fields.items() if v is not None)]
    return "\r\n".join(lines).encode() + 2 * CRLF


def response_record(page_id, url: str | None, payload: bytes, date: str) -> tuple[bytes, str]:
    """A response record and its payload's digest."""
    digest = hashlib.sha1(payload).hexdigest()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = _header(
        WARC_Type="response",
        WARC_Record_ID=f"<urn:page:{'' if page_id is None else page_id}>",
        WARC_Date=date,
        WARC_Target_URI=None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=~"),
        WARC_Payload_Digest=f"sha1:{digest}",
        Content_Type="application/http; msgtype=response",
        Content_Length=len(http) + len(payload),
    )
    return head + http + payload + 2 * CRLF, digest


def as_revisit(head: dict[str, str], block: bytes, refers_to: int) -> bytes:
    """The record without its payload, referring to the page that has it."""
    http = block[: block.index(2 * CRLF) + 4]
    fields = {k.replace("-", "_"): v for k, v in head.items()}
    fields |= {
        "WARC_Type": "revisit",
        "WARC_Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC_Refers_To": f"<urn:page:{refers_to}>",
        "Content_Length": len(http),
    }
    return _header(**fields) + http + 2 * CRLF


def inflate(path: str, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The file's content in pieces, be it one gzip stream or many members."""
    with _open(path) as source:
        member = zlib.decompressobj(GZIP)
        while data := source.read(chunk):
            while data:
                yield member.decompress(data)
                data = member.unused_data
                if member.eof:
                    member = zlib.decompressobj(GZIP)


def read_records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an archive."""
    pieces, held = inflate(path), bytearray()

    def take(size: int) -> bytes:
        while len(held) < size:
            held.extend(next(pieces))
        out = bytes(held[:size])
        del held[:size]
        return out

    while True:
        while (end := held.find(2 * CRLF)) < 0:
            piece = next(pieces, None)
            if piece is None:
                if held:
                    raise ValueError(f"{path} ends inside a record")
                return
            held.extend(piece)
        lines = take(end + 4).decode().split("\r\n")[1:-2]
        head = dict(line.split(": ", 1) for line in lines)
        block = take(int(head["Content-Length"]) + 4)
        yield head, block[:-4]


def _page(urn: str | None) -> int | None:
    found = re.search(r"urn:page:(-?\d+)>", urn or "")
    return int(found[1]) if found else None


def write_monolithic(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Writes pages (page_id, url, html) as archives of one gzip stream each.
    Per record: archive, page_id, payload_bytes and payload_digest."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = None
        for batch in batches:
            rows = []
            for page_id, url, html in zip(batch["page_id"], batch["url"], batch["html"]):
                if out is None:
                    path, size, packer = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
                    out = _open(path, write=True)
                page_id = None if page_id is None or page_id != page_id else int(page_id)
                payload = (html or "").encode()
                record, digest = response_record(page_id, url, payload, date)
                out.write(packer.compress(record))
                size += len(record)
                rows.append((path, page_id, len(payload), digest, None, None))
                if size >= ARCHIVE_BYTES:
                    out.write(packer.flush())
                    out = out.close()
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORDS.split(", ")]).astype({"page_id": "Int64", "offset": "Int64", "length": "Int64"})
        if out is not None:
            out.write(packer.flush())
            out.close()

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInPandas(run, RECORDS).drop("offset", "length")


def find_revisits(records: DataFrame, min_bytes: int = MIN_REVISIT) -> DataFrame:
    """Per archive, ``revisits``: page, digest and refers_to of the records
    whose payload another record keeps. Of equal payloads, that of the largest
    page_id is kept."""
    large = records.where((F.col("payload_bytes") >= min_bytes) & F.col("page_id").isNotNull())
    kept = large.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"))
    repeats = large.join(kept, "payload_digest").where("page_id < refers_to")
    per_archive = repeats.groupBy("archive").agg(F.collect_list(F.struct("page_id", "payload_digest", "refers_to")).alias("revisits"))
    return records.select("archive").distinct().join(per_archive, "archive", "left")


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrites each archive with one gzip member per record, and a sidecar
    index beside it. Takes archive and revisits; returns the new archive and
    its index."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for source, revisits in zip(batch["archive"], batch["revisits"]):
                refers = {(r["page_id"], f"sha1:{r['payload_digest']}"): r["refers_to"] for r in (revisits if revisits is not None else ())}
                path, offset = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
                with _open(path, write=True) as out, _open(f"{path}.cdxj", write=True) as index:
                    for head, block in read_records(source):
                        known_by = _page(head["WARC-Record-ID"]), head["WARC-Payload-Digest"]
                        if known_by in refers:
                            record = as_revisit(head, block, refers[known_by])
                        else:
                            record = _header(**{k.replace("-", "_"): v for k, v in head.items()}) + block + 2 * CRLF
                        packer = zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
                        member = packer.compress(record) + packer.flush()
                        out.write(member)
                        entry = {"url": head.get("WARC-Target-URI"), "id": head["WARC-Record-ID"], "offset": offset, "length": len(member)}
                        index.write(json.dumps(entry).encode() + b"\n")
                        offset += len(member)
                rows.append((path, f"{path}.cdxj"))
            yield pd.DataFrame(rows, columns=["archive", "index"])

    return archives.select("archive", "revisits").mapInPandas(run, "archive string, index string")


def read_archives(archives: DataFrame) -> DataFrame:
    """Per record of the archives: page_id, payload_bytes, payload_digest,
    record_type and refers_to. A stored payload is measured and hashed; a
    revisit says both of the payload that it refers to."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["archive"]:
                rows = []
                for head, block in read_records(path):
                    http, _, payload = block.partition(2 * CRLF)
                    if head["WARC-Type"] == "revisit":
                        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                    else:
                        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                    rows.append((_page(head["WARC-Record-ID"]), size, digest, head["WARC-Type"], _page(head.get("WARC-Refers-To"))))
                yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]).astype({"page_id": "Int64", "refers_to": "Int64"})

    return archives.select("archive").mapInPandas(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
