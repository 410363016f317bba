"""Web archives (WARC) with a two-level capture index.

Captures are written as one gzip member per record. The index sorts them by a key that
starts with the reversed host, so that a site's pages lie together, and stores them in
compressed blocks. A sparse directory holds each block's first key: a look-up searches the
directory, then one block, and reads only the record's range of the archive.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import storage
from crashlens.workspace import new_work_dir, written

#: Captures in a block of the index.
BLOCK_CAPTURES = 1000
#: Payloads of at least this size are stored once.
MIN_REVISIT_BYTES = 0
CAPTURE_DATE = "1970-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL = re.compile(r"^[^:/?#]*://([^/?#]*)(.*)$", re.DOTALL)
_CONTROL = re.compile(r"[\x00-\x20\x7f]")
_CAPTURE = "key string, path string, offset long, length long"


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels reversed, then the rest; empty for NULL."""
    found = _URL.match(url or "")
    if not found:
        return url or ""
    host, _, port = found[1].rpartition("@")[2].lower().partition(":")
    return ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + found[2]


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1 in upper case."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{page_id}>" if page_id is not None else f"<{uuid.uuid4().urn}>"


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One capture as a gzip member; a revisit names its original and carries no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_record_id(page_id)}",
        f"WARC-Date: {CAPTURE_DATE}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if url is not None:
        safe = _CONTROL.sub(lambda m: f"%{ord(m[0]):02X}", url)
        head.append(f"WARC-Target-URI: {safe}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: {_record_id(refers_to)}", f"WARC-Profile: {_PROFILE}"]
    raw = "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(raw) + packer.flush()


def decode_record(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of a record."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def _page_of(record_id: str | None) -> int | None:
    return int(record_id[10:-1]) if record_id and record_id.startswith("<urn:page:") else None


def _write_archives(folder: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, offset = None, 0
        for batch in batches:
            rows = []
            if out is None and len(batch):
                path, out = storage.create(folder, "pages", ".warc.gz")
            for page_id, url, html, original in batch.astype(object).itertuples(index=False):
                page_id, original = (None if pd.isna(x) else int(x) for x in (page_id, original))
                member = encode_record(page_id, url, (html or "").encode("utf-8", "replace"), original)
                out.write(member)
                rows.append((url_key(url), path, offset, len(member)))
                offset += len(member)
            yield pd.DataFrame(rows, columns=["key", "path", "offset", "length"])
        if out is not None:
            out.close()

    return write


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as WARC files; returns each record's key and range.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the smallest
    ``page_id`` is stored and the others refer to it. NULL html is an empty payload.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    prints = pages.where("page_id IS NOT NULL").select(
        F.col("page_id").cast("long"), F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size")
    )
    first = prints.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    copies = prints.where(F.col("size") >= min_revisit_bytes).join(first, "digest").where("page_id <> refers_to")
    # Rows of one page_id can differ in payload, and only those with the repeated one refer to it.
    marked = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha1(payload).alias("digest")).join(
        copies.select("page_id", "digest", "refers_to").distinct(), ["page_id", "digest"], "left"
    )
    marked = marked.select("page_id", "url", "html", "refers_to")
    return written(marked.mapInPandas(_write_archives(folder), _CAPTURE), "captures")


def _write_blocks(folder: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, offset, rows, waiting = None, 0, [], []

        def flush(lines: list[tuple]) -> None:
            nonlocal out, offset, path
            if out is None:
                path, out = storage.create(folder, "captures", ".idx")
            block = zlib.compress(json.dumps(lines).encode(), 6)
            out.write(block)
            rows.append((lines[0][0], lines[-1][0], path, offset, len(block)))
            offset += len(block)

        path = ""
        for batch in batches:
            waiting += batch.values.tolist()
            while len(waiting) >= BLOCK_CAPTURES:
                flush(waiting[:BLOCK_CAPTURES])
                waiting = waiting[BLOCK_CAPTURES:]
        if waiting:
            flush(waiting)
        if out is not None:
            out.close()
        yield pd.DataFrame(rows, columns=["first_key", "last_key", "path", "offset", "length"])

    return write


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Store captures in key order as compressed blocks; returns the sparse directory of blocks."""
    ordered = captures.repartitionByRange("key", "path", "offset").sortWithinPartitions("key", "path", "offset")
    schema = "first_key string, last_key string, path string, offset long, length long"
    return written(ordered.mapInPandas(_write_blocks(folder), schema), "capture-directory")


def _read_block(path: str, offset: int, length: int) -> list[list]:
    with storage.open_file(path) as file:
        return json.loads(zlib.decompress(storage.read_range(file, offset, length)))


class CaptureIndex:
    """Finds single captures: the directory has a row for every thousand of them."""

    def __init__(self, directory: DataFrame):
        self.blocks = sorted(tuple(row) for row in directory.collect())
        self.firsts = [block[0] for block in self.blocks]

    def find(self, url: str) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
        """Records of a URL."""
        key = url_key(url)
        # Earlier blocks can end with the key that a later one starts with.
        place = max(0, bisect_left(self.firsts, key) - 1)
        for _, last, path, offset, length in self.blocks[place : bisect_right(self.firsts, key)]:
            if last < key:
                continue
            lines = _read_block(path, offset, length)
            keys = [line[0] for line in lines]
            for _, archive, start, size in lines[bisect_left(keys, key) : bisect_right(keys, key)]:
                with storage.open_file(archive) as file:
                    yield decode_record(storage.read_range(file, start, size))


def _list_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, offset, length in zip(batch["path"], batch["offset"], batch["length"], strict=True):
            yield pd.DataFrame(_read_block(path, offset, length), columns=["key", "path", "offset", "length"])


def _read_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    opened, file = None, None
    for batch in batches:
        rows = []
        for path, offset, length in zip(batch["path"], batch["offset"], batch["length"], strict=True):
            if path != opened:
                if file is not None:
                    file.close()
                opened, file = path, storage.open_file(path)
            warc, http, payload = decode_record(storage.read_range(file, offset, length))
            digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
            if warc["WARC-Type"] == "response" and payload_digest(payload) != digest:
                raise ValueError(f"damaged record at {offset} of {path}")
            size = len(payload) if warc["WARC-Type"] == "response" else int(http["Content-Length"])
            page_id, original = _page_of(warc["WARC-Record-ID"]), _page_of(warc.get("WARC-Refers-To"))
            rows.append((page_id, size, digest, warc["WARC-Type"], original, warc.get("WARC-Target-URI")))
        frame = pd.DataFrame(
            rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
        )
        yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})
    if file is not None:
        file.close()


def read_archives(directory: DataFrame) -> DataFrame:
    """Every capture that the index lists, read from its range of the archives and verified.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to, url``; size and
    digest are those of the full payload, also for revisits.
    """
    ranges = directory.repartition(max(1, min(1000, directory.count()))).mapInPandas(_list_blocks, _CAPTURE)
    in_file_order = ranges.select("path", "offset", "length").repartition("path").sortWithinPartitions("path", "offset")
    return in_file_order.mapInPandas(
        _read_records,
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string",
    )


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write archives and index for ``pages`` and return what reading them back gives.

    One row per page, repeated rows included; an empty table gives no rows.
    """
    folder = folder or new_work_dir(pages.sparkSession, "web-archive")
    return read_archives(write_index(write_archives(pages, folder), folder))


def web_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives of all pages, read back."""
    return archive_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))
