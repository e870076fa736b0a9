"""Web archives in WARC files with a two-level capture index.

Every page becomes one record, compressed on its own, so that it can be read
with a single range request. Payloads that repeat are stored once: the page
with the smallest key is the ``response``, the others are ``revisit`` records
that name it.

The index lists captures by URL key, the host's labels in reverse order before
the path, sorted over the whole corpus. Its lines are cut into compressed
blocks; a sparse directory holds the first key and the place of each block.
A lookup bisects the directory, reads one block, bisects its lines and reads
the record they point to. Each index part has its own directory file, and only
the parts' first keys travel with the job, so lookups need little memory.

Files are written under the names that the committed task reports, so a lost
or repeated task leaves files that nothing refers to. A null html has an empty
payload, a null url an empty key. The payload's digest is part of the index
key, so different captures of one page and URL are each read back.
"""

from __future__ import annotations

import json
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.store import saved

#: Says that a revisit's payload equals the one it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SMALLEST_SHARED = 100
SLICES = 64
BLOCK_LINES = 1000
ENTRY = "key string, page long, digest string, file string, at long, size long"
PART = "first string, file string, directory_at long, directory_size long"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def url_key(url: str) -> str:
    """The URL with its host's labels reversed, without scheme or fragment: ``com,example,www)/path?query``."""
    rest = url.split("://", 1)[-1].split("#", 1)[0]
    cut = min((i for i in map(rest.find, "/?") if i >= 0), default=len(rest))
    host = rest[:cut].rpartition("@")[2].lower()
    return ",".join(reversed(host.split("."))) + ")" + (rest[cut:] or "/")


def _folder(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else FileSystem.from_uri("file://" + path)


def _header(fields: dict[str, object]) -> bytes:
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n").encode()


def record(page: int, url: str, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One compressed WARC record; a revisit names the page that holds its payload and keeps the payload's length.

    ``date`` is the time of writing in UTC, like ``2026-01-02T03:04:05Z``.
    """
    stored = payload if refers_to is None else b""
    head = _header(
        {
            "WARC-Type": "response" if refers_to is None else "revisit",
            "WARC-Record-ID": f"<urn:page:{page}>",
            "WARC-Date": date,
            "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
            "WARC-Target-URI": " ".join(url.split()),
            "WARC-Payload-Digest": f"sha256:{digest}",
            "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
            "X-Payload-Length": len(payload),
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": len(stored),
        }
    )
    pack = zlib.compressobj(3, wbits=31)
    return pack.compress(head + stored + b"\r\n\r\n") + pack.flush()


def parse_record(raw: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and stored payload of one compressed record."""
    head, _, body = zlib.decompress(raw, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, body[: int(fields["Content-Length"])]


def payload_digest() -> Column:
    """The SHA-256 digest of a page's ``html``."""
    return F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256)


def with_first_copies(pages: DataFrame) -> DataFrame:
    """Pages with ``digest`` and ``refers_to``: the smallest page of equal payloads, null for that page itself.

    Copies are counted in slices, so that a payload which fills much of the
    corpus is spread over tasks both times.
    """
    hashed = pages.select("page_id", "url", "html", payload_digest().alias("digest"))
    hashed = hashed.withColumn("slice", F.pmod(F.xxhash64("page_id"), F.lit(SLICES)).cast("int"))
    shared = hashed.where(F.octet_length(F.coalesce("html", F.lit(""))) >= SMALLEST_SHARED)
    sliced = shared.groupBy("digest", "slice").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    groups = sliced.groupBy("digest").agg(F.min("first").alias("first"), F.sum("n").alias("n"), F.collect_set("slice").alias("slices"))
    firsts = saved(groups.where("n > 1").select("digest", "first", F.explode("slices").alias("slice")), "copies")
    return hashed.join(firsts, ["digest", "slice"], "left").select(
        "page_id", "url", "html", "digest", F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to")
    )


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes a record for every page (``page_id``, ``url``, ``html``) and returns the place of each."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _folder(folder)
        files.create_dir(f"{root}/archive", recursive=True)
        name, at = f"archive/{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                places = []
                for page, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    packed = record(page, url or "", (html or "").encode(), digest, refers_to, date)
                    out.write(packed)
                    places.append((url_key(url or ""), page, digest, name, at, len(packed)))
                    at += len(packed)
                columns = zip(*places, strict=True) if places else [[]] * 6
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()), strict=True)],
                    ["key", "page", "digest", "file", "at", "size"],
                )

    return saved(with_first_copies(pages).mapInArrow(write, ENTRY), "places")


def write_index(places: DataFrame, folder: str) -> list[tuple[str, str, int, int]]:
    """Writes the capture index; returns each part's first key, file, and place of its directory, in order."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _folder(folder)
        files.create_dir(f"{root}/index", recursive=True)
        name, at, directory, lines = f"index/{uuid.uuid4().hex}.cdx.gz", 0, [], []
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:

            def flush() -> None:
                nonlocal at
                if lines:
                    packed = zlib.compress(json.dumps(lines).encode())
                    directory.append((lines[0][0], at, len(packed)))
                    out.write(packed)
                    at += len(packed)
                    lines.clear()

            for batch in batches:
                for line, file, start, size in zip(*(batch.column(c).to_pylist() for c in ("line", "file", "at", "size")), strict=True):
                    lines.append((line, file, start, size))
                    if len(lines) >= BLOCK_LINES:
                        flush()
            flush()
            packed = zlib.compress(json.dumps(directory).encode())
            out.write(packed)
        if directory:
            values = [[directory[0][0]], [name], [at], [len(packed)]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in values], ["first", "file", "directory_at", "directory_size"])

    return sorted(map(tuple, _by_line(places.withColumnRenamed("page", "page_id")).mapInArrow(write, PART).collect()))


def _by_line(captures: DataFrame) -> DataFrame:
    """Captures sorted by ``line``, the index key made of ``key``, ``page_id`` and ``digest``."""
    page = F.coalesce(F.lpad(F.col("page_id").cast("string"), 20, "0"), F.lit("-"))
    lined = captures.withColumn("line", F.concat_ws(" ", "key", page, "digest"))
    return lined.repartitionByRange("line").sortWithinPartitions("line")


class CaptureIndex:
    """Reads records through the index of an archive folder."""

    def __init__(self, folder: str, parts: list[tuple[str, str, int, int]]):
        self.files, self.root = _folder(folder)
        self.parts, self.firsts = parts, [x[0] for x in parts]
        self.directory = lru_cache(4)(self._directory)
        self.block = lru_cache(4)(self._block)
        self.source = lru_cache(64)(lambda name: self.files.open_input_file(f"{self.root}/{name}"))

    def _range(self, name: str, at: int, size: int) -> bytes:
        return self.source(name).read_at(size, at)

    def _directory(self, part: int) -> tuple[list[str], list]:
        _, name, at, size = self.parts[part]
        blocks = json.loads(zlib.decompress(self._range(name, at, size)))
        return [x[0] for x in blocks], blocks

    def _block(self, name: str, at: int, size: int) -> tuple[list[str], list]:
        lines = json.loads(zlib.decompress(self._range(name, at, size)))
        return [x[0] for x in lines], lines

    def find(self, line: str) -> tuple[dict[str, str], bytes]:
        """The record of an index key."""
        part = max(bisect_right(self.firsts, line) - 1, 0)
        firsts, blocks = self.directory(part)
        _, at, size = blocks[max(bisect_right(firsts, line) - 1, 0)]
        keys, lines = self.block(self.parts[part][1], at, size)
        place = bisect_right(keys, line) - 1
        if place < 0 or keys[place] != line:
            raise KeyError(line)
        return parse_record(self._range(*lines[place][1:]))


def read_pages(wanted: DataFrame, folder: str, parts: list[tuple[str, str, int, int]]) -> DataFrame:
    """The records of the captures in ``wanted`` (``page_id``, ``url``, ``html``), found through the index.

    The digest of a response is worked out from the payload read.
    """
    sent = wanted.sparkSession.sparkContext.broadcast(parts)
    key = F.udf(url_key, useArrow=True)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CaptureIndex(folder, sent.value)
        for batch in batches:
            rows = []
            for page, line in zip(batch.column("page_id").to_pylist(), batch.column("line").to_pylist(), strict=True):
                fields, payload = index.find(line)
                target = fields.get("WARC-Refers-To")
                digest = fields["WARC-Payload-Digest"].removeprefix("sha256:") if target else sha256(payload).hexdigest()
                refers_to = int(target.strip("<>").rpartition(":")[2]) if target else None
                rows.append((page, int(fields["X-Payload-Length"]), digest, fields["WARC-Type"], refers_to, None if target else payload))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
            columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
            names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds, strict=True)], names)

    lined = _by_line(wanted.select("page_id", key(F.coalesce("url", F.lit(""))).alias("key"), payload_digest().alias("digest")))
    return lined.select("page_id", "line").mapInArrow(read, RECORD)


def archive_and_read(pages: DataFrame, folder: str) -> DataFrame:
    """Writes all pages to ``folder`` with an index and reads every one of them back."""
    parts = write_index(write_archives(pages, folder), folder)
    return read_pages(pages, folder, parts)
