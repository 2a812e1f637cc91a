"""WARC archives of web pages with a two-level capture index.

Captures are written in the order of their key: the host's labels from last to
first, the rest of the URL, and the page's number, as in
``com,example,www)/a?b 09223372036854775815``.  Every writing task leaves three
files in the archive folder:

* ``NAME.warc.gz``: WARC 1.1 records, each compressed on its own;
* ``NAME.cdx.gz``: one line per capture with its key and place, in compressed
  blocks of ``BLOCK`` lines;
* ``NAME.idx``: the sparse directory, with the first key and the place of every
  block.

The table ``files`` in the same folder names the files that count, with their
first and last keys; files of tasks that failed are not in it.  A lookup finds
the file in that table, the block in the directory and the capture in the
block by binary search.  Captures that are neighbours in the index are also
neighbours in the archive, so that one range read fetches them together.

A page whose payload was already captured becomes a ``revisit`` record, which
refers to the first capture and has no payload of its own.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.llm.skew import join_by_key
from mobiflow.session import materialize

SMALLEST_REVISIT = 100  # bytes; shorter payloads are always written out
BLOCK = 500  # captures in an index block
ARCHIVE_BYTES = 1 << 30  # an archive file that has reached this size is closed
READ_BYTES = 8 << 20  # neighbouring records fetched by one range read

FILES = "file string, first_key string, last_key string, captures long"
CAPTURES = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
            "payload_bytes long, payload binary")

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE = re.compile(r"[\x00-\x20\x7F]")
_OFFSET = str(1 << 63)


def url_key(url: Column) -> Column:
    """Sort key of a URL: ``com,example,www)/path?query``; the whole text after ``)`` if it has no ``://``."""
    url = F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20\x7F]", "%20")
    host = F.regexp_extract(url, r"^[^:/?#]*://([^/?#]*)", 1)
    rest = F.regexp_replace(url, r"^[^:/?#]*://[^/?#]*", "")
    return F.concat(F.array_join(F.reverse(F.split(F.lower(host), r"\.")), ","), F.lit(")"), rest)


def capture_key(url: Column, page_id: Column) -> Column:
    """Sort key of one capture: its URL's key and the page number, shifted so that text order is number order."""
    number = F.lpad((page_id.cast("decimal(20,0)") + F.lit(_OFFSET).cast("decimal(20,0)")).cast("string"), 20, "0")
    return F.concat(url_key(url), F.lit(" "), F.coalesce(number, F.lit("-")))


def _revisits(pages: DataFrame) -> DataFrame:
    """Captures whose payload an earlier page has: key, digest, and the number and URL of the first such page."""
    long = materialize(pages.where((F.octet_length("html") >= SMALLEST_REVISIT) & F.col("page_id").isNotNull())
                       .select("key", "digest", "page_id", "url"))
    first = long.groupBy("digest").agg(F.min(F.struct("page_id", "url")).alias("first"), F.count(F.lit(1)).alias("n"))
    found = join_by_key(long, materialize(first.where("n > 1")), ["digest"])
    return found.where("page_id > first.page_id").select(
        "key", "digest", F.col("first.page_id").alias("refers_to"), F.col("first.url").alias("refers_url"))


def _target(url: str | None, page_id: int | None) -> str:
    return f"urn:page:{page_id}" if url is None else _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url)


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}')}>"


def _record(row: dict, revisited: dict | None, date: str) -> bytes:
    """One compressed WARC record: the page as an HTTP response, without its body for a revisit."""
    html = row["html"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    fields = [f"WARC-Type: {'revisit' if revisited else 'response'}", f"WARC-Record-ID: {_record_id(row['page_id'])}",
              f"WARC-Date: {date}", f"WARC-Target-URI: {_target(row['url'], row['page_id'])}",
              f"WARC-Payload-Digest: sha256:{row['digest']}"]
    if row["page_id"] is not None:
        fields.append(f"Page-Number: {row['page_id']}")
    if revisited:
        fields += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {_record_id(revisited['refers_to'])}",
                   f"WARC-Refers-To-Target-URI: {_target(revisited['refers_url'], revisited['refers_to'])}",
                   f"Refers-To-Page-Number: {revisited['refers_to']}"]
        html = b""
    fields += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(html)}"]
    head = "\r\n".join(["WARC/1.1", *fields, "", ""]).encode()
    return _packed(b"".join([head, http, html, b"\r\n\r\n"]))


def _packed(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


class _Archive:
    """The three files of one writing task, filled in key order."""

    def __init__(self, folder: str):
        files, path = fs.FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        self.name = f"captures-{uuid.uuid4().hex}"
        self.records, self.index, self.directory = (
            files.open_output_stream(f"{path}/{self.name}{end}", compression=None) for end in (".warc.gz", ".cdx.gz", ".idx"))
        self.size = self.index_size = self.captures = 0
        self.lines: list[str] = []
        self.first = self.last = ""

    def add(self, key: str, record: bytes) -> None:
        self.first = self.first if self.captures else key
        self.last = key
        self.records.write(record)
        self.lines.append(f"{key} {self.size} {len(record)}\n")
        self.size += len(record)
        self.captures += 1
        if len(self.lines) == BLOCK:
            self._end_block()

    def _end_block(self) -> None:
        block = _packed("".join(self.lines).encode())
        self.index.write(block)
        self.directory.write(f"{self.lines[0].rsplit(' ', 2)[0]} {self.index_size} {len(block)}\n".encode())
        self.index_size += len(block)
        self.lines = []

    def close(self) -> pa.RecordBatch:
        if self.lines:
            self._end_block()
        for stream in (self.records, self.index, self.directory):
            stream.close()
        return pa.RecordBatch.from_pylist([{"file": self.name, "first_key": self.first, "last_key": self.last,
                                            "captures": self.captures}])


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a WARC record for every row of ``pages(page_id, url, html)`` to the new folder ``folder``.

    ``date`` is the time of the capture.  Of pages with equal payloads of at
    least 100 bytes, the one with the smallest ``page_id`` is written as a
    response and the others as revisits of it; rows that repeat that
    ``page_id`` are responses too, and so are all rows without a ``page_id``.  A
    null ``html`` is an empty payload.  White space and control characters in
    URLs are percent-encoded, as headers need.  Other columns are not read.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("html"))
    pages = pages.select(capture_key(F.col("url"), F.col("page_id")).alias("key"), F.sha2("html", 256).alias("digest"), "*")
    none = F.lit(None)
    both = pages.select("*", none.cast("long").alias("refers_to"), none.cast("string").alias("refers_url")).unionByName(
        _revisits(pages), allowMissingColumns=True)
    # A revisit's first page comes just before the page itself, so the texts are shuffled once and never joined.
    ordered = both.repartitionByRange("key", "digest").sortWithinPartitions(
        "key", "digest", F.col("refers_to").asc_nulls_last())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, revisited = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["refers_to"] is not None:
                    revisited = row
                    continue
                again = revisited and (revisited["key"], revisited["digest"]) == (row["key"], row["digest"])
                archive = archive or _Archive(folder)
                archive.add(row["key"], _record(row, revisited if again else None, date))
                if archive.size >= ARCHIVE_BYTES:
                    yield archive.close()
                    archive = None
        if archive:
            yield archive.close()

    ordered.mapInArrow(write, FILES).write.parquet(f"{folder}/files")


def _capture(record: bytes, with_payload: bool) -> dict:
    """The fields of one record; a payload that does not match its digest is an error."""
    head, rest = zlib.decompress(record, 31).split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, body = rest[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha256(body).hexdigest() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    page, first = fields.get("Page-Number"), fields.get("Refers-To-Page-Number")
    url = fields["WARC-Target-URI"]
    return {"page_id": int(page) if page else None, "url": None if url == f"urn:page:{page}" else url,
            "record_type": fields["WARC-Type"], "refers_to": int(first) if first else None, "payload_digest": digest,
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload": body if with_payload and not revisit else None}


class _Index:
    """The capture index of one archive, read block by block."""

    def __init__(self, folder: str, name: str):
        self.files, path = fs.FileSystem.from_uri(folder)
        self.path = f"{path}/{name}"
        with self.files.open_input_stream(f"{self.path}.idx", compression=None) as stream:
            self.blocks = [line.rsplit(" ", 2) for line in stream.read().decode().splitlines()]
        self.keys = [key for key, _, _ in self.blocks]
        self.block, self.lines = -1, []

    def read(self, ending: str, offset: int, length: int) -> bytes:
        with self.files.open_input_file(f"{self.path}{ending}") as file:
            return file.read_at(length, offset)

    def places(self, key: str) -> Iterator[tuple[int, int]]:
        """Offset and length of every record whose key is ``key`` or starts with it and a space."""
        end = f"{key}!"  # the character after the space
        for number in range(max(bisect_left(self.keys, key) - 1, 0), bisect_left(self.keys, end)):
            if number != self.block:
                _, offset, length = self.blocks[number]
                text = zlib.decompress(self.read(".cdx.gz", int(offset), int(length)), 31).decode()
                self.block, self.lines = number, [line.rsplit(" ", 2) for line in text.split("\n")[:-1]]
            for _, offset, length in self.lines[bisect_left(self.lines, key, key=lambda x: x[0]):
                                                bisect_left(self.lines, end, key=lambda x: x[0])]:
                yield int(offset), int(length)

    def records(self, places: list[tuple[int, int]]) -> Iterator[bytes]:
        """The records at ``places``; neighbours are fetched together."""
        i = 0
        while i < len(places):
            start, length = places[i]
            end, k = start + length, i + 1
            while k < len(places) and places[k][0] == end and end - start < READ_BYTES:
                end, k = end + places[k][1], k + 1
            data = self.read(".warc.gz", start, end - start)
            for offset, size in places[i:k]:
                yield data[offset - start:offset - start + size]
            i = k


def read_captures(spark: SparkSession, folder: str, wanted: DataFrame, with_payload: bool = True) -> DataFrame:
    """Captures in ``folder`` for the keys in column ``key`` of ``wanted``; columns as in ``CAPTURES``.

    A key comes from :func:`capture_key` (one page) or :func:`url_key` (every
    capture of a URL).  Repeated, null and unknown keys add nothing.  The size of
    a revisit's payload is the one that its HTTP header states.
    """
    # One row for each archive file, which holds up to a gigabyte: a list about as long as that of the writing tasks.
    files = sorted(map(tuple, spark.read.schema(FILES).parquet(f"{folder}/files").select("first_key", "last_key", "file").collect()))
    first, last, names = [f[0] for f in files], [f[1] for f in files], [f[2] for f in files]

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_pylist()
            found = [(number, key) for key in keys for number in range(bisect_left(last, key), bisect_left(first, f"{key}!"))]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int32()),
                                              pa.array([f[1] for f in found], pa.string())], ["file", "key"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, index = -1, None
        for batch in batches:
            files_, keys = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            i = 0
            while i < len(keys):
                k = bisect_right(files_, files_[i], i)
                if files_[i] != number:
                    number, index = files_[i], _Index(folder, names[files_[i]])
                places = [place for key in keys[i:k] for place in index.places(key)]
                rows, size = [], 0
                for record in index.records(places):
                    rows.append(_capture(record, with_payload))
                    size += rows[-1]["payload_bytes"] if with_payload else 0
                    if size >= READ_BYTES or len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)
                i = k

    located = wanted.select("key").where("key is not null").distinct().mapInArrow(locate, "file int, key string")
    return (located.repartitionByRange("file", "key").sortWithinPartitions("file", "key").mapInArrow(fetch, CAPTURES))


_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
