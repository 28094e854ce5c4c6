"""Web archives: WARC files with repeated payloads stored once, and a two-level capture index.

Every page becomes a record, compressed on its own so that it can be read alone.  Of pages with
equal payloads one is stored whole and the others refer to it.

The index has a line for each capture: its URL with the host reversed, so that a site's pages
lie together, and where its record is.  Lines are sorted and packed into compressed blocks, and
a small directory holds each block's first key.  Looking up a URL takes a binary search in the
directory, another in the block, and a read of just the record's range.
"""

from __future__ import annotations

import gzip
import zlib
from base64 import b32encode
from bisect import bisect_left, bisect_right
from datetime import datetime, timezone
from hashlib import sha1
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanyard.functions.lookup import wanted_rows
from scanyard.llm.texts import share
from scanyard.session import materialize

BLOCK_LINES = 3000
DIRECTORY_SIZE = 100_000  # blocks grow beyond BLOCK_LINES so that there are no more than this
RECORDS_PER_FILE = 10_000
STRETCH_BYTES = 16 << 20  # of an archive, read by one task
_READ_BYTES = 1 << 16
_RECORD_ID = "<urn:page:{}>"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Spark's text writer puts a separator after each record; an empty compressed member is valid
# between records and reads as nothing.
_SEPARATOR = gzip.compress(b"", mtime=0).decode("latin-1")


def url_key(url: str | None) -> str:
    """``http://www.example.com:80/a?b`` becomes ``com,example,www)/a?b``: no scheme, user or port."""
    try:
        parts = urlsplit((url or "").strip())
        host = parts.hostname or ""
    except ValueError:
        return (url or "").lower()
    path = (parts.path or "/") + ("?" + parts.query if parts.query else "")
    return ",".join(reversed(host.split("."))) + ")" + path


def _address(url: str | None) -> str:
    """The URL as a record's header can hold it: line breaks and the like are escaped."""
    return "".join(c if c.isprintable() else f"%{ord(c):02X}" for c in url or "")


def _record(page_id, url: str | None, payload: bytes, refers_to, same: bool, date: str) -> bytes:
    digest = b32encode(sha1(payload).digest()).decode()
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    body = http if same else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if same else 'response'}",
            f"WARC-Record-ID: {_RECORD_ID.format('' if page_id is None else page_id)}",
            f"WARC-Target-URI: {_address(url)}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if same:
        head += [f"WARC-Profile: {_SAME_PAYLOAD}", f"WARC-Refers-To: {_RECORD_ID.format(refers_to)}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 5, mtime=0)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a record for each row of ``pages(page_id, url, html)`` to new WARC files in ``folder``.

    A null page has an empty payload.  Of equal payloads the one with the largest ``page_id`` is a
    response and the others are revisits of it; rows that repeat that ``page_id`` are
    responses too.
    """
    payload = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("digest"))
    first = hashed.groupBy("digest").agg(F.max("page_id").alias("response"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(batches):
        for batch in batches:
            made = [_record(p, u, h.encode("utf-8", "replace"), r, p != r, date)
                    for p, u, h, r in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["record"])

    # Copies of a common page are many; adaptive execution splits such a join by size.
    (hashed.join(first, "digest").select("page_id", "url", "html", "response").mapInArrow(pack, "record binary")
     .select(F.col("record").cast("string")).write.option("encoding", "ISO-8859-1").option("lineSep", _SEPARATOR)
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def _members(source):
    """Offset, length and head of each compressed member of an open archive that isn't empty.

    The archive streams past in pieces, and of a record only its head is kept.
    """
    at, data = 0, source.read(_READ_BYTES)
    while data:
        begin, inflate, head = at, zlib.decompressobj(31), b""
        while not inflate.eof:
            data = data or source.read(_READ_BYTES)
            if not data:
                raise ValueError("archive ends within a record")
            content = inflate.decompress(data)
            if b"\r\n\r\n" not in head:
                head += content
            at, data = at + len(data) - len(inflate.unused_data), inflate.unused_data
        if head:
            yield begin, at - begin, head.split(b"\r\n\r\n", 1)[0]
        data = data or source.read(_READ_BYTES)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _opener(spark: SparkSession, folder: str):
    """A function for tasks that opens an archive in ``folder`` by its name, for reading at any place."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    address = system.makeQualified(path).toUri().toString().replace("file:/", "file:///", 1)

    def open_archive(name: str):
        files, base = fs.FileSystem.from_uri(address)
        return files.open_input_file(f"{base}/{name}")

    return open_archive


def index_archives(spark: SparkSession, folder: str, index: str, captures: int) -> None:
    """Read the archives and write their capture index of about ``captures`` lines to ``index``."""
    lines_per_block, open_archive = max(BLOCK_LINES, captures // DIRECTORY_SIZE), _opener(spark, folder)
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder) \
        .select(F.substring_index("path", "/", -1).alias("file"))  # the listing alone, not the contents

    def lines(batches):
        for batch in batches:
            for file in batch["file"].to_pylist():
                with open_archive(file) as archive:
                    found = [(url_key(_fields(head)["WARC-Target-URI"]), file, at, size)
                             for at, size, head in _members(archive)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found) if found else [()] * 4, kinds)],
                    ["key", "file", "offset", "length"])

    def pack(batches):
        waiting: list[tuple[str, str]] = []
        for batch in batches:
            waiting += [(k, f"{k}\t{f}\t{o}\t{n}") for k, f, o, n in zip(*(c.to_pylist() for c in batch.columns))]
            while len(waiting) >= lines_per_block:
                yield block(waiting[:lines_per_block])
                del waiting[:lines_per_block]
        if waiting:
            yield block(waiting)

    def block(part):
        return pa.RecordBatch.from_arrays(
            [pa.array([part[0][0]]), pa.array([zlib.compress("\n".join(line for _, line in part).encode())])],
            ["first_key", "lines"])

    kinds = [pa.string(), pa.string(), pa.int64(), pa.int64()]
    order = ["key", "file", "offset"]
    (archives.mapInArrow(lines, "key string, file string, offset bigint, length bigint")
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(pack, "first_key string, lines binary")
     .withColumn("block", F.monotonically_increasing_id()).write.parquet(index))


def read_captures(spark: SparkSession, folder: str, index: str, urls: DataFrame) -> DataFrame:
    """All records of the addresses in ``urls(url)``, found through the index, one row each.

    Tasks read the records' own ranges of the archives, in the order in which they lie there.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, for revisits as
    stated in the record.  ``refers_to`` is null for responses.
    """
    blocks, open_archive = spark.read.parquet(index), _opener(spark, folder)
    # At most DIRECTORY_SIZE entries or so, whatever the number of captures.
    directory = sorted((r["first_key"], r["block"]) for r in blocks.select("first_key", "block").toLocalIterator())
    shared = share(spark, ([k for k, _ in directory], [b for _, b in directory]))

    def find_blocks(batches):
        first, number = shared()
        for batch in batches:
            keys, places = [], []
            for key in {url_key(_address(u)) for u in batch["url"].to_pylist()}:
                # A key can run on over several blocks, and begin at the end of one.
                for i in range(max(0, bisect_left(first, key) - 1), bisect_right(first, key)):
                    keys.append(key)
                    places.append(number[i])
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(places, pa.int64())],
                                             ["key", "block"])

    def find_ranges(batches):
        for batch in batches:
            found = []
            for wanted, packed in zip(batch["keys"].to_pylist(), batch["lines"].to_pylist()):
                lines = [line.rsplit("\t", 3) for line in zlib.decompress(packed).decode().split("\n")]
                keys = [line[0] for line in lines]
                for key in wanted:
                    found += lines[bisect_left(keys, key):bisect_right(keys, key)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f for _, f, _, _ in found], pa.string()),
                 pa.array([int(o) for _, _, o, _ in found], pa.int64()),
                 pa.array([int(n) for _, _, _, n in found], pa.int64())], ["file", "offset", "length"])

    def read_ranges(batches):
        name, archive = None, None
        for batch in batches:
            rows = []
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if file != name:
                    name, archive = file, open_archive(file)
                archive.seek(offset)
                rows.append(_capture(zlib.decompress(archive.read(length), 31)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 6, kinds)], names)

    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    wanted = materialize(urls.select("url").distinct().mapInArrow(find_blocks, "key string, block bigint")
                         .groupBy("block").agg(F.collect_set("key").alias("keys")), "wanted-blocks")
    ranges = wanted.join(wanted_rows(blocks, "block", wanted), "block").select("keys", "lines") \
        .mapInArrow(find_ranges, "file string, offset bigint, length bigint")
    return ranges.repartition("file", F.floor(F.col("offset") / STRETCH_BYTES)).sortWithinPartitions("file", "offset") \
        .mapInArrow(read_ranges, "page_id bigint, url string, payload_bytes bigint, payload_digest string, "
                                 "record_type string, refers_to bigint")


def _page(record_id: str | None) -> int | None:
    number = (record_id or "")[len("<urn:page:"):-1]
    return int(number) if number else None


def _capture(record: bytes) -> tuple:
    head, body = record.split(b"\r\n\r\n", 1)
    fields = _fields(head)
    http, payload = body[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    size, digest = int(_fields(http)["Content-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response":
        size, digest = len(payload), b32encode(sha1(payload).digest()).decode()
    return (_page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], size, digest, fields["WARC-Type"],
            _page(fields.get("WARC-Refers-To")))
