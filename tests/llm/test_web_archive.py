"""Looking up an address reads the record's own range of the archive and nothing else."""

from __future__ import annotations

import hashlib
from base64 import b32encode

from scanyard.llm import web_archive


def test_lookup_reads_only_the_records_range(spark, tmp_path):
    pages = spark.createDataFrame(
        [(i, f"http://example.org/{i}", f"<p>page {i}</p>" * 50) for i in range(40)] + [(40, "http://example.org/x y", None)],
        "page_id long, url string, html string")
    archive, index = str(tmp_path / "kept pages"), str(tmp_path / "index")
    web_archive.write_archives(pages.coalesce(1), archive)
    web_archive.index_archives(spark, archive, index, 41)
    wanted = spark.createDataFrame([("http://example.org/7",), ("http://example.org/none",)], "url string")
    before = web_archive.read_captures(spark, archive, index, wanted).collect()

    # Overwrite everything in the archives but the wanted record: the lookup must not notice.
    for file in (tmp_path / "kept pages").glob("part-*"):
        with file.open("rb") as source:
            members = list(web_archive._members(source))
        data, blank = file.read_bytes(), bytearray(file.stat().st_size)
        for at, size, head in members:
            if b"http://example.org/7\r\n" in head:
                blank[at:at + size] = data[at:at + size]
        file.write_bytes(blank)
        (file.parent / f".{file.name}.crc").unlink(missing_ok=True)
    after = web_archive.read_captures(spark, archive, index, wanted).collect()
    payload = ("<p>page 7</p>" * 50).encode()
    assert before == after
    assert [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type) for r in after] == [
        (7, len(payload), b32encode(hashlib.sha1(payload).digest()).decode(), "response")]


def test_a_long_record_streams_through_the_index(spark, tmp_path):
    long = "".join(hashlib.sha256(str(i).encode()).hexdigest() for i in range(20_000))
    pages = spark.createDataFrame([(1, "http://a.example/", long), (2, "http://b.example/", "x")],
                                  "page_id long, url string, html string")
    archive, index = str(tmp_path / "archive"), str(tmp_path / "index")
    web_archive.write_archives(pages, archive)
    web_archive.index_archives(spark, archive, index, 2)
    found = web_archive.read_captures(spark, archive, index, pages.select("url")).collect()
    assert sorted((r.page_id, r.payload_bytes) for r in found) == [(1, len(long)), (2, 1)]
