"""The whole intake run with stand-in backends: a toy page container, detector and recogniser.

The container format, detector and recogniser below are made up for the test; they only
let the Spark plumbing around real backends run end to end.
"""

from __future__ import annotations

import datetime as dt
import struct
import sys
import uuid

import numpy as np
from pyspark import cloudpickle

from scanyard.operators.process import process_documents
from scanyard.pages.profiles import Profile
from scanyard.schemas import INBOX_FILES
from scanyard.sources import decode

# Python workers cannot import this test module, so its backends travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAGIC = b"TOYPAGES"


def pack(*pages):
    """A made-up container: magic, then per page height, width and grey pixels."""
    out = MAGIC
    for arr in pages:
        out += struct.pack(">HH", *arr.shape) + arr.tobytes()
    return out


def make_decoder():
    def decode_file(content, fmt, dpi):
        body = content.split(MAGIC, 1)
        if len(body) != 2:
            raise ValueError("not a page container")
        rest = body[1]
        while rest:
            h, w = struct.unpack(">HH", rest[:4])
            yield np.frombuffer(rest[4:4 + h * w], dtype=np.uint8).reshape(h, w)
            rest = rest[4 + h * w:]
    return decode_file


def make_detector():
    # Portrait pages are upright; landscape pages were scanned turned.
    return lambda page: "Rotate: 90" if page.shape[1] > page.shape[0] else "Rotate: 0"


def make_recogniser():
    # Dark pages "read" as an invoice line, light ones as a receipt line.
    def read(page, mode):
        if page.mean() < 100:
            raise RuntimeError("unreadable")
        return ("invoice " if page.mean() < 200 else "receipt ") + f"m{mode} "
    return read


def _page(h, w, value):
    return np.full((h, w), value, dtype=np.uint8)


def _files():
    t = dt.datetime(2026, 5, 4, 10, 0, tzinfo=dt.timezone.utc)
    a = pack(_page(12, 8, 150), _page(8, 12, 250))
    b = pack(_page(10, 10, 250))
    c = pack(_page(10, 10, 50))
    return [("/srv/fax/inbox/a.pdf", t, len(a), b"%PDF" + a),
            ("/srv/fax/inbox/b.TIF", t, len(b), b"II*\x00" + b),
            ("/srv/fax/inbox/c.pdf", t, len(c), c),
            ("/srv/fax/inbox/bad.pdf", t, 9, b"%PDF junk"),
            ("/srv/fax/inbox/notes.txt", t, 3, b"abc")]


def test_decode_yields_pages_and_error_rows(spark):
    files = spark.createDataFrame(_files(), INBOX_FILES)
    pages = decode.explode_pages(files, make_decoder).collect()
    assert len(pages) == 4
    bad = [p for p in pages if p.image is None]
    assert len(bad) == 1 and "not a page container" in bad[0].error and bad[0].page_idx == 0
    tiffs = decode.scan_tiff_pages(files, make_decoder).collect()
    assert [(p.page_idx, p.image.width) for p in tiffs] == [(0, 10)]


def _counted(make, folder):
    """``make``, with every call of what it makes noted as a file in ``folder``."""
    folder.mkdir()

    def start():
        work = make()

        def call(*args):
            (folder / uuid.uuid4().hex).touch()
            return work(*args)
        return call
    return start


def test_files_are_decoded_and_pages_read_once(spark, tmp_path):
    files = spark.createDataFrame(_files(), INBOX_FILES)
    makers = [_counted(make, tmp_path / make.__name__) for make in (make_decoder, make_recogniser, make_detector)]
    process_documents(files, *makers, Profile(basic=None, snapshots=False), header_rows=2).collect()
    calls = {folder.name: len(list(folder.iterdir())) for folder in tmp_path.iterdir()}
    # Four intake files, one of them corrupt, hold four pages.
    assert calls == {"make_decoder": 4, "make_recogniser": 4, "make_detector": 4}


def test_process_documents_end_to_end(spark):
    files = spark.createDataFrame(_files(), INBOX_FILES)
    # Cleanup here only turns pages; a basic stage would binarise the flat test pages.
    profile = Profile(basic=None, snapshots=False)
    rows = {r.basename: r for r in process_documents(
        files, make_decoder, make_recogniser, make_detector, profile, header_rows=2).collect()}
    assert set(rows) == {"a.pdf", "b.TIF", "c.pdf", "bad.pdf"}
    a = rows["a.pdf"]
    assert (a.status, a.document_type, a.extracted_text, a.orientation_corrected) == \
        ("ok", "Invoice", "invoice m3 receipt m3 ", True)
    assert a.rendition_path == "/srv/fax/inbox/a_corrected.pdf"
    b = rows["b.TIF"]
    assert (b.document_type, b.extracted_text, b.orientation_corrected) == ("Receipt", "receipt m6 ", False)
    assert b.rendition_path == "/srv/fax/inbox/b.TIF"
    for name in ("c.pdf", "bad.pdf"):
        r = rows[name]
        assert (r.status, r.extracted_text, r.document_type, r.orientation_corrected) == \
            ("failed", "", "Unknown", False)
        assert r.error


def _tiff_grey(arr):
    """A minimal uncompressed 8-bit grey TIFF written by hand (little endian, one strip)."""
    h, w = arr.shape
    data = arr.astype(np.uint8).tobytes()
    entries = [(256, 3, w), (257, 3, h), (258, 3, 8), (259, 3, 1), (262, 3, 1),
               (273, 4, 8 + 2 + 9 * 12 + 4), (277, 3, 1), (278, 3, h), (279, 4, len(data))]
    out = b"II*\x00" + struct.pack("<I", 8) + struct.pack("<H", len(entries))
    for tag, typ, val in entries:
        out += (struct.pack("<HHIHH", tag, typ, 1, val, 0) if typ == 3
                else struct.pack("<HHII", tag, typ, 1, val))
    return out + struct.pack("<I", 0) + data


def test_tiff_folder_decoded_by_the_image_source(spark, tmp_path):
    from scanyard.sources.inbox import list_inbox, scan_inbox
    inbox = tmp_path / "inbox"
    (inbox / "sub").mkdir(parents=True)
    arr = (np.arange(35).reshape(5, 7) * 7 % 256).astype(np.uint8)
    (inbox / "good.TIF").write_bytes(_tiff_grey(arr))
    (inbox / "bad.tiff").write_bytes(b"II*\x00 a corrupt body, made up for the test")
    (inbox / "other.pdf").write_bytes(b"%PDF-1.4 made up")
    (inbox / "sub" / "deep.tif").write_bytes(_tiff_grey(arr))
    pages = {r.doc_key: r for r in decode.scan_tiff_folder(spark, str(inbox)).collect()}
    keys = {r.path.rsplit("/", 1)[1]: r.doc_key
            for r in scan_inbox(list_inbox(spark, str(inbox)), root=str(inbox) + "/").collect()}
    assert set(pages) == {keys["good.TIF"], keys["bad.tiff"]}
    good = pages[keys["good.TIF"]]
    assert (good.page_idx, good.image.width, good.image.height, good.image.channels) == (0, 7, 5, 1)
    assert bytes(good.image.data) == arr.tobytes() and good.error is None
    bad = pages[keys["bad.tiff"]]
    assert bad.image is None and bad.error == "undecodable TIFF"


def test_failed_orientation_leaves_the_page_and_the_document_ok(spark):
    def make_flaky_detector():
        def detect(page):
            if page.shape[1] > page.shape[0]:
                raise RuntimeError("detector gave up")
            return "Rotate: 0"
        return detect
    files = spark.createDataFrame(_files()[:1], INBOX_FILES)
    profile = Profile(basic=None, snapshots=False)
    row = process_documents(files, make_decoder, make_recogniser, make_flaky_detector, profile,
                            header_rows=2).collect()[0]
    assert (row.status, row.orientation_corrected, row.document_type) == ("ok", False, "Invoice")
    assert row.rendition_path == "/srv/fax/inbox/a.pdf"


def test_a_file_with_a_bad_page_gives_one_error_row(spark):
    t = dt.datetime(2026, 5, 4, 10, 0, tzinfo=dt.timezone.utc)
    cut = pack(_page(12, 8, 150), _page(12, 8, 9))[:-5]  # made up: its second page is cut off
    files = spark.createDataFrame([("/srv/fax/inbox/old/cut.pdf", t, len(cut), cut)], INBOX_FILES)
    row, = decode.explode_pages(files, make_decoder, root=None).collect()
    assert (row.page_idx, row.image) == (0, None) and row.error


def test_a_task_unpacks_few_pages(spark, monkeypatch):
    monkeypatch.setattr(decode, "TASK_BYTES", 200)
    many = pack(*[_page(10, 10, i) for i in range(40)])
    t = dt.datetime(2026, 5, 4, 10, 0, tzinfo=dt.timezone.utc)
    files = spark.createDataFrame([("/srv/fax/inbox/long.pdf", t, len(many), many)], INBOX_FILES)
    pages = decode.explode_pages(files, make_decoder)
    assert pages.rdd.getNumPartitions() == 20
    assert sorted((p.page_idx, p.image.data[0]) for p in pages.collect()) == [(i, i) for i in range(40)]
