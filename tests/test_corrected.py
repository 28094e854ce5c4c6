"""Replacement PDFs: the parts concatenate into a file whose cross-references, page tree
and image streams give back every cleaned page in order."""

from __future__ import annotations

import re
import zlib

import numpy as np
from pyspark.sql import Row

from tables import data_dir
from scanyard.sources import corrected
from scanyard.sources.tables import read_table

RNG = np.random.default_rng(3)
CLEANED_DDL = ("doc_key string, page_idx int, corrected boolean, "
               "image struct<width:int,height:int,channels:int,data:binary>, error string")


def _img(h, w, c=1):
    arr = RNG.integers(0, 256, size=(h, w, c), dtype=np.uint8)
    return Row(width=w, height=h, channels=c, data=arr.tobytes()), arr


def _file(parts, doc):
    mine = sorted((r.section, r.bucket, r.item, bytes(r.data)) for r in parts if r.doc_key == doc)
    return b"".join(m[3] for m in mine)


def _objects(pdf: bytes) -> dict[int, bytes]:
    """Objects by number, located through the cross-reference table only."""
    start = int(re.search(rb"startxref\n(\d+)\n%%EOF\n$", pdf).group(1))
    assert pdf[start:start + 5] == b"xref\n"
    m = re.match(rb"xref\n0 (\d+)\n", pdf[start:])
    count = int(m.group(1))
    table = pdf[start + m.end():start + m.end() + 20 * count]
    objs = {}
    for i in range(1, count):
        entry = table[20 * i:20 * i + 20]
        assert entry.endswith(b" 00000 n \n"), entry
        off = int(entry[:10])
        assert pdf[off:].startswith(f"{i} 0 obj\n".encode()), (i, pdf[off:off + 20])
        objs[i] = pdf[off:pdf.index(b"endobj\n", off)]
    assert re.search(rb"/Size (\d+)", pdf[start:]).group(1) == str(count).encode()
    return objs


def _pages_in_order(objs) -> list[np.ndarray]:
    def kids(n):
        body = objs[n]
        if b"/Type /Pages" in body:
            out = []
            for k in re.findall(rb"(\d+) 0 R", body.split(b"/Kids [")[1].split(b"]")[0]):
                out += kids(int(k))
            return out
        return [n]
    root = int(re.search(rb"/Pages (\d+) 0 R", objs[1]).group(1))
    pages = []
    for n in kids(root):
        im = int(re.search(rb"/Im0 (\d+) 0 R", objs[n]).group(1))
        body = objs[im]
        w = int(re.search(rb"/Width (\d+)", body).group(1))
        h = int(re.search(rb"/Height (\d+)", body).group(1))
        c = 3 if b"/DeviceRGB" in body else 1
        length = int(re.search(rb"/Length (\d+)", body).group(1))
        data = body.split(b"stream\n", 1)[1][:length]
        pages.append(np.frombuffer(zlib.decompress(data), dtype=np.uint8).reshape(h, w, c))
    return pages


def test_parts_form_a_pdf_with_every_page_in_order(spark):
    rows, arrays = [], {}
    # Document "long": pages with gaps in their numbering, spread over several buckets.
    for idx in (0, 1, 3, 4, 5, 9, 10):
        img, arr = _img(5 + idx % 3, 4, 1 if idx % 2 else 3)
        rows.append(("long", idx, idx == 4, img, None))
        arrays.setdefault("long", []).append(arr)
    img, arr = _img(6, 7)
    rows.append(("one", 0, True, img, None))
    arrays["one"] = [arr]
    img, _ = _img(3, 3)
    rows.append(("upright", 0, False, img, None))
    rows.append(("broken", 0, True, img, None))
    rows.append(("broken", 1, False, None, "cleanup failed"))
    cleaned = spark.createDataFrame(rows, CLEANED_DDL)
    parts = corrected.corrected_parts(corrected.qualifying_pages(cleaned), dpi=4.0,
                                      bucket_pages=2).collect()
    assert {r.doc_key for r in parts} == {"long", "one"}
    for doc, want in arrays.items():
        pdf = _file(parts, doc)
        assert pdf.startswith(b"%PDF-1.4\n")
        objs = _objects(pdf)
        got = _pages_in_order(objs)
        assert len(got) == len(want)
        for g, w in zip(got, want):
            assert np.array_equal(g, w)
        assert re.search(rb"/Count (\d+)", objs[2]).group(1) == str(len(want)).encode()


def test_decode_failures_exclude_a_document(spark):
    img, _ = _img(3, 3)
    cleaned = spark.createDataFrame([("d", 0, True, img, None)], CLEANED_DDL)
    bad = spark.createDataFrame([("d",)], "doc_key string")
    assert corrected.qualifying_pages(cleaned, bad).count() == 0


def test_images_are_never_sorted(spark, monkeypatch):
    pages = read_table(spark, str(data_dir() / "sf0.001"), "page_images")
    plans = []

    def noted(df, purpose):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return df

    monkeypatch.setattr(corrected, "materialize", noted)
    corrected.corrected_parts(pages.select("doc_key", "page_idx", "image"))
    # Below the join that adds the numbers, the numbering side never carries images.
    assert "ShuffledHashJoin" in plans[0]
    assert "image#" in plans[0] and "image#" not in plans[0][plans[0].index("Window ["):]
