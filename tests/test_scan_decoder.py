"""The built-in decoder against this package's own PDF writer, hand-made TIFFs and stored scans."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pytest
from test_corrected import CLEANED_DDL, _file, _img
from scanyard.sources import corrected
from scanyard.sources.scan_decoder import pdf_pages, tiff_pages


def test_written_pdfs_decode_to_the_same_pages(spark):
    images = [_img(9, 7), _img(6, 11, 3), _img(8, 8)]
    cleaned = spark.createDataFrame([("d", i, True, img, None) for i, (img, _) in enumerate(images)], CLEANED_DDL)
    pdf = _file(corrected.corrected_parts(cleaned).collect(), "d")
    pages = list(pdf_pages(pdf, 400))
    assert len(pages) == 3
    assert all(np.array_equal(page, arr) for page, (_, arr) in zip(pages, images))


@pytest.mark.parametrize("order,white", [("<", 1), (">", 0)])
def test_bilevel_tiff_in_two_strips(order, white):
    ink = np.random.default_rng(1).random((6, 13)) < 0.4
    packed = np.packbits(ink ^ bool(white), axis=1)
    strips = [zlib.compress(packed[:4].tobytes()), zlib.compress(packed[4:].tobytes())]
    starts = [8, 8 + len(strips[0])]
    lists = 8 + sum(map(len, strips))
    # Made-up file: header, strips, their offsets and sizes, then the tags.
    entries = [(256, 13), (257, 6), (258, 1), (259, 8), (262, white), (273, lists), (277, 1), (279, lists + 8)]
    out = (b"II*\x00" if order == "<" else b"MM\x00*") + struct.pack(order + "I", lists + 16) + b"".join(strips)
    out += struct.pack(order + "4I", *starts, *map(len, strips)) + struct.pack(order + "H", len(entries))
    for tag, value in entries:
        out += struct.pack(order + "HHII", tag, 4, 2 if tag in (273, 279) else 1, value)
    page, = tiff_pages(out + struct.pack(order + "I", 0))
    assert np.array_equal(page[:, :, 0], np.where(ink, 0, 255))
