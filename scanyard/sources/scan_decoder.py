"""A decoder for the files scanners and fax gateways write: one picture per page.

It reads PDFs whose pages each hold a single deflated picture, and TIFFs in plain or deflated
strips, with grey, bilevel or RGB pixels.  Anything else raises, so the file becomes an error
row rather than a wrong page; a deployment with other files supplies its own decoder.

Pictures are found first and unpacked later, so a page can travel between tasks at the size it has in the file.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


def _pixels(data: bytes, width: int, height: int, channels: int, bits: int) -> np.ndarray:
    """Rows of packed samples as uint8, of shape (height, width, channels)."""
    if bits not in (1, 8):
        raise ValueError(f"{bits} bits per sample")
    stride = (width * channels * bits + 7) // 8
    rows = np.frombuffer(data, np.uint8, stride * height).reshape(height, stride)
    if bits == 1:
        rows = np.unpackbits(rows, axis=1, count=width * channels) * np.uint8(255)
    return rows.reshape(height, width, channels)


def _resized(page: np.ndarray, height: int, width: int) -> np.ndarray:
    if page.shape[:2] == (height, width):
        return page
    rows, columns = np.arange(height) * page.shape[0] // height, np.arange(width) * page.shape[1] // width
    return page[rows][:, columns]


class Picture(NamedTuple):
    """A page as its file holds it, and the size at which it shows."""
    width: int
    height: int
    channels: int
    bits: int
    black_is_one: bool
    deflated: bool
    page_width: int
    page_height: int
    data: bytes


def unpack(picture: Picture) -> np.ndarray:
    """The page's pixels, of shape (height, width, channels)."""
    data = zlib.decompressobj().decompress(picture.data) if picture.deflated else picture.data
    page = _pixels(data, picture.width, picture.height, picture.channels, picture.bits)
    return _resized(255 - page if picture.black_is_one else page, picture.page_height, picture.page_width)


def pdf_pages(content: bytes, dpi: int) -> Iterator[np.ndarray]:
    """The pages of a PDF in order, at ``dpi``."""
    return map(unpack, pdf_pictures(content, dpi))


def tiff_pages(content: bytes) -> Iterator[np.ndarray]:
    """The frames of a TIFF in order, at their own size."""
    return map(unpack, tiff_pictures(content))


def pdf_pictures(content: bytes, dpi: int) -> Iterator[Picture]:
    tail = re.search(rb"startxref\s+(\d+)\s+%%EOF\s*$", content)
    table = tail and re.compile(rb"xref\s+0 (\d+)\s+").match(content, int(tail[1]))
    if not table:
        raise ValueError("no cross-reference table")
    trailer = content[table.end() + 20 * int(table[1]):]

    def found(pattern: bytes, text: bytes) -> list[bytes]:
        match = re.search(pattern, text, re.DOTALL)
        if not match:
            raise ValueError(f"missing {pattern.decode()}")
        return list(match.groups())

    def opened(number: bytes) -> tuple[bytes, int]:
        """An object's dictionary, and where its stream begins."""
        at = table.end() + 20 * int(number)
        begin = int(content[at:at + 10])
        end = re.compile(rb"\bstream\r?\n|\bendobj").search(content, begin)
        if not end:
            raise ValueError("cut off")
        return content[begin:end.start()], end.end()

    catalog, _ = opened(found(rb"/Root (\d+) 0 R", trailer)[0])
    waiting = found(rb"/Pages (\d+) 0 R", catalog)
    while waiting:
        node, _ = opened(waiting.pop())
        if b"/Kids" in node:
            waiting += re.findall(rb"(\d+) 0 R", found(rb"/Kids\s*\[(.*?)\]", node)[0])[::-1]
            continue
        picture, begin = opened(found(rb"/XObject\s*<<\s*/\w+ (\d+) 0 R\s*>>", node)[0])
        if b"/Filter /FlateDecode" not in picture or b"/Decode" in picture or b"/Rotate" in node:
            raise ValueError("not a plain deflated picture")
        width, height, bits = (int(found(rb"/" + key + rb" (\d+)", picture)[0])
                               for key in (b"Width", b"Height", b"BitsPerComponent"))
        channels = {b"DeviceGray": 1, b"DeviceRGB": 3}[found(rb"/ColorSpace /(\w+)", picture)[0]]
        length = re.search(rb"/Length (\d+)(?! \d+ R)\b", picture)
        end = begin + int(length[1]) if length else len(content)
        across, down = map(float, found(rb"/MediaBox\s*\[\s*0 0 ([\d.]+) ([\d.]+)\s*\]", node))
        yield Picture(width, height, channels, bits, False, True, round(across * dpi / 72), round(down * dpi / 72),
                      content[begin:end])


def tiff_pictures(content: bytes) -> Iterator[Picture]:
    order = {b"II*\x00": "<", b"MM\x00*": ">"}.get(content[:4])
    if not order:
        raise ValueError("not a TIFF")
    at, = struct.unpack_from(order + "I", content, 4)
    while at:
        count, = struct.unpack_from(order + "H", content, at)
        tags = {}
        for entry in range(at + 2, at + 2 + 12 * count, 12):
            tag, kind, n = struct.unpack_from(order + "HHI", content, entry)
            if kind in (3, 4):  # 16-bit and 32-bit numbers, in place if they fit
                size = n * (2 if kind == 3 else 4)
                where = entry + 8 if size <= 4 else struct.unpack_from(order + "I", content, entry + 8)[0]
                tags[tag] = struct.unpack_from(f"{order}{n}{'H' if kind == 3 else 'I'}", content, where)
        # Tags: 256 width, 257 height, 258 bits, 259 compression, 262 meaning of 0, 273 strip
        # offsets, 277 samples, 279 strip sizes, 317 predictor.
        packing, meaning = tags.get(259, (1,))[0], tags[262][0]
        if packing not in (1, 8, 32946) or meaning > 2 or tags.get(317, (1,))[0] != 1:
            raise ValueError("unsupported TIFF encoding")
        strips = [content[begin:begin + size] for begin, size in zip(tags[273], tags[279])]
        deflated = packing != 1 and len(strips) == 1
        data = b"".join(strips if packing == 1 or deflated else map(zlib.decompress, strips))
        width, height = tags[256][0], tags[257][0]
        yield Picture(width, height, tags.get(277, (1,))[0], tags.get(258, (1,))[0], meaning == 0, deflated, width, height, data)
        at, = struct.unpack_from(order + "I", content, at + 2 + 12 * count)


def make_scan_decoder():
    """A decoder as ``scanyard.sources.decode`` takes it."""
    return lambda content, fmt, dpi: pdf_pages(content, dpi) if fmt == "pdf" else tiff_pages(content)
