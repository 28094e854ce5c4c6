"""Decoding inbox files into page rows with a supplied decoder.

``scan_decoder`` reads the one-picture-per-page files of scanners.  For others a deployment
supplies a decoder as a factory, ``make_decoder() -> decode``, called once in each task so a native library is
loaded on the executors, not the driver.  ``decode(content, fmt, dpi)`` yields the pages
of one file in order, each a uint8 array of shape (height, width, channels), and raises
when the file will not decode.

Pages are decoded once, one at a time, and kept deflated in a scratch table, so a long document
never sits in memory whole.  A file that fails, or yields no page, becomes one error row (image
null, page 0), so the document is failed downstream rather than silently shortened.  Pages are then
spread over the cluster by (doc_key, page_idx), few enough for a task that it can hold
their pixels, and unpacked there.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanyard.config import INBOX_ROOT
from scanyard.functions import paths
from scanyard.session import materialize
from scanyard.sources.inbox import intake_files, with_doc_key

Decode = Callable[[bytes, str, int], Iterable[np.ndarray]]

PAGE_DDL = ("doc_key string, page_idx int, "
            "image struct<width:int,height:int,channels:int,data:binary>, error string")
_IMAGE_TYPE = pa.struct([("width", pa.int32()), ("height", pa.int32()), ("channels", pa.int32()),
                         ("data", pa.binary())])
_SCHEMA = pa.schema([("doc_key", pa.string()), ("page_idx", pa.int32()), ("image", _IMAGE_TYPE),
                     ("error", pa.string())])


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)


DEFLATED_DDL = "doc_key string, page_idx int, width int, height int, channels int, data binary, error string"
BATCH_BYTES = 16 << 20  # of pixels or deflated pages handed to Spark at once
TASK_BYTES = 64 << 20  # pixels for one task: about four pages at 400 dpi, as writers can hold all of a task's rows


def _pages_of(decode: Decode, row: dict, dpi: int, first_only: bool) -> Iterator[tuple]:
    n = 0
    try:
        for page in decode(row["content"], row["format"], dpi):
            arr = np.ascontiguousarray(page, dtype=np.uint8)
            if arr.ndim == 2:
                arr = arr[:, :, None]
            h, w, c = arr.shape
            yield row["doc_key"], n, w, h, c, zlib.compress(arr.tobytes(), 1), None
            n += 1
            if first_only:
                return
        if n == 0:
            raise ValueError("no pages")
    except Exception as exc:
        yield row["doc_key"], 0, None, None, None, None, f"{type(exc).__name__}: {exc}"


def _in_batches(rows: Iterable, size: Callable[[object], int], most: int) -> Iterator[list]:
    out, held = [], 0
    for row in rows:
        out.append(row)
        held += size(row)
        if held >= BATCH_BYTES or len(out) >= most:
            yield out
            out, held = [], 0
    if out:
        yield out


def _unpacked(batches) -> Iterator[pa.RecordBatch]:
    def pages():
        for batch in batches:
            for at in range(batch.num_rows):
                row, = batch.slice(at, 1).to_pylist()
                image = None if row["error"] else {
                    "width": row["width"], "height": row["height"], "channels": row["channels"], "data": zlib.decompress(row["data"])}
                yield {"doc_key": row["doc_key"], "page_idx": row["page_idx"], "image": image, "error": row["error"]}

    for some in _in_batches(pages(), lambda page: len(page["image"]["data"]) if page["image"] else 0, 1000):
        yield _batch(some)


def decode_pages(files: DataFrame, make_decoder: Callable[[], Decode], fmt: str, dpi: int = 400,
                 first_only: bool = False, root: str | None = INBOX_ROOT) -> DataFrame:
    """Page rows of the intake files of format ``fmt`` ('pdf' or 'tiff'), or of such files in any folder if ``root`` is None."""
    keyed = with_doc_key(files if root is None else intake_files(files, root))
    chosen = (keyed.select("doc_key", paths.file_format(F.col("path")).alias("format"), "content")
              .where(F.col("format") == fmt))
    names = [field.split()[0] for field in DEFLATED_DDL.split(", ")]

    def run(batches):
        decode = make_decoder()
        pages = (page for batch in batches for row in batch.to_pylist() for page in _pages_of(decode, row, dpi, first_only))
        for some in _in_batches(pages, lambda page: len(page[5] or b""), 1000):
            types = [pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*some), types)], names)

    pages = materialize(chosen.mapInArrow(run, DEFLATED_DDL), "deflated-pages")
    # Pages before a file's fault don't count.
    failed = pages.where("error is not null")
    whole = pages.where("error is null").join(failed.select("doc_key"), "doc_key", "left_anti")
    pixels = pages.agg(F.sum(F.col("width").cast("long") * F.col("height") * F.col("channels"))).first()[0] or 0
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, pixels // TASK_BYTES)
    return whole.unionByName(failed).repartition(tasks, "doc_key", "page_idx").mapInArrow(_unpacked, PAGE_DDL)


def explode_pages(files: DataFrame, make_decoder: Callable[[], Decode], dpi: int = 400,
                  **kw) -> DataFrame:
    """One row per page of every intake PDF, rendered at ``dpi``; failures as error rows."""
    return decode_pages(files, make_decoder, "pdf", dpi, first_only=False, **kw)


def scan_tiff_pages(files: DataFrame, make_decoder: Callable[[], Decode], **kw) -> DataFrame:
    """One row per intake TIFF: its first frame at index 0, or an error row."""
    return decode_pages(files, make_decoder, "tiff", first_only=True, **kw)


# TIFF suffixes in any letter case: .tif, .tiff.
TIFF_GLOB = "*.{[tT][iI][fF],[tT][iI][fF][fF]}"


def _same_path(col) -> F.Column:
    """One spelling for local paths ('file:/x' and 'file:///x' both become '/x')."""
    return F.regexp_replace(col, "^file:/+", "/")


def _to_rgb(batches):
    """Colour pages from Spark's image source are BGR (or BGRA); make them RGB."""
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            im = row["image"]
            if im is not None and im["channels"] in (3, 4):
                arr = np.frombuffer(im["data"], dtype=np.uint8).reshape(
                    im["height"], im["width"], im["channels"])
                im["data"] = np.ascontiguousarray(arr[:, :, 2::-1]).tobytes()
                im["channels"] = 3
        yield _batch(rows)


def scan_tiff_folder(spark, folder: str) -> DataFrame:
    """First frame of every TIFF directly in ``folder``, decoded by Spark's image source.

    The listing (path, modification time, length; the bytes are not read) gives each
    file's doc_key; the image source decodes frame 0 (grey, bilevel and compressed TIFF)
    and marks a file it cannot decode with width -1, which becomes an error row.
    """
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", TIFF_GLOB)
               .option("recursiveFileLookup", "false").load(folder)
               .select(_same_path(F.col("path")).alias("path"),
                       F.col("modificationTime").alias("modification_time"), "length"))
    keyed = with_doc_key(listing).select("path", "doc_key")
    decoded = (spark.read.format("image").option("pathGlobFilter", TIFF_GLOB)
               .option("recursiveFileLookup", "false").load(folder)
               .select(_same_path(F.col("image.origin")).alias("path"), "image"))
    ok = F.col("image.width") > 0
    image = F.struct(F.col("image.width").alias("width"), F.col("image.height").alias("height"),
                     F.col("image.nChannels").alias("channels"), F.col("image.data").alias("data"))
    pages = keyed.join(decoded, "path").select(
        "doc_key", F.lit(0).alias("page_idx"),
        F.when(ok, image).alias("image"),
        F.when(~ok, F.lit("undecodable TIFF")).alias("error"))
    return pages.mapInArrow(_to_rgb, PAGE_DDL)
