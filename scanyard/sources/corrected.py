"""Replacement files for documents with a turned page, written as ordered parts of a PDF.

A document qualifies when one of its pages was turned upright and every page came through
cleanup; its replacement holds all of its cleaned, uncropped pages in page order.  A long
document (a looping fax line can hold thousands of pages) is never gathered into one task:

* pages are numbered within buckets of ``bucket_pages`` consecutive page indexes, and the
  buckets of a document (a table of pages / bucket_pages rows) are numbered in order;
* each page is encoded on its own (image and content stream objects, Flate-compressed);
* byte offsets are prefix sums taken per bucket and then across a document's buckets;
* the page tree has one node per bucket, and the cross-reference table is written per
  bucket, so no part grows with the whole document.

The result is a table of parts ``(doc_key, section, bucket, item, data)``; a document's
file is its parts' bytes concatenated in (section, bucket, item) order.  Parts are stored
as a Parquet table; a writer or object store that assembles multipart files concatenates
them without re-reading pixels.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanyard.session import materialize

HEAD = "%PDF-1.4\n"
PART_DDL = "doc_key string, section int, bucket int, item int, data binary"


def qualifying_pages(cleaned: DataFrame, bad_docs: DataFrame | None = None) -> DataFrame:
    """Cleaned pages of documents with a turned page and no failed page."""
    pages = cleaned.select("doc_key", "page_idx", "corrected", "image", "error")
    failed = F.col("error").isNotNull() | F.col("image").isNull()
    docs = (pages.groupBy("doc_key")
            .agg(F.bool_or("corrected").alias("turned"), F.count_if(failed).alias("failed"))
            .where(F.col("turned") & (F.col("failed") == 0)).select("doc_key"))
    if bad_docs is not None:
        docs = docs.join(bad_docs.select("doc_key").distinct(), "doc_key", "left_anti")
    return pages.join(docs, "doc_key", "left_semi").select("doc_key", "page_idx", "image")


def _encode_pages(ranked: DataFrame, dpi: float) -> DataFrame:
    """Each page as the bytes of its page, image and content objects, with their offsets."""
    ddl = "doc_key string, bucket int, ordinal long, chunk binary, rel array<int>"
    schema = pa.schema([("doc_key", pa.string()), ("bucket", pa.int32()), ("ordinal", pa.int64()),
                        ("chunk", pa.binary()), ("rel", pa.list_(pa.int32()))])

    def encode(batches):
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                im = row["image"]
                w, h, c = im["width"], im["height"], im["channels"]
                first = row["base"] + 3 * row["ordinal"]
                space = "/DeviceRGB" if c == 3 else "/DeviceGray"
                pixels = zlib.compress(bytes(im["data"]) if c in (1, 3)
                                       else bytes(im["data"])[0::c])
                wpt, hpt = w * 72.0 / dpi, h * 72.0 / dpi
                draw = f"q {wpt:.2f} 0 0 {hpt:.2f} 0 0 cm /Im0 Do Q\n".encode()
                objs = [
                    (f"{first} 0 obj\n<< /Type /Page /Parent {row['parent']} 0 R "
                     f"/MediaBox [0 0 {wpt:.2f} {hpt:.2f}] /Resources << /XObject << /Im0 "
                     f"{first + 1} 0 R >> >> /Contents {first + 2} 0 R >>\nendobj\n").encode(),
                    (f"{first + 1} 0 obj\n<< /Type /XObject /Subtype /Image /Width {w} /Height {h} "
                     f"/ColorSpace {space} /BitsPerComponent 8 /Filter /FlateDecode "
                     f"/Length {len(pixels)} >>\nstream\n").encode() + pixels
                    + b"\nendstream\nendobj\n",
                    f"{first + 2} 0 obj\n<< /Length {len(draw)} >>\nstream\n".encode() + draw
                    + b"endstream\nendobj\n",
                ]
                rel, pos = [], 0
                for o in objs:
                    rel.append(pos)
                    pos += len(o)
                out.append({"doc_key": row["doc_key"], "bucket": row["bucket"],
                            "ordinal": row["ordinal"], "chunk": b"".join(objs), "rel": rel})
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    return ranked.mapInArrow(encode, ddl)


def _ascii(col) -> F.Column:
    return F.encode(col, "US-ASCII")


def _xref_entry(offset) -> F.Column:
    return F.format_string("%010d 00000 n \n", offset)


def corrected_parts(pages: DataFrame, dpi: float = 400.0, bucket_pages: int = 1024) -> DataFrame:
    """The parts of one replacement PDF per document in ``pages`` (doc_key, page_idx, image)."""
    B = F.lit(bucket_pages)
    keys = pages.select("doc_key", "page_idx", F.floor(F.col("page_idx") / B).cast("long").alias("bucket_idx"))
    per_bucket = keys.groupBy("doc_key", "bucket_idx").agg(F.count(F.lit(1)).alias("n_in"))
    by_doc = Window.partitionBy("doc_key")
    in_order = by_doc.orderBy("bucket_idx")
    buckets = per_bucket.select(
        "doc_key", "bucket_idx", "n_in",
        (F.row_number().over(in_order) - 1).cast("int").alias("bucket"),
        F.coalesce(F.sum("n_in").over(in_order.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("first"),
        F.count(F.lit(1)).over(by_doc).alias("K"),
        F.sum("n_in").over(by_doc).alias("N"))
    buckets = buckets.withColumn("base", F.lit(3) + F.col("K"))

    numbers = (keys.join(buckets, ["doc_key", "bucket_idx"])
               .withColumn("ordinal", F.col("first") - 1 + F.row_number().over(
                   Window.partitionBy("doc_key", "bucket_idx").orderBy("page_idx")))
               .select("doc_key", "page_idx", "bucket", "ordinal", "base",
                       (F.lit(3) + F.col("bucket")).alias("parent")))
    # Only keys are numbered; images meet their numbers in a hash join and are never sorted.
    ranked = pages.select("doc_key", "page_idx", "image") \
        .join(numbers.hint("shuffle_hash"), ["doc_key", "page_idx"]).drop("page_idx")
    # Encoded pages feed the offsets and the output; write them once to the shared
    # checkpoint folder so no page is encoded twice and a lost executor costs no re-encode.
    chunks = materialize(_encode_pages(ranked, dpi).withColumn("len", F.length("chunk")),
                         "corrected-pages")

    # Page tree: the root lists one node per bucket; each node lists its pages.
    node_text = F.concat(
        (F.lit(3) + F.col("bucket")).cast("string"),
        F.lit(" 0 obj\n<< /Type /Pages /Parent 2 0 R /Kids ["),
        F.array_join(F.transform(F.sequence(F.lit(0), F.col("n_in") - 1),
                                 lambda j: F.concat((F.col("base") + F.lit(3) * (F.col("first") + j))
                                                    .cast("string"), F.lit(" 0 R"))), " "),
        F.lit("] /Count "), F.col("n_in").cast("string"), F.lit(" >>\nendobj\n"))
    nodes = buckets.select("doc_key", "bucket", _ascii(node_text).alias("node"))
    docs = buckets.groupBy("doc_key").agg(F.first("K").alias("K"), F.first("N").alias("N"))
    catalog = "1 0 obj\n<< /Type /Catalog /Pages 2 0 R >>\nendobj\n"
    root_text = F.concat(
        F.lit(HEAD + catalog + "2 0 obj\n<< /Type /Pages /Kids ["),
        F.array_join(F.transform(F.sequence(F.lit(0), F.col("K") - 1),
                                 lambda k: F.concat((k + F.lit(3)).cast("string"), F.lit(" 0 R"))),
                     " "),
        F.lit("] /Count "), F.col("N").cast("string"), F.lit(" >>\nendobj\n"))
    headers = docs.select("doc_key", "K", "N", _ascii(root_text).alias("header"))
    headers = headers.withColumn("header_len", F.length("header"))

    # Offsets: bytes per bucket, prefix sums across a document's buckets, then within one.
    sizes = (chunks.groupBy("doc_key", "bucket").agg(F.sum("len").alias("pages_len"))
             .join(nodes.withColumn("node_len", F.length("node")).drop("node"),
                   ["doc_key", "bucket"]))
    sizes = sizes.withColumn("bucket_len", F.col("pages_len") + F.col("node_len"))
    starts = (sizes.join(headers.select("doc_key", "header_len"), "doc_key")
              .select("doc_key", "bucket", "node_len",
                      (F.col("header_len") + F.coalesce(F.sum("bucket_len").over(
                          Window.partitionBy("doc_key").orderBy("bucket")
                          .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                      .alias("bucket_start")))
    placed = (chunks.join(starts, ["doc_key", "bucket"])
              .withColumn("offset", F.col("bucket_start") + F.col("node_len") + F.coalesce(
                  F.sum("len").over(Window.partitionBy("doc_key", "bucket").orderBy("ordinal")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))

    # Cross-reference table: objects 0-2, the bucket nodes, then three objects per page.
    totals = sizes.groupBy("doc_key").agg(F.sum("bucket_len").alias("body_len"))
    node_offsets = starts.groupBy("doc_key").agg(
        F.array_sort(F.collect_list(F.struct("bucket", "bucket_start"))).alias("nodes"))
    xref_head = (headers.join(node_offsets, "doc_key").select(
        "doc_key", _ascii(F.concat(
            F.lit("xref\n0 "), (F.lit(3) + F.col("K") + F.lit(3) * F.col("N")).cast("string"),
            F.lit("\n0000000000 65535 f \n"), _xref_entry(F.lit(len(HEAD))),
            _xref_entry(F.lit(len(HEAD) + len(catalog))),
            F.array_join(F.transform("nodes", lambda n: _xref_entry(n["bucket_start"])), "")))
        .alias("data")))
    xref_pages = (placed.groupBy("doc_key", "bucket").agg(
        F.array_sort(F.collect_list(F.struct("ordinal", "offset", "rel"))).alias("ps"))
        .select("doc_key", "bucket", _ascii(F.array_join(F.transform(
            "ps", lambda p: F.concat(_xref_entry(p["offset"] + p["rel"][0]),
                                     _xref_entry(p["offset"] + p["rel"][1]),
                                     _xref_entry(p["offset"] + p["rel"][2]))), "")).alias("data")))
    trailer = (headers.join(totals, "doc_key").select(
        "doc_key", _ascii(F.concat(
            F.lit("trailer\n<< /Size "),
            (F.lit(3) + F.col("K") + F.lit(3) * F.col("N")).cast("string"),
            F.lit(" /Root 1 0 R >>\nstartxref\n"),
            (F.col("header_len") + F.col("body_len")).cast("string"),
            F.lit("\n%%EOF\n"))).alias("data")))

    def part(df, section, bucket, item, data="data"):
        return df.select("doc_key", F.lit(section).alias("section"),
                         (F.col(bucket) if isinstance(bucket, str) else F.lit(bucket))
                         .cast("int").alias("bucket"),
                         (F.col(item) if isinstance(item, str) else F.lit(item))
                         .cast("int").alias("item"),
                         F.col(data).alias("data"))

    return (part(headers, 0, -1, 0, "header")
            .unionByName(part(nodes, 1, "bucket", -1, "node"))
            .unionByName(part(chunks, 1, "bucket", "ordinal", "chunk"))
            .unionByName(part(xref_head, 2, -1, 0))
            .unionByName(part(xref_pages, 2, "bucket", 0))
            .unionByName(part(trailer, 3, -1, 0)))


def write_corrected(parts: DataFrame, path: str) -> None:
    """Store the parts table at ``path``; a file is its parts concatenated in key order."""
    parts.write.mode("overwrite").parquet(path)
