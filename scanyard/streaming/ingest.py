"""Streaming intake: process and store each inbox file as it arrives.

Arrivals are read with ``readStream`` (a ``binaryFile`` listing of the inbox folder in
service, or a stored listing table), so files present before the start form the first
batch.  A file is identified by its doc_key (path, modification time and length), so a
resent file with a reused name is a new file, never skipped.

Each micro-batch runs the batch intake job on its files, numbers the new rows after the
highest stored id, and writes them to the store in a folder named by the stream and the batch
id, with overwrite.  A batch replayed after a restart therefore recomputes its rows from what
others stored and replaces its own folder, and a doc_key already stored is skipped: no
loss, no duplicate.  Batch runs and other streams can write to the same store.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanyard.config import ARCHIVE_ROOT, INBOX_ROOT
from scanyard.operators.assemble import process_inbox
from scanyard.schemas import DOC_STORE, STORE_COLUMNS
from scanyard.sources.inbox import intake_files, with_doc_key
from scanyard.sources.store import new_store_rows, normalize_store, read_store, store_files
from scanyard.sources.tables import path_exists, read_stream, read_table
from scanyard.streaming.runner import StreamPaths, finish, start

INGEST_COLUMNS = ["doc_key", "file_name", "basename", "document_type", "extracted_text",
                  "orientation_corrected", "status"]


def batch_folder(store_path: str, stream: str, batch_id: int) -> str:
    return f"{store_path.rstrip('/')}/stream={stream}/batch_id={batch_id}"


def stored_by_others(spark: SparkSession, store_path: str, own: str) -> DataFrame:
    """The store without the folder ``own``, which this batch is about to write."""
    if not path_exists(spark, store_path):
        return spark.createDataFrame([], DOC_STORE)
    part = own[len(store_path.rstrip("/")):] + "/"
    return normalize_store(store_files(spark, store_path)
                           .where(~F.contains(F.col("_metadata.file_path"), F.lit(part))))


def ingest_batch(spark: SparkSession, files: DataFrame, page_text: DataFrame, store_path: str,
                 batch_id: int, root: str = INBOX_ROOT, archive_root: str = ARCHIVE_ROOT,
                 stream: str = "intake") -> None:
    """Process one batch of arrivals and write its new store rows for ``batch_id``.

    Only the pages of this batch's files are assembled: the recognised-page table is
    semi-joined to the batch's keys first, so a batch costs what its own pages cost, not
    a pass over every page ever recognised.
    """
    listing = files.select("path", "modification_time", "length")
    keys = with_doc_key(intake_files(listing, root)).select("doc_key")
    pages = page_text.join(keys, "doc_key", "left_semi")
    results = process_inbox(files, pages, root, archive_root, keep_arrival=True)
    own = batch_folder(store_path, stream, batch_id)
    rows = new_store_rows(stored_by_others(spark, store_path, own), results)
    rows.write.mode("overwrite").parquet(own)


def ingest_stream(files: DataFrame, page_text: DataFrame, store_path: str, checkpoint: str,
                  trigger: dict | None = None, root: str = INBOX_ROOT,
                  archive_root: str = ARCHIVE_ROOT):
    """Start the intake stream from a streaming listing of arrivals."""
    spark = files.sparkSession
    listing = files.select("path", "modification_time", "length")
    # Batch ids start at 0 in every checkpoint, so they are unique only together with it.
    stream = sha256(checkpoint.encode()).hexdigest()[:16]

    def apply(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, batch, page_text, store_path, batch_id, root, archive_root, stream)

    return start(listing.writeStream.foreachBatch(apply), checkpoint, trigger, "stream_ingest")


def read_ingested(spark: SparkSession, store_path: str) -> DataFrame:
    return read_store(spark, store_path).select(*STORE_COLUMNS)


def run_stream_ingest(spark: SparkSession, folder: str, where: StreamPaths | None = None,
                      trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``inbox_files`` from ``folder`` into a new store; return the stored documents."""
    where = where or StreamPaths.fresh(spark, "stream-ingest")
    files = read_stream(spark, folder, "inbox_files", max_files_per_trigger)
    page_text = read_table(spark, folder, "page_text")
    finish(ingest_stream(files, page_text, where.output, where.checkpoint, trigger))
    return read_ingested(spark, where.output).select(*INGEST_COLUMNS)
