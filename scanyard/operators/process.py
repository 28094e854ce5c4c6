"""The whole intake run over real files, with the decoder and models a deployment supplies.

files -> pages (PDF pages, first TIFF frame) -> orientation reports -> fused cleanup ->
header crop -> recognised text -> documents (joined text, rotation, failure) -> type ->
rendition.  Decode, cleanup and recognition failures fail their document (empty text,
Unknown, not rotated) and never the job; a failed orientation report leaves its page
unturned.  Decoded pages, orientation reports, cleaned pages and recognised text are each
written once as a table in the shared checkpoint folder, so no file is decoded and no page
turned, cleaned or read twice, and a lost executor costs only its own tasks.  The pixel columns are dropped before documents are assembled, so the only shuffle by document
moves text, not images.  Without a supplied orientation model the built-in header-band
detector is used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanyard.config import ARCHIVE_ROOT, HEADER_ROWS, INBOX_ROOT
from scanyard.functions import paths
from scanyard.operators.assemble import process_inbox
from scanyard.operators.rendition import choose_rendition
from scanyard.pages import cleanup, recognise
from scanyard.pages.orientation import HEADER_BAND_ROWS, make_header_band_detector
from scanyard.pages.profiles import FALLBACK, Profile
from scanyard.session import materialize
from scanyard.sources import decode
from scanyard.sources.inbox import intake_files, with_doc_key


def process_documents(files: DataFrame, make_decoder: Callable, make_recogniser: Callable,
                      make_detector: Callable | None = None, profile: Profile = FALLBACK,
                      header_rows: int = HEADER_ROWS, dpi: int = 400, root: str = INBOX_ROOT,
                      archive_root: str = ARCHIVE_ROOT) -> DataFrame:
    """Classified store rows for every intake file, with the file to keep for each."""
    pages = materialize(decode.explode_pages(files, make_decoder, dpi, root=root)
                        .unionByName(decode.scan_tiff_pages(files, make_decoder, root=root)),
                        "decoded-pages")
    if profile.orientation and make_detector is None:
        # Without a supplied model, the built-in detector reads the fax header band.
        make_detector = make_header_band_detector(max(1, round(HEADER_BAND_ROWS * dpi / 400)))
    if profile.orientation:
        reports = materialize(recognise.detect_orientation(pages, make_detector).select(
            "doc_key", "page_idx", "osd"), "orientation-reports")
    else:
        reports = pages.select("doc_key", "page_idx", F.lit(None).cast("string").alias("osd"))
    cleaned = materialize(cleanup.preprocess_pages(pages, reports, profile), "cleaned-pages")
    keyed = with_doc_key(intake_files(files.select("path", "modification_time", "length"), root))
    modes = keyed.select("doc_key", paths.layout_mode(paths.file_format(F.col("path")))
                         .alias("layout_mode"))
    cropped = cleanup.crop_header(cleaned.where(F.col("error").isNull())
                                  .select("doc_key", "page_idx", "image"), header_rows)
    texts = recognise.recognize_pages(cropped.join(modes, "doc_key"), make_recogniser)
    page_text = (pages.select("doc_key", "page_idx", F.col("error").alias("decode_error"))
                 .join(cleaned.select("doc_key", "page_idx", F.col("error").alias("clean_error")),
                       ["doc_key", "page_idx"], "left")
                 .join(texts.select("doc_key", "page_idx", "text",
                                    F.col("error").alias("text_error")),
                       ["doc_key", "page_idx"], "left")
                 .join(reports, ["doc_key", "page_idx"], "left")
                 .select("doc_key", "page_idx", "osd", "text",
                         F.coalesce("decode_error", "clean_error", "text_error").alias("error")))
    page_text = materialize(page_text, "page-text")
    docs = process_inbox(files, page_text, root, archive_root)
    kept = choose_rendition(files, pages, page_text, root).select("doc_key", "rendition_path")
    return docs.join(kept, "doc_key", "left")


def run_intake(files: DataFrame, page_text: DataFrame, store_path: str, archive_path: str,
               quarantine_path: str | None = None, root: str = INBOX_ROOT,
               archive_root: str = ARCHIVE_ROOT) -> int:
    """The batch intake run over recognised pages: store, archive and quarantine.

    New documents are appended to the store at ``store_path`` (created on first write;
    a doc_key already stored adds nothing), every intake file's bytes are kept in the
    archive table at ``archive_path`` (``inbox.read_archive`` gives the latest arrival of
    each name), and files that will not yield a good document go to ``quarantine_path``.
    Inbox files are never changed.  Returns the number of store rows added.
    """
    from scanyard.sources import inbox, store
    spark = files.sparkSession
    results = process_inbox(files, page_text, root, archive_root, keep_arrival=True)
    added = store.append_to_store(spark, results, store_path)
    inbox.write_archive(inbox.archive_contents(files, root, archive_root), archive_path)
    if quarantine_path is not None:
        inbox.write_quarantine(inbox.quarantine_contents(files, page_text, root), quarantine_path)
    return added
