"""From recognised pages to classified documents.

Pages of one document are joined into its text in page order with nothing between them,
so a keyword split across two pages joins up.  A single failed page fails the whole
document (empty text, not rotated).  Documents can be very long (a looping fax line
resends one cover sheet thousands of times), so pages from number ``run_pages`` on are
first joined within runs of ``run_pages`` consecutive page numbers, and the runs are then
joined per document, behind its first pages.  No group sorts more than one run's pages, the
text of ordinary documents is shuffled only once, and repeated page rows (retried tasks)
are dropped inside the same aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanyard.config import ARCHIVE_ROOT, INBOX_ROOT
from scanyard.functions import osd, paths, text
from scanyard.sources.inbox import intake_files, with_doc_key

DEFAULT_RUN = 256


def with_rotation(page_text: DataFrame) -> DataFrame:
    """Rotation angle of each distinct page, read from its orientation report."""
    pages = page_text.select("doc_key", "page_idx", "osd").dropDuplicates(["doc_key", "page_idx"])
    angle = osd.rotation(F.col("osd"))
    return pages.select("doc_key", "page_idx", angle.alias("rotation"),
                        (angle != 0).alias("corrected"))


def _joined(pages: str) -> dict[str, Column]:
    """What an ordered array of distinct pages adds up to."""
    return {"pages": F.size(pages),
            "failed": F.size(F.filter(pages, lambda p: p["error"].isNotNull())),
            "turned": F.exists(pages, lambda p: p["rotation"] != 0),
            "body": F.array_join(F.transform(pages, lambda p: p["text"]), "")}


def assemble_documents(page_text: DataFrame, run_pages: int = DEFAULT_RUN) -> DataFrame:
    """One row per document key: page counts, joined text, rotation and status."""
    page = F.struct("page_idx", F.coalesce(F.col("text"), F.lit("")).alias("text"),
                    F.col("error"), osd.rotation(F.col("osd")).alias("rotation"))
    # One entry per distinct page: rows repeating a (doc_key, page_idx) are copies.
    distinct_pages = F.array_sort(F.collect_set("p"))
    index = F.col("page_idx")
    first_run = (page_text.where((index < run_pages) | index.isNull())
                 .select("doc_key", page.alias("p")))
    later_runs = (page_text.where(index >= run_pages)
                  .select("doc_key", F.floor(index / F.lit(run_pages)).alias("run"),
                          page.alias("p"))
                  .groupBy("doc_key", "run").agg(distinct_pages.alias("ps"))
                  .select("doc_key", F.struct("run", *[c.alias(n) for n, c in _joined("ps").items()])
                          .alias("r")))
    docs = (first_run.unionByName(later_runs, allowMissingColumns=True)
            .groupBy("doc_key")
            .agg(distinct_pages.alias("ps"),
                 F.coalesce(F.sum("r.pages"), F.lit(0)).alias("later_pages"),
                 F.coalesce(F.sum("r.failed"), F.lit(0)).alias("later_failed"),
                 F.coalesce(F.bool_or("r.turned"), F.lit(False)).alias("later_turned"),
                 F.array_sort(F.collect_list("r")).alias("rs")))
    start = _joined("ps")
    docs = docs.select(
        "doc_key",
        (start["pages"] + F.col("later_pages")).cast("int").alias("page_count"),
        (start["failed"] + F.col("later_failed")).cast("int").alias("failed_pages"),
        (start["turned"] | F.col("later_turned")).alias("turned"),
        F.concat(start["body"], F.array_join(F.transform("rs", lambda r: r["body"]), ""))
        .alias("body"))
    ok = F.col("failed_pages") == 0
    return docs.select(
        "doc_key", "page_count", "failed_pages",
        F.when(ok, F.col("body")).otherwise(F.lit("")).alias("extracted_text"),
        (ok & F.col("turned")).alias("orientation_corrected"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("failed")).alias("status"))


def documents_by_type_rotation(page_text: DataFrame, run_pages: int = DEFAULT_RUN) -> DataFrame:
    """Recognised documents per keyword type, and how many of them needed rotating."""
    docs = assemble_documents(page_text, run_pages)
    return (docs.select(text.document_type(F.col("extracted_text")).alias("document_type"),
                        "orientation_corrected")
            .groupBy("document_type")
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.count_if("orientation_corrected").alias("rotated")))


def failure_summary(page_text: DataFrame) -> DataFrame:
    """Per page error: distinct pages and distinct documents it occurs on."""
    failed = (page_text.where(F.col("error").isNotNull())
              .select("error", "doc_key", "page_idx").distinct())
    per_doc = failed.groupBy("error", "doc_key").agg(F.count(F.lit(1)).alias("pages"))
    return per_doc.groupBy("error").agg(F.sum("pages").cast("long").alias("pages"),
                                        F.count(F.lit(1)).alias("documents"))


def _first_error(page_text: DataFrame) -> DataFrame:
    return (page_text.where(F.col("error").isNotNull()).groupBy("doc_key")
            .agg(F.min_by("error", "page_idx").alias("first_error")))


def process_inbox(files: DataFrame, page_text: DataFrame, root: str = INBOX_ROOT,
                  archive_root: str = ARCHIVE_ROOT, run_pages: int = DEFAULT_RUN,
                  keep_arrival: bool = False) -> DataFrame:
    """Intake files and their recognised pages as classified rows ready for the store.

    A file with no pages, or with a failed page, becomes a failed row (empty text, not
    rotated, Unknown) with the reason in ``error``; it never fails the job.  With
    ``keep_arrival`` the arrival columns (path, modification_time, length) are kept for
    numbering new store rows.
    """
    keyed = with_doc_key(intake_files(files.select("path", "modification_time", "length"), root))
    docs = assemble_documents(page_text, run_pages)
    errors = _first_error(page_text)
    joined = keyed.join(docs, "doc_key", "left").join(errors, "doc_key", "left")
    has_pages = F.col("page_count").isNotNull()
    ok = has_pages & (F.col("status") == "ok")
    body = F.when(ok, F.col("extracted_text")).otherwise(F.lit(""))
    basename = paths.after_last_slash(F.col("path"))
    cols = [
        "doc_key",
        paths.archive_path(basename, archive_root).alias("file_name"),
        basename.alias("basename"),
        text.document_type(body).alias("document_type"),
        body.alias("extracted_text"),
        (ok & F.col("orientation_corrected")).alias("orientation_corrected"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        F.when(ok, F.lit(None).cast("string"))
        .when(~has_pages, F.lit("no pages decoded"))
        .otherwise(F.coalesce(F.col("first_error"), F.lit("page failed"))).alias("error"),
    ]
    if keep_arrival:
        cols += ["path", "modification_time", "length"]
    return joined.select(*cols)
