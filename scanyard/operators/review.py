"""Reviewer and dashboard reads over the document store.

The reviewer's list, the status records shown on the dashboard, search, sort, paging,
counters, and per-document display columns.  All are native column expressions over the
store, so they stay inside whole-stage code generation; none gathers rows on the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanyard.config import (ARCHIVE_ROOT, DEFAULT_PAGE_SIZE, DISPLAY_TIME_PATTERN,
                             NOT_AVAILABLE, PAGE_SIZES, PROCESSED, STATUS_COLUMNS, UNCLASSIFIED)
from scanyard.functions import paths, text
from scanyard.functions.ordering import with_position


def _flag(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(False))


def review_list(store: DataFrame) -> DataFrame:
    """One row per stored document as the reviewer's list shows it, with FLAGGED/ROTATED labels."""
    flagged, rotated = _flag("flagged_for_reprocessing"), _flag("orientation_corrected")
    labels = F.concat_ws(" ", F.when(flagged, F.lit("FLAGGED")), F.when(rotated, F.lit("ROTATED")))
    return store.select(
        "id",
        paths.display_name(F.col("basename"), F.col("file_name")).alias("filename"),
        F.col("file_name").alias("file_path"), "basename", "extracted_text",
        flagged.alias("flagged"), rotated.alias("orientation_corrected"), labels.alias("labels"))


def _yes_no(c: Column) -> Column:
    return F.when(F.coalesce(c, F.lit(False)), F.lit("Yes")).otherwise(F.lit("No"))


def status_view(store: DataFrame, flagged: Column | None = None) -> DataFrame:
    """Display strings of each stored document's processing status.

    ``flagged`` overrides the stored reprocessing flag (for views with reviewer requests
    applied).  The processing time is kept as ``processed_at`` for tie ordering.
    """
    flag = F.col("flagged_for_reprocessing") if flagged is None else flagged
    return store.select(
        "id",
        paths.display_name(F.col("basename"), F.col("file_name")).alias("document_name"),
        F.lit(NOT_AVAILABLE).alias("date_received"),
        F.coalesce(F.date_format("processed_at", DISPLAY_TIME_PATTERN), F.lit(NOT_AVAILABLE))
        .alias("date_processed"),
        _yes_no(F.col("orientation_corrected")).alias("orientation_changed"),
        _yes_no(flag).alias("marked_reprocessing"),
        F.coalesce(F.nullif(F.col("document_type"), F.lit("")), F.lit(UNCLASSIFIED))
        .alias("document_category"),
        F.lit(PROCESSED).alias("document_status"),
        "processed_at")


STATUS_OUTPUT = ["id", *STATUS_COLUMNS]


def search_status(status: DataFrame, term: str) -> DataFrame:
    """Rows where any one display string contains ``term``, ignoring case; '' keeps all.

    The term is not trimmed, and a match never spans two fields.
    """
    if term == "":
        return status
    needle = F.lower(F.lit(term))
    return status.where(F.exists(F.array(*[F.col(c) for c in STATUS_COLUMNS]),
                                 lambda v: F.lower(v).contains(needle)))


def _check_column(column: str, direction: str) -> None:
    if column not in STATUS_COLUMNS:
        raise ValueError(f"unknown status column {column!r}")
    if direction not in ("asc", "desc"):
        raise ValueError(f"direction must be 'asc' or 'desc', not {direction!r}")


def status_order(column: str, direction: str) -> list[Column]:
    """Root-collation order of ``column``; ties by processed_at descending, nulls last, then id."""
    _check_column(column, direction)
    key = F.collate(F.col(column), "UNICODE")
    key = key.asc() if direction == "asc" else key.desc()
    return [key, F.col("processed_at").desc_nulls_last(), F.col("id").asc()]


def sort_status(status: DataFrame, column: str, direction: str) -> DataFrame:
    """The whole status list in display order, numbered from 1."""
    ordered = with_position(status, status_order(column, direction))
    return ordered.select("position", *STATUS_OUTPUT)


def check_page(n: int, size: int, page: int) -> None:
    if size not in PAGE_SIZES:
        raise ValueError(f"page size must be one of {PAGE_SIZES}, not {size}")
    last = max(1, math.ceil(n / size))
    if page < 1 or page > last:
        raise ValueError(f"page {page} is out of range 1..{last}")


# Rows up to which a page is cut from a top-k (merged in one task); deeper pages number
# the whole list in parallel.
TOP_K_ROWS = 10_000


def paginate_status(status: DataFrame, column: str, direction: str, size: int = DEFAULT_PAGE_SIZE,
                    page: int = 1) -> DataFrame:
    """Page ``page`` of the sorted status list.

    Refuses sizes other than 10, 25, 50, 100 and pages outside 1..max(1, ceil(n / size)).
    Only the first ``page * size`` rows in order are kept per partition (a top-k), so
    paging never sorts the whole list into one task.
    """
    if size not in PAGE_SIZES:
        raise ValueError(f"page size must be one of {PAGE_SIZES}, not {size}")
    check_page(status.count(), size, page)
    order = status_order(column, direction)
    first = (page - 1) * size
    if first + size <= TOP_K_ROWS:
        ranked = with_position(status.orderBy(*order).limit(first + size), order)
    else:
        # Deep pages: number the whole sorted list across the cluster instead of merging a
        # large top-k in one task.
        ranked = with_position(status, order)
    return (ranked.where((F.col("position") > first) & (F.col("position") <= first + size))
            .select("position", *STATUS_OUTPUT))


def page_summary(status: DataFrame, size: int = DEFAULT_PAGE_SIZE, page: int = 1) -> DataFrame:
    """Pager caption: rows found, page count, and the first and last row shown."""
    n = F.count(F.lit(1))
    return status.agg(n.alias("n")).select(
        "n",
        F.ceil(F.col("n") / F.lit(size)).cast("long").alias("pages"),
        F.when(F.col("n") == 0, F.lit(0)).otherwise(F.lit((page - 1) * size + 1))
        .cast("long").alias("first_row"),
        F.least(F.lit(page * size).cast("long"), F.col("n")).alias("last_row"))


def status_counts(store: DataFrame) -> DataFrame:
    """Dashboard totals over every stored row."""
    return store.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(_flag("orientation_corrected")).alias("rotated"),
        F.count_if(_flag("flagged_for_reprocessing")).alias("flagged"))


def local_time(utc_wall_clock: Column, zone: str) -> Column:
    """A UTC wall-clock time (timestamp_ntz) as wall-clock time in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock)


def processed_on_day(store: DataFrame, day: str, zone: str = "UTC") -> DataFrame:
    """Rows processed on ``day`` in ``zone``; rows without a time are skipped."""
    on_day = F.to_date(local_time(F.col("processed_at"), zone)) == F.lit(day).cast("date")
    return store.agg(F.count_if(on_day).alias("processed")).select(
        F.lit(day).cast("date").alias("day"), "processed")


def recent_documents(store: DataFrame) -> DataFrame:
    """The desktop list: newest first, nulls last, ties by id; numbered from 1."""
    cols = store.select("id", "file_name", "document_type", "processed_at")
    ordered = with_position(cols, [F.col("processed_at").desc_nulls_last(), F.col("id").asc()])
    return ordered.select("position", "id", "file_name", "document_type", "processed_at")


def with_display_time(store: DataFrame, zone: str = "UTC",
                      pattern: str = DISPLAY_TIME_PATTERN) -> DataFrame:
    shown = F.date_format(local_time(F.col("processed_at"), zone), pattern)
    return store.select("id", F.coalesce(shown, F.lit(NOT_AVAILABLE)).alias("display"))


def with_text_preview(store: DataFrame, width: int = 200) -> DataFrame:
    body = F.col("extracted_text")
    return store.select(
        "id",
        F.coalesce(F.char_length(body), F.lit(0)).cast("int").alias("text_length"),
        F.substring(text.collapse_whitespace(body), 1, width).alias("preview"))


def with_path_parts(store: DataFrame, root: str = ARCHIVE_ROOT) -> DataFrame:
    name = paths.file_name_part(F.col("file_name"))
    stem = paths.stem_of(name)
    return store.select(
        "id", name.alias("name"), paths.folder_part(F.col("file_name")).alias("folder"),
        stem.alias("stem"), F.concat(stem, F.lit("_corrected.pdf")).alias("corrected_name"),
        paths.archive_path(name, root).alias("archive_path"))


def escape_text(store: DataFrame) -> DataFrame:
    return store.select("id", text.escape_html(F.col("extracted_text")).alias("escaped"))


def count_matches(store: DataFrame, term: str) -> DataFrame:
    """Occurrences of the trimmed ``term`` in each stored text, with a display label."""
    trimmed = term.strip()
    matches = text.count_term(F.col("extracted_text"), trimmed)
    return (store.select("id", matches.alias("matches"))
            .select("id", "matches", text.match_label(F.col("matches")).alias("label")))


def highlight_matches(store: DataFrame, term: str) -> DataFrame:
    """Escaped text with each occurrence of the trimmed ``term`` wrapped in a highlight span."""
    escaped = text.escape_html(F.col("extracted_text"))
    return store.select("id", text.highlight(escaped, term.strip()).alias("html"))


def classify_documents(store: DataFrame) -> DataFrame:
    """Reclassify every stored document by the keyword rule on its text."""
    return store.select("id", text.document_type(F.col("extracted_text")).alias("document_type"))


def export_json(store: DataFrame) -> DataFrame:
    """The review list as one JSON object per document; nulls are written, never dropped."""
    rows = review_list(store)
    obj = F.struct("id", "filename", "file_path", "basename", "extracted_text", "flagged",
                   "orientation_corrected")
    return rows.select("id", F.to_json(obj, {"ignoreNullFields": "false"}).alias("json"))


def write_json_lines(store: DataFrame, path: str) -> None:
    """Write the review list objects as JSON lines files."""
    review_list(store).drop("labels").write.mode("overwrite").option(
        "ignoreNullFields", "false").json(path)
