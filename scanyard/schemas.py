"""Explicit schemas of every table the jobs read or write.  Nothing is inferred."""

from pyspark.sql.types import (BinaryType, BooleanType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType,
                               TimestampType)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


IMAGE = _s(("width", IntegerType()), ("height", IntegerType()), ("channels", IntegerType()),
           ("data", BinaryType()))

INBOX_FILES = _s(("path", StringType()), ("modification_time", TimestampType()),
                 ("length", LongType()), ("content", BinaryType()))

SIZE_POLLS = _s(("path", StringType()), ("polled_at", TimestampType()), ("size", LongType()),
                ("readable", BooleanType()))

PAGE_IMAGES = _s(("doc_key", StringType()), ("page_idx", IntegerType()), ("image", IMAGE),
                 ("error", StringType()))

PAGE_TEXT = _s(("doc_key", StringType()), ("page_idx", IntegerType()), ("osd", StringType()),
               ("text", StringType()), ("error", StringType()))

LINE_SEGMENTS = _s(("doc_key", StringType()), ("page_idx", IntegerType()), ("x1", IntegerType()),
                   ("y1", IntegerType()), ("x2", IntegerType()), ("y2", IntegerType()))

STAGE_TIMINGS = _s(("logged_at", TimestampNTZType()), ("stem", StringType()),
                   ("page_idx", IntegerType()), ("step", StringType()), ("seconds", DoubleType()))

DOC_STORE = _s(("id", LongType()), ("file_name", StringType()), ("basename", StringType()),
               ("document_type", StringType()), ("extracted_text", StringType()),
               ("flagged_for_reprocessing", BooleanType()), ("orientation_corrected", BooleanType()),
               ("processed_at", TimestampNTZType()), ("doc_key", StringType()),
               ("status", StringType()), ("error", StringType()))

FLAG_EVENTS = _s(("seq", LongType()), ("basename", StringType()), ("flag", BooleanType()),
                 ("store_max_id", LongType()), ("requested_at", TimestampType()))

ARCHIVE_MOVES = _s(("move_id", LongType()), ("basename", StringType()),
                   ("archive_path", StringType()), ("moved_at", TimestampType()),
                   ("length", LongType()))

TABLES = {
    "inbox_files": INBOX_FILES,
    "scan_files": INBOX_FILES,
    "size_polls": SIZE_POLLS,
    "page_images": PAGE_IMAGES,
    "page_text": PAGE_TEXT,
    "line_segments": LINE_SEGMENTS,
    "stage_timings": STAGE_TIMINGS,
    "doc_store": DOC_STORE,
    "flag_events": FLAG_EVENTS,
    "archive_moves": ARCHIVE_MOVES,
}

STORE_COLUMNS = [f.name for f in DOC_STORE.fields]
