"""Column expressions over file paths: names, folders, stems, file keys, formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanyard.config import ARCHIVE_ROOT, INBOX_ROOT, LAYOUT_MODE


def after_last_slash(path: Column) -> Column:
    """The text after the last '/' (all of it when there is none)."""
    return F.regexp_extract(path, "(?s)([^/]*)$", 1)


def file_name_part(path: Column) -> Column:
    """The text after the last '/' or '\\' separator."""
    return F.regexp_extract(path, "(?s)([^/\\\\]*)$", 1)


def folder_part(path: Column) -> Column:
    """The text before the last '/' or '\\' separator, without it; '' when there is none."""
    return F.regexp_extract(path, "(?s)^(.*)[/\\\\]", 1)


def stem_of(name: Column) -> Column:
    """``name`` without its last suffix, unless only dots precede that last '.'."""
    pattern = "(?s)^(.*[^.].*)\\.[^.]*$"
    return F.when(name.rlike(pattern), F.regexp_extract(name, pattern, 1)).otherwise(name)


def archive_path(name: Column, root: str = ARCHIVE_ROOT) -> Column:
    return F.concat(F.lit(root), name)


def display_name(basename: Column, file_name: Column) -> Column:
    """basename unless null or empty, else the last part of the stored path."""
    return F.coalesce(F.nullif(basename, F.lit("")), file_name_part(file_name))


def doc_key(path: Column, modification_time: Column, length: Column) -> Column:
    """Lower-case hex SHA-256 of path, NUL, microseconds since the epoch (UTC), NUL, length.

    Path, time and size together identify one arrival, so a resent file with a reused name
    gets its own key and retries of the same arrival are idempotent.
    """
    return F.sha2(F.concat(path, F.lit("\u0000"), F.unix_micros(modification_time).cast("string"),
                           F.lit("\u0000"), length.cast("string")), 256)


def file_format(path: Column) -> Column:
    """'pdf', 'tiff' or 'unsupported' from the lower-cased end of the path."""
    low = F.lower(path)
    return (F.when(low.endswith(".pdf"), F.lit("pdf"))
            .when(low.endswith(".tif") | low.endswith(".tiff"), F.lit("tiff"))
            .otherwise(F.lit("unsupported")))


def layout_mode(fmt: Column) -> Column:
    return (F.when(fmt == "pdf", F.lit(LAYOUT_MODE["pdf"]))
            .when(fmt == "tiff", F.lit(LAYOUT_MODE["tiff"]))
            .otherwise(F.lit(None).cast("int")))


def in_inbox_root(path: Column, root: str = INBOX_ROOT) -> Column:
    """True for paths directly in the inbox folder, not in a subfolder."""
    rest = F.substring(path, len(root) + 1, 1 << 30)
    return path.startswith(root) & ~rest.contains("/")


def is_intake_file(path: Column, root: str = INBOX_ROOT) -> Column:
    """Files intake processes: directly in the inbox with a PDF or TIFF suffix in any case."""
    return in_inbox_root(path, root) & (file_format(path) != "unsupported")
