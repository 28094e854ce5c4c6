"""The inbox: which arriving files intake processes, their keys, formats and archive copies.

A listing has the shape Spark's ``binaryFile`` source gives (path, modification time,
length, content).  ``list_inbox`` lists a real folder that way; the other functions take
any DataFrame of that shape, such as a stored listing table.
"""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanyard.config import ARCHIVE_ROOT, INBOX_ROOT
from scanyard.functions import paths
from scanyard.functions.ordering import with_position
from scanyard.sources.folder_watch import INTAKE_NAME, watch_folder
from scanyard.sources.tables import path_exists


def _located(folder: str) -> tuple[fs.FileSystem, str, str]:
    """The folder's file system, its path there, and the path that listings show for it."""
    system, base = fs.FileSystem.from_uri(folder)
    return system, base, (base if isinstance(system, fs.LocalFileSystem) else folder).rstrip("/") + "/"


def list_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """Files directly in ``folder`` with an intake suffix, whatever their names, as a listing.

    Subfolders are not searched.  Only names, times and sizes are listed at once; tasks read the
    contents, file by file, and only if a job uses them.
    """
    system, base, shown = _located(folder)
    found = [(f.base_name, f.mtime_ns // 1_000_000, f.size) for f in system.get_file_info(fs.FileSelector(base))
             if f.type == fs.FileType.File and INTAKE_NAME.search(f.base_name)]

    @F.udf("binary", useArrow=False)  # one file at a time; an Arrow batch would hold thousands
    def content(name):
        files, inside, _ = _located(folder)
        with files.open_input_stream(f"{inside}/{name}") as source:
            return source.read()

    return spark.createDataFrame(found, "name string, ms bigint, length bigint").select(
        F.concat(F.lit(shown), "name").alias("path"), F.timestamp_millis("ms").alias("modification_time"), "length",
        content("name").alias("content"))


def inbox_stream(spark: SparkSession, folder: str, taken: str, settle_seconds: float = 1.0) -> DataFrame:
    """A stream of complete files arriving directly in ``folder`` with an intake suffix, as a listing.

    Each file is moved to ``taken`` and comes once, also across restarts, whatever its name and
    also when the name comes again (see ``folder_watch``).  Files that are there at the start come first.
    """
    return watch_folder(spark, folder, taken, settle_seconds).select(
        F.concat(F.lit(_located(folder)[2]), "name").alias("path"),
        F.date_trunc("millisecond", "modification_time").alias("modification_time"), "length", "content")


def with_doc_key(files: DataFrame) -> DataFrame:
    return files.withColumn("doc_key", paths.doc_key(F.col("path"), F.col("modification_time"),
                                                     F.col("length")))


def intake_files(files: DataFrame, root: str = INBOX_ROOT) -> DataFrame:
    """Files intake must process: directly in the inbox, PDF or TIFF suffix, any size."""
    return files.where(paths.is_intake_file(F.col("path"), root))


def scan_inbox(files: DataFrame, root: str = INBOX_ROOT) -> DataFrame:
    """Intake files with their key; a resent name appears once per arrival."""
    return with_doc_key(intake_files(files.select("path", "modification_time", "length"), root)) \
        .select("path", "modification_time", "length", "doc_key")


def route_format(files: DataFrame) -> DataFrame:
    """Read as PDF, TIFF or unsupported by the end of the path, with the recogniser layout mode."""
    fmt = paths.file_format(F.col("path"))
    return files.select("path", "modification_time", fmt.alias("format"),
                        paths.layout_mode(fmt).alias("layout_mode"))


def daily_intake(files: DataFrame) -> DataFrame:
    """Arrivals per UTC day and format: files, empty files, bytes (subfolders included)."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("modification_time") / F.lit(86400000000))
                                .cast("int"))
    return (files.select(day.alias("day"), paths.file_format(F.col("path")).alias("format"),
                         "length")
            .groupBy("day", "format")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count_if(F.col("length") == 0).alias("empty_files"),
                 F.sum("length").cast("long").alias("bytes")))


def quarantine_files(files: DataFrame, page_text: DataFrame, root: str = INBOX_ROOT) -> DataFrame:
    """Arriving files that will not yield a good document, with the first reason that applies."""
    keyed = with_doc_key(files.select("path", "modification_time", "length"))
    pages = page_text.groupBy("doc_key").agg(
        F.count_if(F.col("error").isNotNull()).alias("_failed"))
    name_rest = F.substring(F.col("path"), len(root) + 1, 1 << 30)
    reason = (F.when(F.col("path").startswith(root) & name_rest.contains("/"),
                     F.lit("not_in_inbox"))
              .when(paths.file_format(F.col("path")) == "unsupported", F.lit("unsupported"))
              .when(F.col("length") == 0, F.lit("empty"))
              .when(F.col("_failed").isNull() | (F.col("_failed") > 0), F.lit("failed")))
    return (keyed.join(pages, "doc_key", "left")
            .select("path", "modification_time", "doc_key", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def quarantine_contents(files: DataFrame, page_text: DataFrame, root: str = INBOX_ROOT) -> DataFrame:
    """Quarantined files with their bytes, for a store kept apart from the archive."""
    listed = quarantine_files(files, page_text, root)
    keyed = with_doc_key(files).select("doc_key", "length", "content")
    return listed.join(keyed, "doc_key").dropDuplicates(["doc_key"]).select(
        "doc_key", "path", "modification_time", "reason", "length", "content")


def _add_missing(rows: DataFrame, path: str, keys: list[str], partitions: list[str]) -> None:
    """Append the rows whose ``keys`` the table at ``path`` doesn't hold yet.

    What earlier runs wrote stays, and repeating a run adds nothing.
    """
    spark = rows.sparkSession
    if path_exists(spark, path):
        held = spark.read.schema(rows.schema).parquet(path).select(*keys)
        rows = rows.join(held, keys, "left_anti").select(*rows.columns)
    rows.write.mode("append").partitionBy(*partitions).parquet(path)


def write_quarantine(quarantined: DataFrame, path: str) -> None:
    """Add quarantined files, one folder per reason, to ``path`` (never the archive)."""
    _add_missing(quarantined, path, ["doc_key", "reason"], ["reason"])


def assign_ids(files: DataFrame, max_id: int, root: str = INBOX_ROOT) -> DataFrame:
    """Store ids for newly arrived intake files in arrival order, after ``max_id``."""
    keyed = with_doc_key(intake_files(files.select("path", "modification_time", "length"), root))
    numbered = with_position(keyed, [F.col("modification_time"), F.col("path"), F.col("length")],
                             "_pos")
    return numbered.select("doc_key", (F.lit(max_id) + F.col("_pos")).cast("long").alias("id"))


def archive_files(files: DataFrame, root: str = INBOX_ROOT,
                  archive_root: str = ARCHIVE_ROOT) -> DataFrame:
    """The archive after every intake file is moved in: one file per basename.

    A later arrival (modification time, then path, then length) of the same basename
    replaces the earlier file; ``versions`` counts arrivals of the name.  This is a listing;
    ``archive_contents`` adds the files' bytes.  Inbox files are never changed.
    """
    intake = intake_files(files.select("path", "modification_time", "length"), root) \
        .withColumn("basename", paths.after_last_slash(F.col("path")))
    order = F.struct("modification_time", "path", "length")
    return (intake.groupBy("basename").agg(F.max(order).alias("cur"), F.count(F.lit(1)).alias("versions"))
            .select("basename", paths.archive_path(F.col("basename"), archive_root)
                    .alias("archive_path"), F.col("cur.path").alias("source_path"),
                    "cur.modification_time", "cur.length", "versions"))


def archive_contents(files: DataFrame, root: str = INBOX_ROOT,
                     archive_root: str = ARCHIVE_ROOT) -> DataFrame:
    """``archive_files`` with the bytes of each current file."""
    arrival = ["source_path", "modification_time", "length"]
    held = files.select(F.col("path").alias("source_path"), "modification_time", "length", "content")
    return archive_files(files, root, archive_root) \
        .join(held.dropDuplicates(arrival), arrival).select(
            "basename", "archive_path", *arrival, "versions", "content")


def write_archive(archived: DataFrame, path: str) -> None:
    """Add files with their bytes to the archive table at ``path``; earlier files stay."""
    _add_missing(archived, path, ["source_path", "modification_time", "length"], [])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive's current files: the latest arrival of each basename over all runs."""
    stored = spark.read.parquet(path)
    order = ["modification_time", "source_path", "length"]
    current = stored.groupBy("basename").agg(F.max(F.struct(*order)).alias("cur")).select("basename", "cur.*")
    return stored.join(current, ["basename", *order], "left_semi")
