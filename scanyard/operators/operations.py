"""Operations reports over intake: failures by day, cleanup time by day, looping fax lines.

All are aggregations with map-side combining, so a document or day holding a large share
of the rows is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanyard.config import INBOX_ROOT
from scanyard.functions import paths
from scanyard.operators.timings import EXACT
from scanyard.sources.inbox import intake_files, with_doc_key

_DAY_US = 86_400_000_000


def _utc_day(ts) -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_US)).cast("int"))


def failure_rate_by_day(files: DataFrame, page_text: DataFrame, root: str = INBOX_ROOT) -> DataFrame:
    """Per UTC arrival day and format: intake files, failed files and their share.

    A file fails when it has no recognised page or any page has an error.
    """
    keyed = with_doc_key(intake_files(files.select("path", "modification_time", "length"), root))
    pages = page_text.groupBy("doc_key").agg(
        F.count_if(F.col("error").isNotNull()).alias("errors"))
    failed = F.col("errors").isNull() | (F.col("errors") > 0)
    return (keyed.join(pages, "doc_key", "left")
            .select(_utc_day("modification_time").alias("day"),
                    paths.file_format(F.col("path")).alias("format"), failed.alias("failed"))
            .groupBy("day", "format")
            .agg(F.count(F.lit(1)).alias("files"), F.count_if("failed").alias("failed_files"))
            .withColumn("failed_share", F.col("failed_files") / F.col("files")))


def cleanup_time_by_day(timings: DataFrame) -> DataFrame:
    """Per log day and cleanup step: distinct log rows and total seconds (exact sums)."""
    rows = timings.distinct()
    return (rows.select(F.to_date("logged_at").alias("day"), "step", "seconds")
            .groupBy("day", "step")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(F.col("seconds").cast(EXACT)).cast("double").alias("total_seconds")))


def page_shape(text) -> F.Column:
    """Text with case, digit values and spacing removed (null as empty)."""
    low = F.lower(F.coalesce(text, F.lit("")))
    digits = F.regexp_replace(low, "[0-9]+", "#")
    return F.trim(F.regexp_replace(digits, "[ \\t\\n\\x0B\\f\\r]+", " "))


def looping_documents(page_text: DataFrame, min_pages: int = 10, share: float = 0.5) -> DataFrame:
    """Documents whose pages mostly repeat one text, the mark of a looping fax line.

    Per document: distinct pages, distinct page texts, the largest number of pages sharing
    one text, that number's share of the pages, and ``looping`` when the document has at
    least ``min_pages`` pages and the share is at least ``share``.  Pages are compared by
    their shape: text lower-cased, every run of digits as '#', whitespace collapsed, so a
    sheet resent with a changing counter or line number counts as one text.
    """
    pages = (page_text.select("doc_key", "page_idx", F.sha2(page_shape(F.col("text")), 256)
                              .alias("h"))
             .dropDuplicates(["doc_key", "page_idx"]))
    per_text = pages.groupBy("doc_key", "h").agg(F.count(F.lit(1)).alias("n"))
    docs = per_text.groupBy("doc_key").agg(
        F.sum("n").cast("long").alias("pages"), F.count(F.lit(1)).alias("distinct_texts"),
        F.max("n").alias("top_repeat"))
    ratio = F.col("top_repeat") / F.col("pages")
    return docs.select("doc_key", "pages", "distinct_texts", "top_repeat",
                       ratio.alias("repeat_share"),
                       ((F.col("pages") >= min_pages) & (ratio >= share)).alias("looping"))


def reviewer_activity_by_day(store: DataFrame, events: DataFrame) -> DataFrame:
    """Per UTC day of request: requests, distinct names, set and clear requests, and requests
    that matched no stored document (no row of that exact name existed when it was made).

    A request matches when the lowest stored id of its name is at most the request's
    ``store_max_id``; that per-name minimum is a small aggregate joined by name, so a name
    shared by many rows never pairs every request with every row.
    """
    firsts = (store.where(F.col("basename").isNotNull()).groupBy("basename")
              .agg(F.min("id").alias("first_id")))
    matched = F.col("first_id").isNotNull() & (F.col("first_id") <= F.col("store_max_id"))
    return (events.join(firsts, "basename", "left")
            .select(_utc_day("requested_at").alias("day"), "basename",
                    F.coalesce(F.col("flag"), F.lit(False)).alias("sets"), matched.alias("matched"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_distinct("basename").alias("names"),
                 F.count_if("sets").alias("set_requests"),
                 F.count_if(~F.col("sets")).alias("clear_requests"),
                 F.count_if(~F.col("matched")).alias("unmatched_requests")))
