"""Reviewer flag requests and per-name lookups against the store.

Requests are kept as an append-only ``flag_events`` table rather than updating stored rows:
each request carries the highest store id that existed when it was made, so a request
flags every stored row of that name up to that id and never a document stored later.

Names are heavily skewed (scanner default names such as ``scan.pdf`` recur), so no step
pairs every request with every row of a name.  Requests are first reduced to the latest
one per (name, store_max_id); rows and reduced requests are then cut into buckets of
``bucket_size`` consecutive ids, a running maximum is taken inside each bucket, and a
suffix maximum over the (much smaller) per-bucket table carries later buckets' requests
back.  Every window therefore holds at most about ``2 * bucket_size`` rows, however
many rows share a name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanyard.config import ARCHIVE_ROOT, NO_TEXT

DEFAULT_BUCKET = 4096


def with_current_flag(store: DataFrame, events: DataFrame, bucket_size: int = DEFAULT_BUCKET,
                      name: str = "flagged") -> DataFrame:
    """Every store row with column ``name``: its reprocessing flag after all requests.

    A request applies to a row when the row's basename is non-null and exactly equal to
    the request's, and the row id is at most the request's ``store_max_id``.  Of the
    applying requests the highest ``seq`` wins, a null flag meaning false.  Without one
    the stored flag stands, null meaning false.  Repeating a request changes nothing.
    """
    row_cols = store.columns
    stored = F.coalesce(F.col("flagged_for_reprocessing"), F.lit(False))
    unnamed = store.where(F.col("basename").isNull()).select(*row_cols, stored.alias(name))

    latest = (events.where(F.col("basename").isNotNull())
              .groupBy("basename", "store_max_id")
              .agg(F.max(F.struct("seq", "flag")).alias("win")))
    row_struct = F.struct(*[F.col(c) for c in row_cols])
    win_type = "struct<seq:bigint,flag:boolean>"
    rows_side = store.where(F.col("basename").isNotNull()).select(
        "basename", F.col("id").alias("pos"), F.lit(1).alias("kind"),
        F.lit(None).cast(win_type).alias("win"), row_struct.alias("_row"))
    event_side = latest.select(
        "basename", F.col("store_max_id").alias("pos"), F.lit(0).alias("kind"), "win",
        F.lit(None).cast(rows_side.schema["_row"].dataType).alias("_row"))
    both = rows_side.unionByName(event_side).withColumn(
        "bucket", F.floor(F.col("pos") / F.lit(bucket_size)))

    inside = Window.partitionBy("basename", "bucket").orderBy(
        F.col("pos").desc(), F.col("kind").asc()).rowsBetween(Window.unboundedPreceding, 0)
    within = (both.withColumn("within", F.max("win").over(inside))
              .where(F.col("kind") == 1))

    per_bucket = both.groupBy("basename", "bucket").agg(F.max("win").alias("best"))
    later_w = Window.partitionBy("basename").orderBy(F.col("bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    later = per_bucket.select("basename", "bucket", F.max("best").over(later_w).alias("later"))

    winner = F.greatest(F.col("within"), F.col("later"))
    named = (within.join(later, ["basename", "bucket"], "left")
             .select(*[F.col("_row")[c].alias(c) for c in row_cols],
                     F.when(winner.isNotNull(), F.coalesce(winner["flag"], F.lit(False)))
                     .otherwise(F.coalesce(F.col("_row")["flagged_for_reprocessing"],
                                           F.lit(False))).alias(name)))
    return named.unionByName(unnamed)


def set_flags(store: DataFrame, events: DataFrame, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Current reprocessing flag of every stored document."""
    return with_current_flag(store.select("id", "basename", "flagged_for_reprocessing"), events,
                             bucket_size).select("id", "basename", "flagged")


def reprocessing_queue(store: DataFrame, events: DataFrame,
                       bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Documents flagged for reprocessing once every request is applied."""
    cols = store.select("id", "basename", "file_name", "document_type", "processed_at",
                        "flagged_for_reprocessing")
    return (with_current_flag(cols, events, bucket_size)
            .where(F.col("flagged"))
            .select("id", "basename", "file_name", "document_type", "processed_at"))


def toggle_flags(store: DataFrame, clicks: DataFrame) -> DataFrame:
    """Flag-button clicks: each click negates the name's first row flag for all its rows.

    For a name with stored rows, every row gets the lowest-id row's flag (null false)
    negated once per click, i.e. flipped when the click count is odd.
    """
    stored = F.coalesce(F.col("flagged_for_reprocessing"), F.lit(False))
    counts = clicks.where(F.col("basename").isNotNull()).groupBy("basename").agg(
        F.count(F.lit(1)).alias("clicks"))
    first = (store.where(F.col("basename").isNotNull()).groupBy("basename")
             .agg(F.min_by(stored, F.col("id")).alias("first_flag")))
    per_name = first.join(counts, "basename")
    toggled = F.col("first_flag") != ((F.col("clicks") % 2) == 1)
    return (store.join(per_name, "basename", "left")
            .select("id", F.when(F.col("clicks").isNotNull(), toggled).otherwise(stored)
                    .alias("flagged")))


def first_rows(store: DataFrame, *cols: str) -> DataFrame:
    """Per non-null basename, the named columns of its lowest-id row (partial aggregation)."""
    return (store.where(F.col("basename").isNotNull()).groupBy("basename")
            .agg(F.min_by(F.struct(*cols), F.col("id")).alias("first")))


def lookup_text(store: DataFrame, requests: DataFrame) -> DataFrame:
    """Stored text and flag of the first row of each requested name.

    No row or a null text gives the placeholder and false; stored flags are used as they are.
    """
    names = requests.select("basename").where(F.col("basename").isNotNull()).distinct()
    # Only texts of requested names are read into the aggregation.
    first = first_rows(store.join(names, "basename", "left_semi"), "extracted_text", "flagged_for_reprocessing")
    body = F.col("first.extracted_text")
    return names.join(first, "basename", "left").select(
        "basename",
        F.coalesce(body, F.lit(NO_TEXT)).alias("text"),
        F.when(body.isNull(), F.lit(False))
        .otherwise(F.coalesce(F.col("first.flagged_for_reprocessing"), F.lit(False)))
        .alias("flagged"))


def resolve_files(store: DataFrame, archive: DataFrame, requests: DataFrame,
                  root: str = ARCHIVE_ROOT) -> DataFrame:
    """Which archived file the viewer opens for each requested name, or why none."""
    names = requests.select("basename").where(F.col("basename").isNotNull()).distinct()
    first = first_rows(store.join(names, "basename", "left_semi"), "file_name")
    existing = archive.select(F.col("archive_path").alias("_path")).distinct()
    stored_hit = existing.select(F.col("_path").alias("_stored"))
    root_hit = existing.select(F.col("_path").alias("_rooted"))
    found = (names.join(first, "basename", "left")
             .withColumn("_candidate", F.concat(F.lit(root), F.col("basename")))
             .join(stored_hit, F.col("first.file_name") == F.col("_stored"), "left")
             .join(root_hit, F.col("_candidate") == F.col("_rooted"), "left"))
    return found.select(
        "basename",
        F.when(F.col("first").isNull(), F.lit("document not found"))
        .when(F.col("_stored").isNotNull(), F.lit("stored_path"))
        .when(F.col("_rooted").isNotNull(), F.lit("archive_path"))
        .otherwise(F.lit("file not found")).alias("resolution"),
        F.when(F.col("first").isNull(), F.lit(None).cast("string"))
        .when(F.col("_stored").isNotNull(), F.col("_stored"))
        .when(F.col("_rooted").isNotNull(), F.col("_rooted")).alias("path"))
