"""Processing flagged documents again from their archived files.

New values are kept as revisions under the documents' ids, and flags are cleared by requests
like those of reviewers.  Stored rows and earlier requests never change, so a later request
can flag a document again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanyard.functions.ordering import with_position
from scanyard.operators.assemble import process_inbox
from scanyard.operators.flags import set_flags
from scanyard.sources.inbox import archive_files, with_doc_key

REVISED = ["document_type", "extracted_text", "orientation_corrected"]


def reprocess_flagged(store: DataFrame, events: DataFrame, files: DataFrame, page_text: DataFrame) -> DataFrame:
    """Every flagged document with its values after another attempt, and whether it stays flagged.

    A document without a name or an archived file (``no file``) and one whose file fails again
    (``failed``) keep their stored values and their flag.
    """
    queue = set_flags(store, events).where("flagged").select("id")
    flagged = store.select("id", "basename", *REVISED).join(queue, "id", "left_semi")
    names = flagged.select("basename").distinct()
    held = archive_files(files).join(names, "basename", "left_semi") \
        .select(F.col("source_path").alias("path"), "modification_time", "length")
    pages = page_text.join(with_doc_key(held).select("doc_key"), "doc_key", "left_semi")
    again = process_inbox(held, pages).select("basename", "status", F.struct(*REVISED).alias("new"))
    ok = F.coalesce(F.col("status") == "ok", F.lit(False))
    return flagged.join(again, "basename", "left").select(
        "id", "basename", F.coalesce("status", F.lit("no file")).alias("outcome"),
        *[F.when(ok, F.col("new")[c]).otherwise(F.col(c)).alias(c) for c in REVISED], (~ok).alias("flagged"))


def clearing_requests(attempts: DataFrame, events: DataFrame) -> DataFrame:
    """Requests that clear the flags of all documents processed successfully.

    Rows of one name share one file and so one outcome: a request per name clears them all.
    """
    last = events.agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
    done = attempts.where("outcome = 'ok'").groupBy("basename").agg(F.max("id").alias("store_max_id"))
    return with_position(done, [F.col("basename")], "_pos").select(
        (F.lit(last) + F.col("_pos")).cast("long").alias("seq"), "basename", F.lit(False).alias("flag"),
        "store_max_id", F.current_timestamp().alias("requested_at"))


def run_reprocessing(store: DataFrame, events: DataFrame, files: DataFrame, page_text: DataFrame,
                     revisions_path: str, requests_path: str) -> DataFrame:
    """Process all flagged documents, add their revisions and clearing requests, and return the attempts.

    Revisions are written first: a run that stops in between leaves the flags set and can be repeated.
    """
    spark = store.sparkSession
    run = events.agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
    attempts = reprocess_flagged(store, events, files, page_text).withColumn("after_seq", F.lit(run).cast("long"))
    attempts.write.mode("append").parquet(revisions_path)
    written = spark.read.schema(attempts.schema).parquet(revisions_path).where(F.col("after_seq") == run)
    clearing_requests(written, events).write.mode("append").parquet(requests_path)
    return written.drop("after_seq")


def with_revisions(store: DataFrame, revisions: DataFrame) -> DataFrame:
    """The store with the values of each document's latest successful revision."""
    latest = revisions.where("outcome = 'ok'").groupBy("id").agg(
        F.max_by(F.struct(*REVISED), "after_seq").alias("_new"))
    revised = F.col("_new").isNotNull()
    return store.join(latest, "id", "left").select(
        *[F.when(revised, F.col("_new")[c]).otherwise(F.col(c)).alias(c) if c in REVISED else F.col(c)
          for c in store.columns])
