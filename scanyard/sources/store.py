"""The document store: reading it in the current schema and appending new documents.

The store is a folder of Parquet files, one row per processed file.  Batch runs add files to
it, and each batch of a stream adds a subfolder; readers take all of them.  Files written before later
columns existed are read with the declared schema, so absent columns come back null;
``normalize_store`` then applies the defaults those columns were added with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanyard.functions.ordering import with_position
from scanyard.schemas import DOC_STORE, STORE_COLUMNS
from scanyard.sources.tables import path_exists


def normalize_store(store: DataFrame) -> DataFrame:
    """Flags that were added later default to false; every other column passes through."""
    return store.select(
        *[F.coalesce(F.col(c), F.lit(False)).alias(c)
          if c in ("flagged_for_reprocessing", "orientation_corrected") else F.col(c)
          for c in STORE_COLUMNS])


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read store files at ``path`` (any schema version) as the current schema."""
    return normalize_store(store_files(spark, path))


def store_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DOC_STORE).option("recursiveFileLookup", "true").parquet(path)


def max_store_id(store: DataFrame) -> int:
    """Highest stored id, 0 for an empty store (one small aggregate)."""
    return int(store.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])


def new_store_rows(store: DataFrame, results: DataFrame) -> DataFrame:
    """Store rows for processed results whose doc_key is not stored yet.

    ``results`` carries the process-inbox columns plus ``modification_time``, ``path`` and
    ``length`` for arrival order.  Ids continue after the stored maximum in arrival order
    (modification time, then path, then length); the flag starts false and processed_at
    is the run time in UTC.  A resent name gets a row of its own; a repeated doc_key doesn't.
    """
    # Which of this run's keys are stored already: the store's key column is semi-joined
    # to the run's (few) keys, so the store is scanned but never shuffled, and only the
    # matches come back to be removed.
    run_keys = results.select("doc_key").distinct()
    seen = store.select("doc_key").join(run_keys, "doc_key", "left_semi").distinct()
    fresh = results.join(seen, "doc_key", "left_anti")
    base = max_store_id(store)
    # Only the keys are sorted; the texts meet their ids afterwards.
    numbered = with_position(
        fresh.select("doc_key", "modification_time", "path", "length").distinct(),
        [F.col("modification_time"), F.col("path"), F.col("length")], "_pos").select("doc_key", "_pos")
    run_time = F.expr("cast(convert_timezone('UTC', current_timestamp()) as timestamp_ntz)")
    return (fresh.dropDuplicates(["doc_key"]).join(numbered, "doc_key")
            .select((F.lit(base) + F.col("_pos")).cast("long").alias("id"),
                    "file_name", "basename", "document_type", "extracted_text",
                    F.lit(False).alias("flagged_for_reprocessing"), "orientation_corrected",
                    run_time.alias("processed_at"), "doc_key", "status", "error"))


def appended_store(store: DataFrame, results: DataFrame) -> DataFrame:
    """The whole store after appending ``results``: stored rows unchanged, new rows added."""
    return store.select(*STORE_COLUMNS).unionByName(new_store_rows(store, results))


def append_to_store(spark: SparkSession, results: DataFrame, path: str) -> int:
    """Append new documents to the store table at ``path``, creating it on first write.

    Rows whose doc_key is already stored are skipped, so a rerun adds nothing.  New rows
    go into a batch folder of their own; readers see them once the folder is complete.
    Returns the number of rows appended.
    """
    if path_exists(spark, path):
        store = read_store(spark, path)
    else:
        store = spark.createDataFrame([], DOC_STORE)
    rows = new_store_rows(store, results)
    staged = f"{path.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    rows.write.mode("overwrite").parquet(staged)
    written = spark.read.schema(DOC_STORE).parquet(staged)
    count = written.count()
    if count:
        written.write.mode("append").parquet(path)
    _delete(spark, staged)
    return count


def _delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this module created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
