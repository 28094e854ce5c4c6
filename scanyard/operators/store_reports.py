"""Operational reports over the store and the archive.

Each is a grouped aggregate whose partial (map-side) step collapses a hot name or day
before the shuffle, so a name that holds a third of the rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _named(store: DataFrame) -> DataFrame:
    return store.where(F.col("basename").isNotNull() & (F.col("basename") != ""))


def repeated_basenames(store: DataFrame) -> DataFrame:
    """Names stored more than once, their id range and whether their stored flags disagree."""
    flag = F.coalesce(F.col("flagged_for_reprocessing"), F.lit(False))
    return (_named(store).groupBy("basename")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("id").alias("first_id"),
                 F.max("id").alias("last_id"),
                 (F.bool_or(flag) & ~F.bool_and(flag)).alias("conflicting_flags"))
            .where(F.col("rows") >= 2))


def latest_moves(moves: DataFrame) -> DataFrame:
    """Per basename, the move currently in the archive: latest moved_at, ties to higher move_id."""
    return (moves.groupBy("basename")
            .agg(F.max_by(F.struct("move_id", "archive_path", "moved_at", "length"),
                          F.struct("moved_at", "move_id")).alias("cur"),
                 F.count(F.lit(1)).alias("moves"))
            .select("basename", "cur.move_id", "cur.archive_path", "cur.moved_at", "cur.length",
                    "moves"))


def reconcile_archive(store: DataFrame, moves: DataFrame) -> DataFrame:
    """Stored documents whose name was never archived, and archived names no document has."""
    archived = moves.select("basename").distinct()
    stored = _named(store).select("basename").distinct()
    missing = (_named(store).select("id", "basename")
               .join(archived, "basename", "left_anti")
               .select(F.lit("missing_file").alias("kind"), "basename", "id",
                       F.lit(None).cast("long").alias("move_id")))
    orphan = (latest_moves(moves).join(stored, "basename", "left_anti")
              .select(F.lit("orphan_file").alias("kind"), "basename",
                      F.lit(None).cast("long").alias("id"), "move_id"))
    return missing.unionByName(orphan)


def rotation_rate_by_day(store: DataFrame) -> DataFrame:
    """Per processing day, documents stored, how many were rotated, and the share."""
    rotated = F.coalesce(F.col("orientation_corrected"), F.lit(False))
    return (store.where(F.col("processed_at").isNotNull())
            .groupBy(F.to_date("processed_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("documents"), F.count_if(rotated).alias("rotated"))
            .withColumn("share", F.col("rotated").cast("double") / F.col("documents")))


def distinct_basenames_approx(store: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month, stored rows and an estimate of distinct names (HyperLogLog++, capped at rows)."""
    rows = F.count(F.lit(1))
    return (_named(store).where(F.col("processed_at").isNotNull())
            .groupBy(F.date_format("processed_at", "yyyy-MM").alias("month"))
            .agg(rows.alias("rows"), F.approx_count_distinct("basename", rsd).alias("names"))
            .select("month", "rows", F.least("names", "rows").alias("names")))
