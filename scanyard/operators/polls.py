"""When did each arriving file settle?  Readiness decisions from the watcher's size polls.

A file is ready at the first readable poll whose size equals that of the previous readable
poll; otherwise it times out at the first poll more than ``timeout_s`` seconds after its
first poll.  Readiness is tested first, and unreadable polls (locked file, or no size) are
skipped for comparison.

Only a path's first ``timeout_s`` seconds of polls, plus the polls at the first instant
after them, can decide it.  So the per-path walk (a window) runs on that bounded slice:
a path that is resent for weeks and polled thousands of times costs no more than any
other, and no window ever holds a path's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanyard.config import SETTLE_TIMEOUT_S

_MICROS = 1_000_000


def _order():
    return [F.col("polled_at").asc(), F.col("size").asc_nulls_first(), F.col("readable").asc()]


def decide_polls(polls: DataFrame, timeout_s: int = SETTLE_TIMEOUT_S) -> DataFrame:
    """Per path: outcome (ready / timed_out / pending), decided_at, polls_used, final_size, start."""
    distinct = polls.distinct()
    per_path = distinct.groupBy("path").agg(F.min("polled_at").alias("start"),
                                            F.count(F.lit(1)).alias("all_polls"))
    limit_us = F.unix_micros("start") + F.lit(timeout_s * _MICROS)
    timed = distinct.join(per_path.select("path", "start"), "path")
    late = F.unix_micros("polled_at") > limit_us
    cutoff = timed.where(late).groupBy("path").agg(F.min("polled_at").alias("cutoff"))
    window_rows = (timed.join(cutoff, "path", "left")
                   .where(F.col("cutoff").isNull() | (F.col("polled_at") <= F.col("cutoff"))))

    walk = Window.partitionBy("path").orderBy(*_order())
    readable_size = F.when(F.coalesce(F.col("readable"), F.lit(False)) & F.col("size").isNotNull(),
                           F.col("size"))
    previous = F.last(readable_size, ignorenulls=True).over(
        walk.rowsBetween(Window.unboundedPreceding, -1))
    stepped = window_rows.select(
        "path", "polled_at", "size", "start",
        F.row_number().over(walk).alias("n"),
        F.coalesce(readable_size == previous, F.lit(False)).alias("is_ready"),
        late.alias("is_late"))
    decisions = (stepped.where(F.col("is_ready") | F.col("is_late"))
                 .groupBy("path")
                 .agg(F.min_by(F.struct("n", "polled_at", "size", "is_ready"), F.col("n"))
                      .alias("d")))
    return (per_path.join(decisions, "path", "left").select(
        "path",
        F.when(F.col("d").isNull(), F.lit("pending"))
        .when(F.col("d.is_ready"), F.lit("ready")).otherwise(F.lit("timed_out")).alias("outcome"),
        F.col("d.polled_at").alias("decided_at"),
        F.coalesce(F.col("d.n"), F.col("all_polls")).cast("int").alias("polls_used"),
        F.when(F.col("d.is_ready"), F.col("d.size")).alias("final_size"),
        "start"))


def stable_files(polls: DataFrame, timeout_s: int = SETTLE_TIMEOUT_S) -> DataFrame:
    return decide_polls(polls, timeout_s).drop("start")


def settle_latency(polls: DataFrame, timeout_s: int = SETTLE_TIMEOUT_S) -> DataFrame:
    """Per UTC day of decision: ready and timed-out files, mean and worst wait of ready ones."""
    decided = decide_polls(polls, timeout_s).where(F.col("outcome") != "pending")
    wait = (F.unix_micros("decided_at") - F.unix_micros("start")).cast("double") / _MICROS
    day = F.date_from_unix_date(F.floor(F.unix_micros("decided_at") / F.lit(86400 * _MICROS))
                                .cast("int"))
    ready = F.col("outcome") == "ready"
    return (decided.select(day.alias("day"), ready.alias("ready"), wait.alias("wait"))
            .groupBy("day")
            .agg(F.count_if("ready").alias("ready"), F.count_if(~F.col("ready")).alias("timed_out"),
                 F.avg(F.when(F.col("ready"), F.col("wait"))).alias("mean_wait_s"),
                 F.max(F.when(F.col("ready"), F.col("wait"))).alias("max_wait_s")))
