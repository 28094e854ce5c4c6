"""Streaming readiness of arriving files, from a stream of the watcher's size polls.

The rule is the batch rule of ``scanyard.operators.polls``: a file is ready at the first
readable poll whose size equals that of the previous readable poll, and times out at the
first poll more than ``timeout_s`` seconds after its first poll.  Polls may arrive out of
order by up to ``lateness``; a poll is only walked once the event-time watermark has
passed it, so every earlier poll of its path is already known and arrival order cannot
change a decision.

State per path is small and bounded: the polls not yet passed by the watermark (at most
``lateness`` worth), plus the walk so far (start, count, previous readable size).  Once a
path is decided it is emitted exactly once, its polls are dropped and only a tombstone
remains, so later polls of the same path (a resend polled again) are ignored, as in the
batch job where a path's first decision stands.  Tombstones can be given a horizon
(``forget_after_s``) to bound state in a service that runs for years.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from scanyard.config import SETTLE_TIMEOUT_S
from scanyard.operators import polls as batch_polls
from scanyard.sources.tables import read_stream, read_table
from scanyard.streaming.runner import StreamPaths, finish, start

OUTPUT_DDL = "path string, outcome string, decided_at timestamp, polls_used int, final_size bigint"
OUTPUT_COLUMNS = ["path", "outcome", "decided_at", "polls_used", "final_size"]
STATE_DDL = ("decided boolean, start_us long, walked int, prev_size long, sealed_us long, "
             "pending string")

_NO_SIZE = -1  # marks "no previous readable size" inside the state


def _order_key(poll):
    t, size, readable = poll
    return (t, size is not None, size if size is not None else 0, bool(readable))


def _decide(key, batches: Iterator[pd.DataFrame], state: GroupState, timeout_us: int,
            forget_us: int | None = None):
    (path,) = key
    if state.exists:
        decided, start_us, walked, prev_size, sealed_us, pending = state.get
    else:
        decided, start_us, walked, prev_size, sealed_us, pending = False, None, 0, _NO_SIZE, None, "[]"
    if decided:
        for _ in batches:
            pass
        if state.hasTimedOut:
            state.remove()  # the tombstone's horizon has passed
        return
    buffered = {tuple(p) for p in json.loads(pending)}
    for pdf in batches:
        for poll in pdf["poll"]:
            if sealed_us is not None and poll["t_us"] <= sealed_us:
                continue  # a copy of a walked poll, or later than the lateness promise
            buffered.add((poll["t_us"], poll["size"] if poll["has_size"] else None,
                          poll["readable"]))
    watermark_us = state.getCurrentWatermarkMs() * 1000
    ready = sorted((p for p in buffered if p[0] < watermark_us), key=_order_key)
    outcome = None
    for t, size, readable in ready:
        walked += 1
        if start_us is None:
            start_us = t
        sealed_us = t
        is_readable = bool(readable) and size is not None
        if is_readable and prev_size != _NO_SIZE and size == prev_size:
            outcome = ("ready", t, size)
        elif t - start_us > timeout_us:
            outcome = ("timed_out", t, None)
        if outcome:
            break
        if is_readable:
            prev_size = size
    if outcome:
        forget_ms = None if forget_us is None else (outcome[1] + forget_us) // 1000
        if forget_ms is not None and forget_ms <= state.getCurrentWatermarkMs():
            state.remove()  # already past the tombstone's horizon
        else:
            state.update((True, start_us, walked, prev_size, sealed_us, "[]"))
            if forget_ms is not None:
                state.setTimeoutTimestamp(forget_ms)
        kind, t, size = outcome
        # Plain objects: Spark casts all paths' rows to OUTPUT_DDL together, which costs far
        # less than giving each one-row frame its column types here.
        yield pd.DataFrame([(path, kind, pd.Timestamp(t, unit="us", tz="UTC"), walked, size)],
                           columns=OUTPUT_COLUMNS, dtype=object)
        return
    rest = sorted((p for p in buffered if p[0] >= watermark_us), key=_order_key)
    state.update((False, start_us, walked, prev_size, sealed_us, json.dumps(rest)))
    if rest:
        # Come back once the watermark passes the newest buffered poll.
        state.setTimeoutTimestamp(max(p[0] for p in rest) // 1000 + 1)


def readiness_stream(polls: DataFrame, timeout_s: int = SETTLE_TIMEOUT_S,
                     lateness: str = "5 minutes", forget_after_s: int | None = None) -> DataFrame:
    """A streaming DataFrame of readiness decisions, one row per path, never revised.

    A decided path keeps a tombstone so later polls of the same path are ignored.  With
    ``forget_after_s`` the tombstone is dropped once the watermark is that far past the
    decision, bounding state by the paths seen in that horizon; a path polled again after
    it would be decided afresh.  Without it (the default) tombstones are kept.
    """
    timeout_us = int(timeout_s) * 1_000_000
    forget_us = None if forget_after_s is None else int(forget_after_s) * 1_000_000

    def decide(key, batches, state):
        yield from _decide(key, batches, state, timeout_us, forget_us)

    # Spark converts each column to pandas once per path, so a poll travels as one column;
    # polled_at itself is only there for the watermark.  A null size would turn its
    # neighbours into floating point, so it is marked instead.
    poll = F.struct(F.unix_micros("polled_at").alias("t_us"),
                    F.coalesce("size", F.lit(0)).alias("size"),
                    F.col("size").isNotNull().alias("has_size"), "readable").alias("poll")
    return (polls.withWatermark("polled_at", lateness)
            .select("path", "polled_at", poll)
            .groupBy("path")
            .applyInPandasWithState(decide, OUTPUT_DDL, STATE_DDL, "append",
                                    GroupStateTimeout.EventTimeTimeout))


def close_open_paths(decided: DataFrame, polls: DataFrame,
                     timeout_s: int = SETTLE_TIMEOUT_S) -> DataFrame:
    """Decisions for paths the stream left open when its input is known to be complete.

    The watermark never passes the last ``lateness`` of a finite input, so a finished
    backfill closes those paths with the batch rule, on their polls only.
    """
    open_polls = polls.join(decided.select("path"), "path", "left_anti")
    return (batch_polls.stable_files(open_polls, timeout_s)
            .where(F.col("outcome") != "pending"))


def start_stable_files_stream(polls: DataFrame, where: StreamPaths,
                              trigger: dict | None = None) -> StreamingQuery:
    """Start writing decisions from a stream of size polls to a Parquet table at
    ``where.output``; a service passes a processing-time trigger and keeps it running."""
    stream = readiness_stream(polls)
    return start(stream.writeStream.format("parquet").option("path", where.output)
                 .outputMode("append"), where.checkpoint, trigger, "stable_files_stream")


def run_stable_files_stream(spark: SparkSession, folder: str, where: StreamPaths | None = None,
                            trigger: dict | None = None, close: bool = True) -> DataFrame:
    """Stream ``size_polls`` from ``folder`` into a Parquet table of decisions and read it.

    With ``close`` (a finite backfill) paths still open at the end of input are decided
    by ``close_open_paths``; a running service leaves them to later polls.
    """
    where = where or StreamPaths.fresh(spark, "stable-files")
    finish(start_stable_files_stream(read_stream(spark, folder, "size_polls"), where, trigger))
    decided = spark.read.schema(OUTPUT_DDL).parquet(where.output)
    if not close:
        return decided
    return decided.unionByName(close_open_paths(decided, read_table(spark, folder, "size_polls")))
