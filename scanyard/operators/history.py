"""What happened to a document name, from its arrival to the last reviewer's request."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanyard.functions import paths
from scanyard.functions.ordering import with_position
from scanyard.operators.polls import stable_files

# Events with equal times follow each other in this order.
EVENTS = ("arrived", "ready", "timed out", "archived", "stored", "flagged", "unflagged")


def _events(rows: DataFrame, name: Column, event: Column, happened_at: Column, tie: Column) -> DataFrame:
    return rows.select(name.alias("name"), event.alias("event"), happened_at.alias("happened_at"),
                       tie.cast("long").alias("_tie"))


def document_history(inbox: DataFrame, polls: DataFrame, store: DataFrame, moves: DataFrame,
                     requests: DataFrame) -> DataFrame:
    """One row per event, numbered within its name from 1 by time; null times come last.

    A name is the last part of the path, exactly as written.  Repeated requests and resends each
    count.  All events are sorted together and numbered from where their name begins, so a name
    with a large share of them is spread over many tasks.
    """
    decided = stable_files(polls).where("outcome <> 'pending'")
    utc = F.concat(F.col("processed_at").cast("string"), F.lit("Z")).cast("timestamp")
    events = reduce(DataFrame.unionByName, [
        _events(inbox, paths.after_last_slash(F.col("path")), F.lit("arrived"), F.col("modification_time"),
                F.col("length")),
        _events(decided, paths.after_last_slash(F.col("path")), F.replace("outcome", F.lit("_"), F.lit(" ")),
                F.col("decided_at"), F.col("final_size")),
        _events(moves, F.col("basename"), F.lit("archived"), F.col("moved_at"), F.col("move_id")),
        _events(store, paths.display_name(F.col("basename"), F.col("file_name")), F.lit("stored"), utc, F.col("id")),
        _events(requests, F.col("basename"), F.when(F.col("flag"), "flagged").otherwise("unflagged"),
                F.col("requested_at"), F.col("seq"))])
    rank = F.array_position(F.array(*map(F.lit, EVENTS)), F.col("event"))
    placed = with_position(events, [F.col("name"), F.col("happened_at").asc_nulls_last(), rank, F.col("_tie")])
    begins = placed.groupBy("name").agg(F.min("position").alias("_first"))
    return placed.join(begins, "name").select(
        "name", (F.col("position") - F.col("_first") + 1).alias("event_no"), "event", "happened_at")
