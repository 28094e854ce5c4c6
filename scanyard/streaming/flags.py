"""Reviewer flag requests and dashboard totals, kept current as requests and documents arrive.

Parquet has no UPDATE, so a request is never applied by rewriting stored rows.  Each
micro-batch of requests is appended to the flag-event table in a folder named by its
batch id, written with overwrite: a batch replayed after a restart replaces its own folder
and is never applied twice.  Current flags are derived at read time by
``scanyard.operators.flags.with_current_flag`` (the highest ``seq`` applying to a row
wins), which does not depend on the order requests arrived in.

The dashboard stream reads store rows and requests together (one query, one checkpoint,
so the two inputs cannot race each other), appends both to their tables per batch and
records how the batch changes the counts of each day; the counts are the sum of those
changes, and the day to show is chosen when they are read.  So a batch costs what its own rows and requested names cost, not a pass over the whole store.
"""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scanyard.operators.flags import set_flags, with_current_flag
from scanyard.operators.review import local_time
from scanyard.schemas import FLAG_EVENTS
from scanyard.sources.tables import path_exists, read_stream, read_table
from scanyard.streaming.runner import StreamPaths, finish, start

EVENT_COLUMNS = [f.name for f in FLAG_EVENTS.fields]
# Store columns the dashboard totals need.
STATUS_STORE_DDL = ("id bigint, basename string, flagged_for_reprocessing boolean, "
                    "orientation_corrected boolean, processed_at timestamp_ntz")
DAILY_DDL = "day date, documents bigint, rotated bigint, flagged bigint"


def _write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch under ``table`` in its own folder; a replay overwrites it."""
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table: str, ddl: str,
                 before: int | None = None) -> DataFrame:
    """Committed batches of a per-batch table (those before batch ``before`` if given),
    without the batch folder column; the bound prunes folders, not rows."""
    columns = [c.split()[0] for c in ddl.split(",")]
    if not path_exists(spark, table):
        return spark.createDataFrame([], ddl)
    rows = spark.read.schema(ddl + ", batch_id bigint").parquet(table)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    return rows.select(*columns)


EVENT_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FLAG_EVENTS.fields)


def read_flag_events(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The flag-event table, one row per request (a request repeated by a replay once)."""
    return read_batches(spark, table, EVENT_DDL, before).dropDuplicates(["seq"])


def start_apply_flags_stream(events: DataFrame, where: StreamPaths,
                             trigger: dict | None = None) -> StreamingQuery:
    """Start appending a stream of flag requests to the flag-event table at ``where.output``."""
    table = where.output

    def append(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.select(*EVENT_COLUMNS), table, batch_id)

    return start(events.writeStream.foreachBatch(append), where.checkpoint, trigger,
                 "apply_flags_stream")


def run_apply_flags_stream(spark: SparkSession, folder: str, where: StreamPaths | None = None,
                           trigger: dict | None = None) -> DataFrame:
    """Stream ``flag_events`` into the flag-event table; return every stored row's flag."""
    where = where or StreamPaths.fresh(spark, "apply-flags")
    finish(start_apply_flags_stream(read_stream(spark, folder, "flag_events"), where, trigger))
    return set_flags(read_table(spark, folder, "doc_store"),
                     read_flag_events(spark, where.output))


def dashboard_totals(store: DataFrame, events: DataFrame, day: str, zone: str = "UTC") -> DataFrame:
    """One row: stored, rotated, currently flagged and processed-on-``day`` counts."""
    current = with_current_flag(store, events)
    on_day = F.to_date(local_time(F.col("processed_at"), zone)) == F.lit(day).cast("date")
    return current.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.coalesce(F.col("orientation_corrected"), F.lit(False))).alias("rotated"),
        F.count_if("flagged").alias("flagged"),
        F.count_if(on_day).alias("processed_today"))


DASHBOARD_TRIGGER = {"processingTime": "30 seconds"}


def daily_counts(store: DataFrame, events: DataFrame, zone: str = "UTC") -> DataFrame:
    """Stored, rotated and currently flagged documents per day of processing in ``zone``.

    Documents without a processing time share the row with a null day.
    """
    day = F.to_date(local_time(F.col("processed_at"), zone))
    return with_current_flag(store, events).groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.coalesce(F.col("orientation_corrected"), F.lit(False))).alias("rotated"),
        F.count_if("flagged").alias("flagged"))


def _sum_by_day(counts: DataFrame) -> DataFrame:
    return counts.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("documents", "rotated", "flagged")])


def daily_change(old_rows: DataFrame, new_rows: DataFrame, old_events: DataFrame,
                 new_events: DataFrame, zone: str = "UTC") -> DataFrame:
    """How one batch of store rows and requests changes ``daily_counts``.

    Rows of names with new requests are counted after and before the batch, and new rows of
    other names are added.  Only those names' rows are read, so a batch costs what its
    names cost; the changes of all batches sum to the counts, whatever order rows and
    requests arrived in.
    """
    asked = new_events.where(F.col("basename").isNotNull()).select("basename").distinct()
    all_events = old_events.unionByName(new_events).dropDuplicates(["seq"])
    rows_after = old_rows.unionByName(new_rows).join(asked, "basename", "left_semi")
    rows_before = old_rows.join(asked, "basename", "left_semi")
    other_rows = new_rows.join(asked, "basename", "left_anti")
    other_names = other_rows.where(F.col("basename").isNotNull()).select("basename").distinct()
    after = daily_counts(rows_after, all_events.join(asked, "basename", "left_semi"), zone)
    before = daily_counts(rows_before, old_events.join(asked, "basename", "left_semi"), zone)
    other = daily_counts(other_rows, all_events.join(other_names, "basename", "left_semi"), zone)
    less = before.select("day", *[(-F.col(c)).alias(c) for c in before.columns[1:]])
    return _sum_by_day(after.unionByName(other).unionByName(less))


def start_live_status(store_rows: DataFrame, requests: DataFrame, where: StreamPaths,
                      zone: str = "UTC", trigger: dict | None = DASHBOARD_TRIGGER) -> StreamingQuery:
    """Start keeping the dashboard's daily counts current from streams of store rows and flag requests.

    Both inputs go through one query (one checkpoint), so they cannot race each other.
    Each batch appends its rows and requests to their tables and writes its change to the
    counts (``daily_change``) in a folder of its own; a replayed batch recomputes the same
    change from the batches before it and overwrites its folder.  ``read_daily_status`` and
    ``read_live_status`` sum the changes.
    """
    spark = store_rows.sparkSession
    store_table, event_table = f"{where.output}/store", f"{where.output}/events"
    change_table = f"{where.output}/daily-changes"
    store_cols = [c.split()[0] for c in STATUS_STORE_DDL.split(",")]
    rows = store_rows.select(F.lit("store").alias("kind"), *store_cols)
    asks = requests.select(F.lit("event").alias("kind"), *EVENT_COLUMNS)
    both = rows.unionByName(asks, allowMissingColumns=True)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        _write_batch(batch.where(F.col("kind") == "store").select(*store_cols), store_table,
                     batch_id)
        _write_batch(batch.where(F.col("kind") == "event").select(*EVENT_COLUMNS), event_table,
                     batch_id)
        batch.unpersist()
        new_rows = spark.read.schema(STATUS_STORE_DDL).parquet(f"{store_table}/batch_id={batch_id}")
        new_events = spark.read.schema(EVENT_DDL).parquet(f"{event_table}/batch_id={batch_id}")
        change = daily_change(read_batches(spark, store_table, STATUS_STORE_DDL, batch_id),
                              new_rows, read_flag_events(spark, event_table, batch_id),
                              new_events, zone)
        _write_batch(change, change_table, batch_id)

    return start(both.writeStream.foreachBatch(apply), where.checkpoint, trigger, "live_status")


def read_daily_status(spark: SparkSession, where: StreamPaths) -> DataFrame:
    """The current counts of every day: the sum of all committed batches' changes."""
    return _sum_by_day(read_batches(spark, f"{where.output}/daily-changes", DAILY_DDL))


def read_live_status(spark: SparkSession, where: StreamPaths, day: str | None = None,
                     zone: str = "UTC") -> DataFrame:
    """The current totals, with the documents processed on ``day`` (by default today in ``zone``)."""
    shown = day or datetime.now(ZoneInfo(zone)).date().isoformat()
    today = F.when(F.col("day") == F.lit(shown).cast("date"), F.col("documents"))
    counts = {"total": F.col("documents"), "rotated": F.col("rotated"), "flagged": F.col("flagged"),
              "processed_today": today}
    return read_daily_status(spark, where).agg(
        *[F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(name) for name, value in counts.items()])


def _stream_dashboard(spark: SparkSession, folder: str, zone: str, where: StreamPaths | None,
                      trigger: dict | None) -> StreamPaths:
    where = where or StreamPaths.fresh(spark, "live-status")
    finish(start_live_status(read_stream(spark, folder, "doc_store"),
                             read_stream(spark, folder, "flag_events"), where, zone,
                             trigger or {"availableNow": True}))
    return where


def run_live_status(spark: SparkSession, folder: str, day: str, zone: str = "UTC",
                    where: StreamPaths | None = None, trigger: dict | None = None) -> DataFrame:
    """Dashboard totals after streaming the store rows and flag requests in ``folder``."""
    return read_live_status(spark, _stream_dashboard(spark, folder, zone, where, trigger), day, zone)


def run_live_daily_status(spark: SparkSession, folder: str, zone: str = "UTC",
                          where: StreamPaths | None = None, trigger: dict | None = None) -> DataFrame:
    """Counts of every day after streaming the store rows and flag requests in ``folder``."""
    return read_daily_status(spark, _stream_dashboard(spark, folder, zone, where, trigger))
