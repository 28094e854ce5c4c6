"""The stage timing log written continuously as timing rows arrive.

Each row becomes one text line in the folder of its day (``day=yyyyMMdd``).  The file
sink's commit log makes each micro-batch's files visible exactly once, so a restart from
the checkpoint neither drops nor repeats a line; repeated input rows stay repeated lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scanyard.operators.timings import timing_log_lines
from scanyard.sources.tables import read_stream
from scanyard.streaming.runner import StreamPaths, finish, start


def timing_log_stream(timings: DataFrame) -> DataFrame:
    """Streaming log lines with their day, shaped for the text sink."""
    return timing_log_lines(timings).select("day", F.col("line").alias("value"))


def read_timing_log(spark: SparkSession, path: str) -> DataFrame:
    """The written log as (day, line) rows."""
    return (spark.read.schema("value string, day string").text(path)
            .select("day", F.col("value").alias("line")))


def start_timing_log_stream(timings: DataFrame, where: StreamPaths,
                            trigger: dict | None = None) -> StreamingQuery:
    """Start writing log lines from a stream of timing rows, one folder per day."""
    return start(timing_log_stream(timings).writeStream.format("text").partitionBy("day")
                 .option("path", where.output).outputMode("append"),
                 where.checkpoint, trigger, "timing_log_stream")


def run_timing_log_stream(spark: SparkSession, folder: str, where: StreamPaths | None = None,
                          trigger: dict | None = None) -> DataFrame:
    """Stream ``stage_timings`` from ``folder`` into daily text logs and read them back."""
    where = where or StreamPaths.fresh(spark, "timing-log")
    finish(start_timing_log_stream(read_stream(spark, folder, "stage_timings"), where, trigger))
    return read_timing_log(spark, where.output)
