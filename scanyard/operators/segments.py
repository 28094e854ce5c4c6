"""Sorting detected line segments into horizontal rules, vertical rules and others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanyard.functions.segments import segment_angle, segment_kind


def select_rule_segments(segments: DataFrame, tolerance: float = 10.0) -> DataFrame:
    """Every segment with its kind; reversed end points give the same kind."""
    angle = segment_angle(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"))
    return segments.select("doc_key", "page_idx", "x1", "y1", "x2", "y2",
                           segment_kind(angle, tolerance).alias("kind"))


def segment_direction_counts(segments: DataFrame, tolerance: float = 10.0) -> DataFrame:
    """Per page with segments: horizontal, vertical and other counts, and their total."""
    kinds = select_rule_segments(segments, tolerance)
    return (kinds.groupBy("doc_key", "page_idx")
            .agg(F.count_if(F.col("kind") == "horizontal").alias("horizontal"),
                 F.count_if(F.col("kind") == "vertical").alias("vertical"),
                 F.count_if(F.col("kind") == "neither").alias("neither"),
                 F.count(F.lit(1)).alias("total")))
