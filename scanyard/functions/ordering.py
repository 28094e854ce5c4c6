"""Numbering rows of a globally sorted DataFrame without funnelling them through one task.

``row_number()`` over an unpartitioned window moves every row into a single partition.
Instead the rows are range-partitioned, sorted and stored once, each with its place in its
partition.  Partitions are counted from the stored rows, and the small table of offsets (one
row per partition, so its size is bounded by the partition count, not the data) is
broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanyard.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column numbering ``df`` in ``order``.

    The sorted rows are written to a table before they are counted.  Sorting them a second
    time could cut the partitions elsewhere, and then rows would be lost or repeated.  All
    columns of ``df`` are written, so number narrow rows and join wide ones to them.
    """
    placed = materialize(df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()),
                         "positions")
    part = F.shiftright("_place", _ROW_BITS).alias("_part")
    counts = placed.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    local = F.col("_place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + local + 1).cast("long"))
            .drop("_part", "_place", "_offset"))
