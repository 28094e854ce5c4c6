"""Direction of a detected line segment: horizontal rule, vertical rule or neither."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def segment_angle(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Absolute angle of the vector (x2 - x1, y2 - y1) in degrees, 0 to 180; 0 for a point."""
    return F.abs(F.degrees(F.atan2((y2 - y1).cast("double"), (x2 - x1).cast("double"))))


def is_horizontal(angle, tolerance: float):
    """Whether absolute angles, given as a column or an array, are those of horizontal rules."""
    return (angle <= tolerance) | (angle >= 180.0 - tolerance)


def is_vertical(angle, tolerance: float):
    return (angle >= 90.0 - tolerance) & (angle <= 90.0 + tolerance)


def segment_kind(angle: Column, tolerance: float = 10.0) -> Column:
    tol = float(tolerance)
    return (F.when(is_horizontal(angle, tol), F.lit("horizontal"))
            .when(is_vertical(angle, tol), F.lit("vertical"))
            .otherwise(F.lit("neither")))
