"""Reading the rotation angle from a page's orientation report.

A report is ``key: value`` lines such as ``Rotate: 90``.  The angle is taken from the
first line containing ``Rotate:``: the text between that line's first and second ':',
stripped of spaces, tabs and CRs, read as a signed decimal integer.  A missing report,
line or unreadable value (``Rotate: ?``) means 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rotation(osd: Column) -> Column:
    lines = F.split(osd, "\n", -1)
    line = F.try_element_at(F.filter(lines, lambda ln: ln.contains("Rotate:")), F.lit(1))
    raw = F.try_element_at(F.split(line, ":", -1), F.lit(2))
    value = F.regexp_replace(raw, "^[ \\t\\r]+|[ \\t\\r]+$", "")
    parsed = F.when(value.rlike("^[+-]?[0-9]+$"), value.try_cast("int"))
    return F.coalesce(parsed, F.lit(0))


def quarter_turns(angle: Column) -> Column:
    """Clockwise quarter turns for an angle: (angle mod 360) / 90, for multiples of 90."""
    return (F.pmod(angle, F.lit(360)) / 90).cast("int")
