"""Reading the few rows of a stored table that are asked for."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEW = 100  # values that are written into a scan's filter


def wanted_rows(table: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """Rows of ``table`` whose ``column`` has one of the values in ``wanted``'s column of that name.

    Few values go into the scan's filter, so a table sorted by ``column`` is read only where they can be.
    More than ``FEW`` are joined instead.  No more than ``FEW`` values and one ever reach the driver.
    """
    distinct = wanted.select(column).distinct()
    values = [row[0] for row in distinct.limit(FEW + 1).collect()]
    if len(values) > FEW:
        return table.join(distinct, column, "left_semi")
    return table.where(reduce(or_, [F.col(column) == F.lit(v) for v in values], F.lit(False)))
