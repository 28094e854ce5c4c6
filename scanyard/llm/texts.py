"""Running Python over whole texts inside Spark tasks, and the word rules the operators share.

A word is a run of characters other than the six ASCII white-space characters.  Working on
UTF-8 bytes makes Python's own ``split`` and ``lower`` follow exactly that rule and touch
only ASCII letters.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence, Sized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

# Texts are handled in blocks of about this many characters; a longer text is a block alone.
BLOCK_CHARS = 2_000_000


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def share(spark: SparkSession, value: object) -> Callable[[], object]:
    """Send a value of bounded size to all tasks; calling the result in a task gives it.

    Classes of this package travel along, so executors don't need it installed.
    """
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(packed.value)


def words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def hashes(items: list[bytes]) -> np.ndarray:
    """64-bit hashes of byte strings."""
    return np.fromiter(map(xxh64_intdigest, items), np.uint64, len(items))


def id_remainder(ids: Column, parts: int) -> Column:
    """The fold of a row: CRC-32 of its id written as text, modulo ``parts``.

    A row without an id is in the fold of the empty text.
    """
    return F.pmod(F.crc32(F.coalesce(ids.cast("string"), F.lit(""))), F.lit(parts))


def blocks(texts: Sequence[Sized | None], chars: int = BLOCK_CHARS) -> Iterator[slice]:
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > chars:
            yield slice(start, i)
            start, size = i, 0
        size += len(text or "") + 1
    if start < len(texts):
        yield slice(start, len(texts))


def map_texts(rows: DataFrame, fields: str, start: Callable[[], Callable], column: str = "text",
              keep: bool = False) -> DataFrame:
    """``rows`` with the columns of ``fields`` computed from the whole texts in ``column``.

    ``start`` runs once per task and returns the function that turns a list of texts into one
    list per new column.  The text column itself goes unless ``keep`` is set.  A column
    that already has one of the new names is replaced.
    """
    new = StructType.fromDDL(fields)
    taken = {name.lower() for name in new.names}
    kept = [f for f in rows.schema if f.name.lower() not in taken and (keep or f.name != column)]
    names = [f.name for f in kept]
    types = [to_arrow_type(f.dataType) for f in new]

    def run(batches):
        work = start()
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            # Only one block of a batch at a time exists as Python objects.
            for part in blocks([range(n or 0) for n in pc.binary_length(column).to_pylist()]):
                made = work(column.slice(part.start, part.stop - part.start).to_pylist())
                old = [batch.column(i).slice(part.start, part.stop - part.start)
                       for i in range(len(names))]
                yield pa.RecordBatch.from_arrays(
                    old + [pa.array(v, t) for v, t in zip(made, types)], names + new.names)

    source = rows.select(*[F.col(f"`{name}`") for name in names],
                         F.col(f"`{column}`").alias("_text"))
    return source.mapInArrow(run, StructType(kept + list(new)))
