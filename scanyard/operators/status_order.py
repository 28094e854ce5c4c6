"""The status list kept sorted by every displayed column, so that a page opens without a sort.

Each of the fourteen lists (seven columns, up and down) is cut into blocks of some thousand
documents.  A small directory holds each block's first entry and size, so it tells in which block a
page begins, and to which block a new document belongs.  Only blocks that get new documents are
written again.  The directory is replaced last; until then readers see the lists as they were.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanyard.config import DEFAULT_PAGE_SIZE, STATUS_COLUMNS
from scanyard.functions.lookup import wanted_rows
from scanyard.functions.ordering import with_position
from scanyard.operators.review import check_page, status_order
from scanyard.session import materialize
from scanyard.sources.tables import path_exists

BLOCK_ROWS = 10_000
_RUN = 10_000  # rows that are searched together for the block before them
_VERSION_BITS = 40
_LIST = ["sort_column", "direction"]
_ENTRY = ["value", "processed_at", "id"]
_ENTRIES = "sort_column string, direction string, value string, processed_at timestamp_ntz, id bigint, " \
           "block bigint, rank bigint"
_BLOCKS = "sort_column string, direction string, number bigint, block bigint, rows bigint, value string, " \
          "processed_at timestamp_ntz, id bigint, version int"


def _order() -> list:
    """The order of a list's entries.  Names go up in one half of the lists and down in the other."""
    text = F.collate("value", "UNICODE")
    return [F.when(F.col("direction") == "asc", text).asc(), F.when(F.col("direction") == "desc", text).desc(),
            F.col("processed_at").desc_nulls_last(), F.col("id").asc()]


def _entries(status: DataFrame) -> DataFrame:
    lists = F.array(*[F.struct(F.lit(c).alias("sort_column"), F.lit(d).alias("direction"), F.col(c).alias("value"))
                      for c in STATUS_COLUMNS for d in ("asc", "desc")])
    return status.select(F.inline(lists), "processed_at", "id")


def _blocks(spark: SparkSession, where: str) -> DataFrame:
    """The newest directory, with the number of documents before each block."""
    every = spark.read.schema(_BLOCKS).parquet(f"{where}/blocks")
    newest = every.agg(F.max("version")).first()[0]
    before = Window.partitionBy(*_LIST).orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    return every.where(F.col("version") == F.lit(newest)) \
        .withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0)))


def _locate(new: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each new entry with the ``number`` of the block it belongs to: the last that begins before it."""
    begins = blocks.select(*_LIST, *_ENTRY, "number")
    placed = with_position(new.withColumn("number", F.lit(None).cast("long")).unionByName(begins),
                           [*map(F.col, _LIST), *_order()]) \
        .withColumn("_run", F.floor(F.col("position") / _RUN)) \
        .withColumn("_begin", F.when(F.col("number").isNotNull(), F.struct(*_LIST, "number")))
    so_far = Window.partitionBy("_run").orderBy("position")
    earlier = placed.groupBy("_run").agg(F.max_by("_begin", F.when(F.col("number").isNotNull(), F.col("position"))).alias("_last")) \
        .select("_run", F.last("_last", True).over(
            Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"))
    found = placed.withColumn("_found", F.last("_begin", True).over(so_far)).where("number is null") \
        .join(earlier, "_run").withColumn("_found", F.coalesce("_found", "_earlier"))
    same = (F.col("_found.sort_column") == F.col("sort_column")) & (F.col("_found.direction") == F.col("direction"))
    # What comes before a list's first entry goes to its first block.
    return found.select(*_LIST, *_ENTRY, F.when(same, F.col("_found.number")).otherwise(0).alias("number"))


def add_to_status_order(status: DataFrame, where: str) -> None:
    """Take the documents of a status view into the lists in ``where``, which are begun if there are none.

    The documents must not be in the lists yet.  An empty view leaves the lists as they are.
    """
    spark, new, old, version = status.sparkSession, _entries(status), None, 0
    if path_exists(spark, f"{where}/blocks"):
        old = _blocks(spark, where).drop("before")
        stored = spark.read.schema(_ENTRIES).parquet(f"{where}/entries")
        # An interrupted run leaves entries of a version that no directory has, an empty one a directory alone.
        version = 1 + max((stored.agg(F.max("block")).first()[0] or 0) >> _VERSION_BITS,
                          spark.read.schema(_BLOCKS).parquet(f"{where}/blocks").agg(F.max("version")).first()[0] or 0)
        new = materialize(_locate(new, old), "located-entries")
        grown = materialize(old.join(new.select(*_LIST, "number").distinct(), [*_LIST, "number"], "left_semi"), "grown-blocks")
        new = new.unionByName(wanted_rows(stored, "block", grown).join(grown.select("block", "number"), "block")
                              .select(*_LIST, *_ENTRY, "number"))
    else:
        new = new.withColumn("number", F.lit(0).cast("long"))
    placed = with_position(new, [*map(F.col, _LIST), F.col("number"), *_order()])
    sizes = placed.groupBy(*_LIST, "number").agg(F.min("position").alias("_first"), F.count("*").alias("_n")) \
        .withColumn("_rows", F.ceil(F.col("_n") / F.ceil(F.col("_n") / BLOCK_ROWS)))
    at = F.col("position") - F.col("_first")
    rank = F.pmod(at, F.col("_rows"))
    cut = materialize(placed.join(sizes, [*_LIST, "number"]).select(
        *_LIST, *_ENTRY, "number", (F.col("position") - rank + F.lit(version << _VERSION_BITS)).alias("block"),
        rank.alias("rank")), "cut-blocks")
    cut.drop("number").repartitionByRange("block", "rank").sortWithinPartitions("block", "rank") \
        .write.mode("append").parquet(f"{where}/entries")
    blocks = cut.groupBy(*_LIST, "number", "block").agg(
        F.count("*").alias("rows"), F.min_by(F.struct(*_ENTRY), "rank").alias("_begin")) \
        .select(*_LIST, "number", "block", "rows", "_begin.*")
    if old is not None:
        blocks = blocks.unionByName(old.drop("version").join(grown.select("block"), "block", "left_anti"))
    numbered = F.row_number().over(Window.partitionBy(*_LIST).orderBy("number", "block")) - 1
    blocks.withColumn("number", numbered.cast("long")).withColumn("version", F.lit(version)) \
        .write.mode("append").parquet(f"{where}/blocks")


def read_status_order(spark: SparkSession, where: str) -> DataFrame:
    """All lists: the position of every document in each."""
    entries = spark.read.schema(_ENTRIES).parquet(f"{where}/entries")
    return entries.join(_blocks(spark, where).select("block", "before"), "block") \
        .select(*_LIST, (F.col("before") + F.col("rank") + 1).alias("position"), "id")


def read_status_page(spark: SparkSession, where: str, column: str, direction: str,
                     size: int = DEFAULT_PAGE_SIZE, page: int = 1) -> DataFrame:
    """The positions and ids of one page of a list, read from the one or two blocks that hold it."""
    status_order(column, direction)  # refuses unknown columns and directions
    blocks = _blocks(spark, where).where((F.col("sort_column") == column) & (F.col("direction") == direction))
    check_page(blocks.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0], size, page)
    first, end = (page - 1) * size, page * size
    held = blocks.where((F.col("before") < end) & (F.col("before") + F.col("rows") > first)) \
        .select("block", "before").collect()
    entries = spark.read.schema(_ENTRIES).parquet(f"{where}/entries")
    parts = [entries.where((F.col("block") == b.block) & (F.col("rank") >= first - b.before) & (F.col("rank") < end - b.before))
             .select((F.col("rank") + b.before + 1).alias("position"), "id") for b in held]
    return reduce(DataFrame.unionByName, parts) if parts else entries.where("false").select(F.col("rank").alias("position"), "id")
