"""A stored index for the dashboard's search, which finds a term anywhere in a displayed string.

Displayed strings are kept once each, in lower case, with the documents that show them.  The index
lists every piece of 0, 1, 2, 4, 8 and 16 characters of each string.  A term is looked up by pieces of the longest
of these lengths that fits into it: a string that contains the term has all of them.  So the rarest one gives the candidates,
and these are then compared with the whole term.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanyard.config import STATUS_COLUMNS
from scanyard.functions.lookup import wanted_rows
from scanyard.session import materialize
from scanyard.sources.tables import path_exists

PIECE_LENGTHS = (1, 2, 4, 8, 16)


@dataclass(frozen=True)
class NameIndex:
    strings: DataFrame  # key, string
    pieces: DataFrame  # piece, key
    shown: DataFrame  # key, string, id, document_name


_SCHEMAS = {"strings": "key bigint, string string", "pieces": "piece string, key bigint",
            "shown": "key bigint, string string, id bigint, document_name string"}


def read_name_index(spark: SparkSession, where: str) -> NameIndex:
    return NameIndex(**{name: spark.read.schema(schema).parquet(f"{where}/{name}")
                        for name, schema in _SCHEMAS.items()})


def _pieces(string: Column, length: int) -> Column:
    """All pieces of ``length`` characters of a string that is at least so long."""
    return F.transform(F.sequence(F.lit(1), F.char_length(string) - length + 1),
                       lambda i: F.substring(string, i, F.lit(length)))


def add_to_name_index(status: DataFrame, where: str) -> None:
    """Index the documents of a status view, in addition to those that the index in ``where`` has.

    Only strings that no indexed document shows are cut into pieces.  The list of known strings is
    written last: after an interrupted run the same documents can be added again, as repeated rows
    don't change what a search finds.
    """
    spark = status.sparkSession
    strings = F.array_distinct(F.transform(F.array(*STATUS_COLUMNS), F.lower))
    shown = materialize(status.select("id", "document_name", F.explode(strings).alias("string"))
                        .select(F.xxhash64("string").alias("key"), "string", "id", "document_name"), "shown-strings")
    new = shown.select("key", "string").distinct()
    if path_exists(spark, f"{where}/strings"):
        new = new.join(read_name_index(spark, where).strings, ["key", "string"], "left_anti")
    new = materialize(new, "new-strings")
    string = F.col("string")
    cut = F.flatten(F.array(F.array(F.lit("")), *[
        F.when(F.char_length(string) >= n, _pieces(string, n)).otherwise(F.array().cast("array<string>"))
        for n in PIECE_LENGTHS]))
    pieces = new.select(F.explode(F.array_distinct(cut)).alias("piece"), "key")
    for name, table, order in (("pieces", pieces, ["piece", "key"]), ("shown", shown, ["key", "id"]),
                               ("strings", new, ["key"])):
        table.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("append").parquet(f"{where}/{name}")


def find_names(index: NameIndex, terms: DataFrame) -> DataFrame:
    """Each distinct ``term`` with every document that shows it somewhere, ignoring case.

    A term isn't trimmed, and no character in it has a special meaning.  An empty term matches
    all documents, a null term none.  For few terms only the parts of the index that can hold them are read.
    """
    needle = F.col("needle")
    own = F.array(F.lit(""))
    for n in PIECE_LENGTHS:
        own = F.when(F.char_length(needle) >= n, _pieces(needle, n)).otherwise(own)
    asked = materialize(terms.where("term is not null").select("term").distinct().withColumn("needle", F.lower("term"))
                        .select("term", "needle", F.explode(F.array_distinct(own)).alias("piece")), "asked-pieces")
    held = wanted_rows(index.pieces, "piece", asked)
    # A string without one of the pieces can't contain the term, so a missing piece ends the search.
    rarest = asked.join(held.groupBy("piece").agg(F.count("*").alias("n")), "piece", "left") \
        .groupBy("term", "needle").agg(F.min_by("piece", F.struct(F.coalesce("n", F.lit(0)), "piece")).alias("piece"))
    candidates = materialize(rarest.join(held, "piece").select("term", "needle", "key").distinct(), "candidates")
    matches = materialize(candidates.join(wanted_rows(index.strings, "key", candidates), "key")
                          .where(F.contains("string", "needle")).select("term", "key", "string").distinct(), "matches")
    return matches.join(wanted_rows(index.shown, "key", matches), ["key", "string"]) \
        .select("term", "id", "document_name").distinct()
