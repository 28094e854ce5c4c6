"""A word index of the stored documents, so reviewers find them by what they say.

A word is a longest run of letters, marks and digits, in lower case.  The index has one row
per word and document with the places where the word stands.  It is stored in word order,
so a lookup reads only the row groups that can hold its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanyard.session import materialize

WORD = r"[\p{L}\p{M}\p{N}]+"


def words_of(text: Column) -> Column:
    """The words of a text in order, as written."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def build_text_index(store: DataFrame) -> DataFrame:
    """Each word of each document: its positions there, and how many documents have the word.

    Positions count all words of a document from 0.  Texts without words give no rows.
    """
    found = store.select("id", F.posexplode(words_of(F.col("extracted_text"))).alias("position", "word")) \
        .groupBy(F.lower("word").alias("word"), "id").agg(F.array_sort(F.collect_list("position")).alias("positions"))
    entries = materialize(found, "word-entries")
    documents = entries.groupBy("word").agg(F.count(F.lit(1)).alias("documents"))
    return entries.join(documents, "word").select("word", "id", "positions", "documents")


def write_text_index(index: DataFrame, path: str) -> None:
    """Store the index in word order."""
    index.repartitionByRange("word", "id").sortWithinPartitions("word", "id").write.parquet(path)


def find_phrase(index: DataFrame, phrase: str) -> DataFrame:
    """Documents that contain the words of ``phrase`` one after the other, and where each match starts.

    A phrase without words matches nothing.
    """
    spark = index.sparkSession
    wanted = spark.range(1).select(F.transform(words_of(F.lit(phrase)), F.lower).alias("words")).first().words
    places = F.array(*[F.struct(F.lit(i).alias("place"), F.lit(word).alias("word")) for i, word in enumerate(wanted)])
    if not wanted:
        return index.where("false").select("id", F.col("positions").alias("starts"))
    # Every word of a match points to the same start.
    starts = (index.where(F.col("word").isin(*set(wanted)))
              .select("id", "word", "positions", F.explode(places).alias("wanted"))
              .where("word = wanted.word")
              .select("id", F.explode("positions").alias("position"), "wanted.place")
              .groupBy("id", (F.col("position") - F.col("place")).alias("start")).count())
    return starts.where(F.col("count") == len(wanted)).groupBy("id") \
        .agg(F.array_sort(F.collect_list("start")).alias("starts"))
