"""Which file to keep for each document: the corrected rendition or the original.

A document gets a corrected replacement when one of its pages was turned upright and
every page came through (decoded, with an image, recognised without error); otherwise
the untouched original is kept.  The replacement is named ``{stem}_corrected.pdf`` in the
original's folder.  Per-document facts are plain aggregations over the page tables, so a
document with very many pages is combined map-side like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanyard.config import INBOX_ROOT
from scanyard.functions import osd, paths
from scanyard.sources.inbox import intake_files, with_doc_key


def page_outcomes(page_images: DataFrame, page_text: DataFrame) -> DataFrame:
    """Per document: pages decoded, bad pages, failed recognitions, any page turned."""
    img = F.col("image")
    decoded = (page_images.groupBy("doc_key").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(img.isNull() | (img["width"] <= 0) | (img["height"] <= 0)
                   | F.col("error").isNotNull()).alias("bad_pages")))
    recognised = (page_text.groupBy("doc_key").agg(
        F.count_if(F.col("error").isNotNull()).alias("failed_text"),
        F.bool_or(osd.rotation(F.col("osd")) != 0).alias("turned")))
    return decoded.join(recognised, "doc_key", "full")


def choose_rendition(files: DataFrame, page_images: DataFrame, page_text: DataFrame,
                     root: str = INBOX_ROOT) -> DataFrame:
    """Per intake file: whether it was turned, whether assembly worked, and the file kept."""
    keyed = with_doc_key(intake_files(files.select("path", "modification_time", "length"), root))
    facts = page_outcomes(page_images, page_text)
    turned = F.coalesce(F.col("turned"), F.lit(False))
    assembled = (F.coalesce(F.col("pages"), F.lit(0)) > 0) & (F.col("bad_pages") == 0) \
        & (F.coalesce(F.col("failed_text"), F.lit(0)) == 0)
    assembled = F.coalesce(assembled, F.lit(False))
    name = paths.after_last_slash(F.col("path"))
    corrected = F.concat(paths.folder_part(F.col("path")), F.lit("/"),
                         paths.stem_of(name), F.lit("_corrected.pdf"))
    use_corrected = turned & assembled
    return keyed.join(facts, "doc_key", "left").select(
        "doc_key", "path", turned.alias("turned"), assembled.alias("assembled"),
        F.when(use_corrected, F.lit("corrected")).otherwise(F.lit("original")).alias("rendition"),
        F.when(use_corrected, corrected).otherwise(F.col("path")).alias("rendition_path"))
