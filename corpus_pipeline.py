"""From raw documents to token ids: filter, remove near duplicates and benchmark copies, redact, encode.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps, with the columns of
``docs``; the last one returns token ids.  ``run`` stores each stage's result and hands it to
the next, so a failed run never repeats finished stages' work within a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanyard.llm import bpe, decontamination, quality_rules, secrets, simhash
from scanyard.llm.jobs import tokenizer_file
from scanyard.llm.texts import read
from scanyard.session import materialize


def _packed(docs: DataFrame, *needed: str) -> DataFrame:
    """``text`` and the needed columns, with all others packed away, so that no name can clash."""
    others = [f"`{name}`" for name in docs.columns if name != "text"]
    return docs.select(F.struct(*others).alias("_document"), *needed, "text")


def _unpacked(docs: DataFrame, rows: DataFrame) -> DataFrame:
    return rows.select(*[F.col(name) if name == "text" else F.col("_document").getField(name).alias(name)
                         for name in docs.columns])


def pass_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, or whose host nearly always does."""
    measured = quality_rules.measure(_packed(docs, "source"))
    verdicts = quality_rules.host_verdicts(measured, F.col("source"))
    return _unpacked(docs, quality_rules.judge(measured, verdicts).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group with near-equal fingerprints."""
    rows = materialize(simhash.add_fingerprints(_packed(docs), keep=True)
                       .withColumn("_row", F.monotonically_increasing_id()), "fingerprinted")
    groups = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "fingerprint"))
    later = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_row"))
    return _unpacked(docs, rows.join(later, "_row", "left_anti"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = decontamination.find_benchmark_copies(_packed(docs), read(spark, folder, "benchmark"), keep=True)
    return _unpacked(docs, found.where(F.size("benchmark_copies") == 0))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark; no document goes.  ``n_chars`` follows the new text."""
    clean = _unpacked(docs, secrets.redact_secrets(_packed(docs)))
    return clean.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else clean


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives back its text."""
    rows = bpe.encode_and_decode(docs, bpe.load_vocabulary(tokenizer_file()), keep=True)
    return rows.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("bigint")) \
        .withColumn("exact", F.col("decoded") == F.coalesce("text", F.lit(""))).drop("text", "decoded", "n_chars")


STAGES = [
    ("quality_rules", pass_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_copies", drop_benchmark_copies),
    ("secrets", redact_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
