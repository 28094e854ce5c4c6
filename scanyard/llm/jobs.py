"""Runnable jobs, each ``(spark, folder) -> DataFrame`` over the whole tables of a folder.

``folder`` holds ``documents``, ``pages``, ``benchmark`` and ``labels`` as ``{table}.parquet``.
Jobs that learn leave out a fold of the rows, named by the checksum of their ids, and mark it
``held_out``, so their quality can be measured on rows they never saw.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanyard.llm import (bpe, centroids, decontamination, language, main_text, ngram_model, quality_model,
                          quality_rules, secrets, simhash, toxicity, web_archive, whitening)
from scanyard.llm.texts import id_remainder, read
from scanyard.session import materialize, scratch_path

SEED = 2  # of the draw of first cluster centres


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def bpe_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, with checksums of its ids and of the text decoded from them."""
    known = bpe.load_vocabulary(vocabulary or tokenizer_file())
    rows = bpe.encode_and_decode(read(spark, folder, "documents").select("doc_id", "text"), known)
    return rows.select("doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
                       F.sha2("token_ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-equal ones it belongs to."""
    prints = materialize(simhash.add_fingerprints(read(spark, folder, "documents").select("doc_id", "text")), "prints")
    return simhash.near_duplicates(prints).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang") \
        .withColumn("held_out", id_remainder(F.col("doc_id"), 4) == 2)
    model = language.learn_languages(docs.where("not held_out"))
    return language.identify_language(docs.select("doc_id", "held_out", "text"), model)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document by an n-gram model of six sevenths of the corpus."""
    docs = read(spark, folder, "documents").select("doc_id", "text") \
        .withColumn("held_out", id_remainder(F.col("doc_id"), 7) == 2)
    counts = materialize(ngram_model.count_ngrams(docs.where("not held_out")), "ngrams")
    return ngram_model.score_texts(docs, counts, ngram_model.fit_model(counts))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    pages = read(spark, folder, "pages").select("page_id", "url", "html")
    found = main_text.extract_main_text(pages, main_text.learn_tag_costs(pages))
    return found.select("page_id", "url", F.col("main_text").alias("text"),
                        F.length("main_text").cast("bigint").alias("n_chars"))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document, whether it fails the rules, and whether it is kept."""
    docs = read(spark, folder, "documents").select("doc_id", "source", "text")
    measured = materialize(quality_rules.measure(docs).drop("text"), "measured")
    judged = quality_rules.judge(measured, quality_rules.host_verdicts(measured, F.col("source")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "host_failure_rate")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, index them, and read every capture back through the index."""
    pages = read(spark, folder, "pages").select("page_id", "url", "html")
    archive, index = scratch_path(spark, "warc"), scratch_path(spark, "capture-index")
    web_archive.write_archives(pages, archive)
    web_archive.index_archives(spark, archive, index, pages.count())
    return web_archive.read_captures(spark, archive, index, pages.select("url")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds passwords, access keys and other secrets."""
    found = secrets.scan_secrets(read(spark, folder, "documents").select("doc_id", "text"))
    base = "filter(secrets, s -> s.kind in ('assign', 'access', 'hex'))"
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select(
        "doc_id", *[F.expr(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}")
                    for kind in ("assign", "access", "hex")],
        F.sha2(F.expr(joined.format(base)).cast("binary"), 256).alias("base_sha256"),
        F.expr(joined.format("secrets")).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The learned quality of every document, from four fifths of the labelled ones."""
    docs, labels = read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "labels")
    fold = id_remainder(F.col("doc_id"), 5) == 0
    model = quality_model.learn_quality(docs, labels.where(~fold))
    scored = quality_model.score_quality(docs.withColumn("held_out", fold), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a copy of a benchmark item, word for word or edited, one row per pair."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_copies(docs, read(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("benchmark_copies"))


def clustered_vectors(spark: SparkSession, folder: str, clusters: int = 40, rounds: int = 5) -> DataFrame:
    """The cluster of every embedding, its squared distance to the centre, and how tight the clusters are."""
    vectors = read(spark, folder, "embeddings").select("vec_id", "embedding")
    encoded = centroids.encode_vectors(vectors)
    centres = centroids.fit_centroids(encoded, centroids.first_centroids(vectors, clusters, f"{SEED}:"), rounds)
    rows = materialize(centroids.assign_clusters(encoded, centres), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in
               rows.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}  # one row a cluster
    facts = [(i, inertia.get(i, 0), sum(inertia.values()), ",".join(map(str, c))) for i, c in enumerate(centres.tolist())]
    clusters_found = spark.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, centre string")
    return rows.join(F.broadcast(clusters_found), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centre", 256).alias("centroid_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest decorrelated components of every embedding, one row per vector and component."""
    vectors = read(spark, folder, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors)
    rows = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*[F.lit(float(share)) for share in model.explained]) if model else F.array(F.lit(0.0))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count if model else 0).cast("bigint").alias("n"),
                       "deviation", "whitened", F.get(explained, "place").alias("explained"),
                       F.lit(model.identity_error if model else 0.0).alias("identity_error"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from three quarters of the labelled ones."""
    docs, labels = read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "labels")
    fold = id_remainder(F.col("doc_id"), 4) == 2
    model = toxicity.learn_toxicity(docs, labels.where(~fold))
    scored = toxicity.score_toxicity(docs.withColumn("held_out", fold), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
