"""Every job over small tables with odd rows, against plain Python versions of what it returns."""

from __future__ import annotations

import os
import re
from base64 import b32encode
from collections import Counter
from hashlib import sha1, sha256
from itertools import combinations
from math import log10
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from scanyard.llm import jobs, ngram_model, quality_model, simhash

ALL = [jobs.bpe_round_trip, jobs.near_duplicate_documents, jobs.document_languages, jobs.language_model_scores,
       jobs.page_main_text, jobs.quality_rule_verdicts, jobs.archived_pages, jobs.document_secrets,
       jobs.document_quality, jobs.benchmark_copies, jobs.clustered_vectors, jobs.whitened_vectors,
       jobs.document_toxicity, corpus_pipeline.run]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, folder):
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]


def ordered(rows):
    return sorted(map(tuple, rows), key=repr)


def fold(doc_id, parts):
    return crc32(b"" if doc_id is None else str(doc_id).encode()) % parts


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


@pytest.mark.parametrize("job", ALL, ids=lambda job: job.__name__)
def test_empty_tables_give_no_rows(spark, empty_folder, job):
    assert job(spark, empty_folder).count() == 0


def test_token_ids_equal_the_tokenizers_library(spark, folder):
    known = Tokenizer.from_file(jobs.tokenizer_file())
    want = []
    for doc_id, text in documents(spark, folder):
        ids = known.encode(text, add_special_tokens=False).ids
        back = known.decode(ids, skip_special_tokens=False)
        want.append((doc_id, len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256(back.encode()).hexdigest()))
    assert ordered(jobs.bpe_round_trip(spark, folder).collect()) == ordered(want)


def test_near_duplicates_equal_comparing_all_pairs(spark, folder):
    docs = documents(spark, folder)
    prints = [simhash.fingerprint(text) for _, text in docs]
    group = list(range(len(docs)))
    for a, b in combinations(range(len(docs)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            group = [group[a] if g == group[b] else g for g in group]
    lowest = {g: min((d for (d, _), h in zip(docs, group) if h == g and d is not None), default=None) for g in group}
    want = [(d, f"{p:016x}", lowest[g]) for (d, _), p, g in zip(docs, prints, group)]
    assert ordered(jobs.near_duplicate_documents(spark, folder).collect()) == ordered(want)


def test_languages_of_rows_not_learned_from(spark, folder):
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = jobs.document_languages(spark, folder).collect()
    assert len(rows) == len(documents(spark, folder)) and all(0 <= r.score <= 1 for r in rows)
    new = [r for r in rows if r.held_out and r.doc_id is not None and r.doc_id < 120]
    assert len(new) > 15 and all(r.lang_pred == langs[r.doc_id] for r in new)
    texts = dict(documents(spark, folder))
    assert {r.lang_pred for r in rows if r.doc_id and not re.search(r"[^\W\d_]", texts[r.doc_id])} == {"und"}


def test_language_model_counts_and_baseline(spark, folder):
    docs = [(d, [*WORD.findall(lower(t)), None]) for d, t in documents(spark, folder)]
    counts = Counter(w for d, words in docs if fold(d, 7) != 2 for w in words)
    total = sum(counts.values())
    want = {(d, len(w)): (fold(d, 7) == 2, sum(x in counts for x in w), total,
                          sum(log10((counts[x] + 1) / (total + len(counts) + 1)) for x in w)) for d, w in docs}
    rows = jobs.language_model_scores(spark, folder).collect()
    assert len(rows) == len(docs)
    for r in rows:
        held_out, known, tokens, base = want[r.doc_id, r.n_tokens]
        assert (r.held_out, r.n_known, r.train_tokens) == (held_out, known, tokens)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_quality_measures_equal_plain_counting(spark, folder):
    want = []
    for doc_id, text in documents(spark, folder):
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        twice = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 10 or 100 * len(twice) > 20 * len(words)
        want.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                     len(lines) - len(set(lines)), len(twice), failed, not failed))
    rows = jobs.quality_rule_verdicts(spark, folder).drop("host_failure_rate").collect()
    assert ordered(rows) == ordered(want)


def test_archives_give_back_every_page(spark, folder):
    pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{folder}/pages.parquet").collect()]
    largest = {}
    for page, payload in pages:
        largest[payload] = max(largest.get(payload, -1), -1 if page is None else page)
    want = []
    for page, payload in pages:
        first = largest[payload] if largest[payload] >= 0 else None
        want.append((page, len(payload), b32encode(sha1(payload).digest()).decode(),
                     "response" if page == first else "revisit", None if page == first else first))
    assert ordered(jobs.archived_pages(spark, folder).collect()) == ordered(want)


def test_main_text_is_the_article(spark, folder):
    texts = dict(documents(spark, folder))
    for r in jobs.page_main_text(spark, folder).where("page_id < 30").collect():
        assert r.text == " ".join(texts[r.page_id].split()) and r.n_chars == len(r.text)


def test_benchmark_items_are_found_in_copies_alone(spark, folder):
    found = {(r.doc_id, r.item_id) for r in jobs.benchmark_copies(spark, folder).collect()}
    assert found == {(10, 7), (11, 8)}


def test_quality_scores_cover_all_rows(spark, folder):
    rows = jobs.document_quality(spark, folder).collect()
    assert len(rows) == len(documents(spark, folder))
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert all(r.held_out == (fold(r.doc_id, 5) == 0) for r in rows)


def test_pipeline_stages_keep_columns_and_clean_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == columns, name
        docs = corpus_pipeline.materialize(after, name)
    kept = {r.doc_id for r in docs.collect()}
    # Copies of document 4 go, those holding benchmark items go, ordinary prose stays.
    assert len(kept & {4, 120, 121}) == 1 and not kept & {10, 11} and len(kept) > 100
    assert {r.score for r in docs.collect() if r.doc_id and r.doc_id != 3} == {"own column"}
    tokens = corpus_pipeline.encode(spark, docs, folder).collect()
    assert all(r.exact for r in tokens) and len(tokens) == docs.count()
    assert "TOKENIZER_DIR" in os.environ


def test_quality_is_told_on_rows_not_learned_from(spark):
    """Made-up prose is good, made-up runs of symbols and repeated words are bad."""
    rng = np.random.default_rng(6)
    words = ["".join(rng.choice(list("aeiourstlnm"), rng.integers(2, 9))) for _ in range(300)]
    rows = [(i, " ".join(rng.choice(words, 60)).capitalize() + "." if i % 3 else "#$ " * 30 + "BUY NOW " * 10, int(i % 3 > 0))
            for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, good) for i, _, good in rows[:400]], "doc_id bigint, quality int")
    scores = {r.doc_id: r.score for r in quality_model.score_quality(docs, quality_model.learn_quality(docs, labels)).collect()}
    assert np.mean([(scores[i] >= 0.5) == good for i, _, good in rows[400:]]) > 0.95


def test_scores_replace_columns_of_the_same_names(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 20")
    counts = corpus_pipeline.materialize(ngram_model.count_ngrams(docs), "few-ngrams")
    rows = ngram_model.score_texts(docs, counts, ngram_model.fit_model(counts))
    assert rows.columns == ["doc_id", "lang", "source", "n_chars", "_row", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    assert all(r.score < 0 and r._row == 1 for r in rows.where("doc_id <> 3").collect())
