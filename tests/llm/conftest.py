"""The session and a folder of small made-up tables, including odd rows."""

from __future__ import annotations

import os
import random
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

from scanyard.session import build_session

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, _row int"


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "scanyard-text-tests", shuffle_partitions=4)
    yield session


def sentence(rng: random.Random, syllables: str, words: int) -> str:
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words))


def made_up_documents() -> list[tuple]:
    """Invented prose in two invented languages, copies, edits, junk and odd rows."""
    rng = random.Random(3)
    texts = []
    for i in range(120):
        lang, syllables = (("aa", "the an re ing ou st"), ("bb", "der ung ich zu k\u00e4 sch"))[i % 2]
        texts.append((sentence(rng, syllables, rng.randint(15, 90)), lang))
    long = texts[4][0]
    words = long.split()
    texts += [(long, "aa"), (long, "aa"), (" ".join([*words[:-1], "changed"]), "aa"), (long + " " + long, "aa"),
              (None, "aa"), ("", None), (" \n\t ", "bb"), ("...", "bb"), ("\u4e2d\u6587", None),
              ("\U0001f600 <|endoftext|> a\x00b", "aa"), (sentence(rng, "the an re", 40_000), "aa"),
              ("same line here\n" * 40, "aa")]
    return [(i, t, lang, f"host{i % 5}" if i % 7 else None, len(t or ""), "own column", 1)
            for i, (t, lang) in enumerate(texts)] + [(None, "no id at all", "aa", "host1", 12, None, None),
                                                     (3, texts[3][0], "bb", "host3", 0, None, None)]


def made_up_vectors() -> list[tuple]:
    """Vectors around three centres, repeated ones, ties, and some that can't be used."""
    rng = random.Random(4)
    rows = [[rng.gauss((i % 3) / 4, 0.1) for _ in range(64)] for i in range(150)]
    rows += [rows[0], rows[0], [0.0] * 64, [0.0] * 64]
    odd = [None, [], [1.0] * 63, [None] + [0.0] * 63, [float("nan")] + [0.0] * 63, [float("-inf")] + [0.0] * 63]
    return [(i, v, "own column", None) for i, v in enumerate(rows + odd)] + [(None, rows[1], None, 1), (5, rows[2], None, 1)]


@pytest.fixture(scope="session")
def folder(spark, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("text-tables")
    docs = made_up_documents()
    spark.createDataFrame(docs, DOCUMENTS).repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(7, docs[10][1]), (8, docs[11][1]), (9, None), (10, "the"), (8, docs[11][1])],
                          "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(i, 0 if (t or "").startswith("same") else 1, 0) for i, t, *_ in docs],
                          "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    pages = [(i, f"https://www.site{i % 3}.example/{i % 4}", f"<html><body><nav><a>menu</a></nav><article><p>{t}</p></article></body></html>")
             for i, t, *_ in docs[:30]]
    pages += [(100, pages[2][1], pages[2][2]), (101, None, pages[2][2]), (102, "http://[bad", None), (103, "", ""),
              (None, "x", "only this row lacks an id"), (104, "https://a.example/\r\nX: y", "a\r\n\r\nb")]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{root}/pages.parquet")
    spark.createDataFrame(made_up_vectors(), "vec_id bigint, embedding array<float>, distance string, _id int") \
        .repartition(3).write.parquet(f"{root}/embeddings.parquet")
    return str(root)


@pytest.fixture(scope="session")
def empty_folder(spark, folder, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("empty-tables")
    for table in os.listdir(folder):
        spark.read.parquet(f"{folder}/{table}").where("false").write.parquet(f"{root}/{table}")
    return str(root)
