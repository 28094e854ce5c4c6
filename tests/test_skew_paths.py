"""The code paths that keep hot keys apart give the same results as the plain ones.

Long documents are assembled in runs of pages and flag requests are resolved in buckets
of ids; with tiny runs and buckets every document and name crosses those boundaries."""

from __future__ import annotations

import pytest

from tables import data_dir
from oracle import norm_rows
from scanyard.operators import assemble, flags
from scanyard.schemas import PAGE_TEXT
from scanyard.sources.tables import read_table


def _rows(df):
    return norm_rows([tuple(r) for r in df.collect()])


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_assembly_in_small_runs_equals_default(spark, name):
    pages = read_table(spark, str(data_dir() / name), "page_text")
    assert _rows(assemble.assemble_documents(pages, run_pages=2)) == \
        _rows(assemble.assemble_documents(pages))
    assert _rows(assemble.documents_by_type_rotation(pages, run_pages=3)) == \
        _rows(assemble.documents_by_type_rotation(pages))


def test_assembly_keeps_pages_without_key_or_number_and_late_starts(spark):
    rows = [("a", None, None, "x", None), ("a", 0, None, "y", None), ("a", 5, "Rotate: 90", "z", None),
            ("a", 5, "Rotate: 90", "z", None), ("b", 7, None, "only late", None),
            ("b", 8, None, None, None), ("c", 0, "Rotate: 90", "t", None), ("c", 9, None, None, "ocr failed"),
            (None, 0, None, "no ", None), (None, 3, None, "key", None)]
    got = assemble.assemble_documents(spark.createDataFrame(rows, PAGE_TEXT), run_pages=2)
    assert {tuple(r) for r in got.collect()} == {
        ("a", 3, 0, "xyz", True, "ok"), ("b", 2, 0, "only late", False, "ok"),
        ("c", 2, 1, "", False, "failed"), (None, 2, 0, "no key", False, "ok")}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_flags_in_small_buckets_equal_default(spark, name):
    folder = str(data_dir() / name)
    store = read_table(spark, folder, "doc_store")
    events = read_table(spark, folder, "flag_events")
    assert _rows(flags.set_flags(store, events, bucket_size=2)) == \
        _rows(flags.set_flags(store, events))
    assert _rows(flags.set_flags(store, events, bucket_size=1)) == \
        _rows(flags.set_flags(store, events))
