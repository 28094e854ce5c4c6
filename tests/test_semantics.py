"""Behaviours of the intake service that are easy to get wrong, one small case each.

Rows are built here; each test names the behaviour it pins down.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from scanyard.operators import flags, review
from scanyard.pages import pixels
from scanyard.schemas import DOC_STORE, FLAG_EVENTS

NTZ = dt.datetime(2026, 6, 1, 23, 30, 0)


def _store(spark, rows):
    full = []
    for r in rows:
        base = {"id": None, "file_name": "C:\\x\\f.pdf", "basename": None, "document_type": None,
                "extracted_text": None, "flagged_for_reprocessing": None,
                "orientation_corrected": None, "processed_at": None, "doc_key": None,
                "status": None, "error": None}
        base.update(r)
        full.append(tuple(base[f.name] for f in DOC_STORE.fields))
    return spark.createDataFrame(full, DOC_STORE)


def test_failed_document_is_shown_as_processed_and_unclassified(spark):
    store = _store(spark, [{"id": 1, "basename": "", "file_name": "C:\\in\\bad.pdf",
                            "document_type": "", "extracted_text": "", "status": "failed"}])
    row = review.status_view(store).collect()[0]
    assert (row.document_name, row.document_status, row.document_category) == \
        ("bad.pdf", "Processed", "Unclassified")
    assert (row.date_received, row.date_processed) == ("N/A", "N/A")


def test_reads_take_the_lowest_id_and_updates_hit_every_row(spark):
    store = _store(spark, [{"id": 7, "basename": "scan.pdf", "extracted_text": "later"},
                           {"id": 3, "basename": "scan.pdf", "extracted_text": "first"},
                           {"id": 9, "basename": "scan.pdf", "extracted_text": None}])
    asked = spark.createDataFrame([(1, "scan.pdf", None, 9, dt.datetime(2026, 6, 2)),
                                   (2, "none.pdf", True, 9, dt.datetime(2026, 6, 2))],
                                  FLAG_EVENTS)
    looked = {r.basename: r for r in flags.lookup_text(store, asked).collect()}
    assert looked["scan.pdf"].text == "first"
    assert (looked["none.pdf"].text, looked["none.pdf"].flagged) == ("[No extracted text found.]", False)
    on = spark.createDataFrame([(1, "scan.pdf", True, 9, dt.datetime(2026, 6, 2))], FLAG_EVENTS)
    assert {r.id: r.flagged for r in flags.set_flags(store, on).collect()} == {3: True, 7: True, 9: True}


def test_a_request_never_flags_a_document_stored_after_it(spark):
    store = _store(spark, [{"id": 1, "basename": "scan.pdf"}, {"id": 2, "basename": "scan.pdf"}])
    early = spark.createDataFrame([(1, "scan.pdf", True, 1, dt.datetime(2026, 6, 2))], FLAG_EVENTS)
    assert {r.id: r.flagged for r in flags.set_flags(store, early).collect()} == {1: True, 2: False}


def test_toggle_negates_the_first_rows_flag_per_click(spark):
    store = _store(spark, [{"id": 1, "basename": "a.pdf", "flagged_for_reprocessing": True},
                           {"id": 2, "basename": "a.pdf", "flagged_for_reprocessing": False}])
    clicks = [(i, "a.pdf", None, 2, dt.datetime(2026, 6, 2)) for i in range(1, 4)]
    got = flags.toggle_flags(store, spark.createDataFrame(clicks, FLAG_EVENTS)).collect()
    assert {r.id: r.flagged for r in got} == {1: False, 2: False}


@pytest.mark.parametrize("term,kept", [("processed", 2), ("N/A", 2), ("Scan 2", 1), ("", 2),
                                       ("secret words", 0), ("pdfN", 0)])
def test_search_matches_one_displayed_field_never_the_text(spark, term, kept):
    store = _store(spark, [{"id": 1, "basename": "Scan 2.pdf", "extracted_text": "secret words"},
                           {"id": 2, "basename": "other.pdf", "processed_at": NTZ}])
    assert review.search_status(review.status_view(store), term).count() == kept


def test_sort_is_by_the_named_column_with_stable_ties(spark):
    store = _store(spark, [{"id": 1, "basename": "b.pdf", "document_type": "Report"},
                           {"id": 2, "basename": "a.pdf", "document_type": "Report",
                            "processed_at": NTZ},
                           {"id": 3, "basename": "c.pdf", "document_type": "Invoice"}])
    got = review.sort_status(review.status_view(store), "document_category", "desc").collect()
    assert [r.id for r in got] == [2, 1, 3]
    assert [r.position for r in got] == [1, 2, 3]


def test_highlight_matches_the_raw_term_against_escaped_text(spark):
    store = _store(spark, [{"id": 1, "extracted_text": "Fish & <b>chips</b>"}])
    amp = review.highlight_matches(store, "amp").collect()[0]
    assert '<span class="highlight">amp</span>' in amp[1]
    lt = review.highlight_matches(store, "<b>").collect()[0]
    assert "highlight" not in lt[1]
    counted = review.count_matches(store, "  CHIPS ").collect()[0]
    assert (counted.matches, counted.label) == (1, "1 match")


def test_processing_day_uses_an_explicit_zone(spark):
    store = _store(spark, [{"id": 1, "processed_at": NTZ}, {"id": 2, "processed_at": None}])
    assert review.processed_on_day(store, "2026-06-01", "UTC").collect()[0].processed == 1
    assert review.processed_on_day(store, "2026-06-02", "Europe/Berlin").collect()[0].processed == 1


def test_opening_fills_small_gaps_in_black_ink():
    ink = np.full((5, 9), 255, dtype=np.uint8)
    ink[1:4, :] = 0
    ink[1:4, 4] = 255  # a one-pixel gap across a three-pixel black rule
    cross = pixels.structuring_element("cross", 3, 3)
    assert pixels.morphology(ink, "open", cross)[2, 4] == 0
    speck = np.full((5, 5), 255, dtype=np.uint8)
    speck[2, 2] = 0  # a lone black speck
    assert pixels.morphology(speck, "close", cross)[2, 2] == 255


def test_deep_pages_equal_shallow_paging(spark, monkeypatch):
    rows = [{"id": i, "basename": f"n{i % 7}.pdf", "processed_at": NTZ if i % 3 else None}
            for i in range(1, 60)]
    view = review.status_view(_store(spark, rows))
    shallow = [tuple(r) for r in review.paginate_status(view, "document_name", "asc", 10, 3).collect()]
    monkeypatch.setattr(review, "TOP_K_ROWS", 5)
    deep = [tuple(r) for r in review.paginate_status(view, "document_name", "asc", 10, 3).collect()]
    assert sorted(shallow) == sorted(deep) and len(deep) == 10
    assert [r[0] for r in sorted(deep)] == list(range(21, 31))
