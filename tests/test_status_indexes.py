"""The stored status order and name index, built at once or bit by bit, equal a fresh sort or search."""

from __future__ import annotations

import pytest

from scanyard.operators import history, name_search, review, status_order
from scanyard.schemas import TABLES

# Made up for the test: names that differ in case, special characters, signs of other scripts and repeats.
NAMES = ["a.pdf", "A.pdf", "a.pdf ", "100%_b.pdf", "100_b.pdf", "İnvoice.tif", "ä.pdf", "z", "", "扫描件.pdf",
         "FAX_0001_20250101_0000028.tiff", "FAX_0001_20250101_0000029.tiff", "scan.pdf", "scan.pdf", "scan.pdf"]


@pytest.fixture(scope="module")
def status(spark):
    rows = [{"id": i, "file_name": f"C:\\x\\{name}", "basename": name, "document_type": (None, "Invoice", "")[i % 3],
             "flagged_for_reprocessing": i % 4 == 0} for i, name in enumerate(NAMES * 4, 1)]
    made = spark.createDataFrame(rows, "id long, file_name string, basename string, document_type string, "
                                       "flagged_for_reprocessing boolean, orientation_corrected boolean")
    times = "if(id % 5 = 0, null, timestamp_ntz'2025-01-01 00:00:00' + make_interval(0, 0, 0, id % 7)) AS processed_at"
    return review.status_view(made.selectExpr("*", times))


def test_status_order_taken_in_by_parts_equals_a_sort(spark, status, tmp_path, monkeypatch):
    monkeypatch.setattr(status_order, "BLOCK_ROWS", 6)
    monkeypatch.setattr(status_order, "_RUN", 10)
    where = str(tmp_path / "order")
    for part in ("id % 2 = 0", "id % 4 = 1", "id < 0", "id % 4 = 3"):
        status_order.add_to_status_order(status.where(part), where)
    lists = {}
    for row in status_order.read_status_order(spark, where).collect():
        lists.setdefault((row.sort_column, row.direction), []).append((row.position, row.id))
    assert len(lists) == 14
    for (column, direction), found in lists.items():
        ordered = [r.id for r in status.orderBy(*review.status_order(column, direction)).collect()]
        assert sorted(found) == list(enumerate(ordered, 1)), (column, direction)
    page = status_order.read_status_page(spark, where, "document_name", "desc", size=25, page=3)
    assert sorted(map(tuple, page.collect())) == sorted(lists["document_name", "desc"])[50:]
    with pytest.raises(ValueError):
        status_order.read_status_page(spark, where, "document_name", "desc", size=25, page=4)


def test_adding_documents_rewrites_only_their_blocks(spark, status, tmp_path, monkeypatch):
    monkeypatch.setattr(status_order, "BLOCK_ROWS", 6)
    where = str(tmp_path / "order")
    status_order.add_to_status_order(status.where("id <> 7"), where)
    before = spark.read.parquet(f"{where}/entries").count()
    status_order.add_to_status_order(status.where("id = 7"), where)
    assert spark.read.parquet(f"{where}/entries").count() - before <= 14 * 7


@pytest.mark.parametrize("few", [0, 100])
def test_name_index_finds_what_the_search_finds(spark, status, tmp_path, monkeypatch, few):
    monkeypatch.setattr("scanyard.functions.lookup.FEW", few)
    where = str(tmp_path / "index")
    for part in ("id % 2 = 0", "id < 0", "id % 2 = 1"):
        name_search.add_to_name_index(status.where(part), where)
    terms = ["", "a", "A.PDF", "a.pdf ", "%", "_b", ".", "i̇nv", "描件", "FAX_0001_20250101_00000", "0000029.tiff",
             "yes", "2025-01-01 00:00:03", "n/a", "no such name", "pdfprocessed"]
    asked = spark.createDataFrame([(t,) for t in terms * 2 + [None]], "term string")
    found = name_search.find_names(name_search.read_name_index(spark, where), asked).collect()
    want = [(t, r.id, r.document_name) for t in terms for r in review.search_status(status, t).collect()]
    assert sorted(map(tuple, found)) == sorted(want)


def test_history_of_a_name_puts_null_times_last_and_ties_in_order(spark):
    tables = {name: spark.createDataFrame([], TABLES[name]) for name in ("inbox_files", "size_polls", "archive_moves")}
    store = spark.sql("SELECT 1L AS id, 'C:\\\\x\\\\a.pdf' AS file_name, '' AS basename, timestamp_ntz'2025-01-01 10:00:00' AS processed_at "
                      "UNION ALL SELECT 2L, 'a.pdf', null, null UNION ALL SELECT 3L, 'x', 'b.pdf', null")
    requests = spark.sql("SELECT 1L AS seq, 'a.pdf' AS basename, null AS flag, timestamp'2025-01-01 10:00:00Z' AS requested_at "
                         "UNION ALL SELECT 2L, 'a.pdf', true, timestamp'2025-01-01 10:00:00Z'")
    got = history.document_history(tables["inbox_files"], tables["size_polls"], store, tables["archive_moves"], requests)
    assert sorted((r.name, r.event_no, r.event) for r in got.collect()) == [
        ("a.pdf", 1, "stored"), ("a.pdf", 2, "flagged"), ("a.pdf", 3, "unflagged"), ("a.pdf", 4, "stored"),
        ("b.pdf", 1, "stored")]
