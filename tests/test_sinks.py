"""Writers: what is written to a fresh folder reads back as the job's result."""

from __future__ import annotations

import os

from tables import data_dir
from oracle import norm_rows
from scanyard.operators import review
from scanyard.operators.assemble import process_inbox
from scanyard.pages import cleanup
from scanyard.pages.profiles import FALLBACK
from scanyard.schemas import DOC_STORE
from scanyard.sources import inbox, store
from scanyard.sources.tables import read_table


def _folder():
    return str(data_dir() / "sf0.01")


def test_append_twice_adds_each_document_once(spark, tmp_path):
    folder = _folder()
    files = read_table(spark, folder, "inbox_files")
    results = process_inbox(files, read_table(spark, folder, "page_text"), keep_arrival=True)
    path = str(tmp_path / "store")
    # The store is created on first write, starting from a copy of the stored table.
    read_table(spark, folder, "doc_store").write.parquet(path)
    before = spark.read.schema(DOC_STORE).parquet(path).count()
    added = store.append_to_store(spark, results, path)
    assert added == results.count() > 0
    again = store.append_to_store(spark, results, path)
    stored = store.read_store(spark, path)
    assert again == 0 and stored.count() == before + added
    ids = sorted(r.id for r in stored.collect())
    assert ids == sorted(set(ids))
    old_max = read_table(spark, folder, "doc_store").agg({"id": "max"}).first()[0]
    fresh = stored.where(stored.id > old_max).collect()
    assert len(fresh) == added
    assert sorted(r.id for r in fresh) == list(range(old_max + 1, old_max + added + 1))
    assert {r.flagged_for_reprocessing for r in fresh} == {False}


def test_append_creates_a_missing_store(spark, tmp_path):
    folder = _folder()
    results = process_inbox(read_table(spark, folder, "inbox_files"),
                            read_table(spark, folder, "page_text"), keep_arrival=True)
    path = str(tmp_path / "new-store")
    added = store.append_to_store(spark, results, path)
    assert sorted(r.id for r in store.read_store(spark, path).collect()) == list(range(1, added + 1))


def test_archive_round_trip_keeps_the_latest_bytes(spark, tmp_path):
    folder = _folder()
    archived = inbox.archive_contents(read_table(spark, folder, "inbox_files"))
    path = str(tmp_path / "archive")
    inbox.write_archive(archived, path)
    back = spark.read.parquet(path)
    assert norm_rows([tuple(r) for r in back.collect()]) == norm_rows([tuple(r) for r in archived.collect()])
    assert back.groupBy("basename").count().where("count > 1").count() == 0


def test_json_lines_round_trip_keeps_nulls(spark, tmp_path):
    folder = _folder()
    docs = read_table(spark, folder, "doc_store")
    path = str(tmp_path / "json")
    review.write_json_lines(docs, path)
    text = spark.read.text(path).collect()
    assert len(text) == docs.count()
    assert all('"basename":' in r.value for r in text)


def test_snapshots_written_by_stage_folder(spark, tmp_path):
    pages = read_table(spark, str(data_dir() / "sf0.001"), "page_images")
    cleaned = cleanup.preprocess_pages(pages, None, FALLBACK, snapshots=True)
    shots = cleanup.snapshot_rows(cleaned)
    path = str(tmp_path / "shots")
    cleanup.write_snapshots(shots, path)
    folders = sorted(n for n in os.listdir(path) if n.startswith("folder="))
    assert folders == ["folder=after_orientation", "folder=basic", "folder=before_orientation",
                       "folder=original"]
    assert spark.read.parquet(path).count() == shots.count()


def test_quarantine_is_written_apart_from_the_archive(spark, tmp_path):
    folder = _folder()
    files = read_table(spark, folder, "inbox_files")
    pages = read_table(spark, folder, "page_text")
    held = inbox.quarantine_contents(files, pages)
    path = str(tmp_path / "quarantine")
    inbox.write_quarantine(held, path)
    back = spark.read.parquet(path)
    assert back.count() == inbox.quarantine_files(files, pages).count() > 0
    reasons = {n.split("=", 1)[1] for n in os.listdir(path) if n.startswith("reason=")}
    assert reasons <= {"not_in_inbox", "unsupported", "empty", "failed"}
    assert back.where("content is null").count() == 0


def test_store_accepts_files_of_the_older_schema(spark, tmp_path):
    import datetime as dt
    path = str(tmp_path / "store")
    # A file written before basename, orientation_corrected and the status columns existed.
    old = spark.createDataFrame(
        [(1, "C:\\PDF-Processing\\PDF_final\\old.pdf", "Invoice", "an invoice", None,
          dt.datetime(2025, 1, 2, 3, 4, 5))],
        "id bigint, file_name string, document_type string, extracted_text string, "
        "flagged_for_reprocessing boolean, processed_at timestamp_ntz")
    old.write.parquet(path)
    stored = store.read_store(spark, path).collect()
    assert len(stored) == 1 and stored[0].basename is None
    assert (stored[0].orientation_corrected, stored[0].flagged_for_reprocessing) == (False, False)
    assert review.review_list(store.read_store(spark, path)).collect()[0].filename == "old.pdf"
    folder = _folder()
    results = process_inbox(read_table(spark, folder, "inbox_files"),
                            read_table(spark, folder, "page_text"), keep_arrival=True)
    added = store.append_to_store(spark, results, path)
    ids = sorted(r.id for r in store.read_store(spark, path).collect())
    assert ids == list(range(1, added + 2))


def test_intake_run_stores_archives_and_quarantines(spark, tmp_path):
    from scanyard.operators.process import run_intake
    folder = _folder()
    files = read_table(spark, folder, "inbox_files")
    pages = read_table(spark, folder, "page_text")
    paths = {k: str(tmp_path / k) for k in ("store", "archive", "quarantine")}
    added = run_intake(files, pages, paths["store"], paths["archive"], paths["quarantine"])
    assert added == process_inbox(files, pages).count()
    assert run_intake(files, pages, paths["store"], paths["archive"], paths["quarantine"]) == 0
    assert store.read_store(spark, paths["store"]).count() == added
    assert spark.read.parquet(paths["archive"]).count() == inbox.archive_files(files).count()
    assert spark.read.parquet(paths["quarantine"]).count() == inbox.quarantine_files(files, pages).count()
