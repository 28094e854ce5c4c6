"""Reprocessing clears flags that can be set again; phrases are found through the word index."""

from __future__ import annotations

from pyspark.sql import functions as F

from tables import data_dir
from scanyard.operators import reprocess, text_index
from scanyard.operators.flags import set_flags
from scanyard.sources.tables import read_table


def test_flags_clear_after_reprocessing_and_can_be_set_again(spark, tmp_path):
    folder = str(data_dir() / "sf0.001")
    store, events, files, pages = (read_table(spark, folder, t)
                                   for t in ("doc_store", "flag_events", "inbox_files", "page_text"))
    # Some stored documents get the names of inbox files that can be read, and a flag.
    good = [r.basename for r in reprocess.process_inbox(files, pages).where("status = 'ok'")
            .select("basename").distinct().orderBy("basename").limit(5).collect()]
    names = F.array(*map(F.lit, good))
    hit = F.col("id") % 3 == 0
    store = store.withColumn("basename", F.when(hit, names[(F.col("id") % len(good)).cast("int")])
                             .otherwise(F.col("basename"))) \
        .withColumn("flagged_for_reprocessing", hit | F.col("flagged_for_reprocessing"))
    tried = reprocess.run_reprocessing(store, events, files, pages, f"{tmp_path}/revisions", f"{tmp_path}/requests")
    outcome = {r.id: r for r in tried.collect()}
    done = {i for i, r in outcome.items() if r.outcome == "ok"}
    assert done and all(r.flagged == (r.outcome != "ok") for r in outcome.values())

    every = events.unionByName(spark.read.parquet(f"{tmp_path}/requests"))
    assert every.count() == every.select("seq").distinct().count()
    still = {r.id for r in set_flags(store, every).where("flagged").collect()}
    assert still == set(outcome) - done

    after = {r.id: r for r in reprocess.with_revisions(store, spark.read.parquet(f"{tmp_path}/revisions")).collect()}
    for row in store.collect():
        want = outcome[row.id] if row.id in done else row
        assert all(after[row.id][c] == want[c] for c in reprocess.REVISED)

    one = min(done)
    last = every.agg(F.max("seq")).first()[0]
    again = every.limit(1).select(F.lit(last + 1).alias("seq"), F.lit(outcome[one].basename).alias("basename"),
                                  F.lit(True).alias("flag"), F.lit(one).alias("store_max_id"), "requested_at")
    assert one in {r.id for r in set_flags(store, every.unionByName(again)).where("flagged").collect()}


def test_phrases_are_found_where_they_stand(spark):
    texts = ["Total due: total DUE 40", "due total", None, "...", "The total\ndue", "totally due"]
    store = spark.createDataFrame(list(enumerate(texts)), "id bigint, extracted_text string")
    index = text_index.build_text_index(store)
    found = {r.id: r.starts for r in text_index.find_phrase(index, "TOTAL due").collect()}
    assert found == {0: [0, 2], 4: [1]}
    assert text_index.find_phrase(index, "due total due").first().starts == [1]
    assert text_index.find_phrase(index, "?!").count() == 0


def test_a_word_lookup_filters_the_stored_index(spark, tmp_path):
    store = spark.createDataFrame([(1, "a b"), (2, "b c")], "id bigint, extracted_text string")
    text_index.write_text_index(text_index.build_text_index(store), f"{tmp_path}/index")
    stored = spark.read.parquet(f"{tmp_path}/index").where("word = 'b'")
    assert "EqualTo(word,b)" in stored._jdf.queryExecution().toString()
    assert sorted((r.id, r.positions, r.documents) for r in stored.collect()) == [(1, [1], 2), (2, [0], 2)]
