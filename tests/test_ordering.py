"""Positions are exact on inputs large enough for sorted partitions to be merged."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scanyard.functions.ordering import with_position
from scanyard.operators import review
from scanyard.schemas import DOC_STORE
from scanyard.sources.inbox import assign_ids

ROWS = 120_000


@pytest.mark.parametrize("files", [1, 23])
def test_every_row_is_numbered_once_in_order(spark, tmp_path, files):
    # Rows of uneven width, so that merged partitions differ between narrow and wide reads.
    path = str(tmp_path / "rows")
    (spark.range(ROWS).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), (F.col("id") % 97).cast("int"))
                              .alias("body")).repartition(files).write.parquet(path))
    rows = with_position(spark.read.parquet(path), [F.col("key")]).orderBy("position").select("position", "key")
    found = rows.toPandas()
    assert found["position"].tolist() == list(range(1, ROWS + 1))
    assert found["key"].is_monotonic_increasing and found["key"].is_unique


def test_numbering_jobs_keep_every_row(spark, tmp_path):
    name = F.concat(F.lit("/srv/fax/inbox/"), F.sha2(F.col("id").cast("string"), 256), F.lit(".pdf"))
    files = spark.range(ROWS).select(name.alias("path"), F.timestamp_seconds(F.col("id") % 5000).alias("modification_time"),
                                     F.col("id").alias("length"))
    ids = assign_ids(files, 10).agg(F.count("*"), F.count_distinct("id"), F.count_distinct("doc_key"),
                                    F.min("id"), F.max("id")).first()
    assert tuple(ids) == (ROWS, ROWS, ROWS, 11, ROWS + 10)

    made = {"id": F.col("id"), "basename": F.sha2(F.col("id").cast("string"), 224), "document_type": F.lit("Report"),
            "extracted_text": F.repeat(F.lit("word "), (F.col("id") % 31).cast("int"))}
    table = str(tmp_path / "store")
    spark.range(ROWS).select(*[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in DOC_STORE]) \
        .repartition(13).write.parquet(table)
    store = spark.read.parquet(table)
    recent = review.recent_documents(store).agg(F.count("*"), F.count_distinct("position"), F.max("position")).first()
    assert tuple(recent) == (ROWS, ROWS, ROWS)
    status = review.status_view(store)
    listed = review.sort_status(status, "document_name", "asc")
    assert tuple(listed.agg(F.count("*"), F.count_distinct("position"), F.max("position")).first()) == (ROWS,) * 3
    page = review.paginate_status(status, "document_name", "asc", 100, 1000)
    assert sorted(r.position for r in page.collect()) == list(range(99_901, 100_001))
