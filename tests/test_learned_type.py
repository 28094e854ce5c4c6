"""The learned type model labels held-out stored documents as well as the stored rule did."""

from __future__ import annotations

import pytest
from scanyard.operators import learned_type
from scanyard.schemas import DOC_STORE


def test_model_never_sees_held_out_rows(spark):
    # Made-up store: held-out rows (ids divisible by 5) carry a word no training row has,
    # and wrong stored types; the model must still follow the training rows.
    rows = []
    for i in range(1, 61):
        kind = ["Invoice", "Receipt", "Unknown"][i % 3]
        word = {"Invoice": "invoice", "Receipt": "receipt", "Unknown": "memo"}[kind]
        text = f"alpha beta {word} gamma {i}"
        stored = kind
        if i % 5 == 0:
            text += " leak"
            stored = "Report"
        rows.append((i, "f", "b", stored, text, None, None, None, None, "ok", None))
    rows.append((61, "f", "b", "Invoice", None, None, None, None, None, "ok", None))
    rows.append((62, "f", "b", None, "invoice", None, None, None, None, "ok", None))
    store = spark.createDataFrame(rows, DOC_STORE)
    got = {r.id: r.predicted_type for r in learned_type.learned_document_type(store).collect()}
    assert set(got) == {i for i in range(5, 61, 5)}
    assert "Report" not in set(got.values())
    assert all(got[i] == ["Invoice", "Receipt", "Unknown"][i % 3] for i in got)
