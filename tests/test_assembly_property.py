"""Assembled documents agree with joining each document's pages by brute force.

Pages are generated with repeated rows (retries), gaps in page numbers, failed pages, null
and empty texts and turned pages; assembly runs in runs of two pages so every document
crosses run boundaries.
"""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from oracle import norm_rows
from scanyard.operators import assemble
from scanyard.schemas import PAGE_TEXT

PAGE = st.tuples(st.sampled_from(["d1", "d2", "d3"]), st.integers(0, 9),
                 st.sampled_from([None, "Rotate: 0", "Rotate: 90", "Rotate: ?"]),
                 st.sampled_from([None, "", "in", "voice ", "Réport\n"]),
                 st.sampled_from([None, None, None, "ocr failed"]))


def brute(rows):
    out = []
    for doc in sorted({r[0] for r in rows}):
        # Rows repeating a (document, page) are copies: keep one per page.
        pages = {}
        for r in rows:
            if r[0] == doc:
                pages.setdefault(r[1], r)
        ordered = [pages[i] for i in sorted(pages)]
        failed = sum(1 for p in ordered if p[4] is not None)
        turned = any(p[2] == "Rotate: 90" for p in ordered)
        ok = failed == 0
        out.append((doc, len(ordered), failed,
                    "".join(p[3] or "" for p in ordered) if ok else "",
                    ok and turned, "ok" if ok else "failed"))
    return out


@settings(max_examples=25, deadline=None)
@given(st.lists(PAGE, min_size=1, max_size=20))
def test_assembly_matches_brute_force(spark, generated):
    # Keep the promise that rows equal in (document, page) are copies.
    first = {}
    for r in generated:
        first.setdefault((r[0], r[1]), r)
    rows = [first[(r[0], r[1])] for r in generated]
    got = assemble.assemble_documents(spark.createDataFrame(rows, PAGE_TEXT), run_pages=2)
    assert norm_rows([tuple(r) for r in got.collect()]) == norm_rows(brute(rows))
