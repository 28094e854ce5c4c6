"""Readiness decisions agree with a plain walk over each path's polls.

The job only walks a bounded window of each path's polls; the walk here takes them all.
Polls are generated with repeats, unreadable polls, missing sizes, equal times and long
gaps, for a handful of paths.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from oracle import norm_rows
from scanyard.operators import polls
from scanyard.schemas import SIZE_POLLS

T0 = dt.datetime(2026, 5, 4, 8, 0, 0, tzinfo=dt.timezone.utc)

POLL = st.tuples(st.sampled_from(["/in/a.pdf", "/in/b.tif", "/in/c.pdf"]),
                 st.sampled_from([0, 1, 2, 30, 59, 60, 61, 62, 90, 3600]),
                 st.sampled_from([None, 0, 5, 7]), st.booleans())


def walk(rows):
    """One decision per path, taking every poll in order."""
    out = []
    for path in sorted({r[0] for r in rows}):
        mine = sorted({r for r in rows if r[0] == path},
                      key=lambda r: (r[1], r[2] is not None, r[2] or 0, r[3]))
        start, prev, decision = mine[0][1], None, None
        for n, (_, t, size, readable) in enumerate(mine, start=1):
            ok = readable and size is not None
            if ok and prev is not None and size == prev:
                decision = ("ready", t, n, size)
                break
            if (t - start).total_seconds() > 60:
                decision = ("timed_out", t, n, None)
                break
            if ok:
                prev = size
        if decision is None:
            decision = ("pending", None, len(mine), None)
        out.append((path, *decision))
    return out


@settings(max_examples=30, deadline=None)
@given(st.lists(POLL, min_size=1, max_size=25))
def test_readiness_matches_a_full_walk(spark, generated):
    rows = [(p, T0 + dt.timedelta(seconds=s), size, readable) for p, s, size, readable in generated]
    got = [tuple(r) for r in polls.stable_files(spark.createDataFrame(rows, SIZE_POLLS)).collect()]
    assert norm_rows(got) == norm_rows(walk(rows))
