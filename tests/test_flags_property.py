"""Current flags agree with applying every request to every row by brute force.

Store rows and requests are generated over a few names (including a name without rows and
rows without a name); requests carry null flags and any store_max_id.  The job resolves
them through buckets of ids; a tiny bucket size makes every name cross buckets.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from scanyard.operators import flags
from scanyard.schemas import DOC_STORE, FLAG_EVENTS

NAMES = st.sampled_from(["scan.pdf", "fax.tif", "Scan.pdf", None])
ROWS = st.lists(st.tuples(NAMES, st.sampled_from([None, True, False])), min_size=1, max_size=15)
ASKS = st.lists(st.tuples(st.sampled_from(["scan.pdf", "fax.tif", "other.pdf"]),
                          st.sampled_from([None, True, False]), st.integers(0, 16)), max_size=12)


def brute(rows, asks):
    out = {}
    for i, (name, stored) in enumerate(rows, start=1):
        applying = [(seq, flag) for seq, (n, flag, upto) in enumerate(asks, start=1)
                    if name is not None and n == name and i <= upto]
        out[i] = bool(max(applying)[1]) if applying else bool(stored)
    return out


@settings(max_examples=25, deadline=None)
@given(ROWS, ASKS)
def test_flags_match_brute_force(spark, rows, asks):
    store = spark.createDataFrame(
        [(i, "C:\\x", name, None, None, stored, None, None, None, None, None)
         for i, (name, stored) in enumerate(rows, start=1)], DOC_STORE)
    when = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    events = spark.createDataFrame(
        [(seq, name, flag, upto, when) for seq, (name, flag, upto) in enumerate(asks, start=1)],
        FLAG_EVENTS)
    want = brute(rows, asks)
    for bucket in (2, 4096):
        got = {r.id: r.flagged for r in flags.set_flags(store, events, bucket_size=bucket).collect()}
        assert got == want
