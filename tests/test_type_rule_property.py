"""The keyword type rule agrees with a direct reading of it on generated texts.

Rule: lower-case the text by Unicode default rules; the first of 'invoice', 'receipt',
'report' it contains decides Invoice, Receipt or Report; none gives Unknown.  Texts mix
case, look-alike letters (dotted capital I, full-width letters), keywords inside longer
words and keywords split across line breaks.
"""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scanyard.functions import text

PIECES = st.sampled_from([
    "Invoice", "INVOICE", "İnvoice", "ｉｎｖｏｉｃｅ", "in\nvoice", "reinvoiced",
    "Receipt", "rEcEiPt", "receipts", "Report", "misreported", "REPORT", "repor t",
    "total", "amount", "straße", "ÉTÉ", " ", "\n", "\f", "",
])
TEXTS = st.one_of(st.none(), st.builds("".join, st.lists(PIECES, max_size=6)))


def expected(body):
    low = (body or "").lower()
    for word, label in (("invoice", "Invoice"), ("receipt", "Receipt"), ("report", "Report")):
        if word in low:
            return label
    return "Unknown"


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=40))
def test_type_rule_matches_the_rule(spark, bodies):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    got = {r.i: r.t for r in df.select("i", text.document_type(F.col("body")).alias("t")).collect()}
    assert got == {i: expected(b) for i, b in enumerate(bodies)}
