"""The orientation-report parser agrees with a direct reading of the rule on odd reports.

Rule: the first line (split on LF) containing 'Rotate:'; the text between its first and
second ':' with spaces, tabs and CRs trimmed; a signed decimal integer that fits an int,
else 0.  Reports are generated: line breaks in both styles, extra colons, '?', signs,
spaces, missing lines and numbers too large for an int.
"""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scanyard.functions import osd

LINES = st.one_of(
    st.builds(lambda n, pad: f"Rotate:{pad}{n}{pad}", st.integers(-400, 400),
              st.sampled_from(["", " ", "  ", "\t", " \r"])),
    st.builds(lambda n: f"Rotate: {n}", st.integers(2 ** 31 - 3, 2 ** 31 + 3)),
    st.just("Rotate: ?"), st.just("Rotate:"), st.just("Rotate: +90"), st.just("Rotate: 9 0"),
    st.builds(lambda n: f"Rotate: {n}: extra", st.integers(0, 360)),
    st.builds(lambda n: f"Orientation in degrees: {n}", st.integers(0, 360)),
    st.just("Script: Latin"), st.just("rotate: 90"), st.text(max_size=8),
)
REPORTS = st.one_of(st.none(), st.builds(
    lambda lines, sep: sep.join(lines), st.lists(LINES, max_size=5), st.sampled_from(["\n", "\r\n"])))


def expected(report):
    if report is None:
        return 0
    line = next((ln for ln in report.split("\n") if "Rotate:" in ln), None)
    if line is None:
        return 0
    value = line.split(":")[1].strip(" \t\r")
    if not re.fullmatch(r"[+-]?[0-9]+", value):
        return 0
    number = int(value)
    return number if -2 ** 31 <= number < 2 ** 31 else 0


@settings(max_examples=25, deadline=None)
@given(st.lists(REPORTS, min_size=1, max_size=40))
def test_rotation_parser_matches_the_rule(spark, reports):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(reports)], "i int, osd string")
    got = {r.i: r.rotation for r in df.select("i", osd.rotation(F.col("osd")).alias("rotation")).collect()}
    assert got == {i: expected(r) for i, r in enumerate(reports)}
