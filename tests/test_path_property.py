"""Path parts agree with a direct reading of the rules on generated paths.

Rules: '/' and '\\' both separate folders; the name is the text after the last separator,
the folder the text before it; the stem drops the last '.' and what follows unless only
'.' characters precede that '.' in the name.  Paths are generated with both separators,
dots in odd places, spaces, line breaks and non-ASCII letters.
"""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scanyard.functions import paths

PARTS = st.sampled_from(["/", "\\", ".", "..", "a", "Scan 2", "ü", "fax.tif", "x.PDF",
                         ".~lock_5", "a.final.v2", "\n", "C:", " "])
PATHS = st.builds("".join, st.lists(PARTS, max_size=7))


def expected(path):
    cut = max(path.rfind("/"), path.rfind("\\"))
    name = path[cut + 1:]
    folder = path[:cut] if cut >= 0 else ""
    dot = name.rfind(".")
    stem = name[:dot] if dot > 0 and name[:dot].strip(".") else name
    return name, folder, stem


@settings(max_examples=25, deadline=None)
@given(st.lists(PATHS, min_size=1, max_size=40))
def test_path_parts_match_the_rules(spark, items):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(items)], "i int, p string")
    name = paths.file_name_part(F.col("p"))
    got = {r.i: (r.name, r.folder, r.stem) for r in df.select(
        "i", name.alias("name"), paths.folder_part(F.col("p")).alias("folder"),
        paths.stem_of(name).alias("stem")).collect()}
    assert got == {i: expected(p) for i, p in enumerate(items)}
