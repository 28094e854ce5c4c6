"""Files dropped into a real folder are taken in once each, also across restarts.  Their contents are made up."""

from __future__ import annotations

import fcntl
import threading
import time
from scanyard.sources.inbox import list_inbox


def test_a_folder_is_listed_with_hidden_names_and_contents(spark, tmp_path):
    folder = tmp_path / "in box"
    (folder / "sub").mkdir(parents=True)
    assert list_inbox(spark, str(folder)).collect() == []
    for name in ("_a.PDF", ".b.tif", "c d.tiff", "e.txt", "sub/f.pdf"):
        (folder / name).write_bytes(name.encode())
    found = list_inbox(spark, str(folder)).collect()
    assert sorted((r.path, r.length, bytes(r.content)) for r in found) == sorted(
        (f"{folder}/{name}", len(name), name.encode()) for name in ("_a.PDF", ".b.tif", "c d.tiff"))
    assert "PythonUDF" not in list_inbox(spark, str(folder)).select("path")._jdf.queryExecution().optimizedPlan().toString()
