"""Orientation reports and page text from supplied models, run across the page table.

A deployment supplies factories: ``make_detector() -> detect`` with ``detect(page) ->
report`` (``key: value`` lines such as ``Rotate: 90``), and ``make_recogniser() ->
recognise`` with ``recognise(page, layout_mode) -> text``.  Each factory runs once per
task so a model loads once per executor task, and pages go through it in Arrow batches.
A page the model fails on keeps its row with the failure in ``error``: a failed
orientation leaves the page as it is (rotation 0), a failed recognition fails the
document when pages are assembled.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanyard.config import LAYOUT_MODE
from scanyard.pages.cleanup import map_pages, page_array, spread, valid_pages

Detect = Callable[[np.ndarray], str]
Recognise = Callable[[np.ndarray, int], str]


def detect_orientation(pages: DataFrame, make_detector: Callable[[], Detect]) -> DataFrame:
    """(doc_key, page_idx, osd, error) for every decoded page."""
    def per_task():
        detect = make_detector()
        return lambda row: {"osd": detect(page_array(row))}
    base = spread(valid_pages(pages).select("doc_key", "page_idx", "image"))
    return map_pages(base, None, {"osd": "string"}, per_task=per_task)


def recognize_pages(pages: DataFrame, make_recogniser: Callable[[], Recognise],
                    layout_mode: int | None = None) -> DataFrame:
    """(doc_key, page_idx, text, error) for every cleaned, cropped page.

    The layout mode comes from a ``layout_mode`` column when the pages carry one (from
    their file format), else from the argument, else the PDF mode.
    """
    mode = layout_mode if layout_mode is not None else LAYOUT_MODE["pdf"]
    cols = ["doc_key", "page_idx", "image"]
    has_mode = "layout_mode" in pages.columns
    base = valid_pages(pages).select(*cols, (F.col("layout_mode") if has_mode
                                             else F.lit(mode)).alias("layout_mode"))

    def per_task():
        recognise = make_recogniser()
        return lambda row: {"text": recognise(page_array(row), int(row["layout_mode"] or mode))}
    return map_pages(spread(base), None, {"text": "string"}, per_task=per_task)
