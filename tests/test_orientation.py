"""The header-band detector: turns back pages turned any way, and agrees with the stored
orientation reports on pages they say were turned."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from scanyard.functions import osd
from scanyard.pages import orientation, pixels

RNG = np.random.default_rng(11)


def _fax_page(h=44, w=34, band=6):
    """A made-up upright fax page: a dark header band on top, sparse text below."""
    page = np.full((h, w, 1), 255, dtype=np.uint8)
    page[1:band - 1, 2:w - 2] = 0
    text = RNG.random((h - band, w)) < 0.08
    page[band:][text] = 0
    return page


@pytest.mark.parametrize("quarters", [0, 1, 2, 3])
def test_turned_page_is_turned_back(quarters):
    upright = _fax_page()
    # Turning the page counter-clockwise by k quarters needs k clockwise quarters back.
    stored = pixels.rotate_clockwise(upright, -quarters)
    turn, margin = orientation.header_band_rotation(stored, 6)
    assert turn == 90 * quarters and margin > 0.05
    assert np.array_equal(pixels.rotate_clockwise(stored, turn // 90), upright)


def test_blank_page_stays_upright():
    assert orientation.header_band_rotation(np.full((20, 30, 1), 255, np.uint8), 6)[0] == 0


def test_report_reads_back_as_the_turn(spark):
    text = orientation.report(270, 12.5)
    got = spark.range(1).select(osd.rotation(F.lit(text)).alias("r")).first().r
    assert got == 270 and "Orientation in degrees: 90" in text
