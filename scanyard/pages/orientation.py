"""A built-in orientation detector for fax pages: the header band marks the top.

Fax machines print a header line across the top of every sheet, so on an upright page the
outer band along the top edge holds the most ink.  The detector measures the ink share of
the four outer bands (``band`` pixels deep) and reports the clockwise turn that brings
the inkiest band to the top: top 0, left 90, bottom 180, right 270.  When no band stands
out (a blank page, or ink spread evenly) it reports 0, leaving the page as it is.

The report has the ``key: value`` lines a recogniser's orientation report has, so the
rest of the pipeline reads it unchanged.
"""

from __future__ import annotations

import numpy as np

from scanyard.pages import pixels

# Pixel rows of the header band at 400 dpi (the same band the header crop removes).
HEADER_BAND_ROWS = 60


def header_band_rotation(page: np.ndarray, band: int = HEADER_BAND_ROWS, ink_below: int = 128,
                         min_margin: float = 0.05) -> tuple[int, float]:
    """(clockwise turn in degrees, margin of the inkiest band over the next one)."""
    ink = pixels.to_grey(page) < ink_below
    h, w = ink.shape
    b = max(1, min(band, h // 2, w // 2))
    sides = {0: ink[:b].mean(), 90: ink[:, :b].mean(), 180: ink[-b:].mean(),
             270: ink[:, -b:].mean()}
    ranked = sorted(sides.items(), key=lambda kv: (-kv[1], kv[0]))
    margin = float(ranked[0][1] - ranked[1][1])
    if margin < min_margin:
        return 0, margin
    return ranked[0][0], margin


def report(turn: int, confidence: float) -> str:
    """An orientation report in the recogniser's ``key: value`` form."""
    return (f"Orientation in degrees: {(360 - turn) % 360}\nRotate: {turn}\n"
            f"Orientation confidence: {confidence:.2f}\n")


def make_header_band_detector(band: int = HEADER_BAND_ROWS, min_margin: float = 0.05):
    """Factory for ``recognise.detect_orientation``: page -> orientation report."""
    def build():
        def detect(page: np.ndarray) -> str:
            turn, margin = header_band_rotation(page, band, min_margin=min_margin)
            return report(turn, 100.0 * margin)
        return detect
    return build
