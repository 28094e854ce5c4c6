"""Scans from bytes to text and corrected files.  The pages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import os
import zlib

import numpy as np
import pytest
from scanyard.pages import pixels, print_reader, profiles
from scanyard.sources.store import read_store

ROOT = "/srv/fax/scans/"


def printed(lines: list[str], turn: int = 0, header: str = "FAX 0001 PAGE 1", specks: int = 40) -> np.ndarray:
    """A white page with ``lines`` in the typeface, small print at its top, a rule and specks, turned anticlockwise."""
    page = np.full((1700, 1500, 1), 255, np.uint8)

    def put(text, top, left, cell):
        for at, letter in enumerate(text):
            if letter != " ":
                rows = print_reader.GLYPHS[letter].split()
                ink = np.kron([[c == "#" for c in row] for row in rows], np.ones((cell, cell))).astype(bool)
                area = page[top:top + ink.shape[0], left + 6 * cell * at:left + 6 * cell * at + ink.shape[1], 0]
                area[ink] = 0

    put(header, 16, 200, 4)
    for number, line in enumerate(lines):
        put(line, 200 + 104 * number, 120, 8)
    if lines:
        page[200 + 104 * len(lines):203 + 104 * len(lines), 100:1400] = 0
    spots = np.random.default_rng(1).integers(70, 1400, (specks, 2))
    page[spots[:, 0], spots[:, 1]] = 0
    return pixels.rotate_clockwise(page, -turn // 90)


def by_name(rows) -> dict:
    return {row.path.removeprefix(ROOT): row for row in rows}


def test_every_turn_is_told_from_the_print_alone():
    for turn in (0, 90, 180, 270):
        for header in ("FAX 0001 PAGE 1", ""):
            assert print_reader.print_rotation(printed(["PAYMENT TERMS", "NUMBER 57"], turn, header)) == turn
    assert print_reader.print_rotation(printed([])) == 0
    assert print_reader.print_rotation(np.full((40, 30, 1), 255, np.uint8)) == 0


@pytest.mark.parametrize("profile", ["clean", "fallback", "born_digital"])
def test_every_letter_is_read_after_cleaning(profile):
    from scanyard.pages.cleanup import clean_page
    lines = ["ABCDEFGHIJKLM", "NOPQRSTUVWXYZ", "0123456789"]
    cleaned = clean_page(printed(lines), 0, profiles.PROFILES[profile])
    assert print_reader.read_print(cleaned[60:]).split("\n") == lines
    assert print_reader.read_print(np.full((9, 9, 1), 255, np.uint8)) == ""


def test_marks_equal_filling_each_one():
    ink = np.random.default_rng(2).random((60, 80)) < 0.3
    left, want = ink.copy(), []
    while left.any():
        waiting, mark = [tuple(np.argwhere(left)[0])], []
        left[waiting[0]] = False
        while waiting:
            y, x = waiting.pop()
            mark.append((y, x))
            for near in [(y + a, x + b) for a in (-1, 0, 1) for b in (-1, 0, 1)]:
                if 0 <= near[0] < 60 and 0 <= near[1] < 80 and left[near]:
                    left[near] = False
                    waiting.append(near)
        (top, start), (bottom, end) = np.min(mark, axis=0), np.max(mark, axis=0) + 1
        want.append((top, bottom, start, end))
    assert sorted(map(tuple, print_reader.find_marks(ink).tolist())) == sorted(map(tuple, np.array(want).tolist()))


def test_bilevel_cleanup_equals_the_plain_formulas():
    grey = np.where(np.random.default_rng(3).random((90, 70)) < 0.8, 0, 255).astype(np.uint8)
    for block, c in ((15, 11), (11, 8), (21, 15)):
        kernel = pixels._gauss_kernel(block, 0.3 * ((block - 1) / 2 - 1) + 0.8)
        mean = np.rint(pixels._separable(grey, kernel, "edge"))
        assert np.array_equal(pixels.adaptive_threshold(grey, block, c), np.where(grey > mean - c, 255, 0))
    for size in (3, 5):
        windows = np.lib.stride_tricks.sliding_window_view(np.pad(grey, size // 2, mode="edge"), (size, size))
        assert np.array_equal(pixels.median_blur(grey, size), np.median(windows, axis=(2, 3)))
