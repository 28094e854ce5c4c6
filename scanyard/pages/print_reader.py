"""Reading printed capitals and digits: a built-in recogniser and orientation detector.

A page is cut into connected marks of ink.  Each mark is reduced to 7 x 5 cells and named by the letter of
the typeface that agrees with it best, so a few missing or added pixels don't matter.  The turn of a
page is the one in which its marks look most like letters.  Specks, rules and drawings look like
none and are left out.  Other typefaces, or small letters, need another table or a recogniser of their own.
"""

from __future__ import annotations

import numpy as np

from scanyard.pages import pixels

# The letters of the 5 x 7 dot-matrix typeface of fax gateways and label printers, row by row.
GLYPHS = {
    "A": ".###. #...# #...# ##### #...# #...# #...#",
    "B": "####. #...# #...# ####. #...# #...# ####.",
    "C": ".###. #...# #.... #.... #.... #...# .###.",
    "D": "####. #...# #...# #...# #...# #...# ####.",
    "E": "##### #.... #.... ####. #.... #.... #####",
    "F": "##### #.... #.... ####. #.... #.... #....",
    "G": ".###. #...# #.... #.### #...# #...# .####",
    "H": "#...# #...# #...# ##### #...# #...# #...#",
    "I": ".###. ..#.. ..#.. ..#.. ..#.. ..#.. .###.",
    "J": "..### ...#. ...#. ...#. ...#. #..#. .##..",
    "K": "#...# #..#. #.#.. ##... #.#.. #..#. #...#",
    "L": "#.... #.... #.... #.... #.... #.... #####",
    "M": "#...# ##.## #.#.# #.#.# #...# #...# #...#",
    "N": "#...# #...# ##..# #.#.# #..## #...# #...#",
    "O": ".###. #...# #...# #...# #...# #...# .###.",
    "P": "####. #...# #...# ####. #.... #.... #....",
    "Q": ".###. #...# #...# #...# #.#.# #..#. .##.#",
    "R": "####. #...# #...# ####. #.#.. #..#. #...#",
    "S": ".#### #.... #.... .###. ....# ....# ####.",
    "T": "##### ..#.. ..#.. ..#.. ..#.. ..#.. ..#..",
    "U": "#...# #...# #...# #...# #...# #...# .###.",
    "V": "#...# #...# #...# #...# #...# .#.#. ..#..",
    "W": "#...# #...# #...# #.#.# #.#.# #.#.# .#.#.",
    "X": "#...# #...# .#.#. ..#.. .#.#. #...# #...#",
    "Y": "#...# #...# #...# .#.#. ..#.. ..#.. ..#..",
    "Z": "##### ....# ...#. ..#.. .#... #.... #####",
    "0": ".###. #...# #..## #.#.# ##..# #...# .###.",
    "1": "..#.. .##.. ..#.. ..#.. ..#.. ..#.. .###.",
    "2": ".###. #...# ....# ...#. ..#.. .#... #####",
    "3": "##### ...#. ..#.. ...#. ....# #...# .###.",
    "4": "...#. ..##. .#.#. #..#. ##### ...#. ...#.",
    "5": "##### #.... ####. ....# ....# #...# .###.",
    "6": "..##. .#... #.... ####. #...# #...# .###.",
    "7": "##### ....# ...#. ..#.. .#... .#... .#...",
    "8": ".###. #...# #...# .###. #...# #...# .###.",
    "9": ".###. #...# #...# .#### ....# ...#. .##..",
}
LETTERS = np.array(list(GLYPHS))
ROWS, COLUMNS, PITCH = 7, 5, 6  # cells of a letter, and from one letter to the next
TABLE = np.array([[c == "#" for c in rows.replace(" ", "")] for rows in GLYPHS.values()]) * 2.0 - 1
SIZES = (20, 200)  # height of letters, in pixels at 400 dpi
LIKENESS = 0.5  # of 1: least agreement of a mark with a letter
EDGE = 60  # pixels at a page's edge in which sending machines print


def _runs(ink: np.ndarray, wide: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of ink start and end, with rows laid end to end, each ``wide`` pixels apart and white after its last."""
    height, width = ink.shape
    flat = np.zeros(height * wide + 1, bool)
    flat[1:].reshape(height, wide)[:, :width] = ink
    changes = np.flatnonzero(flat[1:] != flat[:-1])
    return changes[::2], changes[1::2]


def find_marks(ink: np.ndarray) -> np.ndarray:
    """Boxes (top, bottom, left, right) of the connected marks of a page.

    Runs of ink in neighbouring rows belong together if they touch, also at a corner.  Every run takes
    on the lowest number among those it touches until nothing changes.
    """
    wide = ink.shape[1] + 1
    start, end = _runs(ink, wide)
    row = start // wide
    first, last = np.searchsorted(end, start + wide, "left"), np.searchsorted(start, end + wide, "right")
    touching = np.maximum(last - first, 0)
    a = np.repeat(np.arange(len(start)), touching)
    b = np.arange(len(a)) - np.repeat(np.cumsum(touching) - touching, touching) + np.repeat(first, touching)
    below = row[b] == row[a] + 1
    a, b = a[below], b[below]
    mark = np.arange(len(start))
    while True:
        lowest = np.minimum(mark[a], mark[b])
        new = mark.copy()
        np.minimum.at(new, mark[a], lowest)
        np.minimum.at(new, mark[b], lowest)
        while not np.array_equal(new, new[new]):
            new = new[new]
        new = new[mark]
        if np.array_equal(new, mark):
            break
        mark = new
    order = np.argsort(mark, kind="stable")
    begins = np.flatnonzero(np.diff(mark[order], prepend=-1))
    if not len(begins):
        return np.zeros((0, 4), np.int64)
    row, start, end = row[order], start[order] - row[order] * wide, end[order] - row[order] * wide
    return np.stack([np.minimum.reduceat(row, begins), np.maximum.reduceat(row, begins) + 1,
                     np.minimum.reduceat(start, begins), np.maximum.reduceat(end, begins)], axis=1)


def fill_gaps(ink: np.ndarray, widest: int) -> np.ndarray:
    """``ink`` with white gaps of up to ``widest`` pixels in a row filled: thresholds hollow out thick strokes."""
    height, width = ink.shape
    wide = width + widest + 1  # so no gap reaches into the next row
    begin, end = _runs(ink, wide)
    end, begin = end[:-1], begin[1:]
    narrow = begin - end <= widest
    end, begin = end[narrow], begin[narrow]
    filled = ink.copy()
    for step in range(widest):
        row, column = np.divmod(np.minimum(end + step, begin), wide)
        filled[row, column] = True
    return filled


def _cells(ink: np.ndarray, boxes: np.ndarray, sideways: bool) -> np.ndarray:
    """The share of ink in each letter cell around the middle of every box, -1 to 1, three points a side."""
    down, across = (COLUMNS, ROWS) if sideways else (ROWS, COLUMNS)
    long = boxes[:, 3] - boxes[:, 2] if sideways else boxes[:, 1] - boxes[:, 0]
    cell = long / ROWS

    def points(low, high, cells):
        steps = (np.arange(3 * cells) + 0.5) / 3 - cells / 2
        return np.floor((low + high)[:, None] / 2 + cell[:, None] * steps).astype(np.int64)

    y = np.clip(points(boxes[:, 0], boxes[:, 1], down), 0, ink.shape[0] - 1)
    x = np.clip(points(boxes[:, 2], boxes[:, 3], across), 0, ink.shape[1] - 1)
    found = ink[y[:, :, None], x[:, None, :]].reshape(-1, down, 3, across, 3).mean(axis=(2, 4)) * 2 - 1
    return np.rot90(found, axes=(1, 2)) if sideways else found


def _likeness(cells: np.ndarray) -> np.ndarray:
    return cells.reshape(len(cells), ROWS * COLUMNS) @ TABLE.T / TABLE.shape[1]


def _letters(boxes: np.ndarray, sideways: bool) -> np.ndarray:
    """The boxes that have the size and shape of letters."""
    tall, broad = boxes[:, 1] - boxes[:, 0], boxes[:, 3] - boxes[:, 2]
    if sideways:
        tall, broad = broad, tall
    return boxes[(tall >= SIZES[0]) & (tall <= SIZES[1]) & (broad <= tall) & (broad > tall / 4)]


def print_rotation(page: np.ndarray) -> int:
    """The clockwise turn in degrees after which the page's print reads upright; 0 without print.

    What stands within ``EDGE`` pixels of any edge has no say.
    """
    ink = pixels.to_grey(page) < 128
    inner = ink[EDGE:-EDGE, EDGE:-EDGE]
    if inner.size == 0:
        return 0
    boxes = find_marks(inner)
    scores = {}
    for sideways in (False, True):
        cells = _cells(inner, _letters(boxes, sideways), sideways)
        # Sideways cells are turned anticlockwise, so they read upright if the page needs 270 degrees.
        for turn, found in ((270 * sideways, cells), ((180 + 270 * sideways) % 360, np.rot90(cells, 2, axes=(1, 2)))):
            best = _likeness(found).max(axis=1, initial=0)
            scores[turn] = float(((best - LIKENESS) * (best > LIKENESS)).sum())
    return max(sorted(scores), key=scores.get)


def read_print(page: np.ndarray) -> str:
    """The text of an upright page, line by line."""
    ink = pixels.to_grey(page) < 128
    boxes = _letters(find_marks(ink), False)
    if len(boxes):
        ink = fill_gaps(ink, int(0.75 * np.median(boxes[:, 1] - boxes[:, 0]) / ROWS))
    likeness = _likeness(_cells(ink, boxes, False))
    known = likeness.max(axis=1, initial=0) > LIKENESS
    boxes, names = boxes[known], LETTERS[likeness[known].argmax(axis=1)] if known.any() else LETTERS[:0]
    if not len(boxes):
        return ""
    height = boxes[:, 1] - boxes[:, 0]
    middle = boxes[:, :2].mean(axis=1)
    order = np.argsort(middle, kind="stable")
    line = np.zeros(len(boxes), np.int64)
    line[order[1:]] = np.cumsum(np.diff(middle[order]) > np.median(height) / 2)
    across = boxes[:, 2:].mean(axis=1)
    order = np.lexsort((across, line))
    same = np.diff(line[order]) == 0
    gap = np.rint(np.diff(across[order]) / (height[order[1:]] / ROWS * PITCH))
    between = np.where(same, np.where(gap > 1, " ", ""), "\n")
    return "".join(name + after for name, after in zip(names[order], [*between, ""]))


def make_print_detector():
    """An orientation detector as ``scanyard.pages.recognise`` takes it."""
    return lambda page: f"Rotate: {print_rotation(page)}\n"


def make_print_reader():
    """A recogniser as ``scanyard.pages.recognise`` takes it; the layout mode makes no difference."""
    return lambda page, layout_mode: read_print(page)
