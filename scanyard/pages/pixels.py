"""Pixel routines applied to one page inside a page-table job.

Pages are row-major uint8 arrays of shape (height, width, channels), black ink on white
paper.  These are small NumPy helpers run by the Arrow batch jobs in ``scanyard.pages.cleanup``;
Spark does the partitioning, batching, error capture and regrouping around them.  They
follow the documented behaviour of the common image-processing formulas (Gaussian
adaptive threshold, median, sharpen kernel, contrast blend, non-local means, bilateral
filter, morphology, Hough voting) but make no claim of bit-exact parity with any
particular library.
"""

from __future__ import annotations

import functools
import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WHITE = 255


def from_bytes(width: int, height: int, channels: int, data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)


def rotate_clockwise(img: np.ndarray, quarter_turns: int) -> np.ndarray:
    """Turn clockwise by ``quarter_turns`` * 90 degrees; (r, c) -> (c, H - 1 - r) per turn."""
    return np.ascontiguousarray(np.rot90(img, k=-(quarter_turns % 4), axes=(0, 1)))


def to_grey(img: np.ndarray) -> np.ndarray:
    """Luma 0.299 R + 0.587 G + 0.114 B (channels in R, G, B order), rounded; shape (H, W)."""
    if img.shape[2] == 1:
        return img[:, :, 0].copy()
    rgb = img[:, :, :3].astype(np.float64)
    grey = rgb[:, :, 0] * 0.299 + rgb[:, :, 1] * 0.587 + rgb[:, :, 2] * 0.114
    return np.clip(np.rint(grey), 0, 255).astype(np.uint8)


def _gauss_kernel(size: int, sigma: float) -> np.ndarray:
    x = np.arange(size) - (size - 1) / 2.0
    k = np.exp(-(x * x) / (2.0 * sigma * sigma))
    return k / k.sum()


def _separable(img: np.ndarray, kernel: np.ndarray, mode: str) -> np.ndarray:
    r = len(kernel) // 2
    pad = np.pad(img.astype(np.float64), r, mode=mode)
    rows = sum(kernel[i] * pad[:, i:i + img.shape[1]] for i in range(len(kernel)))
    return sum(kernel[i] * rows[i:i + img.shape[0], :] for i in range(len(kernel)))


# Widest threshold window whose rows of bilevel pixels are looked up in a table of sums.
WIDEST_LOOKUP = 21
BAND_ROWS = 128  # of a page, thresholded at a time so that they stay in a core's cache


def _bilevel_threshold(grey: np.ndarray, kernel: np.ndarray, c: float) -> np.ndarray:
    """``adaptive_threshold`` of a 0/255 page for a positive ``c``, looking at its ink only.

    White stays white.  A row of the window is one number, made of its pixels' bits, whose weighted sum
    comes from a table.
    """
    block = len(kernel)
    r = block // 2
    w = grey.shape[1]
    bits = np.uint16 if block <= 16 else np.uint32
    codes = np.arange(1 << block)
    table = sum(kernel[i] * np.where(codes >> i & 1, float(WHITE), 0.0) for i in range(block))
    white = np.pad(grey > 0, r, mode="edge")
    out = white[r:r + len(grey), r:r + w] * np.uint8(WHITE)
    for top in range(0, len(grey), BAND_ROWS):
        band = out[top:top + BAND_ROWS]
        at = np.flatnonzero(band == 0)
        if not len(at):
            continue
        window, held = white[top:top + len(band) + 2 * r].astype(bits), 1
        while held < block:  # join codes of neighbours; where they overlap they agree
            step = min(held, block - held)
            window = window[:, :-step] | window[:, step:] << bits(step)
            held += step
        window = window.ravel()
        # Only the inside of thick strokes turns white: one light row nearby is enough to stay black.
        for i in (r, r // 2, block - 1 - r // 2):
            at = at[kernel[i] * table[window[at + i * w]] < c + 1]
        mean = sum(kernel[i] * table[window[at + i * w]] for i in range(block))
        band.ravel()[at[np.rint(mean) < c]] = WHITE
    return out


def adaptive_threshold(grey: np.ndarray, block: int = 15, c: float = 11) -> np.ndarray:
    """255 where a pixel exceeds its Gaussian-weighted local mean minus ``c``, else 0.

    sigma = 0.3 * ((block - 1) / 2 - 1) + 0.8; edges replicate.
    """
    sigma = 0.3 * ((block - 1) / 2.0 - 1) + 0.8
    kernel = _gauss_kernel(block, sigma)
    if c > 0 and block <= WIDEST_LOOKUP and is_bilevel(grey):
        return _bilevel_threshold(grey, kernel, c)
    mean = np.rint(_separable(grey, kernel, "edge"))
    return np.where(grey.astype(np.float64) > mean - c, WHITE, 0).astype(np.uint8)


def median_blur(grey: np.ndarray, size: int = 3) -> np.ndarray:
    if size <= 1:
        return grey
    r = size // 2
    if size % 2 and size < 16 and is_bilevel(grey):  # the median is what most pixels are
        white = np.pad(grey > 0, r, mode="edge").astype(np.uint8)
        rows = sum(white[:, i:i + grey.shape[1]] for i in range(size))
        most = sum(rows[i:i + grey.shape[0]] for i in range(size)) > size * size // 2
        return most.astype(np.uint8) * np.uint8(WHITE)
    win = sliding_window_view(np.pad(grey, r, mode="edge"), (size, size))
    return np.median(win, axis=(2, 3)).astype(np.uint8)


# 3x3 sharpening kernel: centre 32, the other eight -2, divided by 16 (sums to 1).
SHARPEN = np.array([[-2, -2, -2], [-2, 32, -2], [-2, -2, -2]], dtype=np.float64) / 16.0


def sharpen(grey: np.ndarray) -> np.ndarray:
    pad = np.pad(grey.astype(np.float64), 1, mode="reflect")
    out = sum(SHARPEN[i, j] * pad[i:i + grey.shape[0], j:j + grey.shape[1]]
              for i in range(3) for j in range(3))
    return np.clip(np.rint(out), 0, 255).astype(np.uint8)


def contrast(grey: np.ndarray, factor: float) -> np.ndarray:
    """mean + factor * (x - mean), clipped, with the mean over the whole page."""
    if factor == 1.0:
        return grey
    mean = int(grey.mean() + 0.5)
    out = mean + factor * (grey.astype(np.float64) - mean)
    return np.clip(np.rint(out), 0, 255).astype(np.uint8)


def is_bilevel(grey: np.ndarray) -> bool:
    return bool(((grey == 0) | (grey == WHITE)).all())


def basic_cleanup(img: np.ndarray, block: int = 15, c: float = 11, median: int = 3,
                  do_sharpen: bool = True, contrast_factor: float = 2.0) -> np.ndarray:
    """Greyscale, adaptive threshold, median blur, sharpen, contrast, in that order.

    On a page that is already 0/255 the sharpen kernel (sum 1) and a contrast factor of
    1 or more change nothing, so they are skipped there.
    """
    grey = median_blur(adaptive_threshold(to_grey(img), block, c), median)
    bilevel = is_bilevel(grey)
    if do_sharpen and not bilevel:
        grey = sharpen(grey)
    if contrast_factor != 1.0 and not (bilevel and contrast_factor >= 1.0):
        grey = contrast(grey, contrast_factor)
    return grey[:, :, None]


def _window_sums(a: np.ndarray, size: int, step: int = 1) -> np.ndarray:
    """Sums of every ``size`` rows of ``a`` that lie ``step`` apart, made from sums of 1, 2, 4 and so on."""
    n = len(a) - (size - 1) * step
    total, begin, held = None, 0, 1
    while True:
        if size & held:
            part = a[begin * step:begin * step + n]
            total = part if total is None else total + part
            begin += held
        if 2 * held > size:
            return total
        a = a[:-held * step] + a[held * step:]
        held *= 2


# Pixels times search offsets of one row of offsets that are handled in one step.  It bounds the
# working memory whatever the page size, and lets small pages stay in a core's cache.
NLM_CHUNK_ELEMENTS = 1 << 17
NLM_LEAST_ROWS = 32  # neighbouring steps share ``patch - 1`` rows


def nl_means_changes_nothing(grey: np.ndarray, h: float, patch: int, search: int) -> bool:
    """True when non-local means provably returns ``grey`` unchanged.

    On a 0/255 page a patch that differs from the centre patch differs in at least one
    full-contrast pixel, so its weight is at most exp(-(255^2 / patch^2) / h^2); patches
    that do not differ carry the centre's own value.  When all differing patches together
    cannot move a value by half a grey level, rounding returns every pixel as it was.
    """
    if h <= 0 or not is_bilevel(grey):
        return False
    worst = math.exp(-(255.0 ** 2 / (patch * patch)) / (float(h) * float(h)))
    return (search * search - 1) * 255.0 * worst < 0.5


def nl_means(grey: np.ndarray, h: float = 10, patch: int = 7, search: int = 21) -> np.ndarray:
    """Non-local means (Buades, Coll and Morel, 2005): weighted mean over a search window,
    weights exp(-d / h^2) with d the mean squared patch difference.

    A bilevel page that the filter provably leaves unchanged is returned at once (the
    shipped profile denoises after binarisation).
    """
    if nl_means_changes_nothing(grey, h, patch, search):
        return grey.copy()
    return nl_means_full(grey, h, patch, search)


def nl_means_full(grey: np.ndarray, h: float = 10, patch: int = 7, search: int = 21) -> np.ndarray:
    """Non-local means computed over every search offset (no shortcut).

    Differences are taken for a whole row of offsets at once, whose values lie side by side for each pixel.
    """
    r, sr = patch // 2, search // 2
    height, width = grey.shape
    offsets = 2 * sr + 1
    down, across = (np.pad(np.arange(n), r, mode="reflect") for n in grey.shape)
    near = sliding_window_view(np.pad(grey.astype(np.float32), sr, mode="reflect"), offsets, axis=1)
    falloff = np.float32(-patch * patch * float(h) * float(h))
    ones = np.ones(offsets, np.float32)
    out = np.empty_like(grey)
    some = max(NLM_LEAST_ROWS, NLM_CHUNK_ELEMENTS // (len(across) * offsets))
    for top in range(0, height, some):
        rows = down[top:top + some + 2 * r]
        n, first, last = len(rows) - 2 * r, rows.min(), rows.max() + 1
        lead = max(r - top, 0)  # mirrored rows come before and after the page's own
        held = slice(lead, lead + last - first)
        mirrored = np.delete(np.arange(len(rows)), held)
        around = near[first:last + 2 * sr, across].reshape(-1, len(across) * offsets)
        own = np.repeat(grey[first:last, across].astype(np.float32), offsets, axis=1)
        acc, norm = np.zeros((n, width)), np.zeros((n, width))
        d = np.empty((len(rows), own.shape[1]), np.float32)
        # Sums along a row run on into the next one; what they give there is never used.
        sums = np.zeros((n, len(across) * offsets), np.float32)
        used = sums.size - (patch - 1) * offsets
        for dy in range(offsets):
            np.subtract(own, around[dy:dy + last - first], out=d[held])
            np.multiply(d[held], d[held], out=d[held])
            d[mirrored] = d[lead + rows[mirrored] - first]
            tall = _window_sums(d, patch)[:n]
            np.divide(_window_sums(tall.ravel(), patch, offsets), falloff, out=sums.ravel()[:used])
            w = np.exp(sums).reshape(-1, offsets)
            norm += (w @ ones).reshape(n, -1)[:, :width]
            acc += np.einsum("yxo,yxo->yx", w.reshape(n, -1, offsets)[:, :width], near[top + dy:top + dy + n])
        out[top:top + n] = np.clip(np.rint(acc / norm), 0, 255)
    return out


def bilateral(grey: np.ndarray, diameter: int = 9, sigma_color: float = 75,
              sigma_space: float = 75) -> np.ndarray:
    """Bilateral filter (Tomasi and Manduchi, 1998) over a circular neighbourhood."""
    g = grey.astype(np.float64)
    r = diameter // 2
    pad = np.pad(g, r, mode="reflect")
    acc = np.zeros_like(g)
    norm = np.zeros_like(g)
    for dy in range(-r, r + 1):
        for dx in range(-r, r + 1):
            if dy * dy + dx * dx > r * r:
                continue
            shifted = pad[r + dy:r + dy + g.shape[0], r + dx:r + dx + g.shape[1]]
            w = (math.exp(-(dy * dy + dx * dx) / (2 * sigma_space ** 2))
                 * np.exp(-((shifted - g) ** 2) / (2 * sigma_color ** 2)))
            acc += w * shifted
            norm += w
    return np.clip(np.rint(acc / norm), 0, 255).astype(np.uint8)


def structuring_element(shape: str, width: int, height: int) -> np.ndarray:
    """Boolean mask: 'rect', 'cross' or 'ellipse' of the given size, anchored at its centre."""
    if shape == "rect":
        return np.ones((height, width), dtype=bool)
    cy, cx = height // 2, width // 2
    mask = np.zeros((height, width), dtype=bool)
    if shape == "cross":
        mask[cy, :] = True
        mask[:, cx] = True
        return mask
    if shape != "ellipse":
        raise ValueError(f"unknown structuring element {shape!r}")
    r, c = height // 2, width // 2
    inv_r2 = 1.0 / (r * r) if r else 0.0
    for i in range(height):
        dy = i - r
        if abs(dy) <= r:
            dx = int(round(c * math.sqrt(max((r * r - dy * dy) * inv_r2, 0.0)))) if r else c
            mask[i, max(c - dx, 0):min(c + dx + 1, width)] = True
    return mask


def _morph(grey: np.ndarray, mask: np.ndarray, erode: bool) -> np.ndarray:
    h, w = mask.shape
    top, left = h // 2, w // 2
    fill = WHITE if erode else 0
    pad = np.pad(grey, ((top, h - 1 - top), (left, w - 1 - left)), constant_values=fill)
    shifted = [pad[i:i + grey.shape[0], j:j + grey.shape[1]] for i, j in np.argwhere(mask)]
    return functools.reduce(np.minimum if erode else np.maximum, shifted).copy()


def morphology(grey: np.ndarray, operation: str, mask: np.ndarray, iterations: int = 1) -> np.ndarray:
    """Erosion (local minimum), dilation (local maximum), opening or closing.

    Opening n times is n erosions then n dilations; closing the reverse.  With black ink
    on white paper, opening fills small gaps in ink and closing removes small specks.
    """
    steps = {"erode": "e", "dilate": "d", "open": "ed", "close": "de"}.get(operation)
    if steps is None:
        raise ValueError(f"unknown morphological operation {operation!r}")
    out = grey
    for step in steps:
        for _ in range(iterations):
            out = _morph(out, mask, erode=(step == "e"))
    return out


# Ink pixels times directions whose votes are counted in one step (bounds memory).
VOTES_AT_ONCE = 1 << 22


def _strongest_lines(x: np.ndarray, y: np.ndarray, cos: np.ndarray, sin: np.ndarray, diag: int) -> np.ndarray:
    """For each direction, the most ink pixels that one line holds."""
    strongest = []
    some = max(1, VOTES_AT_ONCE // len(x))
    width = 2 * diag + 1
    for i in range(0, len(cos), some):
        c, s = cos[i:i + some, None], sin[i:i + some, None]
        cells = np.rint(c * x + s * y).astype(np.int32) + (diag + width * np.arange(len(c), dtype=np.int32))[:, None]
        strongest.append(np.bincount(cells.ravel(), minlength=width * len(c)).reshape(-1, width).max(axis=1))
    return np.concatenate(strongest)


def hough_segments(grey: np.ndarray, votes: int = 100, min_length: int = 50,
                   max_gap: int = 10, ink_below: int = 128,
                  directions: np.ndarray = np.arange(180)) -> list[tuple[int, int, int, int]]:
    """Straight segments of ink, found by Hough voting (distance 1 px, direction 1 degree).

    An ink pixel votes for one line of each direction.  On each line with enough votes, pixels are
    joined into runs bridging gaps up to ``max_gap``; runs of at least ``min_length`` become
    segments and their pixels stop voting.  Strong lines come first: the least number of
    votes starts at the strongest line's and halves until it reaches ``votes``.  All lines of a direction are
    searched together, since they share no pixel.  In the end no line is left that meets the limits.
    ``directions`` are those, in degrees, in which the lines' distance from the origin is measured:
    about 90 for horizontal lines, about 0 or 180 for vertical ones.
    """
    y, x = (v.astype(np.float32) for v in np.nonzero(grey < ink_below))
    if len(x) == 0:
        return []
    angles = np.deg2rad(directions)
    cos, sin = np.cos(angles).astype(np.float32), np.sin(angles).astype(np.float32)
    diag = int(math.ceil(math.hypot(*grey.shape)))
    strongest = _strongest_lines(x, y, cos, sin, diag)
    # Pixels only ever go, so a line that was searched once has nothing more to give.
    searched = np.zeros((len(angles), 2 * diag + 1), dtype=bool)
    found = []
    level = max(int(strongest.max()), votes)
    while len(x):
        for angle in np.argsort(-strongest, kind="stable"):
            if strongest[angle] < level or len(x) == 0:
                continue
            line = np.rint(cos[angle] * x + sin[angle] * y).astype(np.int32) + diag
            count = np.bincount(line, minlength=2 * diag + 1)
            count[searched[angle]] = 0
            strongest[angle] = count.max()  # pixels may have gone since it was last counted
            strong = count >= level
            on = np.flatnonzero(strong[line])
            if len(on) == 0:
                continue
            searched[angle] |= strong
            step = np.rint(cos[angle] * y[on] - sin[angle] * x[on]).astype(np.int64) + diag
            # One sort of whole numbers that hold line, step and pixel puts pixels in order along their lines.
            place = line[on] * np.int64(4 * diag) + step
            bits = len(on).bit_length()
            place = np.sort((place << bits) + np.arange(len(on)))
            place, order = place >> bits, place & ((1 << bits) - 1)
            # Lines lie further apart in these numbers than any two steps of one line.
            breaks = np.flatnonzero(np.diff(place) > max_gap + 1) + 1
            starts, ends = np.append(0, breaks), np.append(breaks, len(on))
            # A run's steps differ from its length by less than two pixels.
            likely = place[ends - 1] - place[starts] > min_length - 2
            starts, ends = starts[likely], ends[likely]
            a, b = on[order[starts]], on[order[ends - 1]]
            long_enough = np.hypot(x[b] - x[a], y[b] - y[a]) >= min_length
            if not long_enough.any():
                continue
            a, b = a[long_enough], b[long_enough]
            found += np.stack([x[a], y[a], x[b], y[b]], axis=1).astype(int).tolist()
            left = np.ones(len(x), dtype=bool)
            for start, end in zip(starts[long_enough], ends[long_enough]):
                left[on[order[start:end]]] = False
            x, y = x[left], y[left]
        if level == votes:
            break
        level = max(level // 2, votes)
    return [tuple(segment) for segment in found]


def draw_line(grey: np.ndarray, x1: int, y1: int, x2: int, y2: int, thickness: int = 3,
              value: int = WHITE) -> np.ndarray:
    """Paint a segment of the given thickness (square brush) onto a copy of ``grey``."""
    return draw_lines(grey, [(x1, y1, x2, y2)], thickness, value)


def draw_lines(grey: np.ndarray, segments: list[tuple[int, int, int, int]], thickness: int = 3,
               value: int = WHITE) -> np.ndarray:
    """Paint all segments at once onto a copy of ``grey``."""
    out = grey.copy()
    if not len(segments):
        return out
    points = [(np.linspace(x1, x2, n), np.linspace(y1, y2, n)) for x1, y1, x2, y2 in segments
              for n in [max(abs(x2 - x1), abs(y2 - y1)) + 1]]
    xs, ys = (np.rint(np.concatenate(p)).astype(int) for p in zip(*points))
    r = thickness // 2
    h, w = out.shape
    for dy in range(-r, thickness - r):
        for dx in range(-r, thickness - r):
            yy, xx = ys + dy, xs + dx
            ok = (yy >= 0) & (yy < h) & (xx >= 0) & (xx < w)
            out[yy[ok], xx[ok]] = value
    return out
