"""Page-image jobs: checked against direct per-pixel formulas on small pages built here."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import Row

from scanyard.pages import cleanup, pixels
from scanyard.pages.profiles import FALLBACK, Basic, Lines, MorphStep, Profile
from scanyard.schemas import PAGE_IMAGES, PAGE_TEXT

RNG = np.random.default_rng(7)


def _img(h, w, c, values=None):
    arr = RNG.integers(0, 256, size=(h, w, c), dtype=np.uint8) if values is None else values
    return Row(width=w, height=h, channels=c, data=arr.tobytes()), arr


def _turn_direct(arr, degrees):
    """Clockwise turn by the (r, c) -> (c, H - 1 - r) rule, one pixel at a time."""
    out = arr
    for _ in range((degrees % 360) // 90):
        h, w, ch = out.shape
        nxt = np.zeros((w, h, ch), dtype=np.uint8)
        for r in range(h):
            for c in range(w):
                nxt[c, h - 1 - r] = out[r, c]
        out = nxt
    return out


@pytest.mark.parametrize("degrees", [0, 90, 180, 270, -90, 450])
def test_rotate_matches_pixel_rule(degrees):
    arr = RNG.integers(0, 256, size=(5, 7, 3), dtype=np.uint8)
    got = pixels.rotate_clockwise(arr, (degrees % 360) // 90)
    assert np.array_equal(got, _turn_direct(arr, degrees))


def test_four_quarter_turns_restore():
    arr = RNG.integers(0, 256, size=(4, 9, 1), dtype=np.uint8)
    out = arr
    for _ in range(4):
        out = pixels.rotate_clockwise(out, 1)
    assert np.array_equal(out, arr)


def test_rotate_pages_job_reads_reports(spark):
    a, arr_a = _img(3, 5, 1)
    b, arr_b = _img(4, 2, 3)
    c, arr_c = _img(2, 2, 1)
    bad = Row(width=-1, height=-1, channels=-1, data=b"")
    pages = spark.createDataFrame([("k1", 0, a, None), ("k1", 1, b, None), ("k2", 0, c, None),
                                   ("k3", 0, None, "decode failed"), ("k4", 0, bad, None)],
                                  PAGE_IMAGES)
    reports = spark.createDataFrame([
        ("k1", 0, "Page number: 0\r\nRotate:  270 \r\nRotate: 90", "t", None),
        ("k1", 0, "Page number: 0\r\nRotate:  270 \r\nRotate: 90", "t", None),
        ("k1", 1, "Rotate: ?", "t", None),
        ("k3", 0, None, None, "x")], PAGE_TEXT)
    got = {(r.doc_key, r.page_idx): r for r in cleanup.rotate_pages(pages, reports).collect()}
    assert set(got) == {("k1", 0), ("k1", 1), ("k2", 0)}
    r = got[("k1", 0)]
    assert (r.rotation, r.corrected, r.image.width, r.image.height) == (270, True, 3, 5)
    assert r.image.data == _turn_direct(arr_a, 270).tobytes()
    assert (got[("k1", 1)].rotation, got[("k1", 1)].corrected) == (0, False)
    assert got[("k1", 1)].image.data == arr_b.tobytes()
    assert got[("k2", 0)].rotation == 0


def test_crop_header_drops_full_rows(spark):
    tall, arr = _img(8, 3, 3)
    short, _ = _img(2, 4, 1)
    pages = spark.createDataFrame([("a", 0, tall, None), ("b", 0, short, None),
                                   ("c", 0, None, "no image")], PAGE_IMAGES)
    got = {r.doc_key: r.image for r in cleanup.crop_header(pages, 6).collect()}
    assert set(got) == {"a", "b"}
    assert (got["a"].width, got["a"].height, got["a"].channels) == (3, 2, 3)
    assert bytes(got["a"].data) == arr[6:].tobytes()
    assert (got["b"].height, bytes(got["b"].data)) == (0, b"")


def _threshold_direct(grey, block, c):
    sigma = 0.3 * ((block - 1) / 2 - 1) + 0.8
    r = block // 2
    k = [math.exp(-((i - r) ** 2) / (2 * sigma * sigma)) for i in range(block)]
    s = sum(k)
    k = [v / s for v in k]
    h, w = grey.shape
    out = np.zeros_like(grey)
    for y in range(h):
        for x in range(w):
            total = 0.0
            for i in range(block):
                for j in range(block):
                    yy = min(max(y + i - r, 0), h - 1)
                    xx = min(max(x + j - r, 0), w - 1)
                    total += k[i] * k[j] * float(grey[yy, xx])
            out[y, x] = 255 if grey[y, x] > round(total) - c else 0
    return out


def test_adaptive_threshold_matches_direct_formula():
    grey = RNG.integers(0, 256, size=(9, 11), dtype=np.uint8)
    assert np.array_equal(pixels.adaptive_threshold(grey, 5, 3), _threshold_direct(grey, 5, 3))


def test_median_matches_direct():
    grey = RNG.integers(0, 256, size=(6, 7), dtype=np.uint8)
    got = pixels.median_blur(grey, 3)
    pad = np.pad(grey, 1, mode="edge")
    for y in range(6):
        for x in range(7):
            assert got[y, x] == int(np.median(pad[y:y + 3, x:x + 3]))
    assert np.array_equal(pixels.median_blur(grey, 1), grey)


def test_greyscale_weights():
    rgb = np.array([[[255, 0, 0], [0, 255, 0], [0, 0, 255], [10, 20, 30]]], dtype=np.uint8)
    got = pixels.to_grey(rgb)
    assert got.tolist() == [[76, 150, 29, round(0.299 * 10 + 0.587 * 20 + 0.114 * 30)]]


def test_sharpen_and_contrast_do_nothing_on_bilevel_page():
    page = np.where(RNG.random((10, 10, 1)) > 0.5, 255, 0).astype(np.uint8)
    plain = pixels.basic_cleanup(page, 3, 2, 1, False, 1.0)
    assert np.array_equal(pixels.basic_cleanup(page, 3, 2, 1, True, 2.0), plain)


def test_contrast_below_one_pulls_to_mean():
    grey = np.array([[0, 100, 200]], dtype=np.uint8)
    mean = int(grey.mean() + 0.5)
    assert pixels.contrast(grey, 0.5).tolist() == [[round(mean + 0.5 * (v - mean)) for v in (0, 100, 200)]]


def _morph_direct(grey, mask, erode):
    h, w = mask.shape
    top, left = h // 2, w // 2
    out = np.zeros_like(grey)
    for y in range(grey.shape[0]):
        for x in range(grey.shape[1]):
            vals = []
            for i in range(h):
                for j in range(w):
                    if not mask[i, j]:
                        continue
                    yy, xx = y + i - top, x + j - left
                    inside = 0 <= yy < grey.shape[0] and 0 <= xx < grey.shape[1]
                    vals.append(int(grey[yy, xx]) if inside else (255 if erode else 0))
            out[y, x] = min(vals) if erode else max(vals)
    return out


@pytest.mark.parametrize("shape,w,h", [("ellipse", 3, 3), ("rect", 2, 2), ("cross", 3, 5),
                                       ("ellipse", 5, 3)])
def test_erosion_and_dilation_match_direct(shape, w, h):
    grey = RNG.integers(0, 256, size=(7, 8), dtype=np.uint8)
    mask = pixels.structuring_element(shape, w, h)
    assert np.array_equal(pixels.morphology(grey, "erode", mask), _morph_direct(grey, mask, True))
    assert np.array_equal(pixels.morphology(grey, "dilate", mask), _morph_direct(grey, mask, False))
    opened = _morph_direct(_morph_direct(grey, mask, True), mask, False)
    assert np.array_equal(pixels.morphology(grey, "open", mask), opened)


def test_three_by_three_ellipse_is_a_cross():
    assert np.array_equal(pixels.structuring_element("ellipse", 3, 3),
                          pixels.structuring_element("cross", 3, 3))


def test_nl_means_matches_direct_formula():
    grey = RNG.integers(0, 256, size=(6, 7), dtype=np.uint8).astype(np.float64)
    h, patch, search = 20.0, 3, 5
    got = pixels.nl_means(grey.astype(np.uint8), h, patch, search)
    sr, pr = search // 2, patch // 2
    H, W = grey.shape
    for y in range(H):
        for x in range(W):
            acc = norm = 0.0
            for dy in range(-sr, sr + 1):
                for dx in range(-sr, sr + 1):
                    d = 0.0
                    for i in range(-pr, pr + 1):
                        for j in range(-pr, pr + 1):
                            p = _reflect(grey, y + i, x + j)
                            q = _reflect_shift(grey, y + i, x + j, dy, dx, sr)
                            d += (p - q) ** 2
                    d /= patch * patch
                    wgt = math.exp(-d / (h * h))
                    acc += wgt * _reflect_shift(grey, y, x, dy, dx, sr)
                    norm += wgt
            assert abs(int(got[y, x]) - round(acc / norm)) <= 1


def _reflect(a, y, x):
    """Value at (y, x) of ``a`` extended by reflection without repeating the edge."""
    h, w = a.shape
    y = -y if y < 0 else (2 * (h - 1) - y if y >= h else y)
    x = -x if x < 0 else (2 * (w - 1) - x if x >= w else x)
    return float(a[y, x])


def _reflect_shift(a, y, x, dy, dx, sr):
    """The search-shifted image (itself reflection-padded by ``sr``) read with reflection."""
    h, w = a.shape
    yy, xx = y, x
    # shifted(y, x) = a(reflect(y + dy), reflect(x + dx)) inside the page; outside, the
    # shifted plane is itself reflected at the page border.
    yy = -yy if yy < 0 else (2 * (h - 1) - yy if yy >= h else yy)
    xx = -xx if xx < 0 else (2 * (w - 1) - xx if xx >= w else xx)
    return _reflect(a, yy + dy, xx + dx)


def test_bilateral_flat_page_unchanged_and_bounded():
    flat = np.full((5, 6), 200, dtype=np.uint8)
    assert np.array_equal(pixels.bilateral(flat, 5, 50, 50), flat)
    noisy = RNG.integers(0, 256, size=(8, 8), dtype=np.uint8)
    out = pixels.bilateral(noisy, 5, 75, 75)
    assert out.min() >= noisy.min() and out.max() <= noisy.max()


def _ruled_page():
    page = np.full((40, 50), 255, dtype=np.uint8)
    page[20, 5:45] = 0          # horizontal rule
    page[3:37, 30] = 0          # vertical rule
    page[8, 8] = 0              # a speck
    return page


def test_hough_finds_the_rules_and_not_the_speck():
    found = pixels.hough_segments(_ruled_page(), votes=20, min_length=20, max_gap=2)
    horizontal = [s for s in found if s[1] == s[3] == 20]
    vertical = [s for s in found if s[0] == s[2] == 30]
    assert horizontal and vertical
    assert all(not (min(s[0], s[2]) <= 8 <= max(s[0], s[2]) and min(s[1], s[3]) <= 8 <= max(s[1], s[3]))
               for s in found)


def test_erase_lines_paints_rules_white(spark):
    page = _ruled_page()
    img = Row(width=50, height=40, channels=1, data=page.tobytes())
    pages = spark.createDataFrame([("d", 0, img, None), ("e", 0, img, None)], PAGE_IMAGES)
    # Segment coordinates in full-resolution page pixels (x100), one diagonal that stays.
    segments = spark.createDataFrame(
        [("d", 0, 4500, 2000, 500, 2000), ("d", 0, 3000, 300, 3000, 3600),
         ("d", 0, 0, 0, 4000, 3000)],
        "doc_key string, page_idx int, x1 int, y1 int, x2 int, y2 int")
    got = {r.doc_key: r for r in cleanup.erase_lines(
        pages, segments, Lines(thickness=1), scale=0.01).collect()}
    out = np.frombuffer(got["d"].image.data, dtype=np.uint8).reshape(40, 50)
    assert got["d"].erased == 2
    assert out[20, 5:45].min() == 255 and out[3:37, 30].min() == 255 and out[8, 8] == 0
    assert got["e"].erased == 0 and got["e"].image.data == page.tobytes()


def test_fused_profile_equals_separate_stages(spark):
    arr = RNG.integers(0, 256, size=(12, 9, 1), dtype=np.uint8)
    img = Row(width=9, height=12, channels=1, data=arr.tobytes())
    pages = spark.createDataFrame([("f", 0, img, None)], PAGE_IMAGES)
    reports = spark.createDataFrame([("f", 0, "Rotate: 90", "", None)], PAGE_TEXT)
    profile = Profile(basic=Basic(5, 3, 3, True, 2.0), morphology=(MorphStep("open", "rect", 2, 2),))
    fused = cleanup.preprocess_pages(pages, reports, profile).collect()[0]
    turned = cleanup.rotate_pages(pages, reports)
    basic = cleanup.binarize_pages(turned, profile.basic)
    separate = cleanup.morph_pages(basic, profile.morphology).collect()[0]
    assert fused.image == separate.image and fused.corrected
    assert [t.step for t in fused.timings] == list(cleanup.STEP_NAMES)
    assert fused.error is None


def test_disabled_stages_change_nothing(spark):
    arr = RNG.integers(0, 256, size=(6, 5, 1), dtype=np.uint8)
    img = Row(width=5, height=6, channels=1, data=arr.tobytes())
    pages = spark.createDataFrame([("g", 0, img, None)], PAGE_IMAGES)
    idle = Profile(orientation=False, basic=None)
    row = cleanup.preprocess_pages(pages, None, idle).collect()[0]
    assert row.image.data == arr.tobytes()
    assert [t.seconds for t in row.timings] == [0.0] * 5


def test_snapshots_are_named_by_stem_step_and_page(spark):
    arr = RNG.integers(0, 256, size=(6, 5, 1), dtype=np.uint8)
    img = Row(width=5, height=6, channels=1, data=arr.tobytes())
    pages = spark.createDataFrame([("h", 2, img, None)], PAGE_IMAGES)
    stems = spark.createDataFrame([("h", "scan 01")], "doc_key string, stem string")
    cleaned = cleanup.preprocess_pages(pages, None, FALLBACK, snapshots=True)
    names = [r.name for r in cleanup.snapshot_rows(cleaned, stems).collect()]
    assert sorted(names) == sorted(["scan 01_before_orientation_page_2",
                                    "scan 01_after_orientation_page_2",
                                    "scan 01_original_page_2", "scan 01_basic_page_2"])


def test_unknown_profile_names_are_rejected():
    from scanyard.pages.profiles import Denoise
    with pytest.raises(ValueError):
        Denoise("gaussian")
    with pytest.raises(ValueError):
        MorphStep("tophat")


def test_output_batches_split_by_bytes(spark, monkeypatch):
    monkeypatch.setattr(cleanup, "OUTPUT_BATCH_BYTES", 1)
    arr = RNG.integers(0, 256, size=(6, 5, 1), dtype=np.uint8)
    img = Row(width=5, height=6, channels=1, data=arr.tobytes())
    pages = spark.createDataFrame([("s", i, img, None) for i in range(7)], PAGE_IMAGES)
    got = cleanup.preprocess_pages(pages.coalesce(1), None, FALLBACK, snapshots=True).collect()
    assert sorted(r.page_idx for r in got) == list(range(7))
    assert all(len(r.snapshots) == 4 for r in got)


@pytest.mark.parametrize("h,expect_shortcut", [(10, True), (15, False)])
def test_nl_means_shortcut_is_exact_on_bilevel_pages(h, expect_shortcut):
    page = np.where(RNG.random((14, 11)) > 0.7, 0, 255).astype(np.uint8)
    assert pixels.nl_means_changes_nothing(page, h, 7, 21) == expect_shortcut
    full = pixels.nl_means_full(page, h, 7, 21)
    assert np.array_equal(pixels.nl_means(page, h, 7, 21), full)
    if expect_shortcut:
        assert np.array_equal(full, page)


def test_hough_finds_rules_through_speckle():
    rng = np.random.default_rng(5)
    page = np.full((300, 240), 255, dtype=np.uint8)
    page[rng.random(page.shape) < 0.08] = 0   # scattered specks
    page[150, 20:220] = 0                     # a horizontal rule
    page[30:280, 120] = 0                     # a vertical rule
    found = pixels.hough_segments(page, votes=60, min_length=120, max_gap=4)
    assert any(abs(s[1] - 150) <= 1 and abs(s[3] - 150) <= 1 and abs(s[0] - s[2]) >= 190
               for s in found)
    assert any(abs(s[0] - 120) <= 1 and abs(s[2] - 120) <= 1 and abs(s[1] - s[3]) >= 240
               for s in found)


def _runs(ink, votes, min_length, max_gap):
    """Every run of ink that meets the limits, by looking at each line of each direction on its own."""
    lines = {}
    for y, x in np.argwhere(ink).tolist():
        for angle in range(180):
            c, s = np.float32(np.cos(np.deg2rad(angle))), np.float32(np.sin(np.deg2rad(angle)))
            x32, y32 = np.float32(x), np.float32(y)
            lines.setdefault((angle, int(np.rint(c * x32 + s * y32))), []).append(
                (int(np.rint(c * y32 - s * x32)), y, x))
    for pixels_on_line in lines.values():
        if len(pixels_on_line) < votes:
            continue
        run = []
        for pixel in [*sorted(pixels_on_line), (10 ** 9, 0, 0)]:
            if run and pixel[0] - run[-1][0] > max_gap + 1:
                if np.hypot(run[-1][1] - run[0][1], run[-1][2] - run[0][2]) >= min_length:
                    yield {(y, x) for _, y, x in run}
                run = []
            run.append(pixel)


def test_line_search_leaves_no_line_that_meets_the_limits():
    rng = np.random.default_rng(8)
    for limits in ((12, 10, 2), (8, 14, 1), (15, 6, 4)):
        page = np.full((40, 34), 255, dtype=np.uint8)
        page[rng.random(page.shape) < 0.25] = 0
        page[20, 3:30] = page[5:36, 12] = 0
        for k in range(25):
            page[8 + k, 4 + k] = 0
        ink = page < 128
        found = pixels.hough_segments(page, *limits)
        assert found and any(_runs(ink, *limits))
        ends = [{(y1, x1), (y2, x2)} for x1, y1, x2, y2 in found]
        assert all(ink[y, x] for pair in ends for y, x in pair)
        assert all(np.hypot(x1 - x2, y1 - y2) >= limits[1] for x1, y1, x2, y2 in found)
        for x1, y1, x2, y2 in found:  # wipe the segments out, with the pixels right beside them
            for t in np.linspace(0, 1, 200):
                y, x = round(y1 + t * (y2 - y1)), round(x1 + t * (x2 - x1))
                ink[max(y - 1, 0):y + 2, max(x - 1, 0):x + 2] = False
        assert not any(_runs(ink, *limits))


def test_finished_page_snapshot_only_for_chosen_documents(spark):
    arr = RNG.integers(0, 256, size=(6, 5, 1), dtype=np.uint8)
    img = Row(width=5, height=6, channels=1, data=arr.tobytes())
    pages = spark.createDataFrame([("pdf", 0, img, None), ("tif", 0, img, None)], PAGE_IMAGES)
    cleaned = cleanup.preprocess_pages(pages, None, FALLBACK, snapshots=True, final_snapshot=True)
    chosen = spark.createDataFrame([("pdf",)], "doc_key string")
    shots = cleanup.snapshot_rows(cleaned, None, final_for=chosen)
    plan = shots._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") + plan.count("MapInPandas") == 1  # one cleanup pass
    rows = shots.collect()
    debug = [r for r in rows if r.step == "debug"]
    assert [r.doc_key for r in debug] == ["pdf"] and debug[0].name == "pdf_debug_page_0"
    finished = [r for r in cleaned.collect() if r.doc_key == "pdf"][0].image
    assert debug[0].image == finished
    assert sum(1 for r in rows if r.doc_key == "tif") == 4


def test_threshold_of_a_bilevel_page_in_bands_is_that_of_the_formula(monkeypatch):
    monkeypatch.setattr(pixels, "BAND_ROWS", 7)
    page = np.where(np.random.default_rng(5).random((40, 33)) < 0.8, 0, 255).astype(np.uint8)
    for block in (3, 15, 21):
        kernel = pixels._gauss_kernel(block, 0.3 * ((block - 1) / 2 - 1) + 0.8)
        mean = np.rint(pixels._separable(page, kernel, "edge"))
        assert np.array_equal(pixels.adaptive_threshold(page, block, 11), np.where(page > mean - 11, 255, 0))


@pytest.mark.parametrize("shape", [(23, 12), (2, 9), (1, 1)])
def test_non_local_means_in_bands_is_the_plain_formula(monkeypatch, shape):
    monkeypatch.setattr(pixels, "NLM_CHUNK_ELEMENTS", 1)
    monkeypatch.setattr(pixels, "NLM_LEAST_ROWS", 8)
    page = np.random.default_rng(5).integers(100, 140, shape).astype(np.uint8)
    near = np.pad(page.astype(float), 4, mode="reflect")
    total = weights = 0
    for dy in range(9):
        for dx in range(9):
            other = near[dy:dy + shape[0], dx:dx + shape[1]]
            w = np.exp(-np.lib.stride_tricks.sliding_window_view(
                np.pad((page - other) ** 2, 2, mode="reflect"), (5, 5)).mean(axis=(2, 3)) / 100)
            total, weights = total + w * other, weights + w
    assert np.abs(pixels.nl_means_full(page, 10, 5, 9) - total / weights).max() <= 0.5001


def test_few_rows_of_a_batch_are_unpacked_at_a_time():
    class Batch:
        num_rows, nbytes = 1000, 1000

        def slice(self, start, count):
            assert count <= cleanup.ROWS_AT_ONCE
            return type("Part", (), {"to_pylist": lambda _: list(range(start, min(start + count, 1000)))})()

    assert list(cleanup._rows(Batch())) == list(range(1000))
