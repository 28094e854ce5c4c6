"""Page-table jobs: turning, cropping and cleaning page images across the cluster.

Each job takes a DataFrame of pages (``doc_key, page_idx, image`` with ``image`` a
``struct<width, height, channels, data>``) and returns a DataFrame of the same shape plus
its own columns.  Pixel work runs in ``mapInArrow`` over Arrow batches of pages; enabled
stages of a profile are fused into one pass so a page crosses into Python once.  Pages
that cannot be processed keep their row and get an ``error``; they never fail the job.

Filters and column selections are applied before the Python step, since Catalyst cannot
push them through it.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanyard.functions import osd
from scanyard.functions.segments import is_horizontal, is_vertical, segment_angle, segment_kind
from scanyard.pages import pixels
from scanyard.pages.profiles import FALLBACK, Basic, Denoise, Lines, MorphStep, Profile

IMAGE_DDL = "struct<width:int,height:int,channels:int,data:binary>"
TIMING_DDL = "array<struct<step:string,seconds:double>>"
SNAPSHOT_DDL = f"array<struct<step:string,image:{IMAGE_DDL}>>"

# Step names of the timing log, in run order.
STEP_NAMES = ("orientation_correction", "basic", "noise_removal", "morphological_operations",
              "line_removal")


def valid_pages(pages: DataFrame) -> DataFrame:
    """Pages with a decoded image of positive width and height."""
    img = F.col("image")
    return pages.where(img.isNotNull() & (img["width"] > 0) & (img["height"] > 0))


def _page_partitions(pages: DataFrame) -> int:
    """Partitions for pixel work: the page scan's splits, and at least one per core."""
    spark = pages.sparkSession
    return max(spark.sparkContext.defaultParallelism, pages.rdd.getNumPartitions())


def spread(pages: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Repartition before costly pixel work when the input arrives in too few partitions.

    A small table stored as one row group is read by one task; pixel stages are CPU-bound,
    so they are spread over the cluster's cores first.  Large inputs keep their scan splits.
    """
    spark = pages.sparkSession
    wanted = min_partitions or spark.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < wanted:
        return pages.repartition(wanted, "doc_key", "page_idx")
    return pages


def join_by_page(pages: DataFrame, facts: DataFrame, how: str = "left") -> DataFrame:
    """Join per-page ``facts`` onto ``pages`` by (doc_key, page_idx), ready for pixel work.

    Both sides are hash-partitioned by the page key into an explicit number of partitions
    (the page scan's splits, at least one per core).  The join then needs no further
    shuffle, and adaptive execution, which merges small partitions by bytes, does not
    fold many CPU-heavy small pages into one task.
    """
    n = _page_partitions(pages)
    keys = ["doc_key", "page_idx"]
    return pages.repartition(n, *keys).join(facts.repartition(n, *keys), keys, how)


def crop_header(pages: DataFrame, header_rows: int = 60) -> DataFrame:
    """Drop the top ``header_rows`` pixel rows of each page, natively (no Python).

    The data loses its first ``header_rows * width * channels`` bytes; height becomes
    ``max(0, height - header_rows)``, and the data is empty for pages no taller than that.
    """
    img = F.col("image")
    height = F.greatest(F.lit(0), img["height"] - F.lit(header_rows))
    data = F.when(img["height"] <= header_rows, F.lit(b"")).otherwise(
        F.expr(f"substring(image.data, {header_rows} * image.width * image.channels + 1)"))
    cropped = F.struct(img["width"].alias("width"), height.alias("height"),
                       img["channels"].alias("channels"), data.alias("data"))
    return valid_pages(pages).select("doc_key", "page_idx", cropped.alias("image"))


# --- Arrow helpers -----------------------------------------------------------------------

def _image_array(images: list) -> pa.StructArray:
    return pa.array(images, type=pa.struct([("width", pa.int32()), ("height", pa.int32()),
                                            ("channels", pa.int32()), ("data", pa.binary())]))


def _as_struct(img: np.ndarray) -> dict:
    h, w, c = img.shape
    return {"width": w, "height": h, "channels": c, "data": img.tobytes()}


def page_array(row: dict) -> np.ndarray:
    """The page image of an Arrow row as a (height, width, channels) uint8 array."""
    im = row["image"]
    return pixels.from_bytes(im["width"], im["height"], im["channels"], im["data"])


# Bytes of pixel data after which a page job hands its rows back to Spark.
OUTPUT_BATCH_BYTES = 16 * 1024 * 1024
# Rows that exist as Python objects at a time.
ROWS_AT_ONCE = 256


def _payload_bytes(result: dict) -> int:
    """Pixel bytes a page's result carries (its image and any stage snapshots)."""
    total = 0
    for value in result.values():
        if isinstance(value, dict) and "data" in value:
            total += len(value["data"])
        elif isinstance(value, list):
            total += sum(len(v["image"]["data"]) for v in value
                         if isinstance(v, dict) and isinstance(v.get("image"), dict))
    return total


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch as dictionaries.  A page's pixels are large, so only a few are unpacked ahead."""
    some = max(1, min(ROWS_AT_ONCE, batch.num_rows * OUTPUT_BATCH_BYTES // max(batch.nbytes, 1)))
    for start in range(0, batch.num_rows, some):
        yield from batch.slice(start, some).to_pylist()


def map_pages(pages: DataFrame, per_page, out_fields: dict[str, str],
               per_task=None) -> DataFrame:
    """Run ``per_page(row) -> dict`` over every row in Arrow batches.

    ``out_fields`` maps output column to DDL type; ``doc_key`` and ``page_idx`` are kept.
    A page that raises gets nulls and its message in ``error``.  With ``per_task``, the
    page function is built by ``per_task()`` once in each task (to load a model once).
    """
    fields = {"doc_key": "string", "page_idx": "int", **out_fields, "error": "string"}
    ddl = ", ".join(f"{k} {v}" for k, v in fields.items())
    names = list(fields)

    def emit(out):
        arrays = []
        for k in names:
            if fields[k] == IMAGE_DDL:
                arrays.append(_image_array(out[k]))
            else:
                arrays.append(pa.array(out[k], type=_ARROW_TYPES.get(fields[k])))
        return pa.RecordBatch.from_arrays(arrays, names=names)

    def run(batches):
        nonlocal per_page
        if per_task is not None:
            per_page = per_task()
        out, held = {k: [] for k in names}, 0
        for batch in batches:
            for row in _rows(batch):
                try:
                    result = per_page(row)
                    error = result.pop("error", None)
                except Exception as exc:
                    result, error = {}, f"{type(exc).__name__}: {exc}"
                out["doc_key"].append(row["doc_key"])
                out["page_idx"].append(row["page_idx"])
                for k in names[2:-1]:
                    out[k].append(result.get(k))
                out["error"].append(error)
                held += _payload_bytes(result)
                # A page can come back with several images (stage snapshots): hand rows
                # back once they hold OUTPUT_BATCH_BYTES, not only at the end of a batch.
                if held >= OUTPUT_BATCH_BYTES:
                    yield emit(out)
                    out, held = {k: [] for k in names}, 0
            if out["doc_key"]:
                yield emit(out)
                out, held = {k: [] for k in names}, 0

    return pages.mapInArrow(run, ddl)


_ARROW_TYPES = {
    "string": pa.string(), "int": pa.int32(), "boolean": pa.bool_(), "double": pa.float64(),
    TIMING_DDL: pa.list_(pa.struct([("step", pa.string()), ("seconds", pa.float64())])),
    SNAPSHOT_DDL: pa.list_(pa.struct([("step", pa.string()), ("image", pa.struct(
        [("width", pa.int32()), ("height", pa.int32()), ("channels", pa.int32()),
         ("data", pa.binary())]))])),
}


# --- single-stage jobs ---------------------------------------------------------------------

def rotate_pages(pages: DataFrame, page_text: DataFrame) -> DataFrame:
    """Turn each page clockwise by the angle of its orientation report, growing the canvas.

    The angle comes from the page's recogniser report (0 when missing or unreadable); only
    the small (doc_key, page_idx, rotation) side is computed from the reports before the join.
    """
    angles = (page_text.select("doc_key", "page_idx", osd.rotation(F.col("osd")).alias("rotation"))
              .dropDuplicates(["doc_key", "page_idx"]))
    joined = (join_by_page(valid_pages(pages).select("doc_key", "page_idx", "image"), angles)
              .withColumn("rotation", F.coalesce(F.col("rotation"), F.lit(0))))

    def turn(row):
        quarter = (row["rotation"] % 360) // 90
        return {"rotation": row["rotation"], "corrected": quarter != 0,
                "image": _as_struct(pixels.rotate_clockwise(page_array(row), quarter))}

    out = map_pages(joined, turn,
                     {"rotation": "int", "corrected": "boolean", "image": IMAGE_DDL})
    return out.drop("error")


def binarize_pages(pages: DataFrame, basic: Basic = Basic()) -> DataFrame:
    """Greyscale, adaptive threshold, median blur, sharpen and contrast each page."""
    def clean(row):
        return {"image": _as_struct(pixels.basic_cleanup(
            page_array(row), basic.block, basic.c, basic.median, basic.sharpen, basic.contrast))}
    return map_pages(spread(valid_pages(pages).select("doc_key", "page_idx", "image")), clean,
                      {"image": IMAGE_DDL})


def _denoise(img: np.ndarray, d: Denoise) -> np.ndarray:
    grey = pixels.to_grey(img)
    if d.method == "nlm":
        return pixels.nl_means(grey, d.h, d.patch, d.search)[:, :, None]
    return pixels.bilateral(grey, d.diameter, d.sigma_color, d.sigma_space)[:, :, None]


def denoise_pages(pages: DataFrame, denoise: Denoise = Denoise()) -> DataFrame:
    """Non-local means or bilateral filtering of each page."""
    def clean(row):
        return {"image": _as_struct(_denoise(page_array(row), denoise))}
    return map_pages(spread(valid_pages(pages).select("doc_key", "page_idx", "image")), clean,
                      {"image": IMAGE_DDL})


def _morph(img: np.ndarray, steps: tuple[MorphStep, ...]) -> np.ndarray:
    grey = pixels.to_grey(img)
    for s in steps:
        mask = pixels.structuring_element(s.shape, s.width, s.height)
        grey = pixels.morphology(grey, s.operation, mask, s.iterations)
    return grey[:, :, None]


def morph_pages(pages: DataFrame, steps: tuple[MorphStep, ...] = (MorphStep(),)) -> DataFrame:
    """Apply an ordered list of erosion, dilation, opening and closing steps to each page."""
    def clean(row):
        return {"image": _as_struct(_morph(page_array(row), steps))}
    return map_pages(spread(valid_pages(pages).select("doc_key", "page_idx", "image")), clean,
                      {"image": IMAGE_DDL})


SEGMENT_DDL = "array<struct<x1:int,y1:int,x2:int,y2:int>>"
_ARROW_TYPES[SEGMENT_DDL] = pa.list_(pa.struct([("x1", pa.int32()), ("y1", pa.int32()),
                                                ("x2", pa.int32()), ("y2", pa.int32())]))


def _segments_of(img: np.ndarray, lines: Lines) -> list[dict]:
    found = pixels.hough_segments(pixels.to_grey(img), lines.votes, lines.min_length,
                                  lines.max_gap)
    return [{"x1": a, "y1": b, "x2": c, "y2": d} for a, b, c, d in found]


def detect_segments(pages: DataFrame, lines: Lines = Lines(), basic: Basic | None = Basic()) -> DataFrame:
    """Straight segments on each (cleaned) page, one row per segment.

    Segments are found on ink, after the basic cleanup when ``basic`` is given.
    """
    def find(row):
        img = page_array(row)
        if basic is not None:
            img = pixels.basic_cleanup(img, basic.block, basic.c, basic.median, basic.sharpen,
                                       basic.contrast)
        return {"segments": _segments_of(img, lines)}
    found = map_pages(spread(valid_pages(pages).select("doc_key", "page_idx", "image")), find,
                       {"segments": SEGMENT_DDL})
    return found.select("doc_key", "page_idx", F.inline("segments"))


def rule_segments(segments: DataFrame, lines: Lines, scale: float = 1.0) -> DataFrame:
    """Per page, the segments to erase (horizontal and/or vertical within tolerance), scaled."""
    kind = segment_kind(segment_angle(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")),
                        lines.tolerance)
    wanted = [k for k, on in (("horizontal", lines.horizontal), ("vertical", lines.vertical)) if on]
    seg = F.struct(*[F.round(F.col(c) * F.lit(scale)).cast("int").alias(c)
                     for c in ("x1", "y1", "x2", "y2")])
    return (segments.where(kind.isin(wanted))
            .groupBy("doc_key", "page_idx").agg(F.collect_list(seg).alias("segments")))


def erase_lines(pages: DataFrame, segments: DataFrame, lines: Lines = Lines(),
                scale: float = 1.0) -> DataFrame:
    """Paint the horizontal and vertical rules of each page white at ``lines.thickness``.

    ``segments`` are in page coordinates times 1/``scale``; pages with none are unchanged.
    The segment lists (a few coordinates per page) are joined to the pages, not the reverse.
    """
    rules = rule_segments(segments, lines, scale)
    joined = join_by_page(valid_pages(pages).select("doc_key", "page_idx", "image"), rules)

    def paint(row):
        grey = pixels.to_grey(page_array(row))
        grey = pixels.draw_lines(grey, [(s["x1"], s["y1"], s["x2"], s["y2"]) for s in row["segments"] or []],
                                 lines.thickness)
        return {"image": _as_struct(grey[:, :, None]), "erased": len(row["segments"] or [])}

    return map_pages(joined, paint, {"image": IMAGE_DDL, "erased": "int"})


# --- the fused cleanup -----------------------------------------------------------------------

def _is_rule(angle: np.ndarray, lines: Lines, slack: float = 0) -> np.ndarray:
    """Which absolute angles are those of rules that ``lines`` erases."""
    horizontal = is_horizontal(angle, lines.tolerance + slack)
    return horizontal & lines.horizontal | ~horizontal & is_vertical(angle, lines.tolerance + slack) & lines.vertical


def _run_profile(img: np.ndarray, quarter: int, profile: Profile, keep_snapshots: bool,
                 final_snapshot: bool = False):
    timings, shots = [], []

    def shot(step, a):
        if keep_snapshots:
            shots.append({"step": step, "image": _as_struct(a)})

    def timed(step, fn, a):
        t0 = time.perf_counter()
        out = fn(a)
        timings.append({"step": step, "seconds": time.perf_counter() - t0})
        return out

    if profile.orientation:
        shot("before_orientation", img)
        img = timed(STEP_NAMES[0], lambda a: pixels.rotate_clockwise(a, quarter), img)
        shot("after_orientation", img)
    else:
        timings.append({"step": STEP_NAMES[0], "seconds": 0.0})
    shot("original", img)
    b = profile.basic
    if b is not None:
        img = timed(STEP_NAMES[1], lambda a: pixels.basic_cleanup(
            a, b.block, b.c, b.median, b.sharpen, b.contrast), img)
        shot("basic", img)
    else:
        timings.append({"step": STEP_NAMES[1], "seconds": 0.0})
    if profile.denoise is not None:
        img = timed(STEP_NAMES[2], lambda a: _denoise(a, profile.denoise), img)
        shot("denoise", img)
    else:
        timings.append({"step": STEP_NAMES[2], "seconds": 0.0})
    if profile.morphology:
        img = timed(STEP_NAMES[3], lambda a: _morph(a, profile.morphology), img)
        shot("morph", img)
    else:
        timings.append({"step": STEP_NAMES[3], "seconds": 0.0})
    if profile.lines is not None:
        lines = profile.lines

        def erase(a):
            grey = pixels.to_grey(a)
            # A segment's ends may lie a pixel off its line, which turns short ones by a degree or two.
            around = np.arange(180)
            found = np.array(pixels.hough_segments(
                grey, lines.votes, lines.min_length, lines.max_gap,
                directions=around[_is_rule(np.abs(around - 90.0), lines, slack=2)])).reshape(-1, 4)
            angle = np.abs(np.degrees(np.arctan2(found[:, 3] - found[:, 1], found[:, 2] - found[:, 0])))
            return pixels.draw_lines(grey, found[_is_rule(angle, lines)].tolist(), lines.thickness)[:, :, None]
        img = timed(STEP_NAMES[4], erase, img)
        shot("lines", img)
    else:
        timings.append({"step": STEP_NAMES[4], "seconds": 0.0})
    if final_snapshot:
        shot("debug", img)
    return img, timings, shots


def clean_page(page: np.ndarray, rotation: int, profile: Profile) -> np.ndarray:
    """One page turned clockwise by ``rotation`` degrees and cleaned by ``profile``."""
    return _run_profile(page, rotation % 360 // 90, profile, keep_snapshots=False)[0]


def preprocess_pages(pages: DataFrame, page_text: DataFrame | None = None,
                     profile: Profile = FALLBACK, snapshots: bool = False,
                     final_snapshot: bool = False) -> DataFrame:
    """Apply a cleanup profile to every page in one pass.

    Stages run in order (orientation from the page's report, basic, denoise, morphology,
    lines); disabled stages change nothing but still get a timing entry of 0.  Output:
    ``doc_key, page_idx, rotation, corrected, image, timings`` (and ``snapshots`` of each
    enabled stage when asked and the profile keeps them, with the finished page as step
    ``debug`` when ``final_snapshot``), plus ``error``.
    """
    base = valid_pages(pages).select("doc_key", "page_idx", "image")
    if page_text is not None and profile.orientation:
        angles = (page_text.select("doc_key", "page_idx",
                                   osd.rotation(F.col("osd")).alias("rotation"))
                  .dropDuplicates(["doc_key", "page_idx"]))
        base = join_by_page(base, angles)
    else:
        base = spread(base.withColumn("rotation", F.lit(None).cast("int")))
    base = base.withColumn("rotation", F.coalesce(F.col("rotation"), F.lit(0)))
    keep = snapshots and profile.snapshots

    def clean(row):
        quarter = (row["rotation"] % 360) // 90
        img, timings, shots = _run_profile(page_array(row), quarter, profile, keep,
                                           keep and final_snapshot)
        out = {"rotation": row["rotation"], "corrected": profile.orientation and quarter != 0,
               "image": _as_struct(img), "timings": timings}
        if keep:
            out["snapshots"] = shots
        return out

    fields = {"rotation": "int", "corrected": "boolean", "image": IMAGE_DDL, "timings": TIMING_DDL}
    if keep:
        fields["snapshots"] = SNAPSHOT_DDL
    return map_pages(base, clean, fields)


def stage_timings(cleaned: DataFrame) -> DataFrame:
    """One row per page and cleanup step, from the output of ``preprocess_pages``."""
    return cleaned.select("doc_key", "page_idx", F.inline("timings"))


def snapshot_rows(cleaned: DataFrame, stems: DataFrame | None = None,
                  final_for: DataFrame | None = None) -> DataFrame:
    """Each kept stage image as a row named ``{stem}_{step}_page_{i}``.

    ``stems`` maps doc_key to the file stem; without it the doc_key stands in for the stem.
    The finished-page (``debug``) images are kept only for the documents in ``final_for``
    (doc_key), or for all when it is not given.  The folder is the stage name, so a writer
    can partition by it.
    """
    # Stem and final-image mark come in one join, before a page's images become rows of their own.
    facts = None if stems is None else stems.select("doc_key", "stem")
    if final_for is not None:
        finals = final_for.select("doc_key").distinct().withColumn("_final", F.lit(True))
        facts = finals if facts is None else facts.join(finals, "doc_key", "full")
    pages = cleaned if facts is None else cleaned.join(facts, "doc_key", "left")
    stem = F.col("doc_key" if stems is None else "stem").alias("stem")
    final = F.lit(True) if final_for is None else F.col("_final").isNotNull()
    rows = pages.select("doc_key", "page_idx", stem, final.alias("_final"), F.inline("snapshots")) \
        .where((F.col("step") != "debug") | F.col("_final"))
    name = F.concat_ws("_", F.col("stem"), F.col("step"),
                       F.concat(F.lit("page_"), F.col("page_idx").cast("string")))
    return rows.select("doc_key", "page_idx", "stem", "step", name.alias("name"),
                       F.col("step").alias("folder"), "image")


def write_snapshots(snapshots: DataFrame, path: str) -> None:
    """Write kept stage images as Parquet, one folder per stage."""
    snapshots.write.mode("overwrite").partitionBy("folder").parquet(path)

