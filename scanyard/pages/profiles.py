"""Cleanup profiles: which page stages run, and with which settings.

A profile is a frozen value built on the driver and passed to the page jobs.  Stages run in
a fixed order (orientation, basic, denoise, morphology, lines); a stage set to ``None`` or
switched off changes nothing.  Unknown method or operation names are rejected here, before
any job starts.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Shortest rule, in pixels, that a rescaled profile still looks for.
MIN_RULE = 12

DENOISE_METHODS = ("nlm", "bilateral")
MORPH_OPERATIONS = ("erode", "dilate", "open", "close")
ELEMENT_SHAPES = ("ellipse", "cross", "rect")


@dataclass(frozen=True)
class Basic:
    block: int = 15
    c: float = 11
    median: int = 3
    sharpen: bool = True
    contrast: float = 2.0


@dataclass(frozen=True)
class Denoise:
    method: str = "nlm"
    h: float = 10
    patch: int = 7
    search: int = 21
    diameter: int = 9
    sigma_color: float = 75
    sigma_space: float = 75

    def __post_init__(self):
        if self.method not in DENOISE_METHODS:
            raise ValueError(f"unknown denoise method {self.method!r}")


@dataclass(frozen=True)
class MorphStep:
    operation: str = "open"
    shape: str = "ellipse"
    width: int = 3
    height: int = 3
    iterations: int = 1

    def __post_init__(self):
        if self.operation not in MORPH_OPERATIONS:
            raise ValueError(f"unknown morphological operation {self.operation!r}")
        if self.shape not in ELEMENT_SHAPES:
            raise ValueError(f"unknown structuring element {self.shape!r}")


@dataclass(frozen=True)
class Lines:
    votes: int = 100
    min_length: int = 50
    max_gap: int = 10
    thickness: int = 3
    tolerance: float = 10.0
    horizontal: bool = True
    vertical: bool = True


@dataclass(frozen=True)
class Profile:
    orientation: bool = True
    basic: Basic | None = field(default_factory=Basic)
    denoise: Denoise | None = None
    morphology: tuple[MorphStep, ...] = ()
    lines: Lines | None = None
    snapshots: bool = True

    def for_resolution(self, factor: float) -> "Profile":
        """The same profile for pages rendered at ``factor`` times the 400 dpi size.

        Pixel distances in the line settings shrink with the page; votes shrink with line
        length.  Floors keep a thumbnail-sized render from taking specks of text for rules
        (a rule must still span ``MIN_RULE`` pixels).  Filter windows stay as they are.
        """
        if self.lines is None:
            return self
        scaled = replace(self.lines,
                         votes=max(MIN_RULE, int(round(self.lines.votes * factor))),
                         min_length=max(MIN_RULE, int(round(self.lines.min_length * factor))),
                         max_gap=max(1, int(round(self.lines.max_gap * factor))),
                         thickness=max(1, int(round(self.lines.thickness * factor))))
        return replace(self, lines=scaled)


# Profiles of the intake service (settings in natural order: block / C / median / sharpen /
# contrast; votes / length / gap / thickness / tolerance).
FALLBACK = Profile()
SHIPPED = Profile(
    denoise=Denoise("nlm", h=10, patch=7, search=21),
    morphology=(MorphStep("open", "ellipse", 3, 3, 1), MorphStep("close", "ellipse", 2, 2, 1)),
    lines=Lines(100, 50, 10, 3, 10.0))
CLEAN = Profile(basic=Basic(15, 11, 1, False, 1.2), snapshots=False)
BORN_DIGITAL = Profile(orientation=False, basic=Basic(11, 8, 1, False, 1.0), snapshots=False)
NOISY_FAX = Profile(
    basic=Basic(21, 15, 5, True, 2.5),
    denoise=Denoise("nlm", h=15, patch=9, search=25),
    morphology=(MorphStep("open", "ellipse", 3, 3, 2), MorphStep("close", "ellipse", 2, 2, 1)),
    lines=Lines(80, 30, 15, 5, 15.0))
FORM = Profile(morphology=(MorphStep("open", "ellipse", 2, 2, 1),),
               lines=Lines(150, 80, 5, 7, 5.0))

PROFILES = {"fallback": FALLBACK, "shipped": SHIPPED, "clean": CLEAN,
            "born_digital": BORN_DIGITAL, "noisy_fax": NOISY_FAX, "form": FORM}

# Stored page renders are about 1/100 of the 400 dpi page size in each direction.
RENDER_SCALE = 0.01
