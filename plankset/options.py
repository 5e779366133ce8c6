"""Run options of a dataset build.

The defaults are those of the sample configuration: regroup at ``level1``, keep 15 % of every class
for validation and 15 % for test, treat images as grey, cut the 31-row scale bar, threshold the
inverted image at 4, no morphological closing, save only the particle, and drop seven positional
native features.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict, dataclass, field


@dataclass(frozen=True)
class SplitOptions:
    """Fractions of every class that go to validation and test; the rest is train."""

    val: float = 0.15
    test: float = 0.15
    seed: int = 1

    def __post_init__(self) -> None:
        if self.val < 0 or self.test < 0 or self.val + self.test > 1:
            raise ValueError(f"split fractions must be >= 0 and sum to at most 1: {self}")


@dataclass(frozen=True)
class ImageOptions:
    """How an image is turned into a particle mask."""

    grayscale: bool = True
    crop: int = 31
    decorner: bool = False
    threshold: int = 4
    dilate_erode: int = 0
    save_particle: bool = True

    def fingerprint(self) -> str:
        """Short stable hash, stored with features so that changed options invalidate them."""
        text = json.dumps(asdict(self), sort_keys=True)
        return hashlib.sha1(text.encode()).hexdigest()[:12]


# Native features that describe where an object sat in its frame, not what it looks like.
USELESS_NATIVE_FEATURES = ("tag", "x", "y", "bx", "by", "xstart", "ystart")


@dataclass(frozen=True)
class DatasetOptions:
    """Everything a dataset build needs besides its input tables."""

    dataset: str = "Test"
    level: str = "level1"
    split: SplitOptions = field(default_factory=SplitOptions)
    images: ImageOptions = field(default_factory=ImageOptions)
    useless_features: tuple[str, ...] = USELESS_NATIVE_FEATURES
