"""File names and dataset-relative paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_ext(name: Column) -> Column:
    """Trailing run of ASCII letters and digits right after a ``.``, else ``''``; case kept."""
    return F.regexp_extract(name, r"\.([A-Za-z0-9]+)$", 1)


def original_path(objid: Column, ext: Column) -> Column:
    """Where an object's original image is kept: ``orig_imgs/<objid>.<ext>``; null propagates."""
    return F.concat(F.lit("orig_imgs/"), objid.cast("string"), F.lit("."), ext)


def cutout_path(objid: Column, taxon: Column) -> Column:
    """Where an object's cut-out is kept: ``imgs/<class>/<objid>.png``, the class name as is."""
    return F.concat(F.lit("imgs/"), taxon, F.lit("/"), objid.cast("string"), F.lit(".png"))
