"""Column expressions shared by the operators; each takes and returns ``Column``."""

from plankset.functions.classes import class_cell, parent_child, strip_parent
from plankset.functions.lineage import (
    common_segment_prefix,
    lineage_path,
    path_leaf,
    path_parent,
    rebuild_lineage,
)
from plankset.functions.paths import cutout_path, file_ext, original_path

__all__ = [
    "class_cell",
    "common_segment_prefix",
    "cutout_path",
    "file_ext",
    "lineage_path",
    "original_path",
    "parent_child",
    "path_leaf",
    "path_parent",
    "rebuild_lineage",
    "strip_parent",
]
