"""Class names as the curator writes them: a plain ``name`` or ``child<parent``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def class_cell(cell: Column) -> Column:
    """A grouping cell as a class name: trimmed of spaces; null, empty and ``NA`` mean unassigned."""
    trimmed = F.trim(cell)
    return F.when((trimmed == "") | (trimmed == "NA"), F.lit(None).cast("string")).otherwise(trimmed)


def strip_parent(taxon: Column) -> Column:
    """The bare name, cut at the first ``<``: ``a<b<c`` gives ``a``."""
    return F.substring_index(taxon, "<", 1)


def parent_child(taxon: Column) -> Column:
    """The path form, swapped around the last ``<``: ``a<b<c`` gives ``c/a<b``; unchanged without one."""
    return F.regexp_replace(taxon, r"^(.*)<(.*)$", "$2/$1")
