"""Lineages of curated classes, rebuilt from the lineages of their members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plankset.functions.classes import parent_child, strip_parent
from plankset.functions.lineage import common_segment_prefix, rebuild_lineage


def common_lineage(members: DataFrame) -> DataFrame:
    """``(taxon, common)``: per class, the deepest path shared by its members' distinct lineages.

    ``members`` holds ``taxon`` and ``lineage``. Distinct pairs are taken first, so the per-class
    aggregate sees one row per member taxon, not one per object. The least and greatest lineage,
    as arrays of segments, bound the set; their common prefix is that of every member.
    """
    pairs = members.select("taxon", "lineage").distinct()
    seg = F.split(F.col("lineage"), "/")
    bounds = pairs.groupBy("taxon").agg(F.min(seg).alias("_lo"), F.max(seg).alias("_hi"))
    return bounds.select(
        "taxon",
        common_segment_prefix(F.array_join("_lo", "/"), F.array_join("_hi", "/")).alias("common"))


def class_lineages(members: DataFrame) -> DataFrame:
    """``(taxon, lineage)``: each class's rebuilt lineage, ending in the class's own name."""
    return common_lineage(members).select(
        "taxon", rebuild_lineage(F.col("common"), F.col("taxon")).alias("lineage"))


def class_name_forms(classes: DataFrame) -> DataFrame:
    """``(taxon, base, path_form)`` for each distinct class name."""
    return classes.select("taxon").distinct().select(
        "taxon", strip_parent(F.col("taxon")).alias("base"), parent_child(F.col("taxon")).alias("path_form"))
