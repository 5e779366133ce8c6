"""Taxonomic lineages as root-first paths such as ``/living/Crustacea/Copepoda``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plankset.functions.classes import parent_child, strip_parent


def lineage_path(names: Column) -> Column:
    """A leaf-first list of names as a root-first path: ``['c', 'b', 'a']`` gives ``/a/b/c``."""
    return F.concat(F.lit("/"), F.array_join(F.reverse(names), "/"))


def path_leaf(path: Column) -> Column:
    """The last ``/``-separated segment."""
    return F.substring_index(path, "/", -1)


def path_parent(path: Column) -> Column:
    """Everything before the last segment; ``''`` for a path directly under the root."""
    return F.regexp_replace(path, r"/[^/]*$", "")


def common_segment_prefix(lowest: Column, highest: Column) -> Column:
    """Longest common prefix, in whole segments, of a set of paths given its least and greatest.

    Paths are compared as arrays of segments, where the least and greatest path of a set share
    exactly the prefix that all members share. Comparing strings would be wrong: ``/a/b``,
    ``/a/b-x`` and ``/a/b/c`` share ``/a`` only. A root-only prefix is ``/``; null stays null.
    """
    lo = F.split(lowest, "/")
    hi = F.split(highest, "/")
    same = F.zip_with(lo, hi, lambda x, y: x.eqNullSafe(y))
    first_diff = F.array_position(same, False)
    keep = F.when(first_diff == 0, F.size(lo)).otherwise(first_diff - 1)
    joined = F.array_join(F.slice(lo, 1, keep), "/")
    return F.when(lowest.isNull(), F.lit(None).cast("string")).when(
        (joined == "") | (keep == 0), F.lit("/")).otherwise(joined)


def rebuild_lineage(common: Column, taxon: Column) -> Column:
    """A class's lineage that ends in the class's own name.

    Keep the common path when its last segment is the class's bare name; otherwise replace that
    segment by the class's path form. Then collapse the first ``//``.
    """
    rebuilt = F.when(path_leaf(common) == strip_parent(taxon), common).otherwise(
        F.concat(path_parent(common), F.lit("/"), parent_child(taxon)))
    return F.regexp_replace(rebuilt, r"^(.*?)//", "$1/")
