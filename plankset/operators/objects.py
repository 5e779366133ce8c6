"""Objects as landed: one current row per object, the validated subset and its extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plankset.functions.lineage import lineage_path
from plankset.operators.joins import small_side

FIXED_FIELDS = ("objid", "taxon_id", "taxon_name", "file_name", "lat", "lon")


def free_columns(df: DataFrame) -> list[str]:
    """The project-defined ``fre_*`` columns, in table order."""
    return [c for c in df.columns if c.startswith("fre_")]


def current_objects(objects: DataFrame) -> DataFrame:
    """One row per ``objid``: the latest annotation (``classif_when``, null lowest), then the latest landing.

    ``row_number() == 1`` over a window is planned as a group limit that keeps one row per object
    on the map side before the shuffle, so re-landed copies are dropped before they travel.
    """
    order = Window.partitionBy("objid").orderBy(
        F.col("classif_when").desc_nulls_last(), F.col("landed_at").desc_nulls_last())
    return (objects.withColumn("_current", F.row_number().over(order))
            .filter(F.col("_current") == 1).drop("_current"))


def validated(objects: DataFrame, status: str = "V", samples: list[int] | None = None) -> DataFrame:
    """Current objects whose status is exactly ``status``, optionally of the given samples only."""
    cur = current_objects(objects).filter(F.col("status") == status)
    return cur.filter(F.col("sample_id").isin(samples)) if samples is not None else cur


def taxon_lineages(taxa: DataFrame) -> DataFrame:
    """``(taxon_id, lineage)``: every taxon with its root-first path, null when its names are."""
    return taxa.select("taxon_id", lineage_path(F.col("lineage_names")).alias("lineage"))


def attach_lineage(objects: DataFrame, taxa: DataFrame) -> DataFrame:
    """Left lookup of each object's lineage by taxon id, with the taxonomy broadcast when small."""
    return objects.join(small_side(taxon_lineages(taxa)), "taxon_id", "left")


def extraction(objects: DataFrame, taxa: DataFrame) -> DataFrame:
    """The object extraction: validated current objects, fixed and free fields, and lineage."""
    cols = [*FIXED_FIELDS, *free_columns(objects)]
    return attach_lineage(validated(objects).select(*cols), taxa).select(*cols, "lineage")


def distinct_taxa(objects: DataFrame, taxa: DataFrame) -> DataFrame:
    """Taxon ids in use with their object count, and whether the taxonomy knows them."""
    known = small_side(taxa.select("taxon_id").distinct().withColumn("known", F.lit(True)))
    used = (objects.filter(F.col("taxon_id").isNotNull())
            .groupBy("taxon_id").agg(F.count("*").alias("n_objects")))
    return (used.join(known, "taxon_id", "left")
            .select("taxon_id", "n_objects", F.coalesce("known", F.lit(False)).alias("known")))
