"""Step 1: from landed object rows to the object extraction and its raw inventory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plankset.operators import objects as obj
from plankset.operators import reports
from plankset.plans.sql import CURRENT_OBJECTS_SQL, EXTRACTION_SQL, TAXON_LINEAGES_SQL, VALIDATED_OBJECTS_SQL
from plankset.session import fresh_dir
from plankset.sources.delimited import export_tsv, write_extraction, write_tsv
from plankset.sources.tables import Tables

VALIDATED_SUMMARY_SQL = f"SELECT objid, project_id, sample_id, taxon_id, taxon_name FROM ({VALIDATED_OBJECTS_SQL})"

RAW_INVENTORY_SQL = f"""
SELECT lineage, taxon_id AS id, taxon_name AS level0, count(*) AS n0
FROM ({EXTRACTION_SQL})
WHERE lineage IS NOT NULL AND taxon_id IS NOT NULL AND taxon_name IS NOT NULL
GROUP BY ALL
"""

DISTINCT_TAXA_SQL = f"""
SELECT v.taxon_id, count(*) AS n_objects,
       bool_or(t.taxon_id IS NOT NULL) AS known
FROM ({VALIDATED_OBJECTS_SQL}) v LEFT JOIN (SELECT DISTINCT taxon_id FROM taxa) t USING (taxon_id)
WHERE v.taxon_id IS NOT NULL GROUP BY v.taxon_id
"""

SAMPLE_LOCATIONS_SQL = f"""
SELECT DISTINCT lat + 0.0 AS lat, lon + 0.0 AS lon FROM ({EXTRACTION_SQL})
WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
"""


def current_objects(spark: SparkSession, root: str) -> DataFrame:
    """One current row per object, every status included."""
    return obj.current_objects(Tables(spark, root).plankton_objects)


def validated_objects(spark: SparkSession, root: str) -> DataFrame:
    """Objects whose current annotation is validated, with project, sample and taxon."""
    return obj.validated(Tables(spark, root).plankton_objects).select(
        "objid", "project_id", "sample_id", "taxon_id", "taxon_name")


def extraction(spark: SparkSession, root: str) -> DataFrame:
    """The object extraction as a lazy plan (validated objects, fixed and free fields, lineage)."""
    t = Tables(spark, root)
    return obj.extraction(t.plankton_objects, t.taxa)


def taxon_lineages(spark: SparkSession, root: str) -> DataFrame:
    """Every taxon with its root-first lineage."""
    return obj.taxon_lineages(Tables(spark, root).taxa)


def raw_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Validated objects per taxon and lineage before regrouping, sorted and saved as TSV."""
    return export_tsv(reports.raw_inventory(extraction(spark, root)), "raw-inventory")


def distinct_taxa_in_use(spark: SparkSession, root: str) -> DataFrame:
    """Taxon ids of validated objects, with their count and whether the taxonomy knows them."""
    t = Tables(spark, root)
    return obj.distinct_taxa(obj.validated(t.plankton_objects), t.taxa)


def sample_locations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sampling positions of the extraction, taken before unassigned objects are dropped."""
    return reports.sample_locations(extraction(spark, root))


def save_extraction(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write ``orig_extraction.parquet`` and ``orig_inventory.tsv`` under ``out``; return the extraction.

    The returned DataFrame reads the written Parquet, so later steps start from the saved table
    instead of recomputing the current rows.
    """
    saved = write_extraction(extraction(spark, root), os.path.join(out, "orig_extraction.parquet"))
    write_tsv(reports.raw_inventory(saved), os.path.join(out, "orig_inventory.tsv"))
    return saved


def build_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Build and save the extraction and raw inventory in a fresh folder; return the extraction."""
    return save_extraction(spark, root, fresh_dir(spark, "extraction"))



__all__ = [
    "CURRENT_OBJECTS_SQL", "DISTINCT_TAXA_SQL", "EXTRACTION_SQL", "RAW_INVENTORY_SQL",
    "SAMPLE_LOCATIONS_SQL", "TAXON_LINEAGES_SQL", "VALIDATED_SUMMARY_SQL",
    "build_extraction", "current_objects", "distinct_taxa_in_use", "extraction", "raw_inventory",
    "sample_locations", "save_extraction", "taxon_lineages", "validated_objects",
]
