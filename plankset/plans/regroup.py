"""Step 3: regroup validated objects into curated classes and split them into train, val and test."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plankset.functions.classes import class_cell
from plankset.operators import grouping, lineage, reports, split
from plankset.operators.joins import is_small
from plankset.operators.objects import free_columns, validated
from plankset.options import DatasetOptions
from plankset.plans.extraction import extraction
from plankset.plans.sql import (
    ASSIGNED_OBJECTS_SQL,
    CLASS_LINEAGE_SQL,
    CLASS_MAP_SQL,
    EXTRACTION_SQL,
    VALIDATED_OBJECTS_SQL,
)
from plankset.session import fresh_dir
from plankset.sources.delimited import export_tsv, write_csv_gz, write_extraction, write_tsv
from plankset.sources.tables import Tables

log = logging.getLogger(__name__)

TAXON_CONFUSIONS_SQL = f"""
WITH annotations AS (
  SELECT objid, classif_when, taxon_id FROM plankton_objects WHERE classif_when IS NOT NULL AND taxon_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY objid, classif_when ORDER BY landed_at DESC, taxon_id) = 1),
moves AS (SELECT objid, taxon_id AS to_id, lag(taxon_id) OVER (PARTITION BY objid ORDER BY classif_when) AS from_id FROM annotations)
SELECT from_id, to_id, a.display_name AS from_name, b.display_name AS to_name, count(DISTINCT objid) AS n,
       coalesce(any_value(c.taxon) = any_value(d.taxon), false) AS same_class
FROM moves LEFT JOIN taxa a ON a.taxon_id = from_id LEFT JOIN taxa b ON b.taxon_id = to_id
LEFT JOIN ({CLASS_MAP_SQL}) c ON c.taxon_id = from_id LEFT JOIN ({CLASS_MAP_SQL}) d ON d.taxon_id = to_id
WHERE from_id <> to_id GROUP BY ALL
"""

UNASSIGNED_OBJECTS_SQL = f"""
SELECT v.taxon_id, count(*) AS n
FROM ({VALIDATED_OBJECTS_SQL}) v
WHERE v.taxon_id IS NULL
   OR v.taxon_id NOT IN (SELECT taxon_id FROM ({CLASS_MAP_SQL}) WHERE taxon IS NOT NULL)
GROUP BY v.taxon_id
"""

GROUPING_LEVELS_SQL = " UNION ALL ".join(f"""
SELECT '{level}' AS level, count(taxon) AS n_classes,
       CAST(coalesce(sum(n) FILTER (WHERE taxon IS NOT NULL), 0) AS BIGINT) AS n_assigned,
       CAST(coalesce(sum(n) FILTER (WHERE taxon IS NULL), 0) AS BIGINT) AS n_unassigned,
       count(*) FILTER (WHERE taxon IS NOT NULL AND n <= 6) AS n_train_only,
       coalesce(max(n) FILTER (WHERE taxon IS NOT NULL), 0) AS largest_class_n
FROM (SELECT c.taxon, count(*) AS n
      FROM ({VALIDATED_OBJECTS_SQL}) v LEFT JOIN ({CLASS_MAP_SQL.replace('level1', level)}) c USING (taxon_id)
      GROUP BY c.taxon)
""" for level in ("level1", "level2", "level3"))

CLASS_COMMON_LINEAGE_SQL = f"SELECT taxon, common FROM ({CLASS_LINEAGE_SQL})"

CLASS_REBUILT_LINEAGE_SQL = f"SELECT taxon, lineage FROM ({CLASS_LINEAGE_SQL})"

CLASS_NAME_FORMS_SQL = """
SELECT taxon, split_part(taxon, '<', 1) AS base,
       regexp_replace(taxon, '^(.*)<(.*)$', '\\2/\\1') AS path_form
FROM (SELECT DISTINCT trim(level1) AS taxon FROM taxon_groups)
WHERE taxon IS NOT NULL AND taxon NOT IN ('', 'NA')
"""

CLASS_QUOTAS_SQL = f"""
SELECT taxon, n, n_val, n_test, n - n_val - n_test AS n_train FROM (
  SELECT taxon, count(*) AS n,
         CAST(floor(count(*) * CAST(0.15 AS DOUBLE)) AS BIGINT) AS n_val,
         CAST(floor(count(*) * CAST(0.15 AS DOUBLE)) AS BIGINT) AS n_test
  FROM ({ASSIGNED_OBJECTS_SQL}) GROUP BY taxon)
"""

STRATIFIED_SPLIT_SQL = f"""
SELECT objid, taxon,
       CASE WHEN rk <= n_val THEN 'val' WHEN rk <= n_val + n_test THEN 'test' ELSE 'train' END AS set
FROM (
  SELECT objid, taxon,
         row_number() OVER (PARTITION BY taxon ORDER BY md5('1:' || CAST(objid AS VARCHAR)), objid) AS rk,
         CAST(floor(count(*) OVER (PARTITION BY taxon) * CAST(0.15 AS DOUBLE)) AS BIGINT) AS n_val,
         CAST(floor(count(*) OVER (PARTITION BY taxon) * CAST(0.15 AS DOUBLE)) AS BIGINT) AS n_test
  FROM ({ASSIGNED_OBJECTS_SQL}))
"""

LABELS_SQL = f"""
SELECT s.objid, s.taxon, l.lineage, s.set
FROM ({STRATIFIED_SPLIT_SQL}) s LEFT JOIN ({CLASS_REBUILT_LINEAGE_SQL}) l USING (taxon)
"""

SPLIT_INVENTORY_SQL = f"SELECT lineage, taxon, set, count(*) AS n FROM ({LABELS_SQL}) GROUP BY ALL"

CLASS_INVENTORY_SQL = f"SELECT lineage, taxon, count(*) AS n FROM ({LABELS_SQL}) GROUP BY ALL"

NATIVE_FEATURES_SQL = f"""
SELECT e.objid, e.fre_area AS area, e.fre_mean AS mean, e.fre_stddev AS stddev, e.fre_major AS major,
       e.fre_minor AS minor, e.fre_perim AS perim, e.fre_circ AS circ, e.fre_feret AS feret
FROM ({EXTRACTION_SQL}) e JOIN ({CLASS_MAP_SQL}) c USING (taxon_id) WHERE c.taxon IS NOT NULL
"""

GROUPING_WORKSHEET_SQL = f"""
SELECT i.lineage, i.id, i.level0, i.n0, g.level1, g.level2, g.level3, g.notes
FROM (SELECT lineage, taxon_id AS id, taxon_name AS level0, count(*) AS n0 FROM ({EXTRACTION_SQL})
      WHERE lineage IS NOT NULL AND taxon_id IS NOT NULL AND taxon_name IS NOT NULL GROUP BY ALL) i
LEFT JOIN taxon_groups g ON g.id = i.id
"""

GROUPING_VALIDATION_SQL = f"""
WITH per_id AS (
  SELECT id, count(*) AS n_rows,
         max(CASE WHEN trim(level1) IN ('', 'NA') THEN NULL ELSE trim(level1) END) AS cls
  FROM taxon_groups GROUP BY id)
SELECT id, 'repeated_id' AS problem, n_rows FROM per_id WHERE n_rows > 1
UNION ALL
SELECT id, 'unknown_taxon', n_rows FROM per_id WHERE id NOT IN (SELECT taxon_id FROM taxa)
UNION ALL
SELECT id, 'unassigned', n_rows FROM per_id WHERE n_rows = 1 AND cls IS NULL
UNION ALL
SELECT DISTINCT taxon_id, 'no_row', CAST(0 AS BIGINT) FROM ({VALIDATED_OBJECTS_SQL})
WHERE taxon_id IS NOT NULL AND taxon_id NOT IN (SELECT id FROM per_id)
"""


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh folder under the work root and read back."""
    path = os.path.join(fresh_dir(df.sparkSession, name), "data.parquet")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def label_objects(ext: DataFrame, groups: DataFrame, opts: DatasetOptions = DatasetOptions()) -> DataFrame:
    """``(objid, taxon, lineage, set)`` for the classed rows of an extraction.

    Classes come from the grouping at ``opts.level``; each class's lineage is rebuilt from the
    lineages of its rows, and every class is split exactly. The per-class lineage table has at
    most one row per grouping row, so when the sheet is proven small it is broadcast back to the
    rows; the rows are then never shuffled by class, where a dominant class would land in one
    task. A large sheet leaves the join to adaptive execution.

    The classed rows feed three branches (class lineages, per-bucket split counts, ranking), so
    they are written once as a narrow table and read back: the current-object reduction and the
    grouping join run once, and a lost executor does not send the branches back to the source.
    """
    assigned = written(grouping.assign_classes(ext.select("objid", "taxon_id", "lineage"), groups, opts.level)
                       .select("objid", "taxon", "lineage"), "classed")
    lineages = lineage.class_lineages(assigned)
    if is_small(groups):
        lineages = F.broadcast(lineages)
    rows = assigned.select("objid", "taxon").join(lineages, "taxon", "left")
    return split.stratified_split(rows, opts.split).select("objid", "taxon", "lineage", "set")


def native_feature_table(ext: DataFrame, groups: DataFrame, opts: DatasetOptions = DatasetOptions()) -> DataFrame:
    """``objid`` and the free fields of classed rows, without prefix and without the useless ones."""
    classed = grouping.assign_classes(ext, groups, opts.level)
    renamed = classed.select("objid", *[F.col(c).alias(c[len("fre_"):]) for c in free_columns(ext)])
    return renamed.drop(*opts.useless_features)


def assigned_objects(spark: SparkSession, root: str) -> DataFrame:
    """Validated objects with their curated class at level1; unassigned ones dropped."""
    t = Tables(spark, root)
    return grouping.assign_classes(
        validated(t.plankton_objects).select("objid", "taxon_id"), t.taxon_groups).select("objid", "taxon_id", "taxon")


def unassigned_objects(spark: SparkSession, root: str) -> DataFrame:
    """Validated objects without a class, counted per taxon."""
    t = Tables(spark, root)
    return grouping.unassigned_counts(validated(t.plankton_objects).select("objid", "taxon_id"), t.taxon_groups)


def _members(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return grouping.assign_classes(extraction(spark, root).select("objid", "taxon_id", "lineage"), t.taxon_groups)


def class_common_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Per class, the deepest path shared by all its members."""
    return lineage.common_lineage(_members(spark, root))


def class_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Per class, the rebuilt lineage ending in the class's own name."""
    return lineage.class_lineages(_members(spark, root))


def class_name_forms(spark: SparkSession, root: str) -> DataFrame:
    """Bare name and path form of every class named in the grouping sheet."""
    groups = Tables(spark, root).taxon_groups
    classes = groups.select(class_cell(F.col("level1")).alias("taxon")).filter(F.col("taxon").isNotNull())
    return lineage.class_name_forms(classes)


def class_quotas(spark: SparkSession, root: str) -> DataFrame:
    """Size and exact val/test quotas of every class."""
    return split.class_quotas(assigned_objects(spark, root))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Every classed object with its split set."""
    return split.stratified_split(assigned_objects(spark, root).select("objid", "taxon")).select("objid", "taxon", "set")


def labels(spark: SparkSession, root: str) -> DataFrame:
    """``(objid, taxon, lineage, set)``: the labelled dataset, as a lazy plan."""
    return label_objects(extraction(spark, root), Tables(spark, root).taxon_groups)


def split_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Objects per class, lineage and split set."""
    return reports.split_inventory(labels(spark, root))


def class_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Objects per class and lineage, sorted by lineage and saved as TSV."""
    return export_tsv(reports.class_inventory(labels(spark, root)), "class-inventory")


def grouping_worksheet(spark: SparkSession, root: str) -> DataFrame:
    """The refreshed grouping sheet for the curator, saved as TSV."""
    inventory = reports.raw_inventory(extraction(spark, root))
    return export_tsv(grouping.grouping_worksheet(inventory, Tables(spark, root).taxon_groups), "grouping-worksheet")


def compare_grouping_levels(spark: SparkSession, root: str) -> DataFrame:
    """What each level of the grouping sheet would keep: its classes, objects and too small classes."""
    t = Tables(spark, root)
    per_taxon = written(validated(t.plankton_objects).groupBy("taxon_id").agg(F.count("*").alias("n")), "taxon-counts")
    return grouping.compare_levels(per_taxon, t.taxon_groups, ("level1", "level2", "level3"))


def grouping_validation(spark: SparkSession, root: str) -> DataFrame:
    """Problems of the grouping sheet that would drop or multiply objects."""
    t = Tables(spark, root)
    return grouping.grouping_problems(t.taxon_groups, t.taxa, validated(t.plankton_objects).select("taxon_id"))


def save_regrouped(spark: SparkSession, ext: DataFrame, groups: DataFrame, taxa: DataFrame, out: str,
                   opts: DatasetOptions = DatasetOptions(), export_dir: str | None = None) -> DataFrame:
    """Write the worksheet, grouping report, labels and native features; return the labels.

    The worksheet, grouping report and label table go to ``out``; the released files
    ``taxa.csv.gz`` and ``features_native.csv.gz`` to ``export_dir`` (default ``out``).

    The labels are saved as Parquet first, and the sorted CSV export, inventories and later steps
    read that table instead of recomputing the split.
    """
    write_tsv(grouping.grouping_worksheet(reports.raw_inventory(ext), groups), os.path.join(out, "grouping_worksheet.tsv"))
    problems = grouping.grouping_problems(groups, taxa, ext.select("taxon_id"), opts.level)
    write_tsv(problems.orderBy("problem", "id"), os.path.join(out, "grouping_problems.tsv"))
    labels_path = os.path.join(out, "labels.parquet")
    label_objects(ext, groups, opts).write.mode("errorifexists").parquet(labels_path)
    saved = ext.sparkSession.read.parquet(labels_path)
    export = export_dir or out
    write_csv_gz(saved.orderBy("objid"), os.path.join(export, "taxa.csv.gz"))
    write_csv_gz(native_feature_table(ext, groups, opts).orderBy("objid"), os.path.join(export, "features_native.csv.gz"))
    n_objects, n_labelled = ext.count(), saved.count()
    n_repeated = problems.filter(F.col("problem") == "repeated_id").count()
    log.warning("regroup: %d grouping ids repeated; removed %d objects that were not assigned to a class",
                n_repeated, n_objects - n_labelled)
    return saved


def regroup_and_split(spark: SparkSession, root: str) -> DataFrame:
    """Build and save the extraction, then regroup, rebuild lineages and split it.

    Outputs go to a fresh folder; the labels are returned. Later steps read the saved extraction,
    as they would read the one step 1 wrote.
    """
    t = Tables(spark, root)
    out = fresh_dir(spark, "regroup")
    saved = write_extraction(extraction(spark, root), os.path.join(out, "orig_extraction.parquet"))
    return save_regrouped(spark, saved, t.taxon_groups, t.taxa, out)


def native_features(spark: SparkSession, root: str) -> DataFrame:
    """The instrument's own features of every classed object, saved as gzipped CSV."""
    table = native_feature_table(extraction(spark, root), Tables(spark, root).taxon_groups)
    out = fresh_dir(spark, "native-features")
    write_csv_gz(table.orderBy("objid"), os.path.join(out, "features_native.csv.gz"))
    return table


def taxon_confusions(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of taxa between which annotators moved objects, for the curator to consider as one class."""
    t = Tables(spark, root)
    return grouping.taxon_confusions(t.plankton_objects, t.taxa, t.taxon_groups)


def draft_grouping(spark: SparkSession, root: str) -> DataFrame:
    """A grouping sheet to start from where a dataset has none, saved as TSV: classes of at least 100 objects where possible."""
    t = Tables(spark, root)
    counts = validated(t.plankton_objects).groupBy("taxon_id").agg(F.count("*").alias("n0"))
    counts = written(counts.join(grouping.ancestor_paths(t.taxa), "taxon_id"), "taxon-counts")
    depth = counts.agg(F.max(F.size("path"))).first()[0] or 1
    return export_tsv(grouping.draft_classes(counts, t.taxa, depth).orderBy("group_id", "id"), "draft-grouping")
