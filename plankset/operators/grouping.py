"""The curator's grouping sheet: taxon id to ever coarser class names ``level1``, ``level2``, ..."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plankset.functions.classes import class_cell
from plankset.operators.joins import small_side
from plankset.options import SplitOptions

# Columns of the sheet that are refreshed from the data rather than kept from the curator.
REFRESHED_COLUMNS = ("lineage", "level0", "n0")


def class_map(groups: DataFrame, level: str = "level1") -> DataFrame:
    """``(id, n_rows, taxon)``: the class of each taxon id at ``level``.

    The class is the trimmed cell; null, empty and ``NA`` mean unassigned, and so does an id on
    more than one row, so that a repeated row can never multiply objects.
    """
    return (groups.groupBy("id")
            .agg(F.count("*").alias("n_rows"), F.max(class_cell(F.col(level))).alias("_cls"))
            .select("id", "n_rows",
                    F.when(F.col("n_rows") == 1, F.col("_cls")).alias("taxon")))


def assign_classes(objects: DataFrame, groups: DataFrame, level: str = "level1") -> DataFrame:
    """Objects with their class in ``taxon``; objects left unassigned are dropped."""
    classes = small_side(class_map(groups, level).filter(F.col("taxon").isNotNull())
                         .select(F.col("id").alias("taxon_id"), "taxon"))
    return objects.join(classes, "taxon_id", "inner")


def unassigned_counts(objects: DataFrame, groups: DataFrame, level: str = "level1") -> DataFrame:
    """``(taxon_id, n)``: objects the grouping leaves without a class, per taxon (null is a group)."""
    classes = small_side(class_map(groups, level).filter(F.col("taxon").isNotNull())
                         .select(F.col("id").alias("taxon_id")))
    return (objects.join(classes, "taxon_id", "left_anti")
            .groupBy("taxon_id").agg(F.count("*").alias("n")))


def grouping_worksheet(inventory: DataFrame, groups: DataFrame) -> DataFrame:
    """The sheet for the curator: the fresh inventory with the curator's columns carried over.

    New taxa get nulls; an id on two rows appears twice, so the conflict shows; ids no longer in
    use drop out, and their stale lineage, names and counts are never used.
    """
    kept = groups.drop(*[c for c in REFRESHED_COLUMNS if c in groups.columns])
    carried = [c for c in kept.columns if c != "id"]
    return inventory.join(small_side(kept), "id", "left").select(*inventory.columns, *carried)


def grouping_problems(groups: DataFrame, taxa: DataFrame, objects: DataFrame,
                      level: str = "level1") -> DataFrame:
    """``(id, problem, n_rows)``: sheet rows that would drop or multiply objects.

    ``repeated_id``: an id on several rows. ``unknown_taxon``: an id the taxonomy lacks.
    ``no_row``: a taxon of the objects with no row. ``unassigned``: an id whose only row has no
    class at ``level``.
    """
    per_id = (groups.groupBy("id")
              .agg(F.count("*").alias("n_rows"), F.max(class_cell(F.col(level))).alias("_cls")))
    known = small_side(taxa.select(F.col("taxon_id").alias("id")).distinct())
    repeated = per_id.filter(F.col("n_rows") > 1).select("id", F.lit("repeated_id").alias("problem"), "n_rows")
    unknown = per_id.join(known, "id", "left_anti").select("id", F.lit("unknown_taxon").alias("problem"), "n_rows")
    unassigned = (per_id.filter((F.col("n_rows") == 1) & F.col("_cls").isNull())
                  .select("id", F.lit("unassigned").alias("problem"), "n_rows"))
    used = objects.select(F.col("taxon_id").alias("id")).filter(F.col("id").isNotNull()).distinct()
    no_row = (used.join(small_side(per_id.select("id")), "id", "left_anti")
              .select("id", F.lit("no_row").alias("problem"), F.lit(0).cast("bigint").alias("n_rows")))
    return repeated.unionByName(unknown).unionByName(unassigned).unionByName(no_row)


def compare_levels(per_taxon: DataFrame, groups: DataFrame, levels: tuple[str, ...],
                   split: SplitOptions = SplitOptions()) -> DataFrame:
    """One row per grouping level: its classes, the objects it keeps and loses, and its class sizes.

    ``per_taxon`` holds ``taxon_id`` and its number of objects ``n``. ``n_train_only`` counts the
    classes too small for a single object of validation or test.
    """
    def summary(level: str) -> DataFrame:
        classes = small_side(class_map(groups, level).select(F.col("id").alias("taxon_id"), "taxon"))
        sizes = per_taxon.join(classes, "taxon_id", "left").groupBy("taxon").agg(F.sum("n").alias("n"))
        classed, none = F.col("taxon").isNotNull(), F.lit(0).cast("bigint")
        too_small = (F.floor(F.col("n") * split.val) == 0) & (F.floor(F.col("n") * split.test) == 0)
        return sizes.agg(
            F.count("taxon").alias("n_classes"),
            F.coalesce(F.sum(F.when(classed, F.col("n"))), none).alias("n_assigned"),
            F.coalesce(F.sum(F.when(~classed, F.col("n"))), none).alias("n_unassigned"),
            F.count(F.when(classed & too_small, 1)).alias("n_train_only"),
            F.coalesce(F.max(F.when(classed, F.col("n"))), none).alias("largest_class_n"),
        ).select(F.lit(level).alias("level"), "*")

    return reduce(DataFrame.union, map(summary, levels))


def taxon_confusions(objects: DataFrame, taxa: DataFrame, groups: DataFrame, level: str = "level1") -> DataFrame:
    """How many objects were re-annotated from one taxon directly to another, and whether both share a class.

    ``objects`` are landed rows; those without a time or a taxon don't count. Of several annotations made at one time
    the one landed last is taken, then the smaller taxon id.
    """
    dated = objects.where("classif_when is not null and taxon_id is not null")
    annotations = dated.groupBy("objid", "classif_when").agg(
        F.max(F.struct("landed_at", (-F.col("taxon_id")).alias("minus_id"))).alias("last")).select(
        "objid", "classif_when", (-F.col("last.minus_id")).alias("to_id"))
    before = F.lag("to_id").over(Window.partitionBy("objid").orderBy("classif_when"))
    moves = annotations.withColumn("from_id", before).where("from_id != to_id").groupBy("from_id", "to_id").agg(
        F.count_distinct("objid").alias("n"))
    named = small_side(taxa.select("taxon_id", "display_name"))
    classed = small_side(class_map(groups, level).select("id", "taxon"))
    for end in ("from", "to"):
        moves = moves.join(named.select(F.col("taxon_id").alias(f"{end}_id"), F.col("display_name").alias(f"{end}_name")), f"{end}_id", "left").join(
            classed.select(F.col("id").alias(f"{end}_id"), F.col("taxon").alias(f"{end}_class")), f"{end}_id", "left")
    same = F.coalesce(F.col("from_class") == F.col("to_class"), F.lit(False))
    return moves.select("from_id", "to_id", "from_name", "to_name", "n", same.alias("same_class"))


ANCESTORS = """
WITH RECURSIVE walk AS (
  SELECT t.taxon_id, array(t.taxon_id) AS path FROM {taxa} t LEFT ANTI JOIN {taxa} p ON t.parent_id = p.taxon_id
  UNION ALL
  SELECT t.taxon_id, concat(walk.path, array(t.taxon_id)) FROM {taxa} t JOIN walk ON t.parent_id = walk.taxon_id)
SELECT t.taxon_id, coalesce(path, array(t.taxon_id)) AS path FROM {taxa} t LEFT JOIN walk USING (taxon_id)
"""


def ancestor_paths(taxa: DataFrame) -> DataFrame:
    """``(taxon_id, path)``: each taxon's ids from its root down to itself, followed through ``parent_id``.

    A taxon whose parents go in a circle has only itself in its path.
    """
    return taxa.sparkSession.sql(ANCESTORS, taxa=taxa.select("taxon_id", "parent_id"))


def draft_classes(counts: DataFrame, taxa: DataFrame, depth: int, least: int = 100) -> DataFrame:
    """A first grouping sheet: taxa with fewer than ``least`` objects join their nearest ancestor, until classes are large enough.

    ``counts`` has ``taxon_id, path, n0``: the taxa in use with their own objects and ``ancestor_paths``, none longer than
    ``depth``. From the deepest level up, the objects held by one taxon pass to its parent together if they are too few;
    at the top they stay. Returns ``id, level0, n0, group_id, level1, n1``.
    """
    held = counts
    for level in range(depth, 1, -1):
        pool = F.sum("n0").over(Window.partitionBy(F.element_at("path", -1)))
        held = held.withColumn("pool", pool).withColumn("path", F.when(
            (F.size("path") == level) & (F.col("pool") < least), F.slice("path", 1, level - 1)).otherwise(F.col("path"))).drop("pool")
    held = held.withColumn("group_id", F.element_at("path", -1))
    names = small_side(taxa.select("taxon_id", "display_name"))
    return (held.withColumn("n1", F.sum("n0").over(Window.partitionBy("group_id")))
            .join(names.withColumnRenamed("display_name", "level0"), "taxon_id")
            .join(names.toDF("group_id", "level1"), "group_id")
            .select(F.col("taxon_id").alias("id"), "level0", "n0", "group_id", "level1", "n1"))
