"""Reruns that skip finished work: the dataset folder's file tree is joined like any other table.

A file counts as present when the tree lists its path with a length above zero; a zero-length file
is a partial download. Paths are relative to the dataset root and compared exactly.
"""

from __future__ import annotations

from dataclasses import asdict
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plankset.functions.paths import cutout_path, file_ext, original_path
from plankset.options import ImageOptions


def present(files: DataFrame) -> DataFrame:
    """Distinct paths of complete files."""
    return files.filter(F.col("length") > 0).select("path").distinct()


def work_list(labels: DataFrame, objects: DataFrame) -> DataFrame:
    """``(objid, taxon, file_name, ext, source, dest)`` for every labelled object."""
    joined = labels.select("objid", "taxon").join(objects.select("objid", "file_name"), "objid", "left")
    ext = file_ext(F.col("file_name"))
    return joined.select("objid", "taxon", "file_name", ext.alias("ext"),
                         original_path(F.col("objid"), ext).alias("source"),
                         cutout_path(F.col("objid"), F.col("taxon")).alias("dest"))


def _flag(paths: DataFrame, key: str, name: str) -> DataFrame:
    return paths.select(F.col("path").alias(key), F.lit(True).alias(name))


def missing_sources(work: DataFrame, files: DataFrame) -> DataFrame:
    """``(objid, source)``: labelled objects whose original is absent; any row stops an image run."""
    return work.join(present(files).withColumnRenamed("path", "source"), "source", "left_anti").select("objid", "source")


# Column of a feature table that records the fingerprint of the image options behind each row.
OPTIONS_COLUMN = "image_options"


def current_features(features: DataFrame, options: str | None = None) -> DataFrame:
    """Stored feature rows still valid under the image options whose fingerprint is ``options``.

    A row measured under other options is stale and counts as missing, so changing the threshold,
    crop or closing reprocesses every object. A row with no recorded options (a table written
    before options were recorded) is trusted. Without ``options`` every row counts.
    """
    if options is None or OPTIONS_COLUMN not in features.columns:
        return features
    return features.filter(F.col(OPTIONS_COLUMN).isNull() | (F.col(OPTIONS_COLUMN) == options))


def reprocess(work: DataFrame, files: DataFrame, features: DataFrame, measured: DataFrame,
              opts: ImageOptions) -> DataFrame:
    """Labelled objects to process again, with the reasons: no cut-out, no features, or changed options.

    ``measured`` records the image options behind each object's features (``objid``,
    ``measured_at`` and one column per option). Every latest record of an object must equal
    ``opts``; an option or record that is missing does not.
    """
    same = reduce(and_, [F.coalesce(F.col(name) == value, F.lit(False)) for name, value in asdict(opts).items()])
    latest = (measured.groupBy("objid", "measured_at").agg(F.bool_and(same).alias("_same"))
              .groupBy("objid").agg(F.max_by("_same", "measured_at").alias("_same")))
    stored = features.select("objid").distinct().withColumn("_feat", F.lit(True))
    flagged = (work.join(_flag(present(files), "dest", "_img"), "dest", "left")
               .join(stored, "objid", "left").join(latest, "objid", "left"))
    return flagged.select(
        "objid", "taxon", F.col("_img").isNull().alias("missing_image"), F.col("_feat").isNull().alias("missing_features"),
        (F.col("_feat").isNotNull() & ~F.coalesce("_same", F.lit(False))).alias("changed_options"),
    ).where("missing_image or missing_features or changed_options")


def pending_work(work: DataFrame, files: DataFrame, features: DataFrame, options: str | None = None) -> DataFrame:
    """Labelled objects lacking their cut-out or a current feature row, with which is missing."""
    stored = current_features(features, options).select("objid").distinct().withColumn("_feat", F.lit(True))
    flagged = (work.join(_flag(present(files), "dest", "_img"), "dest", "left")
               .join(stored, "objid", "left"))
    return (flagged.select("objid", "taxon", "dest", F.col("_img").isNull().alias("missing_image"),
                           F.col("_feat").isNull().alias("missing_features"))
            .filter(F.col("missing_image") | F.col("missing_features")))


def is_cutout_path(path: F.Column) -> F.Column:
    return path.startswith("imgs/") & path.endswith(".png")


def orphan_images(files: DataFrame, work: DataFrame) -> DataFrame:
    """``(path, length)``: cut-out files no labelled object points to (removed or relabelled)."""
    cutouts = files.filter(is_cutout_path(F.col("path"))).select("path", "length")
    return cutouts.join(work.select(F.col("dest").alias("path")), "path", "left_anti")


# A cut-out path: ``imgs/<class>/<objid>.png``; the class may itself contain ``/``.
_CUTOUT_PATTERN = r"^imgs/(.*)/([0-9]+)\.png$"


def relabel_moves(files: DataFrame, work: DataFrame) -> DataFrame:
    """Cut-out files an object no longer points to, with where the object went.

    ``(objid, old_taxon, old_path, taxon, dest, change)``: the object and class read from the file's
    path, the object's current class and cut-out path, and ``change``: ``relabelled`` (the object
    now belongs elsewhere and a rerun writes its new cut-out), ``removed`` (the object left the
    dataset) or ``unparsed`` (the file name carries no usable object id). These are the orphaned
    cut-outs, explained. One join on the object id; both sides may be large.
    """
    cutouts = files.filter(is_cutout_path(F.col("path"))).select(
        F.col("path").alias("old_path"),
        F.nullif(F.regexp_extract("path", _CUTOUT_PATTERN, 1), F.lit("")).alias("old_taxon"),
        F.nullif(F.regexp_extract("path", _CUTOUT_PATTERN, 2), F.lit("")).try_cast("bigint").alias("objid"))
    joined = cutouts.join(work.select("objid", "taxon", "dest"), "objid", "left")
    change = (F.when(F.col("objid").isNull(), "unparsed").when(F.col("dest").isNull(), "removed")
              .otherwise("relabelled"))
    return (joined.filter(F.col("dest").isNull() | (F.col("dest") != F.col("old_path")))
            .select("objid", "old_taxon", "old_path", "taxon", "dest", change.alias("change")))


def kept_images(files: DataFrame, work: DataFrame) -> DataFrame:
    """Cut-out files that are the current cut-out of a labelled object."""
    cutouts = files.filter(is_cutout_path(F.col("path"))).select("path", "length")
    return cutouts.join(work.select(F.col("dest").alias("path")).distinct(), "path", "left_semi")


def retain_current(features: DataFrame, work: DataFrame) -> DataFrame:
    """Stored feature rows of objects still labelled."""
    return features.join(work.select("objid"), "objid", "left_semi")


def one_row_per_object(df: DataFrame) -> DataFrame:
    """Keep one row per ``objid``; among differing copies, the one with the lowest row hash."""
    order = Window.partitionBy("objid").orderBy(F.xxhash64(*[c for c in df.columns if c != "objid"]))
    return df.withColumn("_k", F.row_number().over(order)).filter(F.col("_k") == 1).drop("_k")


def merge_features(stored: DataFrame, fresh: DataFrame, work: DataFrame, options: str | None = None) -> DataFrame:
    """One row per object: its fresh row if measured again, else its retained stored row.

    A stored table may hold several differing rows of one object; one of them is kept, chosen
    by content so that every run keeps the same. With ``options``, stale rows (see
    ``current_features``) are not retained: an object whose image fails under the new options
    ends with no row, as in a full run under them.
    """
    kept = one_row_per_object(retain_current(current_features(stored, options), work)
                              .join(fresh.select("objid"), "objid", "left_anti"))
    return fresh.unionByName(kept.select(*fresh.columns))


def pending_downloads(objects: DataFrame, files: DataFrame) -> DataFrame:
    """``(objid, file_name, dest_path)``: objects with a file name whose original is not present."""
    named = objects.filter(F.col("file_name").isNotNull()).select(
        "objid", "file_name", original_path(F.col("objid"), file_ext(F.col("file_name"))).alias("dest_path"))
    return named.join(present(files).withColumnRenamed("path", "dest_path"), "dest_path", "left_anti").select(
        "objid", "file_name", "dest_path")


def readiness(labels: DataFrame, work: DataFrame, files: DataFrame, features: DataFrame) -> DataFrame:
    """Per class: split counts, lineage, missing originals and objects still to process.

    One pass over the work list flags each object, then a single aggregate counts per class.
    """
    stored = features.select("objid").distinct().withColumn("_feat", F.lit(True))
    done = present(files)
    flagged = (work.join(labels.select("objid", "lineage", "set"), "objid", "left")
               .join(_flag(done, "source", "_src"), "source", "left")
               .join(_flag(done, "dest", "_img"), "dest", "left")
               .join(stored, "objid", "left"))
    missing = F.col("_src").isNull()
    pending = F.col("_img").isNull() | F.col("_feat").isNull()
    return flagged.groupBy("taxon").agg(
        F.max("lineage").alias("lineage"), F.count("*").alias("n"),
        F.count_if(F.col("set") == "train").alias("n_train"),
        F.count_if(F.col("set") == "val").alias("n_val"),
        F.count_if(F.col("set") == "test").alias("n_test"),
        F.count_if(missing).alias("n_missing_source"),
        F.count_if(pending).alias("n_pending"))


def run_counts(objects: DataFrame, labels: DataFrame, files: DataFrame, features: DataFrame) -> DataFrame:
    """The counts that a dataset run reports, in one row and from one pass over the extraction.

    ``objects`` is the extraction, whose rows ``labels`` names in part. Each row learns whether its original and its
    cut-out exist and how many feature rows it has; then everything is counted at once.
    """
    work = objects.select("objid", "file_name").join(labels.select("objid", "taxon"), "objid", "left").withColumns({
        "source": original_path(F.col("objid"), file_ext(F.col("file_name"))), "dest": cutout_path(F.col("objid"), F.col("taxon"))})
    sizes = lambda key: files.groupBy(F.col("path").alias(key)).agg(F.max("length").alias(f"{key}_length"), F.count("*").alias(f"{key}_files"))
    stored = features.groupBy("objid").agg(F.count("*").alias("rows"))
    flagged = work.join(sizes("source"), "source", "left").join(sizes("dest"), "dest", "left").join(stored, "objid", "left")
    count = lambda condition, name: F.count_if(F.expr(condition)).alias(name)
    return flagged.agg(
        F.count("*").alias("objects"), count("taxon is null", "unassigned"), count("taxon is not null", "labelled"),
        count("taxon is not null and source_length > 0", "originals"),
        count("file_name is not null and not coalesce(source_length > 0, false)", "pending_downloads"),
        count("taxon is not null and (rows is null or not coalesce(dest_length > 0, false))", "pending_work"),
        F.coalesce(F.sum(F.expr("if(taxon is null, 0, rows)")), F.lit(0)).alias("feature_rows"),
        F.coalesce(F.sum("dest_files"), F.lit(0)).alias("kept_images"))


def count_rows(**tables: DataFrame) -> DataFrame:
    """One row with the row count of each named table, as one aggregate over their union."""
    parts = [df.select(F.lit(name).alias("_t")) for name, df in tables.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.agg(*[F.count_if(F.col("_t") == name).alias(name) for name in tables])
