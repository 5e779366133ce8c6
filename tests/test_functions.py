"""Column functions on worked examples: lineage rebuild, class names, file extensions."""

import pytest
from pyspark.sql import functions as F

from plankset.functions import classes, lineage, paths
from plankset.operators.lineage import class_lineages, common_lineage


def test_lineage_path(spark):
    df = spark.createDataFrame([(["c", "b", "a"],), ([],), (None,), (["Zoé sp. 3", "living"],)], "n array<string>")
    got = [r[0] for r in df.select(lineage.lineage_path(F.col("n"))).collect()]
    assert got == ["/a/b/c", "/", None, "/living/Zoé sp. 3"]


@pytest.mark.parametrize("taxon, members, common, rebuilt", [
    ("Copepoda", ["/living/Crustacea/Copepoda/Calanoida", "/living/Crustacea/Copepoda/Oithona"],
     "/living/Crustacea/Copepoda", "/living/Crustacea/Copepoda"),
    ("egg<Fish", ["/living/Fish/egg"], "/living/Fish/egg", "/living/Fish/egg"),
    ("larva<Decapoda", ["/living/Crustacea/Decapoda/zoea", "/living/Crustacea/Decapoda/megalopa"],
     "/living/Crustacea/Decapoda", "/living/Crustacea/Decapoda/larva"),
    ("gelatinous", ["/living/Cnidaria/Hydrozoa", "/living/Tunicata/Salpida"], "/living", "/gelatinous"),
    ("other", ["/living/Annelida", "/not-living/fiber"], "/", "/other"),
    ("trap", ["/a/b", "/a/b-x", "/a/b/c"], "/a", "/trap"),
])
def test_class_lineage_examples(spark, taxon, members, common, rebuilt):
    df = spark.createDataFrame([(taxon, m) for m in members] + [(taxon, None)], "taxon string, lineage string")
    assert common_lineage(df).collect()[0]["common"] == common
    assert class_lineages(df).collect()[0]["lineage"] == rebuilt


def test_class_without_member_lineage_is_null(spark):
    df = spark.createDataFrame([("x", None)], "taxon string, lineage string")
    assert class_lineages(df).collect()[0]["lineage"] is None


def test_class_name_forms(spark):
    df = spark.createDataFrame([("a<b<c",), ("plain",), ("é<ü",)], "t string")
    got = df.select(classes.strip_parent(F.col("t")), classes.parent_child(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [("a", "c/a<b"), ("plain", "plain"), ("é", "ü/é")]


def test_class_cell(spark):
    df = spark.createDataFrame([(" A b ",), ("",), ("  ",), ("NA",), (" NA ",), (None,), ("na",)], "c string")
    got = [r[0] for r in df.select(classes.class_cell(F.col("c"))).collect()]
    assert got == ["A b", None, None, None, None, None, "na"]


def test_file_ext_and_paths(spark):
    df = spark.createDataFrame([("x.JPG",), ("a.b/c",), ("c.",), ("d/e.png",), ("noext",), (None,)], "f string")
    got = [r[0] for r in df.select(paths.file_ext(F.col("f"))).collect()]
    assert got == ["JPG", "", "", "png", "", None]
    row = spark.range(1).select(paths.original_path(F.lit(100000).cast("bigint"), F.lit("jpg")),
                                paths.cutout_path(F.lit(7).cast("bigint"), F.lit("a<b c"))).first()
    assert tuple(row) == ("orig_imgs/100000.jpg", "imgs/a<b c/7.png")
