"""The stratified split: exact counts per class, repeatable, independent of order and partitioning."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from plankset.operators.split import class_quotas, split_key, stratified_split
from plankset.options import SplitOptions


@pytest.mark.parametrize("n, val, test, n_val, n_test, n_train", [
    (1, 0.15, 0.15, 0, 0, 1), (6, 0.15, 0.15, 0, 0, 6), (7, 0.15, 0.15, 1, 1, 5),
    (20, 0.15, 0.15, 3, 3, 14), (100, 0.29, 0.15, 28, 15, 57),
])
def test_quotas(spark, n, val, test, n_val, n_test, n_train):
    df = spark.range(n).select(F.col("id").alias("objid"), F.lit("k").alias("taxon"))
    q = class_quotas(df, SplitOptions(val, test)).first()
    assert (q["n"], q["n_val"], q["n_test"], q["n_train"]) == (n, n_val, n_test, n_train)
    s = stratified_split(df, SplitOptions(val, test)).groupBy("set").count().collect()
    counts = {r["set"]: r["count"] for r in s}
    assert (counts.get("val", 0), counts.get("test", 0), counts.get("train", 0)) == (n_val, n_test, n_train)


def test_fractions_checked():
    with pytest.raises(ValueError):
        SplitOptions(0.7, 0.4)
    with pytest.raises(ValueError):
        SplitOptions(-0.1, 0.1)


def test_twenty_objects_seed_one(spark):
    df = spark.range(1, 21).select(F.col("id").alias("objid"), F.lit("k").alias("taxon"))
    got = {r["objid"]: r["set"] for r in stratified_split(df).collect()}
    assert {k for k, v in got.items() if v == "val"} == {14, 16, 15}
    assert {k for k, v in got.items() if v == "test"} == {12, 19, 17}


def test_bucketed_rank_equals_plain_window(spark):
    # One dominant class and many small ones; the bucketed ranking must equal a plain window.
    big = spark.range(20000).select(F.col("id").alias("objid"), F.lit("big").alias("taxon"))
    small = spark.range(20000, 23000).select(F.col("id").alias("objid"), (F.col("id") % 97).cast("string").alias("taxon"))
    df = big.unionByName(small)
    opts = SplitOptions()
    w = Window.partitionBy("taxon").orderBy(split_key(opts.seed, F.col("objid")), "objid")
    n = F.count("*").over(Window.partitionBy("taxon"))
    nv = F.floor(n.cast("double") * 0.15)
    plain = (df.withColumn("rk", F.row_number().over(w)).withColumn("nv", nv)
             .select("objid", F.when(F.col("rk") <= F.col("nv"), "val")
                     .when(F.col("rk") <= 2 * F.col("nv"), "test").otherwise("train").alias("set")))
    got = stratified_split(df, opts, buckets=64).select("objid", "set")
    assert got.exceptAll(plain).count() == 0 and plain.exceptAll(got).count() == 0


def test_independent_of_order_and_partitioning(spark):
    df = spark.range(5000).select(F.col("id").alias("objid"), (F.col("id") % 7).cast("string").alias("taxon"))
    a = stratified_split(df).select("objid", "set")
    b = stratified_split(df.repartition(13).orderBy(F.rand(3))).select("objid", "set")
    assert a.exceptAll(b).count() == 0


def test_split_in_a_single_bucket(spark):
    df = spark.range(1, 21).select(F.col("id").alias("objid"), F.lit("k").alias("taxon"))
    one, many = ({r["objid"]: r["set"] for r in stratified_split(df, buckets=b).collect()} for b in (1, 4096))
    assert len(one) == 20 and one == many
