"""Reruns: which objects are pending, which features are kept, which cut-outs are orphans."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plankset.operators import reconcile as rc

NOW = dt.datetime(2024, 1, 1)


@pytest.fixture
def state(spark):
    # objects 1-4 are labelled (4 moved from class A to B); 5 was removed from the dataset
    labels = spark.createDataFrame([(1, "A"), (2, "A"), (3, "A"), (4, "B")], "objid bigint, taxon string")
    objects = spark.createDataFrame([(i, f"v/{i}.jpg") for i in range(1, 6)], "objid bigint, file_name string")
    files = spark.createDataFrame(
        [(f"orig_imgs/{i}.jpg", 10, NOW) for i in range(1, 6)]
        + [("imgs/A/1.png", 5, NOW), ("imgs/A/3.png", 5, NOW), ("imgs/A/4.png", 5, NOW), ("imgs/A/5.png", 5, NOW),
           ("imgs/B/x.txt", 5, NOW)],
        "path string, length bigint, modified_at timestamp")
    stored = spark.createDataFrame([(1, 1.0), (4, 4.0), (5, 5.0), (4, 4.5), (1, 1.5)], "objid bigint, area double")
    return rc.work_list(labels, objects), files, stored


def test_pending(state):
    work, files, stored = state
    got = {r["objid"]: (r["missing_image"], r["missing_features"]) for r in rc.pending_work(work, files, stored).collect()}
    assert got == {2: (True, True), 3: (False, True), 4: (True, False)}


def test_merge_features_upserts(spark, state):
    work, files, stored = state
    fresh = spark.createDataFrame([(2, 2.0), (3, 3.0), (4, 40.0)], "objid bigint, area double")
    got = sorted(tuple(r) for r in rc.merge_features(stored, fresh, work).collect())
    assert [g for g in got if g[0] != 1] == [(2, 2.0), (3, 3.0), (4, 40.0)]
    assert [g[0] for g in got].count(1) == 1
    again = sorted(tuple(r) for r in rc.merge_features(stored.orderBy(F.rand()), fresh, work).collect())
    assert again == got


def test_changed_options_invalidate_features(spark, state):
    work, files, _ = state
    # object 1 was measured under options "old", 4 under the current "new", 3 records none
    stored = spark.createDataFrame([(1, 1.0, "old"), (3, 3.0, None), (4, 4.0, "new")],
                                   "objid bigint, area double, image_options string")
    got = {r["objid"]: (r["missing_image"], r["missing_features"]) for r in rc.pending_work(work, files, stored, "new").collect()}
    assert got == {1: (False, True), 2: (True, True), 4: (True, False)}
    assert {r["objid"] for r in rc.pending_work(work, files, stored).collect()} == {2, 4}
    # object 1 is pending but its image failed this time: its stale row is not kept
    fresh = spark.createDataFrame([(2, 2.0, "new")], "objid bigint, area double, image_options string")
    merged = sorted(tuple(r) for r in rc.merge_features(stored, fresh, work, "new").collect())
    assert merged == [(2, 2.0, "new"), (3, 3.0, None), (4, 4.0, "new")]


def test_orphans(state):
    work, files, stored = state
    assert sorted(r["path"] for r in rc.orphan_images(files, work).collect()) == ["imgs/A/4.png", "imgs/A/5.png"]


def test_relabel_moves(spark, state):
    work, files, _ = state
    odd = spark.createDataFrame([("imgs/A/notanid.png", 3, NOW), ("imgs/a/b/1.png", 3, NOW),
                                 ("imgs/A/99999999999999999999.png", 3, NOW)],
                                "path string, length bigint, modified_at timestamp")
    got = sorted((tuple(r) for r in rc.relabel_moves(files.unionByName(odd), work).collect()), key=lambda r: r[2])
    assert got == [(4, "A", "imgs/A/4.png", "B", "imgs/B/4.png", "relabelled"),
                   (5, "A", "imgs/A/5.png", None, None, "removed"),
                   (None, "A", "imgs/A/99999999999999999999.png", None, None, "unparsed"),
                   (None, None, "imgs/A/notanid.png", None, None, "unparsed"),
                   (1, "a/b", "imgs/a/b/1.png", "A", "imgs/A/1.png", "relabelled")]
    orphans = {r["path"] for r in rc.orphan_images(files.unionByName(odd), work).collect()}
    assert orphans == {r[2] for r in got}


def test_missing_original_and_partial(spark, state):
    work, files, _ = state
    partial = files.withColumn("length", F.when(F.col("path") == "orig_imgs/2.jpg", 0).otherwise(F.col("length")))
    assert [r["objid"] for r in rc.missing_sources(work, partial).collect()] == [2]
    assert rc.missing_sources(work, files).isEmpty()
    pending = {r["objid"] for r in rc.pending_downloads(work.select("objid", "file_name"), partial).collect()}
    assert pending == {2}


def test_null_file_name_is_missing(spark):
    labels = spark.createDataFrame([(1, "A")], "objid bigint, taxon string")
    objects = spark.createDataFrame([(1, None)], "objid bigint, file_name string")
    work = rc.work_list(labels, objects)
    row = work.first()
    assert row["ext"] is None and row["source"] is None and row["dest"] == "imgs/A/1.png"
    files = spark.createDataFrame([], "path string, length bigint, modified_at timestamp")
    assert [tuple(r) for r in rc.missing_sources(work, files).collect()] == [(1, None)]
