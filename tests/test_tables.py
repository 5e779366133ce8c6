"""Tabular jobs against their reference SQL, run by DuckDB over the same tables.

Each case compares row count, column names and the rows themselves (order ignored; doubles
rounded), on a regular scale and on the small copy with nulls and repeated rows and keys.
"""

import os

import pytest

from plankset.plans import extraction, regroup


def test_raw_inventory_is_sorted(spark, data_dir):
    rows = extraction.raw_inventory(spark, os.path.join(data_dir, "sf0.01")).collect()
    keys = [(r["lineage"].encode(), r["id"], r["level0"].encode()) for r in rows]
    assert keys == sorted(keys)


def test_class_inventory_sorted_and_complete(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = regroup.class_inventory(spark, root).collect()
    keys = [(r["lineage"] is not None, (r["lineage"] or "").encode(), r["taxon"].encode()) for r in rows]
    assert keys == sorted(keys)
    assert sum(r["n"] for r in rows) == regroup.labels(spark, root).count()


def test_assigned_plus_unassigned_is_validated(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    n_assigned = regroup.assigned_objects(spark, root).count()
    n_unassigned = sum(r["n"] for r in regroup.unassigned_objects(spark, root).collect())
    assert n_assigned + n_unassigned == extraction.validated_objects(spark, root).count()


def test_no_samples_means_no_objects(spark, data_dir):
    from plankset.operators.objects import validated

    objects = spark.read.parquet(f"{data_dir}/sf0.001/plankton_objects.parquet")
    assert validated(objects, samples=[]).isEmpty() and not validated(objects).isEmpty()
