"""Physical plans: broadcast lookups, pruned scans, no Python in tabular jobs, skew-safe ranking."""

import contextlib
import io
import os

import pytest

from plankset.plans import extraction, images, regroup


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_taxonomy_lookup_is_broadcast(spark, root):
    text = plan(extraction.extraction(spark, root))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_grouping_lookup_is_broadcast_and_scan_pruned(spark, root):
    text = plan(regroup.assigned_objects(spark, root))
    assert "BroadcastHashJoin" in text
    scan = [line for line in text.splitlines() if "ReadSchema" in line and "objid" in line][0]
    assert "fre_" not in scan and "orig_id" not in scan


def test_tabular_jobs_stay_in_the_jvm(spark, root):
    for df in (regroup.labels(spark, root), regroup.split_inventory(spark, root), extraction.raw_inventory(spark, root)):
        text = plan(df)
        assert "Python" not in text and "ArrowEval" not in text and "MapInArrow" not in text


def test_split_ranks_within_buckets(spark, root):
    text = plan(regroup.stratified_split(spark, root))
    window_lines = [line for line in text.splitlines() if line.strip().startswith("Arguments") and "row_number" in line]
    assert any("_bucket" in line for line in window_lines)


def test_current_rows_limited_before_shuffle(spark, root):
    text = plan(extraction.current_objects(spark, root))
    assert "WindowGroupLimit" in text


def test_image_measures_leave_tasks_as_one_row(spark, root):
    text = plan(images.measure_particles(spark, root))
    assert "MapInArrow" in text and "Generate" not in text
    # the only exchanges: spreading the scan over cores, and one row per image to pick an image per object
    assert text.count("Exchange (") <= 2
