"""Originals fetched from the image store, and orphaned cut-outs removed from a folder made for it."""

import os

import numpy as np
import pytest
from plankset.sources.workspace import OwnFolder, inside

PENDING = "objid bigint, file_name string, dest_path string"


def test_removal_stays_in_its_folder_and_repeats(spark, tmp_dir):
    outside = os.path.join(tmp_dir, "kept.png")
    open(outside, "wb").close()
    folder = OwnFolder(spark)
    folder.stand_in(spark.createDataFrame([("imgs/a<b/1.png", 3), ("imgs/é/2.png", 0)], "path string, length bigint"))
    for _ in range(2):
        folder.remove(spark.createDataFrame([("imgs/a<b/1.png",)], "path string"))
        assert [tuple(r) for r in folder.files().select("path", "length").collect()] == [("imgs/é/2.png", 0)]
    for path in (outside, "../kept.png", "imgs/../../x", "."):
        with pytest.raises(ValueError):
            inside(folder.path, path)
    with pytest.raises(Exception, match="leads out of"):
        folder.remove(spark.createDataFrame([(outside,)], "path string"))
    assert os.path.exists(outside)
