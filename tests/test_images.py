"""Segmentation and measurement on images built here, and properties on the stored images."""

import math
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType
from plankset.operators.segment import (RESULT_BYTES, RESULT_ROWS, image_batches, once_per_object, one_per_object, pixel_lists,
                                        segment, validate)
from plankset.options import ImageOptions
from plankset.plans import images as jobs

NO_CROP = ImageOptions(crop=0)
SCHEMA = "objid bigint, path string, height int, width int, n_channels int, pixels binary"


def table(spark, images: dict, n_channels=None):
    rows = []
    for objid, arr in images.items():
        arr = np.asarray(arr, dtype=np.uint8)
        nc = 3 if arr.ndim == 3 else 1
        rows.append((objid, f"orig_imgs/{objid}.png", arr.shape[0], arr.shape[1], n_channels or nc, arr.tobytes()))
    return spark.createDataFrame(rows, SCHEMA)


def shape_image(text: str, pad: int = 2, dark: int = 100) -> np.ndarray:
    mask = np.array([[ch == "#" for ch in row] for row in text.split("/")])
    img = np.full((mask.shape[0] + 2 * pad, mask.shape[1] + 2 * pad), 255, np.uint8)
    img[pad:pad + mask.shape[0], pad:pad + mask.shape[1]][mask] = dark
    return img


# area, convex_area, filled_area, euler, perimeter, major, minor, eccentricity, hu0, tensor 0,1
SHAPES = {
    "#": (1, 1, 1, 1, 0, 0, 0, 0, 0, 0),
    "#####": (5, 5, 5, 1, 3, 5.656854, 0, 1, 0.4, 0),
    "#####/#####/#####": (15, 15, 15, 1, 12, 5.656854, 3.265986, 0.816497, 0.177778, 0),
    "###/#.#/###": (8, 9, 9, 0, 8, 3.464102, 3.464102, 0, 0.1875, 0),
    ".#./#.#/.#.": (4, 5, 4, 0, 5.656854, 2.828427, 2.828427, 0, 0.25, 0),
    "#../#../###": (5, 6, 5, 1, 3, 4, 2.116601, 0.848528, 0.256, -0.36),
    "#../.#./..#": (3, 3, 3, 1, 1.414214, 4.618802, 0, 1, 0.444444, -0.666667),
}
COLUMNS = ["area", "convex_area", "filled_area", "euler_number", "perimeter", "major_axis_length",
           "minor_axis_length", "eccentricity", "moments_hu_0", "inertia_tensor_0_1"]


def test_threshold_and_decorner_edges(spark):
    img = np.full((4, 6), 255, np.uint8)
    img[1, 1], img[1, 4], img[2, 2], img[2, 4] = 250, 251, 19, 20
    df = table(spark, {1: img})
    fg = {(r["r"], r["c"]) for r in pixel_lists(df, "foreground", NO_CROP).select(F.inline(F.arrays_zip("r", "c"))).collect()}
    assert (1, 1) in fg and (1, 4) not in fg
    white = pixel_lists(df, "whitened", NO_CROP).select(F.inline(F.arrays_zip("r", "c", "v"))).collect()
    v = {(r["r"], r["c"]): r["v"] for r in white}
    assert v[(2, 2)] == 0 and v[(2, 4)] == 235


def test_rgb_uses_red(spark):
    img = np.full((3, 3, 3), 255, np.uint8)
    img[1, 1] = (10, 20, 30)
    row = segment(table(spark, {1: img}), NO_CROP, pixels=True).first()
    assert row["area"] == 1 and list(row["px_v"]) == [245]


def test_colour_cutout(spark):
    img = np.full((4, 5, 3), 255, np.uint8)
    img[1, 1], img[2, 2], img[1, 4] = (10, 20, 30), (30, 60, 255), (9, 9, 9)
    images = table(spark, {1: img, 2: img[:, :, 0]})
    rows = {r.objid: r for r in segment(images, ImageOptions(crop=0, grayscale=False), cutout=True).collect()}
    assert rows[1].colour == bytes([10, 20, 30, *[255] * 6, 30, 60, 255])
    assert (rows[1].mean_red, rows[1].mean_green, rows[1].mean_blue) == (235, 215, 112.5)
    assert rows[2].colour is None and rows[2].cutout == rows[1].cutout


def test_equal_areas_first_wins(spark):
    img = shape_image("##..##/##..##")
    row = segment(table(spark, {1: img}), NO_CROP).first()
    assert (row["n_components"], row["label"], row["min_col"]) == (2, 1, 2)


def test_closing_joins_blocks(spark):
    img = shape_image("###.###/###.###/###.###", pad=3)
    row = segment(table(spark, {1: img}), ImageOptions(crop=0, dilate_erode=1)).first()
    assert (row["n_components"], row["area"]) == (1, 19)


def test_cutout_whitens_other_components(spark):
    img = shape_image("#####/#...#/#.#.#/#...#/#####", dark=60)
    row = segment(table(spark, {1: img}), NO_CROP, cutout=True).first()
    cut = np.frombuffer(row["cutout"], np.uint8).reshape(row["cut_height"], row["cut_width"])
    assert cut.shape == (5, 5) and cut[2, 2] == 255 and cut[0, 0] == 60


def test_scale_bar_cut(spark):
    img = np.full((40, 10), 255, np.uint8)
    img[5, 5] = 0
    img[35:, :] = 0
    row = segment(table(spark, {1: img}), ImageOptions()).first()
    assert row["area"] == 1


def test_errors(spark):
    white = np.full((40, 5), 255, np.uint8)
    df = table(spark, {1: white, 2: np.zeros((31, 5), np.uint8)}).unionByName(spark.createDataFrame([
        (3, "x", 40, 5, 1, None), (4, "y", 40, 5, 1, b"\0" * 10), (5, "z", 40, 5, 4, b"\0" * 800)], SCHEMA))
    got = {r["objid"]: r["error"] for r in validate(df).collect()}
    assert got == {1: "blank", 2: "too_short", 3: "unreadable", 4: "bad_length", 5: "bad_channels"}
    seg = {r["objid"]: r for r in segment(df).collect()}
    assert all(seg[i]["error"] == got[i] and seg[i]["area"] is None for i in got)


def test_duplicate_image_prefers_usable(spark):
    df = table(spark, {1: np.full((40, 5), 255, np.uint8)}).unionByName(table(spark, {1: shape_image("##")}))
    chosen = one_per_object(segment(df, NO_CROP)).collect()
    assert len(chosen) == 1 and chosen[0]["error"] is None


def flood_labels(mask):
    h, w = mask.shape
    labels = np.zeros((h, w), int)
    n = 0
    for r in range(h):
        for c in range(w):
            if mask[r, c] and not labels[r, c]:
                n += 1
                stack = [(r, c)]
                labels[r, c] = n
                while stack:
                    y, x = stack.pop()
                    for dy in (-1, 0, 1):
                        for dx in (-1, 0, 1):
                            yy, xx = y + dy, x + dx
                            if 0 <= yy < h and 0 <= xx < w and mask[yy, xx] and not labels[yy, xx]:
                                labels[yy, xx] = n
                                stack.append((yy, xx))
    return labels, n


def test_moments_against_numpy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    feats = {r["objid"]: r for r in jobs.measure_particles(spark, root).limit(40).collect()}
    pix = jobs.label_components(spark, root).join(jobs.largest_component(spark, root).select("objid", "label"),
                                                   ["objid", "label"])
    vals = jobs.threshold_mask(spark, root).join(pix, ["objid", "r", "c"])
    by = {}
    for r in vals.filter(F.col("objid").isin(list(feats))).collect():
        by.setdefault(r["objid"], []).append((r["r"], r["c"], r["v"]))
    assert by
    for objid, px in by.items():
        a = np.array(px, float)
        r, c, v = a[:, 0], a[:, 1], a[:, 2]
        mu = lambda p, q, w: np.sum(w * (r - np.sum(w * r) / w.sum()) ** p * (c - np.sum(w * c) / w.sum()) ** q)
        f = feats[objid]
        ones = np.ones_like(v)
        assert f["area"] == len(px)
        for p, q in ((2, 0), (1, 1), (0, 3), (3, 3)):
            assert f[f"moments_normalized_{p}_{q}"] == pytest.approx(mu(p, q, ones) / len(px) ** (1 + (p + q) / 2), rel=1e-6, abs=1e-12)
            assert f[f"weighted_moments_normalized_{p}_{q}"] == pytest.approx(mu(p, q, v) / v.sum() ** (1 + (p + q) / 2), rel=1e-6, abs=1e-15)
        assert f["mean_intensity"] == pytest.approx(v.mean())
        assert math.isnan(f["moments_normalized_0_0"]) and math.isnan(f["weighted_moments_normalized_1_0"])


def test_measure_ordering_properties(spark, data_dir):
    rows = jobs.measure_particles(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert rows
    for r in rows:
        assert r["area"] <= r["filled_area"] <= r["convex_area"]
        assert 0 <= r["eccentricity"] <= 1 and r["solidity"] <= 1
        assert r["inertia_tensor_eigvals_0"] >= r["inertia_tensor_eigvals_1"] >= 0


def test_only_repeated_objects_are_shuffled_with_their_pixels(spark):
    rng = np.random.default_rng(3)
    rows = [(i % 30, f"{i}.png", 9, 9, 1, rng.integers(0, 256, 81, np.uint8).tobytes()) for i in range(33)]
    images = spark.createDataFrame(spark.sparkContext.parallelize(rows + rows[-1:], 8),
                                   "objid bigint, path string, height int, width int, n_channels int, pixels binary")
    cut = once_per_object(images, lambda part: segment(part, NO_CROP, cutout=True))
    expected = one_per_object(segment(images, NO_CROP, cutout=True))
    assert sorted(map(tuple, cut.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    plan = cut._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    once, repeated = plan.split("Union")[1].split("Window", 1)
    assert "Exchange" not in once.split("BroadcastQueryStage")[0] and "Exchange" in repeated


def results_of_large_batch(kept_of_each, kind=ArrayType(IntegerType())) -> list[pa.RecordBatch]:
    """What a task passes on for one batch of 1,200 images, when it keeps such a value of each."""
    schema = StructType([StructField("objid", LongType()), StructField("kept", kind)])
    n = 1200
    batch = pa.record_batch({"objid": range(n), "height": [1] * n, "width": [1] * n, "n_channels": [1] * n, "pixels": [b"x"] * n})
    kept = lambda data, h, w, nc: {"kept": kept_of_each}
    found = list(image_batches(kept, schema, ("objid",))(iter([batch])))
    assert [i for b in found for i in b["objid"].to_pylist()] == list(range(n))
    return found


def test_pixel_lists_leave_in_bounded_batches():
    image = 5000 * 4
    assert max(b.nbytes for b in results_of_large_batch(np.zeros(5000, np.int32))) < RESULT_BYTES + 2 * image


def test_measures_leave_in_batches_of_few_images():
    assert max(b.num_rows for b in results_of_large_batch(np.zeros(1, np.int32))) <= RESULT_ROWS


def test_whitened_pixels_of_many_images_are_whole(spark):
    side = 80  # 100 images of this size fill more than one batch of results
    images = table(spark, {i: np.full((side, side), 10 + i, np.uint8) for i in range(100)}).coalesce(1)
    found = pixel_lists(images, "whitened", NO_CROP).select("objid", F.size("v").alias("n"), F.array_distinct("v").alias("v")).collect()
    assert sorted((r["objid"], r["n"], r["v"]) for r in found) == [
        (i, side * side, [0 if i < 10 else 245 - i]) for i in range(100)]


def test_cutouts_leave_in_bounded_batches():
    image = 20_000
    assert max(b.nbytes for b in results_of_large_batch(bytes(image), BinaryType())) < RESULT_BYTES + 2 * image


def test_components_of_more_images_than_a_batch_of_results(spark):
    images = table(spark, {i: shape_image("#.##") for i in range(RESULT_ROWS + 100)}).coalesce(1)
    found = pixel_lists(images, "components", NO_CROP).select("objid", "r", "v").collect()
    assert sorted(map(tuple, found)) == [(i, [1, 2], [1, 2]) for i in range(RESULT_ROWS + 100)]
