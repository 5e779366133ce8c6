"""Segmentation jobs over an image table ``(objid, path, height, width, n_channels, pixels)``.

The array work for one image runs in ``mapInArrow`` tasks (see ``operators.imaging``); nothing
about an image leaves its task except its results, so pixels are never shuffled. An object stored
as several differing images is segmented once per stored row, and ``one_per_object`` then keeps
one result per object: a usable one when there is one, then the one with the lowest fingerprint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    ArrayType,
)

from plankset.operators import imaging as im
from plankset.operators.joins import small_side
from plankset.options import ImageOptions

IMAGE_COLUMNS = ("objid", "_fp", "height", "width", "n_channels", "pixels")
# A task passes results on once it holds this many images' or this many bytes of arrays.
RESULT_ROWS, RESULT_BYTES = 500, 4 << 20


def spread(images: DataFrame) -> DataFrame:
    """Give an image scan at least one partition per core.

    A large table already scans as many partitions, and is left alone; a table stored in a few
    files is redistributed so that every core segments images.
    """
    cores = images.sparkSession.sparkContext.defaultParallelism
    if images.rdd.getNumPartitions() < cores:
        return images.repartition(cores)
    return images


def fingerprint(images: DataFrame) -> DataFrame:
    """Add ``_fp``, a hash of a stored image row, to tell copies of one object apart."""
    return images.withColumn(
        "_fp", F.xxhash64("path", "height", "width", "n_channels", "pixels"))


def _f(name, kind):
    return StructField(name, kind, True)


PARTICLE_FIELDS = [
    _f("error", StringType()), _f("n_components", LongType()), _f("label", IntegerType()),
    _f("area", LongType()), _f("min_row", IntegerType()), _f("min_col", IntegerType()),
    _f("max_row", IntegerType()), _f("max_col", IntegerType()),
    _f("centroid_r", DoubleType()), _f("centroid_c", DoubleType()),
    _f("wcentroid_r", DoubleType()), _f("wcentroid_c", DoubleType()),
]
SHAPE_FIELDS = [_f("convex_area", DoubleType()), _f("euler_number", DoubleType()),
                _f("filled_area", DoubleType()), _f("perimeter", DoubleType())]
CUTOUT_FIELDS = [_f("cut_height", IntegerType()), _f("cut_width", IntegerType()), _f("cutout", BinaryType())]
COLOUR_FIELDS = [_f("colour", BinaryType()), _f("mean_red", DoubleType()), _f("mean_green", DoubleType()),
                 _f("mean_blue", DoubleType())]
PIXEL_FIELDS = [_f("px_r", ArrayType(IntegerType())), _f("px_c", ArrayType(IntegerType())),
                _f("px_v", ArrayType(IntegerType()))]
MOMENT_ORDERS = [(p, q) for p in range(4) for q in range(4) if p + q >= 2]
MOMENT_FIELDS = ([_f("mu_0_0", LongType()), _f("wmu_0_0", DoubleType()), _f("max_intensity", DoubleType()),
                  _f("mean_intensity", DoubleType()), _f("min_intensity", DoubleType())]
                 + [_f(f"{w}mu_{p}_{q}", DoubleType()) for p, q in MOMENT_ORDERS for w in ("", "w")])


def moment_sums(rows: np.ndarray, cols: np.ndarray, v: np.ndarray) -> dict:
    """Central moment sums of one particle, plain and weighted by ``v``, about their own centroids."""
    r, c, w = rows.astype(np.float64), cols.astype(np.float64), v.astype(np.float64)
    dr, dc = r - r.mean(), c - c.mean()
    wr, wc = r - (w * r).sum() / w.sum(), c - (w * c).sum() / w.sum()
    out = {"mu_0_0": int(r.size), "wmu_0_0": float(w.sum()), "max_intensity": float(w.max()),
           "mean_intensity": float(w.mean()), "min_intensity": float(w.min())}
    pr = [np.ones_like(dr), dr, dr * dr, dr * dr * dr]
    pc = [np.ones_like(dc), dc, dc * dc, dc * dc * dc]
    wpr = [np.ones_like(wr), wr, wr * wr, wr * wr * wr]
    wpc = [np.ones_like(wc), wc, wc * wc, wc * wc * wc]
    for p, q in MOMENT_ORDERS:
        out[f"mu_{p}_{q}"] = float(np.dot(pr[p], pc[q]))
        out[f"wmu_{p}_{q}"] = float(np.dot(w * wpr[p], wpc[q]))
    return out


def _mask(v: np.ndarray, opts: ImageOptions) -> np.ndarray:
    return im.close_mask(v > opts.threshold, opts.dilate_erode)


def analyse(data, height, width, n_channels, opts: ImageOptions, shapes: bool, cutout: bool, pixels: bool,
            moments: bool = False) -> dict:
    """Everything the jobs need about one stored image's largest particle."""
    grey, err = im.first_channel(data, height, width, n_channels)
    if err is None:
        v, err = im.cut_and_invert(grey, opts)
    if err is None and not (v > opts.threshold).any():
        err = im.BLANK
    if err is not None:
        return {"error": err}
    labels, n = im.label_components(_mask(v, opts))
    areas = np.bincount(labels.ravel(), minlength=n + 1)[1:]
    label = int(np.argmax(areas)) + 1
    particle_full = labels == label
    rows, cols = np.nonzero(particle_full)
    r0, r1, c0, c1 = int(rows.min()), int(rows.max()), int(cols.min()), int(cols.max())
    pv = v[rows, cols].astype(np.float64)
    out = {
        "error": None, "n_components": n, "label": label, "area": int(rows.size),
        "min_row": r0, "min_col": c0, "max_row": r1, "max_col": c1,
        "centroid_r": float(rows.mean()), "centroid_c": float(cols.mean()),
        "wcentroid_r": float((pv * rows).sum() / pv.sum()) if pv.sum() > 0 else None,
        "wcentroid_c": float((pv * cols).sum() / pv.sum()) if pv.sum() > 0 else None,
    }
    box = particle_full[r0: r1 + 1, c0: c1 + 1]
    if shapes:
        out.update(convex_area=float(im.convex_area(box)), euler_number=float(im.euler_number(box)),
                   filled_area=float(im.filled_area(box)), perimeter=im.perimeter(box))
    if cutout:
        grey_cut = (255 - v).astype(np.uint8)
        if opts.save_particle:
            img = np.where(box, grey_cut[r0: r1 + 1, c0: c1 + 1], np.uint8(255))
        else:
            img = grey_cut
        out.update(cut_height=int(img.shape[0]), cut_width=int(img.shape[1]), cutout=img.tobytes())
        if not opts.grayscale and n_channels == 3:
            rgb = np.frombuffer(data, np.uint8).reshape(height, width, 3)
            means = 255 - rgb[rows, cols].mean(axis=0)
            if opts.save_particle:
                rgb = np.where(box[:, :, None], rgb[r0: r1 + 1, c0: c1 + 1], np.uint8(255))
            else:
                rgb = rgb[:v.shape[0]]
            out.update(colour=rgb.tobytes(), mean_red=float(means[0]), mean_green=float(means[1]), mean_blue=float(means[2]))
    if pixels:
        out.update(px_r=rows.astype(np.int32), px_c=cols.astype(np.int32), px_v=v[rows, cols].astype(np.int32))
    if moments:
        out.update(moment_sums(rows, cols, v[rows, cols]))
    return out


def _list_array(parts: list, kind) -> pa.Array:
    """A list column from per-row NumPy arrays (None for a null list)."""
    lengths = np.array([0 if p is None else len(p) for p in parts], dtype=np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    values = np.concatenate([p for p in parts if p is not None]) if lengths.sum() else np.empty(0, np.int32)
    mask = pa.array([p is None for p in parts])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind), mask=mask)


def _to_batch(rows: list[dict], schema: StructType) -> pa.RecordBatch:
    arrays = []
    for field in schema.fields:
        vals = [r.get(field.name) for r in rows]
        if isinstance(field.dataType, ArrayType):
            arrays.append(_list_array(vals, pa.int32()))
        else:
            kind = {LongType: pa.int64(), IntegerType: pa.int32(), DoubleType: pa.float64(),
                    StringType: pa.string(), BinaryType: pa.binary()}[type(field.dataType)]
            arrays.append(pa.array(vals, type=kind))
    return pa.RecordBatch.from_arrays(arrays, names=[f.name for f in schema.fields])


def _size(row: dict) -> int:
    """Bytes of the arrays and images among one image's results."""
    return sum(v.nbytes if isinstance(v, np.ndarray) else len(v) for v in row.values() if isinstance(v, (np.ndarray, bytes)))


def image_batches(fn, schema: StructType, keep: tuple[str, ...]):
    """A ``mapInArrow`` function that calls ``fn`` on each image.

    Pixels are taken from a batch one image at a time, and results leave in batches of bounded size, so a task's memory
    depends neither on how many images it gets nor on how much is kept of each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = {name: batch.column(name) for name in ("pixels", "height", "width", "n_channels", *keep)}
            rows, size = [], 0
            for i in range(batch.num_rows):
                res = fn(*(cols[name][i].as_py() for name in ("pixels", "height", "width", "n_channels")))
                for k in keep:
                    res[k] = cols[k][i].as_py()
                rows.append(res)
                size += _size(res)
                if len(rows) == RESULT_ROWS or size >= RESULT_BYTES:
                    yield _to_batch(rows, schema)
                    rows, size = [], 0
            if rows:
                yield _to_batch(rows, schema)
    return run


def segment(images: DataFrame, opts: ImageOptions = ImageOptions(), shapes: bool = False,
            cutout: bool = False, pixels: bool = False, moments: bool = False) -> DataFrame:
    """One row per stored image: ``objid``, ``_fp``, ``error`` and its largest particle.

    ``shapes`` adds convex area, Euler number, filled area and perimeter; ``cutout`` the particle
    cut-out, also in colour (``colour``, three bytes a pixel) with its mean inverted colours when
    ``opts.grayscale`` is off and the image has three channels; ``pixels`` the particle's pixel lists ``px_r``, ``px_c``, ``px_v``; ``moments`` its
    central moment sums and intensity statistics, so that an image leaves its task as one row.
    """
    schema = StructType([_f("objid", LongType()), _f("_fp", LongType()), *PARTICLE_FIELDS,
                         *(SHAPE_FIELDS if shapes else []), *(CUTOUT_FIELDS if cutout else []),
                         *(COLOUR_FIELDS if cutout and not opts.grayscale else []),
                         *(PIXEL_FIELDS if pixels else []), *(MOMENT_FIELDS if moments else [])])

    def fn(data, h, w, nc):
        return analyse(data, h, w, nc, opts, shapes, cutout, pixels, moments)

    source = fingerprint(images).select(*IMAGE_COLUMNS)
    return source.mapInArrow(image_batches(fn, schema, ("objid", "_fp")), schema)


def one_per_object(results: DataFrame) -> DataFrame:
    """Keep one result per ``objid``: a usable image first, then the lowest fingerprint.

    Results are one small row per image; a window limit keeps the first on the map side.
    """
    order = Window.partitionBy("objid").orderBy(F.col("error").isNull().desc(), F.col("_fp"))
    return results.withColumn("_k", F.row_number().over(order)).filter(F.col("_k") == 1).drop("_k")


def once_per_object(images: DataFrame, process: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``one_per_object`` for results as large as the images, such as cut-outs and pixel lists.

    Objects stored more than once are found from their ids alone. Only their results are shuffled to choose among
    them; those of all other objects stay in the task that made them.
    """
    repeated = small_side(images.groupBy("objid").count().where("count > 1").select("objid"))
    return process(images.join(repeated, "objid", "left_anti")).unionByName(
        one_per_object(process(images.join(repeated, "objid", "left_semi"))))


def image_error(data, height, width, n_channels, opts: ImageOptions = ImageOptions()) -> str | None:
    """Why one stored image cannot be segmented, or None."""
    grey, err = im.first_channel(data, height, width, n_channels)
    if err is None:
        v, err = im.cut_and_invert(grey, opts)
    if err is None and not (v > opts.threshold).any():
        err = im.BLANK
    return err


def validate(images: DataFrame, opts: ImageOptions = ImageOptions()) -> DataFrame:
    """``(objid, path, error)`` for every stored row, repeats included; ``error`` null when usable."""
    schema = StructType([_f("objid", LongType()), _f("path", StringType()), _f("error", StringType())])

    def fn(data, h, w, nc):
        return {"error": image_error(data, h, w, nc, opts)}

    source = spread(images.select("objid", "path", "height", "width", "n_channels", "pixels"))
    return source.mapInArrow(image_batches(fn, schema, ("objid", "path")), schema)


PIXEL_STAGES = ("grey", "whitened", "foreground", "closed", "labelled", "components")


def pixel_lists(images: DataFrame, stage: str, opts: ImageOptions = ImageOptions()) -> DataFrame:
    """One row per stored image with the pixel lists of one stage of the segmentation.

    ``grey``: every pixel of the cut image (an image without foreground is kept). ``whitened``: the
    same with very dark pixels whitened first. ``foreground``: pixels with ``v`` above the
    threshold. ``closed``: pixels of the closed mask. ``labelled``: foreground pixels with their
    component label. ``components``: per component, its label and area (in ``r`` and ``v``).
    """
    if stage not in PIXEL_STAGES:
        raise ValueError(f"unknown stage {stage!r}")
    lists = [_f("r", ArrayType(IntegerType())), _f("c", ArrayType(IntegerType())),
             _f("v", ArrayType(IntegerType())), _f("label", ArrayType(IntegerType()))]
    schema = StructType([_f("objid", LongType()), _f("_fp", LongType()), _f("error", StringType()), *lists])

    def fn(data, h, w, nc):
        grey, err = im.first_channel(data, h, w, nc)
        if err is None:
            v, err = im.cut_and_invert(grey, opts)
        if err is None and stage != "grey" and not (v > opts.threshold).any():
            err = im.BLANK
        if err is not None:
            return {"error": err}
        if stage == "whitened":
            v, _ = im.cut_and_invert(grey, opts, decorner=True)
        if stage in ("grey", "whitened"):
            rr, cc = np.nonzero(np.ones(v.shape, dtype=bool))
            return {"error": None, "r": rr.astype(np.int32), "c": cc.astype(np.int32), "v": v.ravel().astype(np.int32)}
        mask = v > opts.threshold
        if stage == "closed":
            mask = im.close_mask(mask, opts.dilate_erode)
        rr, cc = np.nonzero(mask)
        out = {"error": None, "r": rr.astype(np.int32), "c": cc.astype(np.int32), "v": v[rr, cc].astype(np.int32)}
        if stage in ("labelled", "components"):
            labels, n = im.label_components(mask)
            out["label"] = labels[rr, cc].astype(np.int32)
            if stage == "components":
                areas = np.bincount(labels.ravel(), minlength=n + 1)[1:]
                out = {"error": None, "r": np.arange(1, n + 1, dtype=np.int32), "v": areas.astype(np.int32)}
        return out

    source = fingerprint(images).select(*IMAGE_COLUMNS)
    return source.mapInArrow(image_batches(fn, schema, ("objid", "_fp")), schema)
