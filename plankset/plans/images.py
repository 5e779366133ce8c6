"""Step 4's image work, query by query: validation, pixel tables, components, particles, measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plankset.operators import measure
from plankset.operators.objects import current_objects
from plankset.operators.segment import once_per_object, one_per_object, pixel_lists, segment, spread, validate
from plankset.options import ImageOptions
from plankset.sources.tables import Tables

DEFAULT = ImageOptions()


def _images(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).object_images


def _pixels(spark: SparkSession, root: str, stage: str, opts: ImageOptions = DEFAULT) -> DataFrame:
    lists = once_per_object(spread(_images(spark, root)), lambda images: pixel_lists(images, stage, opts)).where("error is null")
    parts = ("r", "c", "v", "label") if stage == "labelled" else ("r", "c", "v")
    return lists.select("objid", F.inline(F.arrays_zip(*parts)))


def image_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every stored image row with the reason it cannot be used, or null."""
    return validate(_images(spark, root))


def gray_pixels(spark: SparkSession, root: str) -> DataFrame:
    """Pixel table of inverted grey values of the cut images."""
    return _pixels(spark, root, "grey").select("objid", "r", "c", "v")


def whiten_dark_pixels(spark: SparkSession, root: str) -> DataFrame:
    """Pixel table with very dark pixels whitened before inversion."""
    return _pixels(spark, root, "whitened").select("objid", "r", "c", "v")


def threshold_mask(spark: SparkSession, root: str) -> DataFrame:
    """Foreground pixels: inverted intensity strictly above the threshold."""
    return _pixels(spark, root, "foreground").select("objid", "r", "c", "v")


def close_mask(spark: SparkSession, root: str) -> DataFrame:
    """Pixels of each foreground mask closed with a disk of radius 1."""
    return _pixels(spark, root, "closed", ImageOptions(dilate_erode=1)).select("objid", "r", "c")


def label_components(spark: SparkSession, root: str) -> DataFrame:
    """Foreground pixels with the label of their 8-connected component."""
    return _pixels(spark, root, "labelled").select("objid", "r", "c", "label")


def component_areas(spark: SparkSession, root: str) -> DataFrame:
    """Pixel count of every foreground component."""
    lists = one_per_object(pixel_lists(spread(_images(spark, root)), "components")).where("error is null")
    return (lists.select("objid", F.inline(F.arrays_zip("r", "v")))
            .select("objid", F.col("r").alias("label"), F.col("v").cast("bigint").alias("area")))


def _particles(spark: SparkSession, root: str, **what) -> DataFrame:
    return one_per_object(segment(spread(_images(spark, root)), DEFAULT, **what))


def largest_component(spark: SparkSession, root: str) -> DataFrame:
    """The largest particle of each usable image, with the number of components."""
    return (_particles(spark, root).filter(F.col("error").isNull())
            .select("objid", "label", "area", "n_components"))


def segment_largest_particle(spark: SparkSession, root: str) -> DataFrame:
    """Every object's largest particle (area, bounds, centroid), or why its image is unusable."""
    return _particles(spark, root).select(
        "objid", "error", "area", "min_row", "min_col", "max_row", "max_col", "centroid_r", "centroid_c")


def particle_cutout(spark: SparkSession, root: str) -> DataFrame:
    """Each usable image's particle on a white background, cropped to its bounding box."""
    return (once_per_object(spread(_images(spark, root)), lambda images: segment(images, DEFAULT, cutout=True)).where("error is null")
            .select("objid", F.col("cut_height").alias("height"), F.col("cut_width").alias("width"),
                    F.col("cutout").alias("pixels")))


def colour_particles(spark: SparkSession, root: str) -> DataFrame:
    """Each colour image's particle in its own colours on white, with the mean of its inverted channels."""
    images = _images(spark, root).where("n_channels = 3")
    return once_per_object(spread(images), lambda part: segment(part, ImageOptions(grayscale=False), cutout=True)).where("error is null").select(
        "objid", F.col("cut_height").alias("height"), F.col("cut_width").alias("width"), F.col("colour").alias("pixels"),
        "mean_red", "mean_green", "mean_blue")


def _mask_measures(spark: SparkSession, root: str) -> DataFrame:
    return (_particles(spark, root, shapes=True).filter(F.col("error").isNull())
            .withColumn("area", F.col("area").cast("double")))


def convex_area_solidity(spark: SparkSession, root: str) -> DataFrame:
    """Convex area of each largest particle and the share of it the particle fills."""
    return _mask_measures(spark, root).select(
        "objid", "area", "convex_area", (F.col("area") / F.col("convex_area")).alias("solidity"))


def euler_number(spark: SparkSession, root: str) -> DataFrame:
    """One minus the number of holes of each largest particle."""
    return _mask_measures(spark, root).select("objid", "euler_number")


def filled_area(spark: SparkSession, root: str) -> DataFrame:
    """Area of each largest particle with its holes filled."""
    return _mask_measures(spark, root).select("objid", "area", "filled_area")


def perimeter(spark: SparkSession, root: str) -> DataFrame:
    """Weighted border length of each largest particle."""
    return _mask_measures(spark, root).select("objid", "perimeter")


def measure_particles(spark: SparkSession, root: str) -> DataFrame:
    """All 65 measurements of the largest particle of every usable image."""
    return measure.measure_images(_images(spark, root))


def particle_basic_measures(spark: SparkSession, root: str) -> DataFrame:
    """Pixel count, equivalent diameter and intensity range and mean of each largest particle."""
    return measure_particles(spark, root).select(
        "objid", "area", "equivalent_diameter", "max_intensity", "mean_intensity", "min_intensity")


def particle_inertia(spark: SparkSession, root: str) -> DataFrame:
    """Inertia tensor, eigenvalues, axis lengths and eccentricity of each largest particle."""
    return measure_particles(spark, root).select(
        "objid", *[f"inertia_tensor_{i}_{j}" for i in range(2) for j in range(2)],
        "inertia_tensor_eigvals_0", "inertia_tensor_eigvals_1", "major_axis_length", "minor_axis_length",
        "eccentricity")


def normalized_moments(spark: SparkSession, root: str) -> DataFrame:
    """Scale-normalised central moments up to order 3 in each axis."""
    return measure_particles(spark, root).select(
        "objid", *[f"moments_normalized_{p}_{q}" for p, q in measure.ORDERS])


def hu_moments(spark: SparkSession, root: str) -> DataFrame:
    """Hu's seven moment invariants of each largest particle."""
    return measure_particles(spark, root).select("objid", *[f"moments_hu_{k}" for k in range(7)])


def weighted_moments(spark: SparkSession, root: str) -> DataFrame:
    """Intensity-weighted normalised moments and Hu invariants."""
    return measure_particles(spark, root).select(
        "objid", *[f"weighted_moments_normalized_{p}_{q}" for p, q in measure.ORDERS],
        *[f"weighted_moments_hu_{k}" for k in range(7)])


def instrument_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Whether each project's native features can be mixed with others': their ratio to and correlation with fresh measurements."""
    return measure.instrument_agreement(current_objects(Tables(spark, root).plankton_objects), measure_particles(spark, root))
