"""The archive's tables, one Parquet dataset each under a common root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "plankton_objects",
    "sample_pages",
    "taxa",
    "taxon_groups",
    "object_images",
    "dataset_files",
    "stored_features",
    "feature_options",
    "image_vault",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan one table; a column list becomes the scan's read schema."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


class Tables:
    """Lazy access to the tables of one root folder: ``Tables(spark, root).taxa``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
