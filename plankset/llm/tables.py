"""Reading and storing tables, and values that several expressions use."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plankset.session import work_root


def read(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one table below ``root``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet")).select(*columns)


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written to a new folder under ``spark.checkpoint.dir`` and read back.

    The folder is shared by all executors, so a lost one never sends a job back to the source, and
    later steps prune columns.
    """
    spark = df.sparkSession
    path = f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]
