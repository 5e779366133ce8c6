"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime broadcast of small
# shuffle outputs, partition coalescing and skew splitting), Arrow batches bounded in rows, and
# streaming state kept in RocksDB (off the executor heap, as the inventory keeps a row per object).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "plankset", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        if key not in conf:
            spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no such setting, a fresh folder under the system temporary directory is
    made and registered, so that tests and single-machine runs work unchanged. On a cluster the
    setting is required, because executors must all see the folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
        root = tempfile.mkdtemp(prefix="plankset-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work root for one run of job ``name``."""
    root = work_root(spark)
    path = os.path.join(strip_scheme(root), f"{name}-{uuid.uuid4().hex[:12]}")
    if is_local_path(root):
        os.makedirs(path, exist_ok=True)
    return path


def strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def mounted_folder(path: str) -> str:
    """The absolute path of a folder that tasks read and write as plain files.

    Such a folder must be mounted on every executor. Any scheme but ``file:`` is refused: opened as
    a plain path it would name a folder on the worker's own disk.
    """
    if not is_local_path(path):
        raise ValueError(f"{path} is not a mounted folder; image files and archives need one")
    return os.path.abspath(strip_scheme(path))


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")
