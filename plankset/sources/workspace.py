"""A dataset folder that a run made for itself, where files may be removed again."""

from __future__ import annotations

import contextlib
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from plankset.session import fresh_dir, mounted_folder
from plankset.sources.files import list_files


def inside(folder: str, path: str) -> str:
    """Where the relative ``path`` lies in ``folder``; one that leads out of it is refused."""
    target = os.path.normpath(os.path.join(folder, path))
    if not target.startswith(folder + os.sep):
        raise ValueError(f"{path!r} leads out of {folder}")
    return target


class OwnFolder:
    """A new folder below ``spark.checkpoint.dir``, which must be mounted on every executor.

    Files are removed from this folder only, so nothing that existed before the run can be lost.
    It serves to try out a clean-up and to list what would remain.
    """

    def __init__(self, spark: SparkSession, name: str = "dataset"):
        self.spark = spark
        self.path = mounted_folder(fresh_dir(spark, name))

    def _each(self, rows: DataFrame, act: Callable[[dict, str], None]) -> None:
        """Call ``act`` in tasks with every row and the place of its ``path``; a repeated task does the same again."""
        folder = self.path

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    act(row, inside(folder, row["path"]))
                yield batch

        rows.mapInArrow(run, rows.schema).write.format("noop").mode("overwrite").save()

    def stand_in(self, files: DataFrame) -> None:
        """Make an empty file of the listed length for every row of ``files`` (``path, length``); it fills no disk."""
        def make(row: dict, target: str) -> None:
            os.makedirs(os.path.dirname(target), exist_ok=True)
            with open(target, "wb") as out:
                out.truncate(row["length"])

        self._each(files.select("path", "length"), make)

    def remove(self, files: DataFrame) -> None:
        """Remove the files named by ``path``; those already gone are passed over."""
        def drop(row: dict, target: str) -> None:
            with contextlib.suppress(FileNotFoundError):
                os.remove(target)

        self._each(files.select("path").distinct(), drop)

    def files(self) -> DataFrame:
        """``(path, length, modified_at)`` of what the folder holds now."""
        return list_files(self.spark, self.path)
