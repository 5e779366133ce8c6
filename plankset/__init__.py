"""plankset: build machine-learning datasets from annotated plankton image archives on Spark.

The package is organised by role:

* ``functions`` -- column expressions (lineage paths, class names, file paths).
* ``sources``   -- readers and writers (tables, landed pages, delimited files, images, archives).
* ``operators`` -- DataFrame-to-DataFrame steps that compose with ``DataFrame.transform``.
* ``plans``     -- whole jobs over a dataset folder, each a function of ``(spark, root)``.
* ``streaming`` -- Structured Streaming versions of the ingest jobs.
"""

from plankset.options import DatasetOptions, ImageOptions, SplitOptions

__all__ = ["DatasetOptions", "ImageOptions", "SplitOptions"]
