"""Exact, repeatable stratified train/val/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plankset.options import SplitOptions

# Rows of a class are spread over this many hash buckets before ranking, so that a dominant class
# is ranked by many tasks instead of one. It bounds the size of the per-bucket count table.
RANK_BUCKETS = 4096


def split_key(seed: int, objid: F.Column) -> F.Column:
    """The shuffle key of one object: ``md5('<seed>:<objid>')`` as lowercase hex."""
    return F.md5(F.concat(F.lit(f"{seed}:"), objid.cast("string")))


def quotas(n: F.Column, fraction: float) -> F.Column:
    """``floor(n * fraction)`` in double arithmetic, as a count."""
    return F.floor(n.cast("double") * F.lit(float(fraction))).cast("bigint")


def class_quotas(labelled: DataFrame, opts: SplitOptions = SplitOptions()) -> DataFrame:
    """``(taxon, n, n_val, n_test, n_train)`` for each class present in ``labelled``."""
    sizes = labelled.groupBy("taxon").agg(F.count("*").alias("n"))
    return (sizes.withColumn("n_val", quotas(F.col("n"), opts.val))
            .withColumn("n_test", quotas(F.col("n"), opts.test))
            .withColumn("n_train", F.col("n") - F.col("n_val") - F.col("n_test")))


def stratified_split(labelled: DataFrame, opts: SplitOptions = SplitOptions(),
                     buckets: int = RANK_BUCKETS) -> DataFrame:
    """Add ``set``: exactly ``floor(n*val)`` rows of each class are ``val`` and ``floor(n*test)`` ``test``.

    Each class is ordered by ``(split_key, objid)``; the first ``n_val`` are ``val``, the next
    ``n_test`` ``test`` and the rest ``train``. Membership depends only on the seed, the object id
    and its class, never on row order or partitioning.

    The rank is computed without sending a class to one task. The leading hex digits of the key
    pick a bucket, and bucket order agrees with key order. Per ``(class, bucket)`` counts, a small
    table, give each bucket the number of class rows before it; rows are ranked only within their
    ``(class, bucket)`` and offset by that number.
    """
    digits = max(1, ((buckets - 1).bit_length() + 3) // 4)
    keyed = (labelled.withColumn("_key", split_key(opts.seed, F.col("objid")))
             .withColumn("_bucket", F.conv(F.substring("_key", 1, digits), 16, 10).cast("int")))
    counts = keyed.groupBy("taxon", "_bucket").agg(F.count("*").alias("_cnt"))
    by_class = Window.partitionBy("taxon")
    before = by_class.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "taxon", "_bucket",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(by_class).alias("_n"))
    within = Window.partitionBy("taxon", "_bucket").orderBy("_key", "objid")
    ranked = (keyed.join(offsets, ["taxon", "_bucket"], "inner")
              .withColumn("_rank", F.col("_offset") + F.row_number().over(within)))
    n_val = quotas(F.col("_n"), opts.val)
    n_test = quotas(F.col("_n"), opts.test)
    return (ranked.withColumn("set", F.when(F.col("_rank") <= n_val, "val")
                              .when(F.col("_rank") <= n_val + n_test, "test").otherwise("train"))
            .drop("_key", "_bucket", "_offset", "_n", "_rank"))
